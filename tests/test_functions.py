"""Typing rules and derived columns on hand-made edge cases."""

import math

import pytest
from pyspark.sql import functions as F

from airstate.functions.casts import parse_bool, parse_float32, parse_int32
from airstate.functions.derived import altitude_diff, decode, epoch_text, vertical_category
from airstate.schema import CATEGORY_LABELS, POSITION_SOURCE_LABELS

CASTS = [
    (" 12 ", 12.0, 12, None),
    ("1.9", 1.899999976158142, 1, None),
    ("-1.9", -1.899999976158142, -1, None),
    (".5", 0.5, 0, None),
    ("1e3", 1000.0, None, None),
    ("1.5f", 1.5, None, None),
    ("2147483648", 2147483648.0, None, None),
    ("1e40", math.inf, None, None),
    ("NaN", math.nan, None, None),
    ("nan", math.nan, None, None),
    ("-inf", -math.inf, None, None),
    ("Infinity", math.inf, None, None),
    ("0", 0.0, 0, False),
    ("True", None, None, True),
    ("yes", None, None, True),
    (" N ", None, None, False),
    ("abc", None, None, None),
    ("", None, None, None),
    ("n/a", None, None, None),
    ("0x1p3", None, None, None),
    ("1772409614.0", 1772409600.0, 1772409614, None),
    ("  7917.18 ", 7917.18017578125, 7917, None),
    ("-0.33", -0.33000001311302185, 0, None),
    ("+5", 5.0, 5, None),
    ("1.", 1.0, 1, None),
    ("-", None, None, None),
    (".", None, None, None),
    (None, None, None, None),
]


def same(a, b):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return a == b


def test_text_casts(spark):
    df = spark.createDataFrame([(c[0],) for c in CASTS], "t string")
    rows = df.select(
        "t", parse_float32("t").alias("f"), parse_int32("t").alias("i"), parse_bool("t").alias("b")
    ).collect()
    for row, (text, f, i, b) in zip(rows, CASTS):
        assert same(row["f"], f), (text, row["f"], f)
        assert same(row["i"], i), (text, row["i"], i)
        assert same(row["b"], b), (text, row["b"], b)


def test_casts_never_throw_under_ansi(spark):
    spark.conf.set("spark.sql.ansi.enabled", "true")
    df = spark.createDataFrame([("99999999999999999999",), ("x",), ("1e99999",)], "t string")
    out = df.select(parse_int32("t"), parse_float32("t"), parse_bool("t")).collect()
    assert out[0][0] is None and out[1][0] is None and out[1][1] is None


def test_altitude_diff_in_float32(spark):
    df = spark.createDataFrame([(10972.8, 10668.0), (1000.5, 1100.0), (None, 1.0)], "g float, b float")
    got = [r[0] for r in df.select(altitude_diff("g", "b")).collect()]
    assert got == [304.7998046875, -99.5, None]


def test_epoch_text_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(1700000000,), (0,), (2147483647,), (-1,), (None,)], "s int")
        got = [r[0] for r in df.select(epoch_text("s")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [
        "2023-11-14 22:13:20",
        "1970-01-01 00:00:00",
        "2038-01-19 03:14:07",
        "1969-12-31 23:59:59",
        None,
    ]


def test_vertical_category(spark):
    df = spark.createDataFrame([(2.5,), (math.nan,), (0.0,), (-0.0,), (-2.5,), (None,)], "r float")
    got = [r[0] for r in df.select(vertical_category("r")).collect()]
    assert got == ["Climbing", "Climbing", "Constant Altitude", "Constant Altitude", "Descending", "Descending"]


@pytest.mark.parametrize("labels", [CATEGORY_LABELS, POSITION_SOURCE_LABELS])
def test_decode(spark, labels):
    codes = list(labels) + [-1, max(labels) + 1, None]
    df = spark.createDataFrame([(c,) for c in codes], "c int")
    got = [r[0] for r in df.select(decode("c", labels)).collect()]
    assert got == [labels[c] for c in labels] + [None, None, None]


def test_labels_are_exact():
    assert CATEGORY_LABELS[16] == "Surface Vehicle - Emergency Vehicle"
    assert CATEGORY_LABELS[17] == "Surface Vehicle – Service Vehicle"
    assert len(CATEGORY_LABELS) == 21
