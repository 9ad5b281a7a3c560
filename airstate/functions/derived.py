"""The derived silver columns: altitude gap, readable times, climb class and code labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from airstate.schema import CLIMBING, DESCENDING, LEVEL


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def altitude_diff(geo: Column | str, baro: Column | str) -> Column:
    """Geometric minus barometric altitude, in the inputs' 32-bit float arithmetic."""
    return _col(geo) - _col(baro)


def epoch_text(seconds: Column | str) -> Column:
    """Epoch seconds as ``yyyy-MM-dd HH:mm:ss`` in UTC, whatever the session time zone.

    Built from integer arithmetic on the day number and the second of the
    day, so the session time zone never enters.  NULL stays NULL.
    """
    s = _col(seconds).cast("bigint")
    second_of_day = F.pmod(s, F.lit(86400))
    day = ((s - second_of_day) / 86400).cast("int")
    text = F.format_string(
        "%s %02d:%02d:%02d",
        F.date_from_unix_date(day).cast("string"),
        (second_of_day / 3600).cast("int"),
        F.pmod((second_of_day / 60).cast("int"), F.lit(60)),
        F.pmod(second_of_day, F.lit(60)),
    )
    return F.when(s.isNotNull(), text)


def vertical_category(rate: Column | str, null_label: str = DESCENDING) -> Column:
    """``Climbing`` above 0 (NaN counts as above), ``Constant Altitude`` at 0
    (including -0.0), otherwise ``Descending``; a NULL rate gets ``null_label``."""
    r = _col(rate)
    return (
        F.when(r > 0, F.lit(CLIMBING))
        .when(r == 0, F.lit(LEVEL))
        .when(r.isNull(), F.lit(null_label))
        .otherwise(F.lit(DESCENDING))
    )


def decode(code: Column | str, labels: Mapping[int, str]) -> Column:
    """Look a code up in a literal label map; unknown codes and NULL give NULL."""
    pairs = []
    for key, value in sorted(labels.items()):
        pairs += [F.lit(int(key)), F.lit(value)]
    return F.try_element_at(F.create_map(*pairs), _col(code))
