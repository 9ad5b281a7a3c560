"""Typing raw bronze text.

Bronze stores every state field as the text the feed writer printed.  These
expressions turn that text into 32-bit floats, 32-bit ints and booleans.
They never throw (ANSI mode may stay on): text that is not a number of the
expected shape becomes NULL.  All of them are plain JVM expressions, so a
typed projection stays inside whole-stage code generation.

Accepted spellings
------------------
* float: optional sign, digits with an optional fraction (or a bare
  fraction), an optional exponent and an optional ``f``/``d`` suffix,
  rounded to the nearest 32-bit float; ``nan``, ``inf`` and ``infinity`` in
  any case (with an optional sign) give NaN and +/-Infinity.
* int: optional sign, digits and an optional fraction that is dropped toward
  zero (``'1772409614.0'`` is 1772409614, ``'-1.9'`` is -1, ``'.5'`` is 0);
  exponents and values outside the 32-bit range give NULL.
* boolean: ``true t yes y 1`` and ``false f no n 0`` in any case.

Surrounding white space is ignored everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstate.schema import BOOL_COLUMNS, FLOAT_COLUMNS, INT_COLUMNS

INT_FRACTION_PATTERN = r"^[+-]?([0-9]+\.[0-9]*|\.[0-9]+)$"
SIGNED_NAN = ["+nan", "-nan"]

# White space removed around raw text before typing.
SPACE = " \t\n\r\f\u000b"

# Boolean spellings, compared in lower case.
TRUE_WORDS = ["true", "t", "yes", "y", "1"]
FALSE_WORDS = ["false", "f", "no", "n", "0"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space."""
    return F.trim(_col(c), F.lit(SPACE))


def parse_float32(c: Column | str) -> Column:
    """Text to a 32-bit float; NULL for text that is not a number.

    Spark's cast parses decimal and exponent text (with an optional f/d
    suffix) straight to the nearest 32-bit float, and reads nan, inf and
    infinity in any case.  It also reads hexadecimal floating-point text,
    which is not accepted here.
    """
    t = strip_space(c)
    return (
        F.when(t.contains("x") | t.contains("X"), F.lit(None).cast("float"))
        .when(F.lower(t).isin(SIGNED_NAN), F.lit(float("nan")).cast("float"))
        .otherwise(t.try_cast("float"))
    )


def parse_int32(c: Column | str) -> Column:
    """Text to a 32-bit int, dropping a fraction toward zero; NULL otherwise.

    Plain integer text is cast directly; only text that fails that cast is
    checked for a fraction to drop.
    """
    t = strip_space(c)
    sign = F.regexp_extract(t, r"^([+-]?)", 1)
    digits = F.regexp_extract(t, r"^[+-]?([0-9]*)", 1)
    whole = F.concat(sign, F.when(digits == "", F.lit("0")).otherwise(digits))
    dropped = F.when(t.rlike(INT_FRACTION_PATTERN), whole.try_cast("int"))
    return F.coalesce(t.try_cast("int"), dropped)


def parse_bool(c: Column | str) -> Column:
    """Text to a boolean; NULL for any other word."""
    low = F.lower(strip_space(c))
    return (
        F.when(low.isin(TRUE_WORDS), F.lit(True))
        .when(low.isin(FALSE_WORDS), F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )


def typed_expressions(kinds: dict[str, str] | None = None) -> dict[str, Column]:
    """Typing expressions per column name.

    ``kinds`` maps a column to ``float``, ``int`` or ``boolean``; by default
    the seven measures are floats, the two epoch times and two codes are ints
    and the two flags are booleans.
    """
    if kinds is None:
        kinds = {c: "float" for c in FLOAT_COLUMNS}
        kinds.update({c: "int" for c in INT_COLUMNS})
        kinds.update({c: "boolean" for c in BOOL_COLUMNS})
    parsers = {"float": parse_float32, "int": parse_int32, "boolean": parse_bool}
    return {name: parsers[kind](name).alias(name) for name, kind in kinds.items()}


def type_states(df: DataFrame, kinds: dict[str, str] | None = None) -> DataFrame:
    """Type the raw bronze columns in place, keeping column order and rows."""
    exprs = typed_expressions(kinds)
    return df.select([exprs.get(c, F.col(c)) for c in df.columns])


def unparsable(c: str, kind: str) -> Column:
    """True when the raw text is present but does not type under ``kind``."""
    parsers = {"float": parse_float32, "int": parse_int32, "boolean": parse_bool}
    return F.col(c).isNotNull() & parsers[kind](c).isNull()


def kind_of(column: str) -> str:
    if column in FLOAT_COLUMNS:
        return "float"
    if column in INT_COLUMNS:
        return "int"
    if column in BOOL_COLUMNS:
        return "boolean"
    raise ValueError(f"{column} is not a typed state column")
