"""Safe numeric casts and code derivations for survey and census columns.

Survey measures arrive as doubles in which both null and NaN mean missing.
The helpers here keep every value JVM-side (no Python UDF) and never raise on
bad input: a value that cannot be represented becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_MIN = -(2 ** 31)
_INT_MAX = 2 ** 31 - 1


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """True when the value is null or NaN."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def to_double(c: str | Column) -> Column:
    """The value as a double; text that is not a number becomes null."""
    return _col(c).try_cast("double")


def to_integer(c: str | Column) -> Column:
    """Truncate toward zero to a 32-bit integer.

    Null, NaN, infinities and values whose truncation leaves the 32-bit range
    become null; text is parsed as a number first.
    """
    d = to_double(c)
    t = F.when(d >= 0, F.floor(d)).otherwise(F.ceil(d))
    ok = ~F.isnan(d) & (t >= F.lit(_INT_MIN)) & (t <= F.lit(_INT_MAX))
    return F.when(ok, t.cast("int"))


def code_prefix(c: str | Column, n: int) -> Column:
    """The first ``n`` characters of a text code; null stays null."""
    return F.substring(_col(c).cast("string"), 1, n)


def numeric_code_prefix(c: str | Column, n: int) -> Column:
    """The first ``n`` digits of a numeric code written as a whole number.

    The integer part is written without decimals or exponent (13101121.0
    gives "13101121", so the prefix of 5 is "13101"); null or NaN gives null.
    """
    c = _col(c)
    whole = F.when(~F.isnan(c), F.when(c >= 0, F.floor(c)).otherwise(F.ceil(c)))
    return F.substring(whole.cast("string"), 1, n)


def commune_code(estrato: str | Column = "estrato") -> Column:
    """Commune code of a survey stratum: its first five digits as an integer."""
    return numeric_code_prefix(estrato, 5).try_cast("int")
