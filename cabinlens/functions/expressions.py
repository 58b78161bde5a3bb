"""Column expressions used by the cleaning, feature and profiling operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and work the same on batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag_equals(col: Column | str, value: str) -> Column:
    """1 when ``col`` equals ``value`` exactly, else 0 (NULL included)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == F.lit(value), F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def missing_double(col: Column | str) -> Column:
    """A double column with NaN turned into NULL, so both count as missing."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def impute_from(primary: Column | str, fallback: Column | str) -> Column:
    """``primary`` where present, else ``fallback``; rounded half away from zero to bigint.

    Spark's ``round`` rounds half away from zero (HALF_UP), unlike a plain cast,
    which truncates.  NaN counts as missing.
    """
    p = missing_double(primary)
    f = F.col(fallback) if isinstance(fallback, str) else fallback
    return F.round(F.coalesce(p, f.cast("double")), 0).cast("bigint")


def recode_value(col: str, old: int = 0, new: int = 3) -> Column:
    """Replace ``old`` by ``new``; every other value, NULL included, stays."""
    return F.when(F.col(col) == old, F.lit(new).cast("bigint")).otherwise(F.col(col)).alias(col)


def row_mean(cols: Sequence[Column | str]) -> Column:
    """Row-wise mean of the non-NULL values of ``cols``; NULL when all are NULL.

    Written as arithmetic (sum of present values over their count), so there is no
    explode or subquery per row.
    """
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    total = sum((F.coalesce(p.cast("double"), F.lit(0.0)) for p in parts), F.lit(0.0))
    present = sum((F.when(p.isNotNull(), 1).otherwise(0) for p in parts), F.lit(0))
    return F.when(present > 0, total / present)


def row_median(cols: Sequence[Column | str]) -> Column:
    """Row-wise median of the non-NULL values of ``cols``; NULL when all are NULL.

    The values are sorted inside the row; with an even count the two middle
    values are averaged.  NaN, which sorts last, stands in for NULL, as arrays
    without NULL are sorted as plain numbers.
    """
    parts = [(F.col(c) if isinstance(c, str) else c).cast("double") for c in cols]
    present = sum((F.when(p.isNotNull(), 1).otherwise(0) for p in parts), F.lit(0))
    ordered = F.sort_array(F.array(*[F.coalesce(p, F.lit(float("nan"))) for p in parts]))
    # Without any value the first place is -1, which holds NULL.
    return (F.get(ordered, F.shiftright(present - 1, 1)) + F.get(ordered, F.shiftright(present, 1))) / 2


def value_text(col: Column | str) -> Column:
    """A value as exact text: integers in plain decimal, strings unchanged."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def decode_flag(col: Column | str, one: str, zero: str) -> Column:
    """Text for a 0/1 flag: ``one`` where the flag is 1, ``zero`` otherwise (NULL included)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == 1, F.lit(one)).otherwise(F.lit(zero))


def segment_mask(col: Column | str, op: str, value=None) -> Column:
    """Row mask of a segment: ``'=='`` (NULL-safe equality), ``'!='`` (its complement, so
    NULL rows are inside) or ``'missing'`` (NULL or NaN)."""
    c = F.col(col) if isinstance(col, str) else col
    if op == "==":
        return c.eqNullSafe(F.lit(value))
    if op == "!=":
        return ~c.eqNullSafe(F.lit(value))
    if op == "missing":
        return c.isNull() | F.coalesce(F.isnan(c.try_cast("double")), F.lit(False))
    raise ValueError(f"unknown segment operator {op!r}")


def utc_day(moment: str) -> Column:
    """The calendar day of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(moment) / 86_400_000_000).cast("int"))
