"""Read spelling variants as the value they mean, and find rows with unusable values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def plain_text(text: Column) -> Column:
    """Text without differences that don't show: case of A to Z, zero-width characters, kinds and runs of blanks."""
    visible = F.regexp_replace(text, "[\\u200B-\\u200D\\uFEFF]", "")
    lower = F.translate(visible, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.trim(F.regexp_replace(lower, r"(?U)\s+", " "))


def known_value(text: Column, known: Sequence[str]) -> Column:
    """The known value that a text stands for, else NULL."""
    plain = plain_text(text)
    return F.coalesce(*[F.when(plain == plain_text(F.lit(v)), v) for v in known])


def validate(rows: DataFrame, known: Mapping[str, Sequence[str]], ranges: Mapping[str, tuple[int, int]]) -> DataFrame:
    """Rows with their text columns read as known values, and ``problems``: the unusable columns, in table order.

    A text that stands for no known value becomes NULL and is a problem, and so is a number outside
    its range; a missing number is none.  ``problems`` is empty for usable rows.
    """
    values = {c: known_value(F.col(c), v) for c, v in known.items()}
    wrong = {c: v.isNull() for c, v in values.items()} | {c: ~F.col(c).between(*r) for c, r in ranges.items()}
    listed = F.array_compact(F.array(*[F.when(wrong[c], F.lit(c)) for c in rows.columns if c in wrong]))
    return rows.withColumns({**values, "problems": F.array_join(listed, ",")})
