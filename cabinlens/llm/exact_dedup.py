"""Exact duplicates by most-significant-digit radix partitioning.

Texts are split by their first bytes, then each part by the next bytes, and so on.  A part
with one text needs no more splitting; a part whose texts have ended holds equal texts.
Equality therefore follows from the bytes themselves, without any digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabinlens.llm.tables import Workspace

FIRST_DIGIT = 256
"""Bytes in the first digit; each later digit is GROWTH times as wide."""
GROWTH = 8


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     first_digit: int = FIRST_DIGIT) -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the largest id stays; of rows that also share the id, one
    stays.  A null text counts as empty, a null id as smaller than any other.  An empty
    table gives an empty result.

    Each round counts parts on the map side first, so a text with very many copies
    reaches the shuffle once per task.  Digits grow, so the number of rounds follows the
    logarithm of the longest repeated text.
    """
    return _decide(docs, id_col, text_col, first_digit, F.lit(None).cast("int")).drop("record")


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs`, all columns, without the rows that duplicate_groups() doesn't keep."""
    record = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    return _decide(docs, id_col, text_col, FIRST_DIGIT, record).where("kept").select("record.*")


def _decide(docs: DataFrame, id_col: str, text_col: str, first_digit: int, record: Column) -> DataFrame:
    work = Workspace(docs.sparkSession, "exact-dedup")
    body = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    source = docs.select(F.col(id_col).alias("doc_id"), body.alias("text"), record.alias("record"))
    digit = F.substring(F.col("text").cast("binary"), 1, first_digit)
    heads = work.keep(source.groupBy(digit.alias("digit")).count().where("count > 1")
                      .select("digit", F.monotonically_increasing_id().alias("part")))
    rows = work.keep(
        source.select("doc_id", "text", "record", digit.alias("digit"), F.monotonically_increasing_id().alias("row"))
        .join(heads, "digit", "left")
        .select("row", "doc_id", "record", "part", F.sha2("text", 256).alias("text_sha256"),
                (F.length("digit") < first_digit).alias("ended"),
                F.when(F.col("part").isNotNull() & (F.length("digit") == first_digit),
                       F.substring(F.col("text").cast("binary"), first_digit + 1, 2**31 - 1)).alias("rest")))

    level = rows.where("part is not null").select("row", "doc_id", "part", "ended", "rest")
    equal = [level.where("ended").select("row", "doc_id", "part")]
    width = first_digit * GROWTH
    while not level.where("not ended").isEmpty():
        level = work.keep(_split(level.where("not ended"), width))
        equal.append(level.where("ended").select("row", "doc_id", "part"))
        width *= GROWTH

    members = equal[0].withColumn("level", F.lit(0))
    for n, part in enumerate(equal[1:], 1):
        members = members.unionByName(part.withColumn("level", F.lit(n)))
    groups = members.groupBy("level", "part").agg(
        F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("group_size"))
    found = members.join(groups, ["level", "part"]).select("row", "keep", "group_size")
    return rows.select("row", "doc_id", "record", "text_sha256").join(found, "row", "left").select(
        "doc_id",
        F.when(F.col("keep").isNull(), F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep.row") == F.col("row"), F.lit(True)).alias("kept"),
        "text_sha256", "record")


def _split(level: DataFrame, width: int) -> DataFrame:
    """Split every part by the next `width` bytes; parts of one text fall out.

    A part is named by its smallest row number.
    """
    digits = level.withColumn("digit", F.substring("rest", 1, width))
    parts = (digits.groupBy("part", "digit").agg(F.count("*").alias("n"), F.min("row").alias("next"))
             .where("n > 1").drop("n"))
    ended = F.length("digit") < width
    return digits.join(parts, ["part", "digit"]).select(
        "row", "doc_id", F.col("next").alias("part"), ended.alias("ended"),
        F.when(~ended, F.substring("rest", width + 1, 2**31 - 1)).alias("rest"))

