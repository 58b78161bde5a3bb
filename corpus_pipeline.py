"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and all documents that the stage before it kept.
Between stages the documents are written as Parquet and read again, so a lost executor costs
no more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabinlens.llm import exact_dedup, packing, queries, simhash, toxicity
from cabinlens.llm.tables import Workspace, read, row_key, without


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from `labels`, doesn't reject."""
    found = toxicity.score(docs, read(spark, data_dir, "labels"))
    return without(docs, found.where("predicted = 1").select("key"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each distinct text."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a phrase of a `benchmark` item."""
    keyed = docs.select(row_key().alias("doc_id"), "text")
    found = queries.contamination_of(keyed, read(spark, data_dir, "benchmark"))
    return without(docs, found.where("contaminated").select("doc_id"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens in sequences of at most 2048."""
    return packing.pack(docs, queries.tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table `documents`."""
    work = Workspace(spark, "corpus")
    docs = read(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = work.keep(stage(spark, docs, data_dir))
    return docs
