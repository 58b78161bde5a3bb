"""The operators of this package applied to whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabinlens.llm import decontaminate, exact_dedup, language_model, licenses, packing, repeats, simhash, token_alignment, toxicity, url_filter
from cabinlens.llm.tables import read


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the copy that stays, the number of copies and the text's SHA-256."""
    return exact_dedup.duplicate_groups(read(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its SimHash fingerprint and its near-duplicate component."""
    return simhash.near_duplicates(read(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens in sequences of at most 2048, one row per piece."""
    return packing.pack(read(spark, data_dir, "documents"), tokenizer_file())


def tokenizer_file() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many words belong to phrases of benchmark items, and of which."""
    return contamination_of(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def contamination_of(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """doc_id, n_words, n_hit, n_items, items_sha256, contaminated; n_near counts items with proximity matches only."""
    found = decontaminate.find_passages(docs, benchmark, id_col=id_col)
    exact = F.filter("spans", lambda s: s.exact)
    places = F.flatten(F.transform(exact, lambda s: F.sequence(s.first, s.last)))
    items = F.array_distinct(F.transform(exact, lambda s: s.item_id.cast("string")))
    near = F.array_distinct(F.transform("spans", lambda s: s.item_id.cast("string")))
    return found.select(
        "doc_id", "n_words", F.size(F.array_distinct(places)).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(items), ","), 256).alias("items_sha256"),
        (F.size(exact) > 0).alias("contaminated"), (F.size(near) - F.size(items)).cast("long").alias("n_near"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probabilities of all documents; a fifth of them, by id, is kept out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return language_model.score(read(spark, data_dir, "documents"), held_out)


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many words go as repeats of passages in earlier ones, and a digest of the rest."""
    return repeats.remove_repeats(read(spark, data_dir, "documents")).drop("text")


URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every page, whether its address is allowed, and by which rule."""
    return url_filter.judge_urls(read(spark, data_dir, "pages"), URL_RULES)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from labels; a fifth of them, by id, is kept out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = toxicity.score(read(spark, data_dir, "documents"), read(spark, data_dir, "labels").where(~held_out))
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the licenses that it names or quotes, and where it names them."""
    found = licenses.scan(read(spark, data_dir, "documents"))
    named = F.filter("spans", lambda s: s.phrase)
    starts = F.transform(named, lambda s: s["first"].cast("long"))
    labels = [F.array_join(F.array_sort(F.array_distinct(F.transform(s, lambda x: x.label))), ",") for s in (named, F.col("spans"))]
    return found.select("doc_id", "n_words", F.size(named).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
                        F.array_max(starts).alias("last_word"), labels[0].alias("base_labels"), labels[1].alias("labels"),
                        F.coalesce(F.array_max(F.transform("spans", lambda s: s.score)), F.lit(0.0)).alias("score"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how a byte-level and a piece tokenizer cut it, and how common their links are."""
    folder = os.environ["TOKENIZER_DIR"]
    found = token_alignment.align(read(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.tiktoken"),
                                  os.path.join(folder, "piece_bpe_32k.model"))
    return found.select("doc_id", F.col("n_first").alias("n_a"), F.col("n_second").alias("n_b"), "n_groups", "n_links", "n_best",
                        "count_sum", "groups_sha256")
