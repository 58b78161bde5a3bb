"""Counting the tokens of each document in flat token files.

The files hold nothing but token ids of a fixed width, with a separator after each document,
and no index.  Blocks of a file are searched for separators in parallel.  A document may span
blocks, so each block also needs to know how many documents ended before it and where the
last one did: running totals over a short summary of the blocks give both.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabinlens.llm.tables import Workspace

BLOCK_TOKENS = 1 << 23


def count_tokens(spark: SparkSession, folder: str, separator: int, dtype: str = "<u2", suffix: str = ".bin",
                 block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per document: file, document (from 0), start, n_tokens, complete.

    start: tokens before it in the file; n_tokens leaves out the separator.  Tokens after
    the last separator of a file are a document that isn't complete.  Bytes beyond the
    last whole token are an error.  Empty files have no documents.
    """
    width = np.dtype(dtype).itemsize
    store, path = fs.FileSystem.from_uri(folder)
    files = [(f.path, f.size) for f in store.get_file_info(fs.FileSelector(path, recursive=True)) if f.path.endswith(suffix)]
    for name, size in files:
        if size % width:
            raise ValueError(f"{name}: {size} bytes are no whole number of tokens")
    listed = spark.createDataFrame([(name, size // width) for name, size in files], "file string, tokens long")
    blocks = listed.where("tokens > 0").select("file", "tokens", F.explode(F.sequence(
        F.lit(0).cast("long"), F.col("tokens") - 1, F.lit(block_tokens).cast("long"))).alias("first"))
    work = Workspace(spark, "token-files")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, tokens, first in zip(*(c.to_pylist() for c in batch.columns)):
                with store.open_input_file(name) as file:
                    data = file.read_at(min(block_tokens, tokens - first) * width, first * width)
                found = np.flatnonzero(np.frombuffer(data, dtype) == separator) + first
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name]), pa.array([tokens]), pa.array([first]), pa.array([found], pa.list_(pa.int64()))],
                    ["file", "tokens", "first", "ends"])

    tasks = max(1, sum(-(-size // width // block_tokens) for _, size in files))
    found = work.keep(blocks.repartition(tasks, "file", "first").mapInArrow(search, "file string, tokens long, first long, ends array<long>"))
    before = Window.partitionBy("file").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    stitched = found.select("file", "first", F.size("ends").alias("n"), F.element_at(F.col("ends"), F.when(F.size("ends") > 0, -1)).alias("last")).select(
        "file", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"),
        F.coalesce(F.max("last").over(before) + 1, F.lit(0)).alias("start"))
    final = F.col("first") + block_tokens >= F.col("tokens")
    open_end = final & (F.coalesce(F.element_at("ends", F.when(F.size("ends") > 0, -1)) + 1, F.col("start")) < F.col("tokens"))
    ends = F.when(open_end, F.concat("ends", F.array("tokens"))).otherwise(F.col("ends"))
    starts = F.concat(F.array("start"), F.transform("ends", lambda e: e + 1))
    return found.join(stitched, ["file", "first"]).select(
        "file", "tokens", "documents", F.posexplode(F.arrays_zip(starts.alias("start"), ends.alias("end"))).alias("nth", "at")
    ).where("at.end is not null").select(
        "file", (F.col("documents") + F.col("nth")).alias("document"), F.col("at.start").alias("start"),
        (F.col("at.end") - F.col("at.start")).alias("n_tokens"), (F.col("at.end") < F.col("tokens")).alias("complete"))
