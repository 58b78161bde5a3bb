"""Allow and block rules for web addresses, looked up in a sorted array of digests.

Each rule's text is stored under its 64-bit xxHash.  Tasks map the sorted digests into
memory, so all tasks of a machine share one copy, find all candidates of a batch by binary
search, and compare the stored text to rule out collisions.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabinlens.session import work_path


def _digests(texts: Sequence[str]) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(t.encode()) for t in texts), np.uint64, len(texts))


class RuleTable:
    """Rules in one file in the shared folder, of which Spark gives every machine a copy.

    It holds the number of rules, their sorted digests, where each text ends, and the texts.
    """

    def __init__(self, spark: SparkSession, rules: dict[str, str]):
        """rules: verdicts by host suffix and path prefix, such as "example.org/en/"."""
        texts = list(rules)
        keys = _digests(texts)
        order = np.argsort(keys, kind="stable")
        stored = [f"{rules[texts[k]]} {texts[k]}".encode() for k in order]
        self.paths = sorted({len(t.partition("/")[2]) + 1 for t in texts})  # lengths of path prefixes
        self.name = f"url-rules-{uuid.uuid4().hex}"
        ends = np.cumsum([0, *map(len, stored)])
        head = np.concatenate([np.array([len(texts)], "<u8"), keys[order].astype("<u8"), ends.astype("<u8")])
        path = work_path(spark, self.name)
        target = spark._jvm.org.apache.hadoop.fs.Path(path)
        out = target.getFileSystem(spark._jsc.hadoopConfiguration()).create(target)
        out.write(bytearray(head.tobytes() + b"".join(stored)))
        out.close()
        spark.sparkContext.addFile(path)

    def open(self) -> None:
        """Map the machine's copy into memory."""
        file = np.memmap(SparkFiles.get(self.name), np.uint8, "r")
        n = int(file[:8].view("<u8")[0])
        self.keys, self.ends, self.texts = (
            file[8:8 + 8 * n].view("<u8"), file[8 + 8 * n:16 + 16 * n].view("<u8"), file[16 + 16 * n:])

    def find(self, candidates: Sequence[str]) -> list[tuple[str, str] | None]:
        """(rule, verdict) for each text that is a rule."""
        wanted = _digests(candidates)
        low, high = (np.searchsorted(self.keys, wanted, side).tolist() for side in ("left", "right"))
        found: list[tuple[str, str] | None] = []
        for text, a, b in zip(candidates, low, high):
            stored = (bytes(self.texts[self.ends[k]:self.ends[k + 1]]).decode().split(" ", 1) for k in range(a, b))
            found.append(next(((rule, verdict) for verdict, rule in stored if rule == text), None))
        return found


def judge_urls(pages: DataFrame, rules: dict[str, str], default: str = "allow", id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """One row per page: page_id, host, path, rule (or null), verdict.

    A rule holds for its host and all subdomains where the path starts with the rule's;
    the longest one decides, and `default` where there is none.  A null address, or one
    without "://", has neither host nor path.
    """
    table = RuleTable(pages.sparkSession, rules)
    rest = F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"(?s)^.*?://(.*)$", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), upper, lower)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table.open()
        for batch in batches:
            candidates, owner = [], []
            for k, (host, path) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())):
                labels = host.split(".")
                prefixes = [path[:n] for n in table.paths if n <= len(path)]
                for at in range(len(labels)):
                    suffix = ".".join(labels[at:])
                    candidates += [suffix + p for p in prefixes]
                    owner += [k] * len(prefixes)
            best: list[tuple[str | None, str]] = [(None, default)] * batch.num_rows
            for k, hit in zip(owner, table.find(candidates)):
                if hit and len(hit[0]) > len(best[k][0] or ""):
                    best[k] = hit
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([b[0] for b in best], pa.string()), pa.array([b[1] for b in best], pa.string())],
                                             ["page_id", "host", "path", "rule", "verdict"])

    return pages.select(F.col(id_col).cast("long"), host.alias("host"), path.alias("path")).mapInArrow(
        judge, "page_id long, host string, path string, rule string, verdict string")
