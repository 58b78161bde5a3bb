"""Survey tables as delimited text that loses nothing.

Values are separated by commas and quoted where needed, with quotes doubled; line breaks,
blanks and backslashes stand as they are.  A missing value is empty, an empty text is "".
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cabinlens.operators.clean import conform_types

_FORMAT = {"header": True, "quote": '"', "escape": '"', "lineSep": "\n", "encoding": "UTF-8",
           "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_text(rows: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write a table as text files with a header, replacing those of an earlier export.

    A value may hold line breaks, so a file is read by one task; ``rows_per_file`` keeps files short.
    """
    rows.write.mode("overwrite").options(**_FORMAT, nullValue="", emptyValue='""', quoteAll=False,
                                         maxRecordsPerFile=rows_per_file).csv(path)


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read exported text files and give the survey columns among them their declared types.

    Columns go by name.  A value that doesn't fit its column's type fails the read.  Other
    columns stay text.  Files whose headers differ from each other are refused.
    """
    missing = f"missing-{uuid.uuid4()}"  # no text equals it, so an empty text stays one
    found = spark.read.options(**_FORMAT, multiLine=True, nullValue=missing, emptyValue="", enforceSchema=False, mode="FAILFAST").csv(path)
    return conform_types(found)
