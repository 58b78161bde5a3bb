"""Finding license notices by diagonal voting.

All pairs of neighbouring words are hashed and joined to the places where known notices
have the same pair.  Matches of one notice that lie on one diagonal, which is the distance
between the place in the text and the place in the notice, belong to one copy of it.
Diagonals next to each other are merged, as a word left out or put in moves the rest by
one.  What stands there is then compared with the notice.

Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
"""Phrases that name a license wherever they stand."""

NOTICES = {
    "apache": "licensed under the apache license version 2 0 the license you may not use this file except in compliance "
              "with the license you may obtain a copy of the license at",
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
           "documentation files the software to deal in the software without restriction",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that "
           "the following conditions are met",
    "gpl": "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
           "public license as published by the free software foundation",
    "mpl": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "cc-by-sa": "this work is licensed under a creative commons attribution sharealike 4 0 international license",
}
"""Openings of common license notices, in lower-case words."""

NEIGHBOURS = 3
"""Diagonals at most so far apart are merged."""
DRIFT = 0.25
"""How far pairs may move from where most of them stand, as a share of the notice's length."""
COVERAGE = 0.6
"""Share of a notice's word pairs that must be found."""


def words_of(text: Column) -> Column:
    """Lower-case runs of ASCII letters, digits and non-ASCII characters."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrases: dict[str, str] = PHRASES,
         notices: dict[str, str] = NOTICES, coverage: float = COVERAGE) -> DataFrame:
    """One row per document: doc_id, n_words, and spans of (label, first, last, phrase, score).

    A span covers the words first .. last.  `phrase` tells an exact phrase from a notice, of
    which at least a share of `coverage` was found, in order and close together; score is that
    share.  Phrases and notices need two words at least.

    A null or empty text has no words and no spans.  Repeated rows count each time, an empty table
    gives an empty result, and other columns are ignored, whatever their names.  Every word pair of a
    text becomes a row of its own, so long texts need no more memory than their words.
    """
    spark = docs.sparkSession
    known = [(k, label, text.split(), k < len(phrases)) for k, (text, label) in
             enumerate([*phrases.items(), *((text, label) for label, text in notices.items())])]
    pairs = spark.createDataFrame(
        [(a, b, k, at, label, len(words), phrase) for k, label, words, phrase in known for at, (a, b) in enumerate(zip(words, words[1:]))],
        "first string, second string, notice int, at int, label string, size int, phrase boolean").withColumn(
        "pair", F.xxhash64("first", "second"))
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), words_of(F.col(text_col)).alias("words"))
    rolling = texts.select("row", "doc_id", F.size("words").alias("n_words"),
                           F.posexplode_outer(F.arrays_zip(F.col("words").alias("a"), F.slice("words", 2, 2**31 - 1).alias("b")))
                           .alias("place", "two"))
    hits = rolling.select("row", "doc_id", "n_words", "place", F.col("two.a").alias("a"), F.col("two.b").alias("b")).join(
        F.broadcast(pairs), (F.xxhash64("a", "b") == F.col("pair")) & (F.col("a") == F.col("first")) & (F.col("b") == F.col("second")),
        "left").where("notice is not null or place is null or place = 0")  # a document's first row keeps it in the result

    diagonals = hits.groupBy("row", "doc_id", "n_words", "notice", (F.col("place") - F.col("at")).alias("diagonal")).agg(
        F.first("label").alias("label"), F.first("size").alias("size"), F.first("phrase").alias("phrase"),
        F.count("at").alias("votes"), F.min("place").alias("first"), (F.max("place") + 1).alias("last"),
        F.collect_set("at").alias("found"))
    # An exact phrase has all its pairs on one diagonal; only notices are merged across diagonals.
    along = Window.partitionBy("row", "notice").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > F.when(F.col("phrase"), 0).otherwise(NEIGHBOURS)
    copies = diagonals.withColumn("copy", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(along)).groupBy(
        "row", "doc_id", "n_words", "notice", "copy").agg(
        F.first("label").alias("label"), F.first("phrase").alias("phrase"), F.first("size").alias("size"),
        F.max_by("diagonal", F.struct("votes", "diagonal")).alias("main"), F.collect_list(F.struct("diagonal", "first", "last", "found")).alias("parts"))
    # Pairs far off the main diagonal stand in another order or with much text between them.
    near = F.filter("parts", lambda p: F.abs(p["diagonal"] - F.col("main")) <= F.col("size") * DRIFT)
    merged = copies.withColumn("parts", near).select(
        "row", "doc_id", "n_words", "label", "phrase", F.array_min(F.transform("parts", lambda p: p["first"])).alias("first"),
        F.array_max(F.transform("parts", lambda p: p["last"])).alias("last"),
        (F.size(F.array_distinct(F.flatten(F.transform("parts", lambda p: p["found"])))) / (F.col("size") - 1)).alias("score"))
    span = F.when((F.col("phrase") & (F.col("score") == 1)) | (~F.col("phrase") & (F.col("score") >= coverage)),
                  F.struct("label", "first", "last", "phrase", "score"))
    return merged.groupBy("row", "doc_id", "n_words").agg(F.collect_list(span).alias("spans")).select(
        "doc_id", F.greatest("n_words", F.lit(0)).cast("long").alias("n_words"), "spans")
