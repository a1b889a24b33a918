"""License scans by diagonal voting.

Every pair of adjacent words of every text is joined with the word pairs of the
license templates.  A hit at text position ``p`` and template position ``t`` lies
on the diagonal ``p - t``, and the hits of one quotation share a diagonal.  Inserted or
missing words shift it a little, so neighbouring diagonals are merged.  A span is
verified by the share of its template that it covers: phrases must stand word
for word, longer statements nearly so.

All steps are Spark expressions.  The templates are a short fixed list, so
they are broadcast, and only hits are shuffled.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Phrases that name a license: label and words.
PHRASES = (
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
    ("lgpl", "lesser general public license"),
    ("agpl", "affero general public license"),
    ("mpl", "mozilla public license"),
    ("bsd", "bsd license"),
    ("bsd", "bsd 2 clause"),
    ("bsd", "bsd 3 clause"),
    ("cc-by", "cc by 4"),
    ("cc-by", "creative commons attribution"),
    ("cc-by-nc", "cc by nc"),
    ("cc-by-sa", "cc by sa"),
    ("cc-by-nd", "cc by nd"),
    ("proprietary", "all rights reserved"),
)

# Statements that stand in license texts: label and words.
STATEMENTS = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache", "you may not use this file except in compliance with the license"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee"),
)

#: The labels whose phrases are counted one by one.
BASE = ("mit license", "apache license", "general public license")

# Diagonals this far apart still belong to one quotation, which must cover this share of a statement.
SHIFT = 3
LEAST_COVER = 0.7

# What separates words: ASCII other than digits and letters.
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WORD = _GAP.replace("[", "[^", 1)


def templates(docs: DataFrame) -> DataFrame:
    """``(pair, template, at, label, pairs, least, base)``: the word pairs of all templates."""
    rows = []
    for exact, listed in ((True, PHRASES), (False, STATEMENTS)):
        for label, text in listed:
            words = re.split(" ", text)
            for at, (a, b) in enumerate(zip(words, words[1:], strict=False)):
                least = 1.0 if exact else LEAST_COVER
                rows.append((a, b, text, at, label, len(words) - 1, least, text in BASE))
    made = docs.sparkSession.createDataFrame(
        rows, "a string, b string, template string, at int, label string, pairs int, least double, base boolean"
    )
    return made.withColumn("pair", F.xxhash64("a", "b")).drop("a", "b")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """The license references of every row of ``docs(doc_id, text)``.

    Returns ``(doc_id, n_words, n_base, first_word, last_word, base_labels, labels,
    score)``.  Words are runs of letters, digits and non-ASCII characters, ASCII
    letters in either case.  ``n_base`` counts the places of the ``BASE`` phrases, the
    next two columns are the first and the last of their first words (from 0),
    ``labels`` lists what all templates found, and ``score`` is the largest share of a
    template that the text covers.  NULL and empty texts have no words and no
    labels; repeated rows are reported each.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = docs.select(
        "doc_id", F.xxhash64("doc_id", "text").alias("row_key"),
        F.regexp_count("text", F.lit(_WORD)).cast("bigint").alias("n_words"),
    )
    split = docs.select(
        F.xxhash64("doc_id", "text").alias("row_key"),
        F.split(F.regexp_replace(F.lower("text"), "^" + _GAP, ""), _GAP).alias("words"),
    )
    following = F.slice("words", F.lit(2), F.greatest(F.size("words") - 1, F.lit(0)))
    pairs = split.select(
        "row_key", F.posexplode(F.zip_with("words", following, lambda a, b: F.xxhash64(a, b))).alias("word", "pair")
    )
    hits = pairs.join(F.broadcast(templates(docs)), "pair").withColumn("diagonal", F.col("word") - F.col("at"))
    found = ["row_key", "template", "label", "pairs", "least", "base"]
    # A phrase stands where one diagonal has all of its pairs.
    diagonals = hits.groupBy(*found, "diagonal").agg(F.count_distinct("at").alias("votes"), F.collect_set("at").alias("ats"))
    along = Window.partitionBy("row_key", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > F.when(F.col("least") < 1, SHIFT).otherwise(0), F.lit(True))
    spans = (
        diagonals.withColumn("apart", apart.cast("int"))
        .withColumn("quotation", F.sum("apart").over(along))
        .groupBy(*found, "quotation")
        .agg(
            F.min("diagonal").cast("bigint").alias("start"),
            F.size(F.array_distinct(F.flatten(F.collect_list("ats")))).alias("votes"),
        )
        .withColumn("cover", F.col("votes") / F.col("pairs"))
        .where(F.col("cover") >= F.col("least"))
    )
    labels = lambda only: F.array_join(F.array_sort(F.collect_set(F.when(only, F.col("label")))), ",")
    texts = spans.groupBy("row_key").agg(
        F.count_if("base").alias("n_base"),
        F.min(F.when(F.col("base"), F.col("start"))).alias("first_word"),
        F.max(F.when(F.col("base"), F.col("start"))).alias("last_word"),
        labels(F.col("base")).alias("base_labels"),
        labels(F.lit(True)).alias("labels"),
        F.max("cover").alias("score"),
    )
    return rows.join(texts, "row_key", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("bigint").alias("n_base"), "first_word", "last_word",
        *[F.coalesce(c, F.lit("")).alias(c) for c in ("base_labels", "labels")],
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
