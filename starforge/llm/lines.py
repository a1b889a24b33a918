"""Line deduplication with an exact set-similarity join.

A line is the set of its tokens, its runs of ``TOKEN_WORDS`` words; a shorter line is one token.  Two sets with a
Jaccard similarity of at least ``SIMILARITY`` must share a token among the rarest few
of each, so only those, the prefix, are joined:

* tokens are ordered by rarity, from counts over the whole corpus;
* lines with the same set of tokens are one node, known by its first place;
* a shared prefix token makes two sets candidates if their sizes, and what can
  still be shared behind that token, allow the similarity (length and
  positional filters), and if they share enough of their prefixes;
* candidates are verified on the tokens of their lines, which are made again for these lines only.

Copies of one line in thousands of variants would give a quadratic number of
candidates.  So each token's sets are first compared with the earliest of them
only, which settles nearly all lines of such a group; only sets that it does not
settle are compared with all earlier ones.  No candidate is dropped: a line goes
exactly if any earlier line is similar enough.

All of it is Spark expressions, so no row leaves the JVM.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.words import where_in_bitmap
from starforge.session import written_table

SIMILARITY = 0.8

# Words of a token.
TOKEN_WORDS = 5

# Tokens are counted in this many hash buckets, so the counts' size is fixed.
_BUCKETS = 1 << 16

# What separates the words of a line.
_SPACE = " \t\x0b\f\r"


def _with_words(lines: DataFrame) -> DataFrame:
    """``lines`` with ``words`` instead of ``text``, without lines that have none.

    White space separates words, and case does not count.
    """
    others = [c for c in lines.columns if c != "text"]
    trimmed = lines.select(*others, F.btrim(F.lower("text"), F.lit(_SPACE)).alias("text")).where(F.col("text") != "")
    return trimmed.select(*others, F.split("text", f"[{_SPACE}]+").alias("words"))


def _starts() -> Column:
    """Where the tokens of ``words`` start; a line with fewer than ``TOKEN_WORDS`` words has one."""
    return F.sequence(F.lit(0), F.greatest(F.size("words") - TOKEN_WORDS, F.lit(0)))


def _token(start: Column) -> Column:
    """The hash of the run of ``words`` at ``start``; words missing in a short line do not change it."""
    return F.xxhash64(*(F.get("words", start + k) for k in range(TOKEN_WORDS)))


def line_tokens(lines: DataFrame) -> DataFrame:
    """``lines`` with a row for each ``token``, with repeats, instead of ``text``."""
    others = [c for c in lines.columns if c != "text"]
    starts = _with_words(lines).select(*others, "words", F.explode(_starts()).alias("start"))
    return starts.select(*others, _token(F.col("start")).alias("token"))


def token_ranks(lines: DataFrame) -> list[int]:
    """How frequent each hash bucket's tokens are: 0 for a usual bucket, then by eighths of an octave up to 127.

    A bucket holds many rare tokens, so a frequent one shows by what its bucket has
    beyond the median, as soon as that is more than chance explains.
    """
    tokens = line_tokens(lines.select("text"))
    buckets = tokens.groupBy(F.col("token").bitwiseAND(_BUCKETS - 1).alias("bucket")).count()
    total = np.zeros(_BUCKETS)
    for bucket, n in buckets.collect():
        total[bucket] = n
    usual = np.median(total)
    excess = (total - usual) / (1 + 5 * np.sqrt(usual))
    return np.clip(8 * np.log2(np.maximum(excess, 1)) + (excess > 1), 0, 127).astype(int).tolist()


def line_sets(lines: DataFrame, ranks: list[int], prefix_only: bool = True) -> DataFrame:
    """``lines`` with ``set_key``, ``n`` and ``tokens`` instead of ``text``, without lines that have no words.

    ``tokens`` are the ``n`` different tokens of a line in order of rarity, the same order in
    all lines, or only its prefix: those of which similar sets share one.  A token is
    a long, its frequency above 56 bits of its hash.
    """
    others = [c for c in lines.columns if c != "text"]
    rank = F.split(F.lit(",".join(map(str, ranks))), ",").cast("array<bigint>")

    def ranked(token: Column) -> Column:
        frequency = F.get(rank, token.bitwiseAND(_BUCKETS - 1).cast("int"))
        return F.shiftleft(frequency, 56).bitwiseOR(F.shiftrightunsigned(token, 8))

    tokens = F.sort_array(F.array_distinct(F.transform(F.transform(_starts(), _token), ranked)))
    n = F.size("tokens")
    kept = F.slice("tokens", F.lit(1), n - F.ceil(SIMILARITY * n - 1e-9).cast("int") + 1) if prefix_only else F.col("tokens")
    return _with_words(lines).select(*others, tokens.alias("tokens")).select(
        *others, F.xxhash64("tokens").alias("set_key"), n.alias("n"), kept.alias("tokens")
    )


def _place(row: str) -> Column:
    return F.xxhash64(f"{row}doc_id", f"{row}line")


def _required(n: Column, m: Column) -> Column:
    """How many tokens two similar sets of ``n`` and ``m`` share at least."""
    return SIMILARITY / (1 + SIMILARITY) * (n + m) - 1e-9


def _may_match(a: str, b: str) -> Column:
    """Length and positional filters for two sets that share a prefix token."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    return F.least(n - F.col(f"{a}.at"), m - F.col(f"{b}.at")) >= _required(n, m)


def _similar(pairs: DataFrame, known: DataFrame) -> DataFrame:
    """The set keys ``late`` of ``pairs(early, late)`` whose sets are similar enough; ``known`` has their tokens."""
    both = pairs.join(known.select(F.col("set_key").alias("early"), F.col("tokens").alias("a")), "early").join(
        known.select(F.col("set_key").alias("late"), F.col("tokens").alias("b")), "late"
    )
    shared = F.size(F.array_intersect("a", "b"))
    return both.where(shared >= SIMILARITY * (F.size("a") + F.size("b") - shared)).select("late").distinct()


def _shared_tokens(sets: DataFrame) -> DataFrame:
    """``(token, own)``: the prefix tokens that several of ``sets`` have, and the sets that have them."""
    entries = sets.select("set_key", F.posexplode("tokens").alias("at", "token"))
    several = entries.withColumn("sets", F.count("*").over(Window.partitionBy("token"))).where(F.col("sets") > 1)
    return several.join(sets.select("set_key", "n", "first"), "set_key").select(
        "token", F.struct("first.doc_id", "first.line", "set_key", "n", "at").alias("own")
    )


def _other_pairs(late: DataFrame, index: DataFrame) -> DataFrame:
    """``(early, late)``: the entries ``late(token, own)`` with all earlier sets of ``index`` that may be similar.

    Beyond the shorter prefix, two sets share at most what is left of that set, so those
    that share few prefix tokens can't be similar.
    """
    n, m = F.col("other.n"), F.col("own.n")
    near = late.join(index.select("token", F.col("own").alias("other")), "token").where(
        (F.col("other") < F.col("own")) & (F.least(n, m) >= SIMILARITY * F.greatest(n, m) - 1e-9)
    )
    pairs = near.groupBy(F.col("other.set_key").alias("early"), F.col("own.set_key").alias("late")).agg(
        F.count("*").alias("shared"), F.max(n).alias("n"), F.max(m).alias("m"), F.max(_may_match("other", "own")).alias("fits")
    )
    rest = F.ceil(SIMILARITY * F.greatest("n", "m") - 1e-9) - 1
    return pairs.where(F.col("fits") & (F.col("shared") + rest >= _required(F.col("n"), F.col("m")))).select("early", "late")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``(doc, line)``: the lines of ``docs(doc_id, text)`` that repeat an earlier one.

    Lines are in order of ``doc_id`` and their number, from 0.  ``doc`` is a hash of id
    and text, so rows that repeat both are one document and keep the same lines.
    Lines without words stay; NULL texts have none.
    """
    texts = _texts(docs)
    split = texts.select("doc_id", "doc", F.posexplode(F.split("text", "\n")).alias("line", "text"))
    ranks = token_ranks(split)
    lines = written_table(line_sets(split, ranks))
    place = F.struct("doc_id", "line", "doc")
    # Lines with the same key have the same tokens.
    same = [F.any_value(c).alias(c) for c in ("n", "tokens")]
    sets = written_table(lines.groupBy("set_key").agg(F.min(place).alias("first"), *same))
    index = written_table(_shared_tokens(sets))
    # Texts are large, so no line is shuffled to find the tokens of candidates: every task picks them by a bitmap.
    wanted = where_in_bitmap(split.select(_place("").alias("key"), "text"), index.select(_place("own.").alias("key")).distinct())
    known = line_sets(wanted.select("text"), ranks, prefix_only=False)
    known = written_table(known.dropDuplicates(["set_key"]))

    first = index.groupBy("token").agg(F.min("own").alias("first"))
    to_first = index.join(first, "token").where((F.col("first") < F.col("own")) & _may_match("first", "own"))
    pairs = to_first.select(F.col("first.set_key").alias("early"), F.col("own.set_key").alias("late")).distinct()
    settled = written_table(_similar(pairs, known))
    unsettled = index.join(settled, F.col("own.set_key") == F.col("late"), "left_anti")
    gone = written_table(settled.union(_similar(_other_pairs(unsettled, index), known)))
    known_sets = sets.join(gone, F.col("set_key") == F.col("late"), "left").select(
        "set_key", "first", F.col("late").isNotNull().alias("gone")
    )
    copies = lines.select("doc", "line", "set_key", place.alias("own")).join(known_sets, "set_key")
    return copies.where((F.col("own") != F.col("first")) | F.col("gone")).select("doc", "line")


def _texts(docs: DataFrame) -> DataFrame:
    doc_id, text = F.col("doc_id").cast("bigint"), F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(doc_id.alias("doc_id"), text.alias("text"), F.xxhash64(doc_id, text).alias("doc"))


def without_lines(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` with its own columns, less the lines ``gone(doc, line)`` of its texts."""
    numbers = gone.groupBy("doc").agg(F.collect_set("line").alias("numbers"))
    key = F.xxhash64(docs["doc_id"].cast("bigint"), F.coalesce(docs["text"].cast("string"), F.lit("")))
    numbered = F.transform(F.split(docs["text"], "\n"), lambda x, i: F.when(~F.array_contains(numbers["numbers"], i), x))
    text = F.when(numbers["doc"].isNull(), docs["text"]).otherwise(F.array_join(numbered, "\n"))
    return docs.join(numbers, key == numbers["doc"], "left").select(
        *[text.alias(c) if c == "text" else docs[c] for c in docs.columns]
    )


def removed_lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_lines, removed)`` of every row: its removed lines' numbers, from 0, in order."""
    gone = repeated_lines(docs).groupBy("doc").agg(F.array_sort(F.collect_set("line")).alias("removed"))
    rows = _texts(docs).select("doc_id", "doc", F.size(F.split("text", "\n")).alias("n_lines"))
    none = F.array().cast("array<int>")
    return rows.join(gone, "doc", "left").select("doc_id", "n_lines", F.coalesce("removed", none).alias("removed"))
