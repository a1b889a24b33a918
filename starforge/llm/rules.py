"""Quality rules as a cascade that stops at the first rule a document breaks.

A rule is a condition that bad documents meet.  A document goes if it meets any of them,
so their order changes the cost, never the verdict.  ``order_rules`` runs every rule over
a small sample, sees how long it takes and how many documents it rejects, and puts
those that reject most per second first; ``breaks_any`` joins them into one
expression that evaluates a rule only for documents that all earlier ones let pass.

Everything is a Spark expression over one row, so nothing is shuffled and a text never
leaves its task.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.session import remove_run_folder, work_dir

# White space between words, as a Java pattern.
_SPACE = r"[\x20\x09-\x0D]+"

# A text that repeats itself does so in runs of this many words.
WINDOW = 5

# A document with fewer words, or with more of them in repeated windows (in percent), is bad.
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20

# Documents that the order of the rules is estimated on: this share of a table, at most so many.
SAMPLE_SHARE = 0.02
SAMPLE_ROWS = 2000


class Rule(NamedTuple):
    """``broken`` is true for bad documents; it may use ``text`` and the columns of ``measure``."""

    name: str
    broken: Column


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """How many of ``words`` lie in a window of ``WINDOW`` words that occurs twice or more.

    Windows are compared by 64-bit hashes.  Sorted by hash, equal windows are neighbours;
    their places, sorted again, add up to the words they cover.
    """

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def places(ordered: Column) -> Column:
        same = lambda w, i: (F.get(ordered, i)["hash"] == w["hash"])
        twice = F.filter(ordered, lambda w, i: F.coalesce(same(w, i - 1), F.lit(False)) | F.coalesce(same(w, i + 1), F.lit(False)))
        return F.sort_array(F.transform(twice, lambda w: w["place"]))

    def count(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("place")))
        repeats = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(repeats, _let(_let(F.sort_array(placed), places), covered)).otherwise(0)

    def windows(word: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(word) - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(word, i + k) for k in range(WINDOW)]))

    hashed = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) > WINDOW, _let(_let(hashed, windows), count)).otherwise(0)


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` as ``doc_id``, ``text`` and the counts that rules are built on, all long.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``, the characters of
    ``#*$%&|<>``; ``n_lines``, lines with a word, and ``n_dup_lines``, those equal to an earlier
    line; ``n_repeat_words``, words in windows of five words that the text has twice or more.
    A NULL text counts as an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.regexp_like(line, F.lit(r"[^\x20\x09-\x0D]")))

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            _let(lines, lambda own: F.struct(
                F.size(own).cast("long").alias("n"), (F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("dup")
            )).alias("lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
        )

    found = docs.select("doc_id", "text", _let(F.array_remove(F.split(text, _SPACE), ""), counts).alias("found"))
    return found.select(
        "doc_id", "text", "found.n_words", "found.word_chars", "found.n_symbols",
        F.col("found.lines.n").alias("n_lines"), F.col("found.lines.dup").alias("n_dup_lines"), "found.n_repeat_words",
    )


def base_broken() -> Column:
    """Too short, or mostly repetition: no document that meets this is worth the other rules."""
    few = F.col("n_words") < LEAST_WORDS
    return few | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))


def default_rules() -> list[Rule]:
    """Signs of text that is no prose, loose enough for any language written with spaces."""
    text, words = F.coalesce("text", F.lit("")), F.col("n_words")
    ends = lambda pattern: F.regexp_count(text, F.lit(pattern))
    return [
        Rule("symbols", 10 * F.col("n_symbols") > words),
        Rule("word_length", (F.col("word_chars") < 2 * words) | (F.col("word_chars") > 20 * words)),
        Rule("repeated_lines", 2 * F.col("n_dup_lines") > F.col("n_lines")),
        Rule("no_letters", 2 * F.regexp_count(text, F.lit(r"\p{L}")) < F.col("word_chars")),
        Rule("cut_lines", 10 * ends(r"(?m)(?:\.\.\.|…)[ \t]*$") > 3 * F.col("n_lines")),
        Rule("bullets", 10 * ends(r"(?m)^[ \t]*[-*•‣]") > 9 * F.col("n_lines")),
        Rule("unreadable", 100 * ends(r"[\x00-\x08\x0E-\x1F\x7F�]") > F.col("word_chars")),
    ]


def order_rules(docs: DataFrame, rules: Sequence[Rule]) -> list[Rule]:
    """``rules``, first those that reject most documents per second of work.

    Both are measured on ``SAMPLE_SHARE`` of the rows of ``docs``, at most ``SAMPLE_ROWS``, which
    are stored with their counts for it and deleted again.  Rules that are equally good keep
    their order.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "rule-sample")
    measure(docs.sample(SAMPLE_SHARE, seed=1).limit(SAMPLE_ROWS)).write.parquet(folder)
    sample = spark.read.parquet(folder)

    def run(broken: Column) -> tuple[float, int]:
        begun = time.perf_counter()
        rejected = sample.agg(F.count_if(broken)).first()[0]
        return time.perf_counter() - begun, rejected

    run(F.length("text") < 0)  # the first run also pays for reading and planning
    idle, _ = run(F.length("text") < 0)
    gain = {}
    for rule in rules:
        seconds, rejected = run(rule.broken)
        gain[rule.name] = rejected / max(seconds - idle, 0.001)
    remove_run_folder(spark, folder)
    return sorted(rules, key=lambda rule: -gain[rule.name])


def breaks_any(rules: Sequence[Rule]) -> Column:
    """True where any rule is broken; later rules are not evaluated then."""
    verdict = F.when(F.lit(False), F.lit(True))
    for rule in rules:
        verdict = verdict.when(rule.broken, F.lit(True))
    return verdict.otherwise(F.lit(False))


def judge_documents(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """The counts of every document, and whether it is ``kept``.

    Returns ``doc_id``, the counts of ``measure``, ``base_failed`` and ``kept``, one row per row of
    ``docs``, repeated ones and those without id included.  Only documents that pass
    ``base_broken`` reach ``rules`` (default: ``default_rules``).  A NULL or empty text fails.
    Further columns of ``docs`` are ignored.
    """
    ordered = order_rules(docs, default_rules() if rules is None else rules)
    first = Rule("base", F.col("base_failed"))
    judged = measure(docs).withColumn("base_failed", base_broken())
    return judged.withColumn("kept", ~breaks_any([first, *ordered])).drop("text", "n_lines")
