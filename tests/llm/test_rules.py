"""The quality rules against plain Python, on small texts with odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from starforge.llm import rules

WORD = re.compile("[^\x20\x09-\x0d]+")


def counts(text: str | None) -> tuple:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words, counted one by one."""
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    repeats = len(lines) - len(set(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeats, len(covered)


def test_rules_that_reject_most_for_their_time_come_first(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("some words of a text").alias("text"))
    slow = F.length(F.regexp_replace(F.repeat("text", 3000), "[aeiou]", "")) < 0
    ordered = rules.order_rules(docs, [rules.Rule("slow", slow), rules.Rule("good", F.col("n_words") == 5)])
    assert [r.name for r in ordered] == ["good", "slow"]


def test_empty_table(spark):
    assert rules.judge_documents(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
