"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from starforge.llm import spelling


def edits(word: str, letters: str) -> set[str]:
    """All strings that differ from ``word`` by one character."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    out = {a + c + b[k:] for a, b in cuts for c in letters for k in (0, 1)} | {a + b[1:] for a, b in cuts}
    return out - {word}


def plain(texts: list[str | None]) -> set[tuple]:
    lowered = (re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts)
    count = Counter(w for t in lowered for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    count = {w: n for w, n in count.items() if len(w) >= 5 and n >= 3}
    letters = "".join(sorted(set("".join(count))))
    near = {w: [v for v in edits(w, letters) if v in count] for w in count}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-count[v], v), default=None)
        form[w] = best if best and count[best] >= 2 * count[w] else None
    out = set()
    for w, n in count.items():
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n, len(near[w]), count.get(form[w])))
    return out


def texts() -> list[str | None]:
    draw = random.Random(8)
    words = ["".join(draw.choice("abÉé") for _ in range(draw.randrange(3, 9))) for _ in range(300)]
    words += ["letter" + w for w in words[:60]] + ["Ölung", "Ölungen", "aaaaaaaa", "aaaaaaaaa", "q" * 4000, "q" * 4001]
    rows = [" ".join(draw.choice(words) + draw.choice(["", ",", "1", "\n"]) for _ in range(60)) for _ in range(150)]
    return [*rows, None, "", "hello Hello HELLO helo", "hello " * 9, "hallo " * 30, "q" * 4000 + " " + "q" * 4001, "12 34"]


def test_variants_match_all_pairs(spark, monkeypatch):
    rows = texts()
    docs = spark.createDataFrame([(t, "clash") for t in rows], "text string, n string")
    assert {tuple(r) for r in spelling.variants(docs).collect()} == plain(rows)
    monkeypatch.setattr(spelling, "_INDEX_WORDS", 20)  # many halves are crowded now
    got = [tuple(r) for r in spelling.variants(docs).collect()]
    assert len(got) == len(set(got)) and set(got) == plain(rows)


def test_index_finds_every_word_one_edit_away():
    draw = random.Random(9)
    words = sorted({"".join(draw.choice("abcd") for _ in range(draw.randrange(1, 8))) for _ in range(900)})
    asked = words + ["abx", "xabcd", "zzzz"]
    exact = np.array([len(w) - len(w) // 2 for w in asked])
    found = [set() for _ in asked]
    for query, near in spelling.WordIndex(words).one_edit_away(asked, exact):
        for q, v in zip(query.tolist(), near.tolist()):
            found[q].add(words[v])
    for w, n, own in zip(asked, exact.tolist(), found):
        assert own == {v for v in edits(w, "abcdxz") if v in words and v.endswith(w[len(w) - n :]) and any(
            v == a + w[len(w) - n :] for a in edits(w[: len(w) - n], "abcdxz"))}


def test_empty_table(spark):
    assert spelling.variants(spark.createDataFrame([], "text string")).count() == 0
