"""Collocations against plain counting, and filters against their contents."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np

from starforge.llm import phrases


def plain(rows: list[tuple], best: int) -> list[tuple]:
    """The collocations of ``(text, lang)`` rows, counted phrase by phrase."""
    count, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for n in range(1, 5):
                count[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in count.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= 30}
        absorbed = {
            q[i : i + n] for q, b in found.items() for n in range(2, len(q)) for i in range(len(q) - n + 1)
            if 100 * b >= 80 * f[q[i : i + n]]
        }
        listed = []
        for p, a in found.items():
            score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            if p not in absorbed:
                listed.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (s, a, p, l, r) in enumerate(sorted(listed)[:best], 1):
            out.append((lang, rank, p.decode(), -a, l, r, total[lang], -s))
    return sorted(out)


def test_collocations_match_plain_counting(spark):
    draw = random.Random(6)
    words = ["The", "the", "sea", "côte", "d'or", "New", "york", "city", "\U0001f600", "x" * 300]
    rows = []
    for i in range(400):
        text = "".join(draw.choice(words) + draw.choice([" ", " ", " \t", " ", ", ", "\r\n", "."]) for _ in range(draw.randrange(30)))
        rows.append((text + " new york city" * (i % 3), ["en", "fr", None, "und"][i % 4], "clash"))
    rows += [(None, "en", ""), ("", None, ""), ("of the " * 3000, "de", ""), ("of the " * 3000, "de", "")]
    docs = spark.createDataFrame(rows, "text string, lang string, n string")
    for best in (2000, 7):
        got = [tuple(r) for r in phrases.collocations(docs, best).collect()]
        assert sorted(got) == plain([r[:2] for r in rows], best)


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_pieces_longer_than_a_block(monkeypatch):
    texts = ["a b c d, " * 50, "one " * 90, None, "E f"]
    whole = list(phrases._word_ids(texts, [None] * 4, 0))
    monkeypatch.setattr(phrases, "_BLOCK", 64)
    parts = list(phrases._word_ids(texts, [None] * 4, 0))
    assert len(parts) > len(whole) == 1
    assert (np.concatenate([p[0] for p in parts]) == whole[0][0]).all() and len(whole[0][0]) == 292


def test_filters_hold_exactly_what_was_counted():
    rng = np.random.default_rng(3)
    for words, size in ((2, 5000), (4, 1), (4, 700)):
        keys = rng.integers(0, 1 << 63, (words, size)).astype(np.uint64) * np.uint64(2)
        keys[:, size // 2 :] = keys[:, : size - size // 2]  # repeats
        keys[0, : size // 10] = 7 << 61  # different phrases with the same first row
        n = rng.integers(1, 600, size)
        assert (phrases.spread(phrases.spread(keys)) == keys).all()
        keys[0] = keys[0] >> np.uint64(3) | np.uint64(5 << 61)
        counted = phrases.merged([(keys[:, ::2], n[::2]), (keys[:, 1::2], n[1::2])] if size > 1 else [(keys, n)])
        expected = Counter()
        for key, k in zip(keys.T.tolist(), n.tolist()):
            expected[tuple(key)] += k
        assert dict(zip(map(tuple, counted[0].T.tolist()), counted[1].tolist())) == expected
        back = phrases.unpacked(phrases.packed(counted, 5, 3), 3, words)
        assert (back[0] == counted[0]).all() and (back[1] == counted[1]).all()


def test_a_task_hands_on_full_filters_before_they_take_much_memory():
    rng = np.random.default_rng(5)
    blocks = (rng.integers(0, 1 << 63, (2, 1 << 17), np.uint64) for _ in range(24))
    tracemalloc.start()
    try:
        total = sum(int(n.sum()) for _, n in phrases.gathered(blocks))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert total == 24 << 17
    assert peak < 192 << 20
