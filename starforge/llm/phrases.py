"""Collocations: phrases whose words occur together far more often than apart.

All runs of up to four words are counted exactly, in counting quotient filters.  A word
is a 64-bit id, a phrase the sequence of its ids.  An invertible step spreads the first id
over the whole range by the other ones; its upper bits, the quotient, are then implied by an
entry's place in the filter, and only the rest, the remainder, is stored beside the
count.  The step can be undone, so no two phrases ever share a counter.

Each task fills filters of its own documents and sends them, cut into ranges of quotients, to
the task that merges that range.  A phrase that is frequent everywhere is one entry of each filter,
so no range gets hot.

A phrase can't be frequent unless all words and pairs in it are.  Words are counted first,
then pairs of frequent words, then runs of frequent pairs.  Tasks learn what is frequent from
a bitmap of bounded size; where it errs, a rare phrase is counted in vain.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.words import in_bitmap, key_bitmap
from starforge.session import written_table

# Phrases with fewer occurrences are no candidates.
LEAST_COUNT = 30
LONGEST = 4

# Phrases returned per language.
BEST = 2000

# A phrase is part of a longer one if that accounts for this share of its occurrences, in percent.
ABSORBED_PERCENT = 80

NO_LANGUAGE = "und"

# Bytes of text handled at a time, and phrases in a task's filter before it is sent off.
# Merging takes several times a filter's size, in every task that an executor runs at once.
_BLOCK = 1 << 21
_FILTER_SIZE = 1 << 20

# Words of the corpus per range of quotients, so that a range fits a task.
_RANGE_WORDS = 1 << 20

_U = np.uint64
_FACTOR = 0x9E3779B97F4A7C15

# Blanks (0) separate words, marks and line breaks (1) also phrases.
_KIND = np.full(256, 2, np.uint8)
_KIND[[9, 32]] = 0
_KIND[[*b".,;:!?\n\x0b\x0c\r"]] = 1
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# Sorted distinct keys (one row per word of a phrase) and how often each occurs.
Counted = tuple[np.ndarray, np.ndarray]


@functools.lru_cache(maxsize=4)
def _powers(factor: int, n: int) -> np.ndarray:
    steps = np.full(n, factor, _U)
    steps[0] = 1
    return np.cumprod(steps)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> _U(32))) * _U(0xD6E8FEB86659FD93)
    return h ^ (h >> _U(32))


def _word_ids(texts: Sequence[str | None], langs: Sequence[str | None], seed: int) -> Iterator[tuple]:
    """Blocks of ``(ids, pieces, starts, ends, data, texts)`` of the words of ``texts``, in order.

    ``pieces`` are numbers that only words of one piece share; ``data[start:end]`` are a word's
    bytes, and ``texts`` the numbers of their texts.
    """
    coded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    first = np.cumsum([0, *(len(c) + 1 for c in coded)])
    data = _LOWER[np.frombuffer(b"\n".join([*coded, b""]), np.uint8)]
    name = lambda l: int.from_bytes(hashlib.blake2b((NO_LANGUAGE if l is None else l).encode(), digest_size=8).digest())
    lang = np.array([name(l) for l in langs], _U)
    factor = (_FACTOR + 2 * seed * 0xC2B2AE3D27D4EB4F) % (1 << 64)
    at = 0
    while at < len(data):
        size = _BLOCK
        while not len(marks := np.flatnonzero(_KIND[data[at : at + size]] == 1)):
            size *= 2  # a piece goes on beyond the block
        part = data[at : at + marks[-1] + 1]
        kind = _KIND[part]
        edge = np.flatnonzero(np.diff(kind == 2, prepend=False))
        start, end = edge[::2], edge[1::2]
        room = max(_BLOCK, 1 << int(len(part)).bit_length())
        up, down = _powers(factor, room), _powers(pow(factor, -1, 1 << 64), room)
        total = np.concatenate([np.zeros(1, _U), np.cumsum((part + _U(1)) * up[: len(part)])])
        text = np.searchsorted(first, start + at, "right") - 1
        ids = _mix(_mix((total[end] - total[start]) * down[start]) ^ lang[text])
        yield ids, np.cumsum(kind == 1)[start], start, end, part, text
        at += len(part)


def count_words(docs: DataFrame) -> tuple[DataFrame, int]:
    """``(id, lang, word, n)`` of every word of ``docs(text, lang)``, and the seed of the ids.

    Ids are hashes, tried with one seed after another until no two words share one.
    """

    def count(seed: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, langs = (c.to_pylist() for c in batch.columns)
            for ids, _, start, end, data, text in _word_ids(texts, langs, seed):
                different, at, n = np.unique(ids, return_index=True, return_counts=True)
                raw = data.tobytes()
                words = [raw[s:e].decode("utf-8", "replace") for s, e in zip(start[at].tolist(), end[at].tolist())]
                own = [NO_LANGUAGE if langs[t] is None else langs[t] for t in text[at].tolist()]
                columns = [pa.array(different.view(np.int64)), pa.array(own, pa.string()), pa.array(words, pa.string()), pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "lang", "word", "n"])

    for seed in itertools.count():
        found = docs.select("text", "lang").mapInArrow(
            functools.partial(count, seed), "id bigint, lang string, word string, n bigint"
        )
        words = written_table(found.groupBy("id", "lang", "word").agg(F.sum("n").alias("n")))
        if words.groupBy("id").count().where("count > 1 or id = 0").isEmpty():
            return words, seed


def spread(keys: np.ndarray) -> np.ndarray:
    """``keys`` with their first row spread by the others; doing it twice gives ``keys`` again."""
    h = np.zeros(keys.shape[1], _U)
    for row in keys[1:]:
        h = _mix(h * _U(_FACTOR) + row)
    return np.concatenate([(keys[0] ^ h)[None], keys[1:]])


def merged(parts: Sequence[Counted]) -> Counted:
    """The counters of all ``parts`` in one; those that are sorted already merge quickly."""
    keys, n = (np.concatenate(side, axis=-1) for side in zip(*parts))
    order = np.argsort(keys[0], kind="stable")
    keys, n = keys[:, order], n[order]
    new = (keys[:, 1:] != keys[:, :-1]).any(axis=0)
    if (new & (keys[0, 1:] == keys[0, :-1])).any():  # different phrases that agree in the first row
        order = np.lexsort(keys[::-1])
        keys, n = keys[:, order], n[order]
        new = (keys[:, 1:] != keys[:, :-1]).any(axis=0)
    first = np.flatnonzero(np.concatenate([np.ones(min(len(n), 1), bool), new]))
    return keys[:, first], np.add.reduceat(n, first) if len(n) else n


def gathered(blocks: Iterable[np.ndarray]) -> Iterator[Counted]:
    """The counters of all phrases in ``blocks`` of keys, handed on whenever a filter is full."""
    held: list[Counted] = []
    for keys in blocks:
        held.append(merged([(keys, np.ones(keys.shape[1], np.int64))]))
        if sum(len(n) for _, n in held) > _FILTER_SIZE:
            held = [merged(held)]
            if len(held[0][1]) > _FILTER_SIZE // 2:
                yield held.pop()
    if sum(len(n) for _, n in held):
        yield merged(held)


def packed(counted: Counted, part: int, part_bits: int) -> dict:
    """The counters of the keys that begin with the ``part_bits`` bits ``part``, as a compact filter.

    ``places`` has a one for each entry and a zero after each quotient's entries, ``rest`` the
    remainders, and ``counts`` a byte each, followed by the long ones.
    """
    keys, n = counted
    bits = min(len(n).bit_length() - 1, 64 - part_bits)
    quotient = ((keys[0] << _U(part_bits)) >> _U(63 - bits)) >> _U(1)
    places = np.zeros(len(n) + (1 << bits), np.uint8)
    places[quotient.astype(np.int64) + np.arange(len(n))] = 1
    width = -(-(64 - part_bits - bits) // 8)
    rest = np.ascontiguousarray(keys[0]).view(np.uint8).reshape(-1, 8)[:, :width]
    counts = np.minimum(n, 255).astype(np.uint8).tobytes() + n[n >= 255].astype(np.int64).tobytes()
    return {"part": part, "n": len(n), "places": np.packbits(places).tobytes(), "rest": rest.tobytes() + keys[1:].tobytes(), "counts": counts}


def unpacked(row: dict, part_bits: int, words: int) -> Counted:
    """What ``packed`` was given."""
    size = row["n"]
    bits = min(size.bit_length() - 1, 64 - part_bits)
    quotient = np.flatnonzero(np.unpackbits(np.frombuffer(row["places"], np.uint8))) - np.arange(size)
    left = 64 - part_bits - bits
    width = -(-left // 8)
    low = np.zeros((size, 8), np.uint8)
    low[:, :width] = np.frombuffer(row["rest"], np.uint8, size * width).reshape(-1, width)
    low = low.view(_U)[:, 0] & _U((1 << left) - 1)
    high = _U(row["part"] << (64 - part_bits)) | (quotient.astype(_U) << _U(left) if left < 64 else _U(0))
    others = np.frombuffer(row["rest"][size * width :], _U).reshape(words - 1, size)
    n = np.frombuffer(row["counts"], np.uint8, size).astype(np.int64)
    n[n == 255] = np.frombuffer(row["counts"][size:], np.int64)
    return np.concatenate([(high | low)[None], others]), n


def count_phrases(
    docs: DataFrame, seed: int, total: int, frequent: tuple[int, np.ndarray], pairs: tuple[int, np.ndarray] | None = None
) -> DataFrame:
    """``(key, ids, n)`` of phrases with at least ``LEAST_COUNT`` occurrences in ``docs(text, lang)``.

    Without ``pairs`` these are pairs of ``frequent`` words, else runs of three and four words in which
    every two neighbours are among ``pairs``.  ``total`` is the number of words in ``docs``.
    """
    words = 2 if pairs is None else LONGEST
    part_bits = max((total // _RANGE_WORDS).bit_length(), 3)
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((frequent, pairs))

    def phrases(ids: np.ndarray, piece: np.ndarray) -> list[np.ndarray]:
        frequent, pairs = shared.value
        usual = in_bitmap(ids, frequent)
        both = np.flatnonzero((piece[1:] == piece[:-1]) & usual[1:] & usual[:-1])
        two = spread(np.stack([ids[both], ids[both + 1]]))
        if pairs is None:
            return [two]
        start = np.zeros(len(ids) + 2, bool)
        start[both[in_bitmap(two[0], pairs)]] = True
        found = []
        for n in range(3, words + 1):
            run = np.flatnonzero(np.logical_and.reduce([start[k : k + len(ids)] for k in range(n - 1)]))
            found.append(spread(np.stack([ids[run + k] if k < n else np.zeros(len(run), _U) for k in range(words)])))
        return found

    def send(counted: Counted) -> pa.RecordBatch:
        parts = counted[0][0] >> _U(64 - part_bits)
        cuts = np.flatnonzero(np.diff(parts, prepend=~parts[:1], append=~parts[-1:]))
        rows = [packed((counted[0][:, a:b], counted[1][a:b]), int(parts[a]), part_bits) for a, b in itertools.pairwise(cuts)]
        return pa.RecordBatch.from_pylist(rows, pa.schema(
            [("part", pa.int64()), ("n", pa.int64()), ("places", pa.binary()), ("rest", pa.binary()), ("counts", pa.binary())]))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            texts, langs = (c.to_pylist() for c in batch.columns)
            for ids, piece, *_ in _word_ids(texts, langs, seed):
                yield from phrases(ids, piece)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(send, gathered(blocks(batches)))

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        keys, n = merged([unpacked(row, part_bits, words) for row in rows.to_dict("records")])
        often = n >= LEAST_COUNT
        keys, n = keys[:, often], n[often]
        ids = [[i for i in row if i] for row in spread(keys).view(np.int64).T.tolist()]
        return pd.DataFrame({"key": keys[0].view(np.int64), "ids": pd.Series(ids, dtype=object), "n": n})

    filters = docs.select("text", "lang").mapInArrow(fill, "part bigint, n bigint, places binary, rest binary, counts binary")
    return written_table(filters.groupBy("part").applyInPandas(merge, "key bigint, ids array<bigint>, n bigint"))


def _weakest_cuts(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """``candidates(ids, a)`` with ``l``, ``r`` and ``score`` of their lowest-scoring cut."""
    side = lambda name: counts.select(F.col("ids").alias(f"{name}_ids"), F.col("n").alias(name))
    size = F.size("ids")
    cuts = (
        candidates.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
        .withColumn("l_ids", F.slice("ids", 1, F.col("k")))
        .withColumn("r_ids", F.slice("ids", F.col("k") + 1, size - F.col("k")))
        .join(side("l"), "l_ids")
        .join(side("r"), "r_ids")
    )
    whole = F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)")
    cut = F.struct(whole.alias("score"), "k", "l", "r")
    return cuts.groupBy("ids", "a").agg(F.min(cut).alias("cut")).select("ids", "a", "cut.l", "cut.r", "cut.score")


def _absorbed(candidates: DataFrame) -> DataFrame:
    """``(ids, most)``: the count of the most frequent longer candidate around each phrase."""
    spans = [(start, n) for n in range(2, LONGEST) for start in range(1, LONGEST - n + 2)]
    inner = F.filter(
        F.array(*[F.when(F.size("ids") >= max(start + n - 1, n + 1), F.slice("ids", start, n)) for start, n in spans]),
        lambda part: part.isNotNull(),
    )
    return candidates.select(F.explode(inner).alias("ids"), "a").groupBy("ids").agg(F.max("a").alias("most"))


def collocations(docs: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of two to four words of each language of ``docs(text, lang)``.

    A phrase stays within a piece between punctuation marks or line breaks, and the case of
    A-Z does not count.  Its ``score`` compares its count ``a`` with those of its two parts, ``l`` and
    ``r``, where it is cut at its weakest place.  A phrase that nearly always occurs inside a
    longer one is left out.

    Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and
    ``score``.  A NULL language is ``und``; NULL and empty texts have no phrases; repeated rows
    count each time.
    """
    words, seed = count_words(docs)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    usual = words.where(F.col("n") >= LEAST_COUNT)
    frequent = key_bitmap(usual.select(F.col("id").alias("key")))
    pairs = count_phrases(docs, seed, total, frequent)
    longer = count_phrases(docs, seed, total, frequent, key_bitmap(pairs))
    phrases = pairs.unionByName(longer).select("ids", "n")
    candidates = phrases.withColumnRenamed("n", "a")

    scored = _weakest_cuts(candidates, phrases.unionByName(usual.select(F.array("id").alias("ids"), "n")))
    own = scored.join(_absorbed(candidates), "ids", "left").where(
        F.col("most").isNull() | (F.lit(100) * F.col("most") < ABSORBED_PERCENT * F.col("a"))
    )
    own = own.join(usual.select(F.col("id").alias("first_id"), "lang"), F.col("ids")[0] == F.col("first_id"))

    def ranked(rank: Column, *ties: str) -> Column:
        return rank.over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), *ties))

    # Only phrases that can be among the best need their words; ties are settled by them.
    top = own.withColumn("rank", ranked(F.rank())).where(F.col("rank") <= best).drop("rank", "most", "first_id")
    spelt = (
        top.select("ids", F.posexplode("ids").alias("at", "id"))
        .join(usual.select("id", "word"), "id")
        .groupBy("ids")
        .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("phrase"))
    )
    listed = top.join(spelt, "ids").withColumn("rank", ranked(F.row_number(), "phrase").cast("long")).where(F.col("rank") <= best)
    return listed.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
