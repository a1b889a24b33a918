"""Spelling variants: words that differ by one character, grouped around the usual spelling.

If two words differ by one inserted, deleted or replaced character, one half of either
stands unchanged in the other, at the same end.  So each word is searched twice: one half is
matched exactly from its end of the word, then the search goes on across the other half and
may take one wrong step.  Both run on an FM-index, a compressed suffix array that
narrows a range of ranks with each character, whatever the number of words: one index of
the words with delimiters between them and one of the words read backwards.

The vocabulary is split so that a word meets only indexes with words that share a half
with it.  A half that very many words share is spread over several indexes, all of which
are searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.session import written_table

# Shorter words have too many neighbours, rarer ones are mostly typing errors of their own.
LEAST_CHARACTERS = 5
LEAST_COUNT = 3

# A spelling is a variant of one that is at least so many times as frequent.
DOMINANCE = 2

# Words of one index, and words searched at a time.
_INDEX_WORDS = 50_000
_SEARCHED = 1 << 14

_END, _BETWEEN, _PAD = 0, 1, -2


class WordIndex:
    """An FM-index of different words, searched from their ends."""

    def __init__(self, words: list[str]):
        text = np.frombuffer("\0".join(["", *words, ""]).encode("utf-32-le", "surrogatepass"), "<u4")
        self.alphabet, symbols = np.unique(text, return_inverse=True)
        symbols = np.append(symbols + _BETWEEN, _END)
        order = self._suffix_order(symbols)
        before = symbols[order - 1]
        self.size = len(self.alphabet) + 1
        self.below = np.searchsorted(np.sort(symbols), np.arange(self.size + 1))
        # Ranks of delimiters lead to the words behind them.
        self.word = np.cumsum(symbols == _BETWEEN)[order[self.below[_BETWEEN] : self.below[_BETWEEN + 1]]] - 1
        # Per 64 ranks: a bit for each symbol's places in ``before``, and its count up to there.
        padded = np.append(before, np.full(64 - len(before) % 64, -1))
        self.places = np.stack([np.packbits(padded == s, bitorder="little").view("<u8") for s in range(self.size)], axis=1)
        counts = np.bitwise_count(self.places).astype(np.int64)
        self.counts = np.cumsum(counts, axis=0) - counts + self.below[:-1]

    @staticmethod
    def _suffix_order(symbols: np.ndarray) -> np.ndarray:
        """Starts of all suffixes in their order: sorted by their first symbols, then twice as many, and so on."""
        n, bits = len(symbols), int(symbols.max()).bit_length()
        known = 63 // bits
        padded = np.append(symbols, np.zeros(known, symbols.dtype))
        key = np.zeros(n, np.int64)
        for k in range(known):
            key = key << bits | padded[k : k + n]
        while True:
            order = np.argsort(key, kind="stable")
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0)
            if rank[order[-1]] == n - 1:
                return order
            key = rank * (n + 1)
            key[: n - known] += rank[known:] + 1
            known *= 2

    def codes(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The symbols of ``words`` from their ends, a row each, and their lengths; -1 is an unknown one."""
        length = np.array([len(w) for w in words])
        text = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")
        at = np.minimum(np.searchsorted(self.alphabet, text), len(self.alphabet) - 1)
        symbols = np.where(self.alphabet[at] == text, at + _BETWEEN, -1)
        out = np.full((len(words), length.max() + 2), _PAD)
        row = np.repeat(np.arange(len(words)), length)
        out[row, np.repeat(np.cumsum(length), length) - 1 - np.arange(len(text))] = symbols
        return out, length

    def _step(self, rank: np.ndarray, symbol: np.ndarray | slice) -> np.ndarray:
        """Where ranks go when ``symbol`` (all symbols for ``slice(None)``) is put before their suffixes."""
        block, bit = rank >> 6, (np.uint64(1) << (rank & 63).astype(np.uint64)) - np.uint64(1)
        bit = bit[:, None] if isinstance(symbol, slice) else bit
        return self.counts[block, symbol] + np.bitwise_count(self.places[block, symbol] & bit)

    def one_edit_away(self, words: list[str], exact: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """``(numbers in words, numbers in the index)`` of words that differ by one character.

        The last ``exact`` characters of a word must stand unchanged at the end of the other.
        """
        code, length = self.codes(words)
        query = np.arange(len(words))
        low = np.full(len(words), self.below[_BETWEEN])
        high = np.full(len(words), self.below[_BETWEEN + 1])
        for k in range(exact.max()):
            on = np.flatnonzero((exact[query] > k) & (code[query, k] >= 0))
            dead = (exact[query] > k) & (code[query, k] < 0)
            low[on], high[on] = self._step(low[on], code[query[on], k]), self._step(high[on], code[query[on], k])
            left = (low < high) & ~dead
            query, low, high = query[left], low[left], high[left]
        at = exact[query]
        while len(query):
            lows, highs = self._step(low, slice(None)), self._step(high, slice(None))
            possible = lows < highs
            possible[:, : _BETWEEN + 1] = False
            following = code[query, at]
            row, symbol = np.nonzero(possible)
            # Of equal neighbouring characters only one place is tried.
            row, symbol = (x[symbol != following[row]] for x in (row, symbol))
            wrong = query[row], lows[row, symbol], highs[row, symbol], at[row]
            yield from self._finish(code, length, *wrong)
            inside = at[row] < length[query[row]]
            yield from self._finish(code, length, *(x[inside] for x in wrong[:3]), at[row][inside] + 1)
            skip = (at < length[query]) & (following != code[query, at + 1])
            yield from self._finish(code, length, query[skip], low[skip], high[skip], at[skip] + 1)
            on = np.flatnonzero(following >= 0)
            on = on[possible[on, following[on]]]
            query, low, high, at = query[on], lows[on, following[on]], highs[on, following[on]], at[on] + 1

    def _finish(self, code, length, query, low, high, at) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Match what is left of each word, up to the delimiter before it, without another edit."""
        while len(query):
            done = at == length[query]
            symbol = np.where(done, _BETWEEN, code[query, at])
            known = symbol >= 0
            query, low, high, at, done, symbol = (x[known] for x in (query, low, high, at, done, symbol))
            low, high = self._step(low, symbol), self._step(high, symbol)
            found = low < high
            yield query[found & done], self.word[low[found & done] - self.below[_BETWEEN]]
            more = found & ~done
            query, low, high, at = query[more], low[more], high[more], at[more] + 1


def count_words(docs: DataFrame) -> DataFrame:
    """``(word, n)``: runs of Latin letters in ``docs(text)``, with A-Z in lower case."""
    raw = docs.select(F.explode(F.split("text", "[^A-Za-zÀ-ÿ]+")).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return raw.groupBy(F.translate("word", upper, upper.lower()).alias("word")).agg(F.sum("n").alias("n")).where("word != ''")


def _exact(length: Column, side: str) -> Column:
    """Characters of the half of a word that is matched exactly."""
    half = F.floor(length / 2).cast("int")
    return half if side == "start" else length - half


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n, near, near_n)``: pairs of ``words(word, n)`` that differ by one character, both ways."""
    length = F.length("word")

    def half(side: str, size: Column) -> Column:
        return F.concat(F.lit(side), F.left("word", size) if side == "start" else F.right("word", size))

    def halves(side: str) -> Column:
        """Those that words which are one character shorter or longer, or as long, may share."""
        sizes = F.array_distinct(F.array(*[_exact(length + d, side) for d in (-1, 0, 1)]))
        return F.transform(sizes, lambda size: half(side, size))

    sides = ("start", "end")
    known = F.flatten(F.array(*[halves(s) for s in sides]))
    asked = F.array(*[F.struct(half(s, _exact(length, s)).alias("half"), _exact(length, s).alias("exact")) for s in sides])
    indexed = words.select(F.explode(known).alias("half"), "word", "n")
    crowded = indexed.groupBy("half").agg(F.ceil(F.count("*") / _INDEX_WORDS).cast("int").alias("parts")).where("parts > 1")
    shards = -(-8 * words.count() // _INDEX_WORDS)

    def placed(rows: DataFrame, part: Column) -> DataFrame:
        """``rows`` with the number of the index of their half; at most one half in 50,000 words is crowded."""
        rows = rows.join(F.broadcast(crowded), "half", "left").withColumn("part", part)
        side = F.when(F.col("half").startswith("start"), 0).otherwise(1)
        return rows.withColumn("shard", 2 * F.pmod(F.xxhash64("half", "part"), F.lit(max(shards, 1))) + side)

    parts = F.coalesce("parts", F.lit(1))
    index = placed(indexed, F.pmod(F.xxhash64("word"), parts).cast("int")).select("shard", "word", "n", F.lit(0).alias("exact"))
    queries = placed(
        words.select(F.inline(asked), "word", "n"), F.explode(F.sequence(F.lit(0), parts - 1))
    ).select("shard", "word", "n", "exact")

    def search(rows: pa.Table) -> pa.Table:
        backwards = rows["shard"][0].as_py() % 2 == 0
        text = rows["word"].to_pylist()
        exact = rows["exact"].to_numpy()
        first = {text[i]: i for i in np.flatnonzero(exact == 0).tolist()}
        asked = np.flatnonzero(exact)
        asked = asked[np.argsort([len(text[i]) for i in asked.tolist()], kind="stable")]
        turn = (lambda w: w[::-1]) if backwards else (lambda w: w)
        found = [(np.zeros(0, np.int64),) * 2]
        if first and len(asked):
            index, row = WordIndex([turn(w) for w in first]), np.array(list(first.values()))
            while len(asked):
                longest = np.maximum.accumulate([len(text[i]) for i in asked[:_SEARCHED].tolist()])
                n = max(int((longest * np.arange(1, len(longest) + 1) <= 64 * _SEARCHED).sum()), 1)
                own, asked = asked[:n], asked[n:]
                found += [(own[q], row[w]) for q, w in index.one_edit_away([turn(text[i]) for i in own.tolist()], exact[own])]
        word, near = (pa.array(np.concatenate(side)) for side in zip(*found))
        columns = [rows["word"].take(word), rows["n"].take(word), rows["word"].take(near), rows["n"].take(near)]
        return pa.table(columns, names=["word", "n", "near", "near_n"])

    pairs = index.unionByName(queries).groupBy("shard").applyInArrow(search, "word string, n bigint, near string, near_n bigint")
    return pairs.repartition("word").dropDuplicates(["word", "near"])


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` of ``forms(word, form)``: follow forms to the last one, twice as far in each round."""
    roots = written_table(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")))
    while not roots.where("moved").isEmpty():
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = written_table(
            roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        )
    return roots.select("word", "root")


def variants(docs: DataFrame) -> DataFrame:
    """The words of ``docs(text)`` and the spellings that they are variants of.

    Words are runs of Latin letters (A-Z in lower case) with at least ``LEAST_CHARACTERS`` characters
    and ``LEAST_COUNT`` occurrences ``n``.  ``n_near`` counts the words that differ by one character;
    ``form`` is the most frequent of them (the smallest, if several are) if it is ``DOMINANCE`` times as
    frequent as the word, and ``form_n`` its count, else both are NULL.  ``root`` is the end of the chain
    of forms, or the word itself.  NULL texts have no words; repeated rows count each time.
    """
    words = written_table(count_words(docs).where((F.length("word") >= LEAST_CHARACTERS) & (F.col("n") >= LEAST_COUNT)))
    best = near_words(words).groupBy("word", "n").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")
    )
    usual = -F.col("best.n") >= DOMINANCE * F.col("n")
    near = written_table(
        best.select("word", "n_near", F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.n")).alias("form_n"))
    )
    roots = _roots(near.where("form is not null"))
    return (
        words.join(near, "word", "left")
        .join(roots, "word", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
    )
