"""Words of many texts as 64-bit hashes, computed with whole-array operations, and bitmaps of such hashes.

A word is a run of letters, digits and non-ASCII characters, or a run of
punctuation; white space separates words.  Case counts.  The hash of a word
depends on its bytes alone.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KIND = np.full(256, 2, np.uint8)
_KIND[[9, 10, 11, 12, 13, 32]] = 0
_KIND[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1

# Bytes handled at a time; a longer word is cut there.
_BLOCK = 1 << 20
_FACTOR = 0x9E3779B97F4A7C15


def _powers(factor: int) -> np.ndarray:
    steps = np.full(_BLOCK + 1, factor, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


_UP, _DOWN = _powers(_FACTOR), _powers(pow(_FACTOR, -1, 1 << 64))


def word_hashes(texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of ``(hashes, text numbers)`` of the words of ``texts``, in order."""
    coded = [t.encode("utf-8", "surrogatepass") for t in texts]
    first = np.cumsum([0, *(len(c) + 1 for c in coded)])
    data = np.frombuffer(b"\n".join([*coded, b""]), np.uint8)
    at = 0
    while at < len(data):
        part = data[at : at + _BLOCK]
        kind = _KIND[part]
        if at + len(part) < len(data):  # end at the last white space, if there is any
            spaces = np.flatnonzero(kind == 0)
            if len(spaces):
                part, kind = part[: spaces[-1] + 1], kind[: spaces[-1] + 1]
        edge = np.flatnonzero(np.diff(kind, prepend=0, append=0))
        # Every change of kind ends a run; runs of white space are dropped.
        start, end = edge[:-1], edge[1:]
        word = kind[start] > 0 if len(start) else np.zeros(0, bool)
        start, end = start[word], end[word]
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((part + np.uint64(1)) * _UP[: len(part)])])
        h = (total[end] - total[start]) * _DOWN[start]
        h ^= h >> np.uint64(29)
        h *= np.uint64(0xBF58476D1CE4E5B9)
        h ^= h >> np.uint64(32)
        yield h, np.searchsorted(first, start + at, "right") - 1
        at += len(part)


# A bitmap has 32 bits for each entry, and at most 2 to this power (64 MB).
_MOST_BITMAP_BITS = 29


def _bitmap_parts(keys: DataFrame) -> tuple[int, DataFrame]:
    """``bits`` and the table ``(number, part)`` of a bitmap that has the upper ``bits`` bits of every ``key`` of ``keys``."""
    bits = min(max(int(32 * keys.count()).bit_length(), 16), _MOST_BITMAP_BITS)
    slot = F.shiftrightunsigned("key", 64 - bits) + 1
    parts = keys.groupBy(F.bitmap_bucket_number(slot).alias("number"))
    return bits, parts.agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("part"))


def key_bitmap(keys: DataFrame) -> tuple[int, np.ndarray]:
    """``(bits, bitmap)`` that has every ``key`` of ``keys``, a 64-bit hash, found by its upper ``bits`` bits.

    It is small enough for every task.  Other keys can be found too: a few, or more if there are more
    than 16 million entries.
    """
    bits, table = _bitmap_parts(keys)
    parts = table.collect()
    size = len(parts[0][1]) if parts else 1
    bitmap = np.zeros(-(-(1 << bits) // (8 * size)) * size, np.uint8)
    for number, part in parts:
        bitmap[(number - 1) * size : number * size] = np.frombuffer(part, np.uint8)
    return bits, bitmap


def where_in_bitmap(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The ``rows`` whose ``key`` a ``key_bitmap`` of ``keys`` has, found with Spark expressions and without a shuffle of ``rows``."""
    bits, parts = _bitmap_parts(keys)
    slot = F.shiftrightunsigned("key", 64 - bits) + 1
    at = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.col("part").substr((F.shiftright(at, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = rows.join(F.broadcast(parts), F.bitmap_bucket_number(slot) == F.col("number"))
    return found.where(F.getbit(byte, at.bitwiseAND(7).cast("int")) == 1).select(*rows.columns)


def in_bitmap(keys: np.ndarray, bitmap: tuple[int, np.ndarray]) -> np.ndarray:
    """Which of the unsigned ``keys`` a ``key_bitmap`` has."""
    slot = keys >> np.uint64(64 - bitmap[0])
    return (bitmap[1][slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1
