"""SimHash near-duplicates, found exactly with vantage-point trees.

A text's fingerprint has a bit set where more than half of its word shingles'
hashes have it set, so similar texts differ in few bits.  All pairs of
fingerprints within a bit distance are found without comparing all pairs:

* a vantage-point tree, grown on a bounded sample, splits the fingerprints by
  their Hamming distance to a vantage point.  By the triangle inequality a
  fingerprint more than ``max_bits`` beyond the boundary has no partner inside;
  only those nearer are also sent to the inner side.  Hence each pair meets in
  at least one leaf, and each leaf is one shard of a shuffle;
* a shard grows its own tree in the same way and compares the fingerprints of
  each small leaf with each other.

A leaf reports each group of linked fingerprints as a star around its least
member, never as all pairs, and connected components join the stars of all
shards.  Texts with the same fingerprint are one node, so a text copied a
million times costs no more than one row here.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.linkage import connected_components
from starforge.session import reliable_checkpoint

# Fingerprints that choose the vantage points, and the fingerprints that a shard
# holds on average.
SAMPLE_ROWS = 20_000
SHARD_ROWS = 4_000
_LEAF = 512


def fingerprint(text: str, shingle_words: int) -> int:
    """64-bit SimHash of the word shingles of ``text``; 0 without words."""
    import xxhash

    words = text.encode("utf-8", "surrogatepass").lower().split()  # ASCII letters and white space
    if not words:
        return 0
    runs = [words[i:] for i in range(min(shingle_words, len(words)))]
    shingles = map(b" ".join, zip(*runs, strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 15):
        part = hashes[at : at + (1 << 15)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, text_hash, fingerprint)`` of every row of ``docs(doc_id, text)``, as signed longs."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = [fingerprint(t or "", shingle_words) for t in batch["text"]]
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"], "text_hash": batch["text_hash"],
                 "fingerprint": np.array(prints, np.uint64).view(np.int64)}
            )

    return docs.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string"), F.xxhash64("text").alias("text_hash")
    ).mapInPandas(hashed, "doc_id bigint, text_hash bigint, fingerprint bigint")


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def _split(points: np.ndarray, max_bits: int) -> tuple[np.uint64, int] | None:
    """A vantage point and the radius that halves ``points`` with the least overlap."""
    best = None
    for v in points[:: max(1, len(points) // 8)][:8]:
        near = np.cumsum(np.bincount(_distance(points, v), minlength=65 + max_bits))
        for radius in range(64):
            inner, outer = near[min(radius + max_bits, 64)], len(points) - near[radius]
            if outer and inner < len(points):
                cost = int(inner) ** 2 + int(outer) ** 2
                if best is None or cost < best[0]:
                    best = (cost, v, radius)
    return best and (best[1], best[2])


def _tree(points: np.ndarray, leaves: int, max_bits: int, ids: Iterator[int]) -> tuple:
    """Nodes ``(vantage, radius, inner, outer)`` or ``(leaf number,)``."""
    cut = _split(points, max_bits) if leaves > 1 and len(points) > 1 else None
    if cut is None:
        return (next(ids),)
    d = _distance(points, cut[0])
    inner = _tree(points[d <= cut[1] + max_bits], leaves // 2, max_bits, ids)
    return (*cut, inner, _tree(points[d > cut[1]], leaves - leaves // 2, max_bits, ids))


def _shards(points: np.ndarray, node: tuple, max_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    if len(node) == 1:
        yield node[0], points
        return
    d = _distance(points, node[0])
    yield from _shards(points[d <= node[1] + max_bits], node[2], max_bits)
    yield from _shards(points[d > node[1]], node[3], max_bits)


def linked_groups(points: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.uint64]]:
    """Groups of ``points`` linked within ``max_bits``, each with its least member.

    Points of one group may come in several overlapping groups; unlinked
    points come in none.
    """
    todo = [points]
    while todo:
        points = todo.pop()
        cut = _split(points, max_bits) if len(points) > _LEAF else None
        if cut is not None:
            d = _distance(points, cut[0])
            parts = [points[d <= cut[1] + max_bits], points[d > cut[1]]]
            if max(map(len, parts)) < 0.9 * len(points):
                todo += parts
                continue
        linked = np.concatenate(
            [(_distance(points[i : i + 256, None], points) <= max_bits).sum(1) > 1
             for i in range(0, len(points), 256)] or [np.zeros(0, bool)]
        )
        rest = points[linked]
        while len(rest):
            group, front = [rest[:1]], rest[:1]
            rest = rest[1:]
            while len(front) and len(rest):
                near = np.zeros(len(rest), bool)
                for i in range(0, len(front), 256):
                    near |= (_distance(front[i : i + 256, None], rest) <= max_bits).any(0)
                front, rest = rest[near], rest[~near]
                group.append(front)
            group = np.concatenate(group)
            yield group, group.min()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id, text_hash, group_key)`` for every row of ``docs(doc_id, text)``.

    Rows whose fingerprints differ in at most ``max_bits`` bits are linked, and
    ``component_id`` is the least ``doc_id`` reachable over links.  ``fingerprint``
    is 16 hexadecimal digits.  Texts without words (and NULL texts) have the
    fingerprint zero and are linked like any other.  A row without id keeps
    its place in the result and takes its group's least id.  ``group_key`` tells
    groups apart also where they have no id or the same least one.
    """
    prints = reliable_checkpoint(fingerprints(docs, shingle_words))
    nodes = reliable_checkpoint(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    distinct = nodes.count()
    share = min(1.0, SAMPLE_ROWS / max(distinct, 1))
    sample = nodes.select("fingerprint").where(
        F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1
    )
    points = np.sort(np.array([r[0] for r in sample.collect()], np.int64).view(np.uint64))
    tree = _tree(points, -(-distinct // SHARD_ROWS), max_bits, iter(range(1 << 30)))

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard, own in _shards(batch["fingerprint"].to_numpy().view(np.uint64), tree, max_bits):
                yield pd.DataFrame({"shard": shard, "fingerprint": own.view(np.int64)})

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        rows = [
            pd.DataFrame({"node": group.view(np.int64), "link": np.int64(least.view(np.int64))})
            for group, least in linked_groups(shard["fingerprint"].to_numpy().view(np.uint64), max_bits)
        ]
        return pd.concat(rows) if rows else pd.DataFrame({"node": [], "link": []}, dtype="int64")

    edges = reliable_checkpoint(
        nodes.select("fingerprint")
        .mapInPandas(spread, "shard int, fingerprint bigint")
        .groupBy("shard")
        .applyInPandas(link, "node bigint, link bigint")
    )
    groups = connected_components(edges).select(
        F.col("node").alias("fingerprint"), F.col("component").alias("group")
    )
    named = nodes.join(groups, "fingerprint", "left").withColumn(
        "group", F.coalesce("group", "fingerprint")
    )
    least = named.groupBy("group").agg(F.min("first_id").alias("component_id"))
    classes = reliable_checkpoint(named.join(least, "group").select("fingerprint", "component_id", F.col("group").alias("group_key")))
    return prints.join(classes, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "text_hash",
        "group_key",
    )
