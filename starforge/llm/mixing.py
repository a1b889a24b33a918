"""Mixing sources to target weights by pivotal dependent rounding.

A source with weight ``w`` shall fill its share of the mix, at most
``MOST_COPIES`` times over.  Every document of a source so has the same
fractional number of copies.  Its whole part is taken as it is; the fraction is
rounded in pairs: the words two documents still compete for move from one to
the other at random until one of them is taken or left, and the other goes on to
the next pair.  The source's words stay what they were, so a source misses its
target by less than one document, and each document is taken with its
own probability.  What the last document adds or lacks is made up by changing
others of its source, so that short sources come near their targets too.

The pairs form a reduction tree.  Shards of a source are rounded on their own
and leave one document each, which meet in the next level's shards, so a source
that holds most of the corpus is spread over many tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.session import reliable_checkpoint

MOST_COPIES = 3
WEIGHTS = (5, 2, 1)

# Documents that one shard of the reduction tree rounds.
SHARD_ROWS = 1_000

# Documents that may change to make up for a source's last one: so many, and more
# if that one is long, to hold so many times the words that it adds or lacks.
SPARE_ROWS, SPARE_WORDS = 1_000, 4


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``(source, source_size, target, documents)`` from ``sizes(source, size)``.

    Sources in code-point order, NULL last, have the given weights in turn and
    share all words by weight.  A target above ``MOST_COPIES`` times its source's
    size stops there, and the others share the rest by weight.
    """
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    # From here on one row per source, small enough for windows over all of them.
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), F.col("turn") % len(weights) + 1)
    weighed = totals.withColumn("turn", turn).withColumn("weight", weight)
    full = MOST_COPIES * F.col("source_size")
    everything = Window.partitionBy()
    # The words per unit of weight if the sources with the least room are full:
    # the level is highest where exactly the right ones are.
    by_room = Window.orderBy(full / F.col("weight"), "turn")
    capped = F.sum(full).over(by_room.rowsBetween(Window.unboundedPreceding, -1))
    sharing = F.sum("weight").over(by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - F.coalesce(capped, F.lit(0))) / sharing
    return weighed.withColumn("level", level).select(
        "source",
        "source_size",
        F.least(full.cast("double"), F.max("level").over(everything) * F.col("weight")).alias("target"),
        "documents",
    )


def round_pairs(fraction: np.ndarray, size: np.ndarray, seed: list[int]) -> np.ndarray:
    """Round ``fraction`` in pairs; at most one entry stays between 0 and 1.

    Each entry becomes 1 with its own probability, and the sum of
    ``fraction * size`` does not change.
    """
    out = fraction.astype(float)
    draws = np.random.default_rng(seed).random(len(out)).tolist()
    p, words, i = out.tolist(), size.tolist(), -1
    for j in range(len(p)):
        if not 0 < p[j] < 1:
            continue
        if i >= 0:
            up = min((1 - p[i]) * words[i], p[j] * words[j])
            down = min(p[i] * words[i], (1 - p[j]) * words[j])
            gain = up if draws[j] * (up + down) < down else -down
            first, second = p[i] + gain / words[i], p[j] - gain / words[j]
            if gain > 0:
                full = (1 - p[i]) * words[i] <= p[j] * words[j]
                first, second = (1.0, second) if full else (first, 0.0)
            else:
                empty = p[i] * words[i] <= (1 - p[j]) * words[j]
                first, second = (0.0, second) if empty else (first, 1.0)
            p[i], p[j] = first, second
            if 0 < first < 1:
                continue
        i = j if 0 < p[j] < 1 else -1
    return np.array(p)


def even_out(taken: np.ndarray, size: np.ndarray, excess: float) -> np.ndarray:
    """Take or leave documents until ``excess`` is as near to 0 as they bring it.

    Long ones go first, but none that is longer than what is still to make up for, so there is
    always a shorter one for the rest; at the end one more changes if that comes nearer.
    """
    out = taken.copy()
    for i in np.argsort(-size, kind="stable"):
        if size[i] <= abs(excess) and (1 - 2 * out[i]) * excess < 0:
            out[i], excess = 1 - out[i], excess + (1 - 2 * out[i]) * size[i]
    rest = np.where((1 - 2 * out) * excess < 0, np.abs(abs(excess) - size), np.inf)
    if len(rest) and rest.min() < abs(excess):
        i = rest.argmin()
        out[i] = 1 - out[i]
    return out


def settle_last(done: DataFrame) -> DataFrame:
    """Round the document that each source has left, and even out the words that this moves.

    The other documents that may change are drawn by hash from those whose change
    helps.  Their number follows from the words to make up for, not from the source's
    documents or from other sources.
    """
    draw = lambda seed: F.pmod(F.xxhash64("doc_id", "text_hash", "size", F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
    between = (F.col("fraction") > 0) & (F.col("fraction") < 1)
    up = (draw(1) < F.col("fraction")).cast("double")
    last = done.where(between).select(
        F.col("source").alias("_source"), ((up - F.col("fraction")) * F.col("size")).alias("excess")
    )
    # All documents with words began with the same fraction.
    share = F.col("target") / F.col("source_size")
    share = share - F.floor(share)
    surplus = F.col("excess") > 0
    helping = F.col("documents") * F.when(surplus, share).otherwise(1 - share)
    wanted = SPARE_ROWS + SPARE_WORDS * F.abs("excess") * F.col("documents") / F.col("source_size")
    spare = (F.col("size") > 0) & (F.col("fraction") == surplus.cast("double")) & (draw(2) * helping < wanted)
    marked = (
        done.join(last, F.col("source").eqNullSafe(F.col("_source")), "left")
        .withColumn("spare", F.coalesce(~between & spare, F.lit(False)))
        .withColumn("fraction", F.when(between, up).otherwise(F.col("fraction")))
        .drop("_source")
    )

    def change(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["text_hash", "doc_id"], kind="stable", ignore_index=True)
        rows["fraction"] = even_out(rows["fraction"].to_numpy(), rows["size"].to_numpy(), rows["excess"][0])
        return rows

    changed = marked.where("spare").groupBy("source").applyInPandas(change, marked.schema)
    return marked.where(~F.col("spare")).unionByName(changed)


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """How often the mix takes each row of ``docs(doc_id, text, source)``.

    Returns ``(doc_id, text_hash, source, size, source_size, target, copies,
    taken)``: the text's words (NULL: 0), its source's words and target, the number
    of copies (0 to ``MOST_COPIES``) and their words.  Reruns agree.  Rows that
    repeat a document compete like any others.  Texts without words have no
    weight in the mix; they stay once.
    """
    sizes = reliable_checkpoint(
        docs.select(
            F.col("doc_id").cast("bigint"),
            F.xxhash64("text").alias("text_hash"),
            F.col("source").cast("string"),
            F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint").alias("size"),
        )
    )
    targets = reliable_checkpoint(source_targets(sizes.select("source", "size"), weights))
    copies = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    # A source's shards grow in number with its documents, not in size.
    shards = F.ceil(F.col("documents") / SHARD_ROWS)
    rows = (
        sizes.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("copies", F.floor(copies).cast("double"))
        .withColumn("fraction", copies - F.col("copies"))
        .withColumn("shard", F.pmod(F.xxhash64("doc_id", "text_hash"), shards))
        .drop("_source")
    )
    most = targets.agg(F.max("documents")).first()[0] or 0
    schema = rows.schema

    def pair_up(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["text_hash", "doc_id"], kind="stable", ignore_index=True)
        fraction, size = shard["fraction"].to_numpy(), shard["size"].to_numpy()
        shard["fraction"] = round_pairs(fraction, size, [int(shard["shard"][0]), len(shard), int(size.sum())])
        shard["shard"] //= SHARD_ROWS
        return shard

    done, shards_left = None, -(-most // SHARD_ROWS)
    between = (F.col("fraction") > 0) & (F.col("fraction") < 1)
    while True:
        last = shards_left <= 1
        rows = reliable_checkpoint(rows.groupBy("source", "shard").applyInPandas(pair_up, schema))
        settled = rows if last else rows.where(~between)
        done = settled if done is None else done.unionByName(settled)
        if last:
            break
        rows, shards_left = rows.where(between), -(-shards_left // SHARD_ROWS)
    total = (F.col("copies") + F.col("fraction")).cast("bigint")
    return settle_last(done).select(
        "doc_id", "text_hash", "source", "size", "source_size", "target",
        total.alias("copies"), (total * F.col("size")).alias("taken"),
    )
