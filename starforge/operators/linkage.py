"""Connected components of records linked through shared identifiers.

Records that share an identifier (a person number, an admission number) are
linked, transitively.  Linking every pair of records that share a value
would grow quadratically with the largest group, so every identifier links
its records to the least of them only: a star with one edge per record.

Components are found by contraction.  In each round every node points to its
least neighbour, nodes that point to the same one merge, and the edges between
the merged nodes go on to the next round.  "Least" follows a random order of
the nodes (a 64-bit hash that maps different ids to different values), so a
chain of n records takes about log n rounds, whatever its ids.  Minima are
hash aggregates with map-side partial results, and the joins spread every
hot node over salts.  Each round is checkpointed reliably, which keeps the plan
short and the job restartable after executor loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.session import reliable_checkpoint

# A hot key is spread over this many join keys.
SALTS = 16


def salted_lookup(df: DataFrame, key: str, by: str, lookup: DataFrame, value: str) -> DataFrame:
    """Inner join of ``df`` with ``lookup(key, value)``, a hot ``key`` spread over salts.

    ``by`` is a column of ``df`` that differs between the rows of one key.
    """
    salt: Column = F.pmod(F.xxhash64(by), F.lit(SALTS))
    spread = lookup.select(
        F.col("key").alias(key),
        F.col("value").alias(value),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(SALTS - 1).cast("bigint"))).alias("_salt"),
    )
    return df.withColumn("_salt", salt).join(spread, [key, "_salt"]).drop("_salt")


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """Component label of every node: the least node id in its component.

    ``edges`` has ``(node, link)``: node ids (bigint or double) and the
    identifiers they hold.  ``nodes`` (column ``node``) adds nodes without
    identifiers; by default the nodes are those of ``edges``.  Rows with a NULL
    node or link are ignored.  Returns ``(node, component)``.
    """
    edges = edges.select("node", "link").where(
        F.col("node").isNotNull() & F.col("link").isNotNull()
    )
    ends = edges.groupBy("link").agg(F.min("node").alias("value"), F.max("node").alias("_last"))
    centres = ends.where(F.col("value") < F.col("_last")).select(F.col("link").alias("key"), "value")
    pairs = salted_lookup(edges, "link", "node", centres, "_centre").where(
        F.col("node") != F.col("_centre")
    )
    roots = _roots(
        pairs.select(F.xxhash64("node").alias("a"), F.xxhash64("_centre").alias("b"))
    )
    all_nodes = edges.select("node")
    if nodes is not None:
        all_nodes = all_nodes.unionByName(nodes.select("node").where(F.col("node").isNotNull()))
    rooted = (
        all_nodes.distinct()
        .withColumn("a", F.xxhash64("node"))
        .join(roots, "a", "left")
    )
    linked = reliable_checkpoint(rooted.where(F.col("root").isNotNull()).select("node", "root"))
    least = linked.groupBy("root").agg(F.min("node").alias("value"))
    labels = salted_lookup(
        linked, "root", "node", least.withColumnRenamed("root", "key"), "component"
    )
    alone = rooted.where(F.col("root").isNull()).select("node", F.col("node").alias("component"))
    return labels.select("node", "component").unionByName(alone)


def _roots(pairs: DataFrame) -> DataFrame:
    """``(a, root)`` for every node of ``pairs(a, b)``: one root per component."""
    ordered = lambda df: df.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()
    left = reliable_checkpoint(ordered(pairs))
    labels = None
    while labels is None or left.count() > 0:
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = reliable_checkpoint(
            both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("root"))
        )
        lookup = parents.select(F.col("a").alias("key"), F.col("root").alias("value"))
        moved = salted_lookup(left, "a", "b", lookup, "_a")
        moved = salted_lookup(moved, "b", "a", lookup, "_b")
        left = reliable_checkpoint(
            ordered(moved.where(F.col("_a") != F.col("_b")).select(
                F.col("_a").alias("a"), F.col("_b").alias("b")
            ))
        )
        if labels is None:
            labels = parents
        else:
            onward = parents.select(F.col("a").alias("root"), F.col("root").alias("_next"))
            labels = labels.join(onward, "root", "left").select(
                "a", F.coalesce("_next", "root").alias("root")
            )
    return reliable_checkpoint(labels)
