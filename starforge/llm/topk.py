"""Exact top-k search by inner product with a dual-tree traversal.

Queries and data are both indexed in cover trees: a node has a centre and a
covering radius, and opens into children round points that lie more than half the
radius apart.  Up to 16 such points are taken; where more would fit, as in vectors of
many dimensions, some children keep a wider radius, which costs time but no result.
For a query node and a data node, no pair scores above

    <q, d> + |q| r_d + |d| r_q + r_q r_d        (centres q, d; radii r)

If that is below the worst kth score of the node's queries, the pair of nodes is
skipped with everything below it; otherwise the larger node is opened, and
leaves are compared by matrix products.

Spark brings every block of queries together with every share of the data, both of
bounded size, and searches each such pair in one task.  There the data are indexed
piece by piece, and the kth scores carry over, so later pieces are pruned more.  Only
the best k of each pair are shuffled again; no vectors pass through the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Vectors that one data tree holds, and queries and vectors (about) that one task gets at once.
BLOCK_ROWS = 8_192
QUERY_ROWS = 32_768
SHARE_ROWS = 131_072
_LEAF = 128


def whole_numbers(vector: str, scale: int) -> Column:
    """``floor(scale * x)`` of each component, as bigint; NULL for unusable vectors.

    Unusable is a NULL vector or one with a NULL or non-finite component.
    """
    x = F.col(vector).cast("array<double>")
    usable = F.forall(x, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False)))
    return F.when(usable, F.transform(x, lambda v: F.floor(v * scale).cast("bigint")))


class Tree:
    """A cover tree over the rows of ``x``: ``order`` lists them by leaf."""

    def __init__(self, x: np.ndarray):
        self.order = np.arange(len(x))
        self.nodes: list[tuple[int, int, np.ndarray, float, list[int]]] = []
        self._grow(x, 0, len(x))

    def _grow(self, x: np.ndarray, start: int, end: int) -> int:
        own = self.order[start:end]
        points = x[own]
        centre = points.mean(0)
        far = np.linalg.norm(points - centre, axis=1)
        at, radius = len(self.nodes), float(far.max())
        children: list[int] = []
        self.nodes.append((start, end, centre, radius, children))
        if end - start > _LEAF and radius > 0:
            # Choose points farther than half the radius from all chosen ones.
            chosen = [int(far.argmax())]
            near = np.linalg.norm(points - points[chosen[0]], axis=1)
            group = np.zeros(len(points), int)
            while near.max() > radius / 2 and len(chosen) < 16:
                chosen.append(int(near.argmax()))
                d = np.linalg.norm(points - points[chosen[-1]], axis=1)
                group[d < near] = len(chosen) - 1
                near = np.minimum(near, d)
            self.order[start:end] = own[np.argsort(group, kind="stable")]
            ends = start + np.cumsum(np.bincount(group, minlength=len(chosen)))
            for a, b in zip([start, *ends[:-1]], ends, strict=True):
                if b > a:
                    children.append(self._grow(x, int(a), int(b)))
        return at


class Best:
    """The k best ``(score, id)`` of each query so far, ties to smaller ids."""

    def __init__(self, ids: np.ndarray, x: np.ndarray, k: int):
        self.ids, self.x, self.k, self.tree = ids, x, k, Tree(x)
        self.score = np.full((len(x), k), -np.inf)
        self.found = np.full((len(x), k), np.iinfo(np.int64).max)

    def search(self, ids: np.ndarray, x: np.ndarray) -> None:
        """Take in the vectors ``x``, comparing only nodes that may hold better ones."""
        data = Tree(x)
        norms = [[float(np.linalg.norm(n[2])) for n in t.nodes] for t in (self.tree, data)]
        todo = [(0, 0, np.inf)]
        while todo:
            q, d, bound = todo.pop()
            q_start, q_end, _, q_radius, q_children = self.tree.nodes[q]
            d_start, d_end, _, d_radius, d_children = data.nodes[d]
            queries = self.tree.order[q_start:q_end]
            if bound < self.score[queries, -1].min():
                continue
            if not q_children and not d_children:
                self._compare(queries, ids, x, data.order[d_start:d_end])
                continue
            open_q = q_children and (not d_children or q_radius > d_radius)
            pairs = [(c, d) for c in q_children] if open_q else [(q, c) for c in d_children]
            bounds = []
            for a, b in pairs:
                (_, _, qc, qr, _), (_, _, dc, dr, _) = self.tree.nodes[a], data.nodes[b]
                most = qc @ dc + norms[0][a] * dr + norms[1][b] * qr + qr * dr
                bounds.append((most + 1e-6 * (1 + abs(most)), a, b))
            todo += [(a, b, most) for most, a, b in sorted(bounds)]  # the most promising pair comes next

    def _compare(self, queries: np.ndarray, ids: np.ndarray, x: np.ndarray, rows: np.ndarray) -> None:
        score = self.x[queries] @ x[rows].T
        own = np.broadcast_to(ids[rows], score.shape)
        score = np.where(own == self.ids[queries, None], -np.inf, score)
        better = (score >= self.score[queries, -1:]).any(1)
        queries = queries[better]
        score = np.hstack([self.score[queries], score[better]])
        own = np.hstack([self.found[queries], own[better]])
        order = np.lexsort((own, -score))[:, : self.k]
        self.score[queries] = np.take_along_axis(score, order, 1)
        self.found[queries] = np.take_along_axis(own, order, 1)


def top_k(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` best vectors by inner product.

    Both tables have ``vec_id`` and ``vector`` (array of bigint, small enough that
    inner products stay below 2**53).  Ties go to the smaller id, a query does not
    find its own id, and with fewer than ``k`` candidates all are returned.  Rows
    with a NULL id or vector take no part; shorter vectors count as ended by zeros.
    A repeated query row counts once, and repeated vectors count each.
    """
    usable = F.col("vec_id").isNotNull() & F.col("vector").isNotNull()
    queries = queries.where(usable).select("vec_id", "vector").dropDuplicates(["vec_id"])
    vectors = vectors.where(usable).select("vec_id", "vector")
    rows, length = queries.agg(F.count("*"), F.max(F.size("vector"))).first()
    length = length or 1
    blocks = max(1, -(-rows // QUERY_ROWS))
    # Enough shares to keep all cores busy, but none smaller than one tree.
    total, cores = vectors.count(), queries.sparkSession.sparkContext.defaultParallelism
    shares = max(1, -(-total // SHARE_ROWS), min(-(-cores // blocks), -(-total // BLOCK_ROWS)))

    def search(block: pd.DataFrame, share: pd.DataFrame) -> pd.DataFrame:
        if block.empty or share.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)
        ids = block["vec_id"].to_numpy(np.int64)
        best = Best(ids, _matrix(block["vector"], length), k)
        for at in range(0, len(share), BLOCK_ROWS):
            part = share.iloc[at : at + BLOCK_ROWS]
            best.search(part["vec_id"].to_numpy(np.int64), _matrix(part["vector"], length))
        query, place = np.nonzero(best.score > -np.inf)
        return pd.DataFrame(
            {"query_id": ids[query], "vec_id": best.found[query, place], "score": best.score[query, place].astype(np.int64)}
        )

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    # Dealt by id and vector, so that an id with many vectors does not fill one share.
    dealt = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(shares)).cast("int")
    in_blocks = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    found = (
        in_blocks.withColumn("share", every(shares))
        .groupBy("block", "share")
        .cogroup(vectors.withColumn("share", dealt).withColumn("block", every(blocks)).groupBy("block", "share"))
        .applyInPandas(search, "query_id bigint, vec_id bigint, score bigint")
    )
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(by_score))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _matrix(vectors: pd.Series, length: int) -> np.ndarray:
    """Rows of ``length`` components; what a query has no component for adds nothing."""
    x = np.zeros((len(vectors), length))
    for row, v in zip(x, vectors, strict=True):
        row[: len(v)] = v[:length]
    return x
