"""Quality scores: random-indexing word vectors, pooled, under a small network.

* Every word has a fixed random index vector.  A word's context vector is the
  sum of the index vectors of its neighbours over the whole corpus: each task
  adds up its own documents, and Spark sums the tasks' tables.  Words share a
  bounded number of hash buckets, so the table's size does not depend on the
  corpus.
* A document is the mean of its words' context vectors, the length of that mean
  and the mean likeness of adjacent words, which tell varied from repetitive
  text.
* A two-layer network learns the labels from a bounded sample of documents; a
  temperature fitted on rows that it did not train on calibrates its
  probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.words import word_hashes
from starforge.session import reliable_checkpoint

BUCKET_BITS = 14
DIMENSIONS = 32

# Labelled documents that the network learns from, at most (about).
TRAINING_ROWS = 30_000


def index_vectors() -> np.ndarray:
    """The buckets' sparse random vectors: one entry in four is +1 or -1."""
    rng = np.random.default_rng(11)
    return rng.choice([-1, 0, 0, 0, 0, 0, 0, 1], (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)


def _buckets(texts: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for hashes, doc in word_hashes([t or "" for t in texts]):
        yield (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), doc


def context_vectors(docs: DataFrame) -> np.ndarray:
    """Unit context vectors of all buckets, from the two neighbours on each side of every word."""
    columns = [f"v{i}" for i in range(DIMENSIONS)]

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index, total = index_vectors(), np.zeros((1 << BUCKET_BITS, DIMENSIONS))
        for batch in batches:
            for bucket, doc in _buckets(batch["text"]):
                for at in range(0, len(bucket), 1 << 16):
                    own, text = bucket[at : at + (1 << 16)], doc[at : at + (1 << 16)]
                    near = np.zeros((len(own), DIMENSIONS), np.float32)
                    for k in (1, 2):
                        same = (text[k:] == text[:-k])[:, None]
                        near[:-k] += index[own[k:]] * same
                        near[k:] += index[own[:-k]] * same
                    order = np.argsort(own, kind="stable")
                    first = np.flatnonzero(np.diff(own[order], prepend=-1))
                    total[own[order][first]] += np.add.reduceat(near[order], first)
        seen = np.flatnonzero(total.any(1))
        yield pd.DataFrame(total[seen], columns=columns).assign(bucket=seen)

    sums = (
        docs.select(F.col("text").cast("string"))
        .mapInPandas(add_up, ", ".join(f"{c} double" for c in columns) + ", bucket int")
        .groupBy("bucket")
        .agg(*[F.sum(c).alias(c) for c in columns])
        .toPandas()
    )
    vectors = np.zeros((1 << BUCKET_BITS, DIMENSIONS))
    vectors[sums["bucket"]] = sums[columns]
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def document_vectors(docs: DataFrame, vectors: np.ndarray) -> DataFrame:
    """``(doc_id, text_hash, vector)``: each text's mean word vector, its length, and adjacent words' likeness."""

    def pool(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            total, words = np.zeros((len(batch), DIMENSIONS + 1)), np.zeros(len(batch))
            for bucket, doc in _buckets(batch["text"]):
                for at in range(0, len(bucket), 1 << 16):
                    own, text = bucket[at : at + (1 << 16)], doc[at : at + (1 << 16)]
                    first = np.flatnonzero(np.diff(text, prepend=-1))
                    rows = np.zeros((len(own), DIMENSIONS + 1), np.float32)
                    rows[:, :-1] = vectors[own]
                    rows[1:, -1] = (rows[1:, :-1] * rows[:-1, :-1]).sum(1) * (text[1:] == text[:-1])
                    total[text[first]] += np.add.reduceat(rows, first)
                    words += np.bincount(text, minlength=len(batch))
            mean = total / np.maximum(words, 1)[:, None]
            mean = np.hstack([mean, np.linalg.norm(mean[:, :-1], axis=1)[:, None]]).astype(np.float32)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text_hash": batch["text_hash"], "vector": list(mean)})

    return docs.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string"), F.xxhash64("text").alias("text_hash")
    ).mapInPandas(pool, "doc_id bigint, text_hash bigint, vector array<float>")


class Network:
    """Two layers (tanh, sigmoid) over standardised inputs, with a temperature."""

    def __init__(self, x: np.ndarray, y: np.ndarray, check: np.ndarray, hidden: int = 32):
        """Fit on the rows where ``check`` is false and set the temperature on the others."""
        rng = np.random.default_rng(5)
        self.mean, self.scale = x.mean(0), x.std(0) + 1e-6
        self.temperature = 1.0
        self.w = [
            rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)),
            np.zeros(hidden),
            rng.normal(0, hidden**-0.5, hidden),
            np.zeros(1),
        ]
        z, t = ((x - self.mean) / self.scale)[~check], y[~check]
        moment = [[np.zeros_like(w), np.zeros_like(w)] for w in self.w]
        step = 0
        for _ in range(max(12, 300_000 // max(len(z), 1)) if len(z) else 0):
            order = rng.permutation(len(z))
            for at in range(0, len(order), 256):
                a, b = z[order[at : at + 256]], t[order[at : at + 256]]
                h = np.tanh(a @ self.w[0] + self.w[1])
                d = (_sigmoid(h @ self.w[2] + self.w[3]) - b) / len(b)
                back = np.outer(d, self.w[2]) * (1 - h * h)
                step += 1
                for w, g, m in zip(self.w, (a.T @ back, back.sum(0), h.T @ d, d.sum(keepdims=True)), moment, strict=True):
                    g = g + 1e-5 * w
                    m[0] += 0.1 * (g - m[0])
                    m[1] += 0.001 * (g * g - m[1])
                    w -= 0.003 * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.999**step)) + 1e-8)
        if check.any():
            logit = self._logit(x[check])
            loss = lambda s: -np.log(np.abs(_sigmoid(logit / s) - 1 + y[check]) + 1e-12).mean()
            self.temperature = min(np.geomspace(0.25, 8, 61), key=loss)

    def _logit(self, x: np.ndarray) -> np.ndarray:
        h = np.tanh((x - self.mean) / self.scale @ self.w[0] + self.w[1])
        return h @ self.w[2] + self.w[3]

    def probability(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(self._logit(x) / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from the classifier, a third of all ids."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``(doc_id, text_hash, held_out, score, predicted)`` for every row of ``docs(doc_id, text)``.

    ``labels(doc_id, quality)`` marks good documents with 1.  Labels of held-out
    ids are never used.  Ids with contradicting or NULL labels are left out of
    the training.  NULL texts count as empty and get a score like any other;
    without usable labels every score is 0.5.
    """
    pooled = reliable_checkpoint(document_vectors(docs, context_vectors(docs)))
    known = (
        labels.where(~held_out(F.col("doc_id")) & F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("most"))
        .where(F.col("quality") == F.col("most"))
        .select("doc_id", "quality")
    )
    share = min(1.0, training_rows / max(known.count(), 1))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    sample = (
        pooled.join(known.where(draw < int(share * 1_000_000)), "doc_id")
        .dropDuplicates(["doc_id"])
        .select("doc_id", "vector", "quality")
        .toPandas()
        .sort_values("doc_id")
    )
    network = None
    if sample["quality"].nunique() == 2:
        x, y = np.stack(sample["vector"]).astype(float), sample["quality"].to_numpy(float)
        network = Network(x, y, np.arange(len(y)) % 5 == 0)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = np.full(len(batch), 0.5)
            if network and len(batch):
                out = network.probability(np.stack(batch["vector"]).astype(float))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text_hash": batch["text_hash"], "score": out})

    return pooled.mapInPandas(score, "doc_id bigint, text_hash bigint, score double").select(
        "doc_id",
        "text_hash",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
