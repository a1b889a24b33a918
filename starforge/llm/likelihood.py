"""Masked pseudo-likelihood: how well a text's words follow from their neighbours.

A network reads the words on both sides of a position and predicts the one
between them; the sum of these conditional log-probabilities scores a text.

The counts of all distinct words are a Spark table.  A prediction first chooses a
branch of the vocabulary and then a leaf within it.  The most frequent words are
leaves of their own and the others share leaves by hash; both kinds grow in number
with the square root of the distinct words, and the branches with that of the leaves.  A word that shares its leaf has the leaf's probability in
this context times its own share of the leaf in the corpus.

The network is trained where the text is: in each round every task starts from the
same weights and learns from the positions whose turn it is, and Spark averages each
vector over the tasks by how often they used it.  After the last round every
position has been learned from once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.words import word_hashes
from starforge.session import written_table

# Leaves of either kind for each unit of the square root of the distinct words.
LEAVES = 4
REACH = 3  # words on each side
HIDDEN = 32
ROUNDS = 2
PACE = 0.1

_OFFSETS = [k for k in range(-REACH, REACH + 1) if k]
# Each offset reads the vectors of words shifted by so many columns, which tells the offsets apart.
_SHIFTS = [i * HIDDEN // len(_OFFSETS) for i in range(len(_OFFSETS))]
_BLOCK = 8_192
# Logits stay within these bounds, so that their exponentials and the sums of these are finite and not 0.
_LOGITS = (-75, 75)
# Words whose counts a task gathers before it hands them on.
_GATHERED = 1 << 22


def _words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and text numbers of all words of ``texts``."""
    parts = list(word_hashes([t or "" for t in texts]))
    if not parts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([h for h, _ in parts]).view(np.int64), np.concatenate([d for _, d in parts])


def word_counts(docs: DataFrame) -> DataFrame:
    """``(word, n)``: the occurrences of each distinct word of ``docs(text)``, by its hash."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            held.append(_words(batch["text"])[0])
            size += len(held[-1])
            if size >= _GATHERED:
                yield pd.DataFrame(dict(zip(("word", "n"), np.unique(np.concatenate(held), return_counts=True), strict=True)))
                held, size = [], 0
        if size:
            yield pd.DataFrame(dict(zip(("word", "n"), np.unique(np.concatenate(held), return_counts=True), strict=True)))

    return docs.select("text").mapInPandas(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _exponentials(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The exponentials of ``logits``, in their place, and the sum of each row."""
    np.exp(logits, out=logits)
    return logits, logits @ np.ones(logits.shape[1], np.float32)


class WindowNetwork:
    """Probabilities of a word's leaf given the words around it.

    ``own`` are the words with a leaf of their own and ``own_counts`` their
    occurrences; ``shared_counts`` are those of the leaves that the others share.
    """

    def __init__(self, own: np.ndarray, own_counts: np.ndarray, shared_counts: np.ndarray):
        order = np.argsort(own)
        self.own, self.shared = own[order], len(shared_counts)
        mass = np.concatenate([own_counts[order], shared_counts])
        # Leaves are numbered from the most frequent to the least; branches hold about equally many words of the corpus.
        used = np.argsort(-mass, kind="stable")[: np.count_nonzero(mass)]
        self.number = np.zeros(len(mass), np.int32)
        self.number[used] = np.arange(len(used))
        self.shares = np.zeros(len(used), bool)
        self.shares[self.number[used]] = used >= len(own)
        self.mass = mass[used]
        before = np.cumsum(self.mass) - self.mass
        branch = before * math.ceil(math.sqrt(len(used))) // max(1, self.mass.sum())
        self.first = np.flatnonzero(np.diff(branch, prepend=-1))
        self.branch = np.repeat(np.arange(len(self.first)), np.diff(self.first, append=len(used))).astype(np.int16)
        # Vectors of the leaves as neighbours, of what lies outside a text, of the leaves as targets, and of the branches.
        self.outside = len(used)
        self.targets, self.branches = self.outside + 1, self.outside + 1 + len(used)
        self.vectors = np.zeros((self.branches + len(self.first), HIDDEN), np.float32)
        self.vectors[: self.targets] = np.random.default_rng(3).normal(0, 0.1, (self.targets, HIDDEN))
        self.vectors[self.targets : self.branches, -1] = np.log(self.mass)
        if len(used):
            self.vectors[self.branches :, -1] = np.log(np.add.reduceat(self.mass, self.first))

    def leaves(self, words: np.ndarray) -> np.ndarray:
        """The leaf of each word of the corpus."""
        if not len(words):
            return np.zeros(0, np.int32)
        at = np.minimum(np.searchsorted(self.own, words), len(self.own) - 1)
        return self.number[np.where(self.own[at] == words, at, len(self.own) + words % self.shared)]

    def line(self, leaves: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All texts in one line, with places outside any text around each, and the place of each leaf."""
        at = np.arange(len(leaves)) + REACH * (text + 1)
        line = np.full((at[-1] + 1 if len(at) else 0) + REACH, self.outside)
        line[at] = leaves
        return line, at

    def hidden(self, around: list[np.ndarray]) -> np.ndarray:
        """What the network makes of the vectors ``around`` each position, a row for each; the last column is 1.

        ``around`` has an array for each offset, with a column for each position.
        """
        out = np.zeros(around[0].shape, np.float32)
        for read, shift in zip(around, _SHIFTS, strict=True):
            out[shift:] += read[: HIDDEN - shift]
            out[:shift] += read[HIDDEN - shift :]
        np.tanh(out, out=out)
        out[-1] = 1
        return np.ascontiguousarray(out.T)

    def hidden_line(self, line: np.ndarray) -> np.ndarray:
        """``hidden`` of all places of ``line`` but the outer ``REACH``; a place's vector is read once for all its neighbours."""
        read, size = np.ascontiguousarray(self.vectors.take(line, 0).T), len(line) - 2 * REACH
        return self.hidden([read[:, REACH + k : REACH + k + size] for k in _OFFSETS])

    def choices(self, target: np.ndarray) -> Iterator[tuple[slice, slice, np.ndarray]]:
        """The choices that lead to the leaves ``target``: positions, rows of the classes, and the right class of each.

        First comes the branch of every position, then the leaf within each branch.
        The positions must be in order of their branches.
        """
        branch = self.branch[target]
        yield slice(0, len(target)), slice(self.branches, len(self.vectors)), branch
        ends = np.cumsum(np.bincount(branch, minlength=len(self.first))).tolist()
        firsts = self.first.tolist()
        for first, last, start, end in zip(firsts, [*firsts[1:], self.outside], [0, *ends], ends):
            if end > start and last - first > 1:
                yield slice(start, end), slice(self.targets + first, self.targets + last), target[start:end] - first

    def steep(self) -> bool:
        """Whether logits can leave ``_LOGITS``; what ``hidden`` returns is between -1 and 1."""
        return bool((np.abs(self.vectors[self.targets :]) @ np.ones(HIDDEN, np.float32)).max(initial=0) > _LOGITS[1])

    def logits(self, hidden: np.ndarray, classes: slice, steep: bool) -> np.ndarray:
        out = hidden @ self.vectors[classes].T
        return np.clip(out, *_LOGITS, out=out) if steep else out

    def log_probability(self, context: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Of the leaves ``target``, each in its context: the leaves around it, one row for each offset."""
        return self.fit(self.hidden([self.vectors[rows].T for rows in context]), target)

    def fit(self, hidden: np.ndarray, target: np.ndarray) -> np.ndarray:
        """The log-probability of the leaves ``target``, given what ``hidden`` makes of their neighbours."""
        order = np.argsort(self.branch[target], kind="stable")
        hidden = hidden.take(order, 0)
        fit, out, steep = np.zeros(len(target)), np.empty(len(target)), self.steep()
        for part, classes, right in self.choices(target[order]):
            logits = self.logits(hidden[part], classes, steep)
            fit[part] += logits[np.arange(len(right)), right]
            fit[part] -= np.log(_exponentials(logits)[1])
        out[order] = fit
        return out

    def move(self, rows: slice, gradient: np.ndarray, squares: np.ndarray) -> None:
        """One step of ``rows`` down their gradient, each weight at its own pace (``squares``: its gradients so far)."""
        pace = gradient * gradient
        squares[rows] += pace
        np.sqrt(squares[rows], out=pace)
        pace += 1e-6
        gradient /= pace
        gradient *= PACE
        self.vectors[rows] -= gradient

    def learn(self, line: np.ndarray, at: np.ndarray, squares: np.ndarray, uses: np.ndarray) -> None:
        """One step that learns from the leaves at the places ``at`` of ``line``; it changes only the classes that they chose from."""
        at = at[np.argsort(self.branch[line[at]], kind="stable")]
        context = np.array([line[at + k] for k in _OFFSETS])
        hidden = self.hidden([self.vectors.take(rows, 0).T for rows in context])
        back, steep = np.zeros_like(hidden), self.steep()
        for part, classes, right in self.choices(line[at]):
            # Probabilities less 1 at the right class, all times the row's sum.
            error, total = _exponentials(self.logits(hidden[part], classes, steep))
            error[np.arange(len(right)), right] -= total
            total = total[:, None]
            back[part] += error @ self.vectors[classes] / total
            self.move(classes, error.T @ (hidden[part] / total), squares)
            uses[classes] += len(right)
        back *= 1 - hidden * hidden
        near, columns, moved = context.ravel(), back.T.astype(float), np.empty((HIDDEN, *context.shape))
        for i, shift in enumerate(_SHIFTS):
            moved[: HIDDEN - shift, i] = columns[shift:]
            moved[HIDDEN - shift :, i] = columns[:shift]
        gradient = np.array([np.bincount(near, column.ravel(), self.targets) for column in moved], np.float32)
        self.move(slice(0, self.targets), np.ascontiguousarray(gradient.T), squares)
        uses[: self.targets] += np.bincount(near, minlength=self.targets)


def new_network(counts: DataFrame) -> WindowNetwork:
    """An untrained network for the words of ``counts(word, n)``: it knows how frequent they are."""
    leaves = max(1, math.ceil(LEAVES * math.sqrt(counts.count())))
    own = counts.orderBy(F.desc("n"), "word").limit(leaves).toPandas()
    sums = counts.groupBy(F.pmod("word", F.lit(leaves)).alias("leaf")).agg(F.sum("n").alias("n")).toPandas()
    words, n = own["word"].to_numpy(np.int64), own["n"].to_numpy(np.int64)
    shared = np.zeros(leaves, np.int64)
    shared[sums["leaf"].to_numpy(np.int64)] = sums["n"]
    np.subtract.at(shared, words % leaves, n)
    return WindowNetwork(words, n, shared)


def train(docs: DataFrame, counts: DataFrame) -> WindowNetwork:
    """A network that has learned from every position of ``docs(text)`` once."""
    network = new_network(counts)
    # A step changes the whole network, so it takes more positions for a larger one.
    step = min(_BLOCK, max(256, len(network.vectors) // 4))
    columns = [f"v{i}" for i in range(HIDDEN)]

    def learner(turn: int):
        def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            squares, uses = np.zeros_like(network.vectors), np.zeros(len(network.vectors), np.int64)
            for batch in batches:
                words, text = _words(batch["text"])
                line, at = network.line(network.leaves(words), text)
                at = at[turn::ROUNDS]
                steps = -(-len(at) // step)
                for k in range(steps):  # each step has positions from all over the batch
                    network.learn(line, at[k::steps], squares, uses)
            rows = np.flatnonzero(uses)
            out = pd.DataFrame(network.vectors[rows] * uses[rows, None].astype(np.float32), columns=columns)
            out.insert(0, "uses", uses[rows])
            out.insert(0, "row", rows)
            yield out

        return learn

    for turn in range(ROUNDS):
        schema = "row int, uses bigint, " + ", ".join(f"{c} float" for c in columns)
        tasks = docs.select("text").mapInPandas(learner(turn), schema)
        sums = tasks.groupBy("row").agg(F.sum("uses").alias("uses"), *(F.sum(c).alias(c) for c in columns)).toArrow().to_pandas()
        network.vectors[sums["row"]] = sums[columns].to_numpy() / sums[["uses"]].to_numpy()
    return network


def score_texts(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, log_likelihood, per_word)`` for every row of ``docs(doc_id, text)``.

    ``log_likelihood`` sums the log-probability of each word given the words on
    both sides; ``per_word`` is its mean, NULL for texts without words.  NULL texts
    count as empty, and repeated rows get the same score.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    counts = written_table(word_counts(docs))
    network = train(docs, counts)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, text = _words(batch["text"].to_pylist())
            leaves, total = network.leaves(words), np.zeros(len(batch))
            line, at = network.line(leaves, text)
            for k in range(0, len(words), _BLOCK):
                part = slice(k, k + _BLOCK)
                first, last = at[part][[0, -1]]
                hidden = network.hidden_line(line[first - REACH : last + REACH + 1])
                fit = network.fit(hidden.take(at[part] - first, 0), leaves[part])
                total += np.bincount(text[part], fit, minlength=len(batch))
            sharing = network.shares[leaves]
            total -= np.bincount(text[sharing], np.log(network.mass[leaves[sharing]]), minlength=len(batch))
            ends = np.cumsum(np.bincount(text[sharing], minlength=len(batch)))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"],
                "n_words": np.bincount(text, minlength=len(batch)),
                "fit": total,
                "sharing": pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), words[sharing]),
            })

    fits = docs.mapInArrow(score, "doc_id bigint, n_words bigint, fit double, sharing array<bigint>")
    fits = written_table(fits.withColumn("row", F.monotonically_increasing_id()))
    # Words that share a leaf: their counts come from the table of all words.
    known = fits.select("row", F.explode("sharing").alias("word")).join(counts, "word")
    shares = known.groupBy("row").agg(F.sum(F.log("n")).alias("share"))
    total = F.col("fit") + F.coalesce("share", F.lit(0.0))
    return fits.join(shares, "row", "left").select(
        "doc_id", "n_words", total.alias("log_likelihood"), (total / F.nullif("n_words", F.lit(0))).alias("per_word")
    )
