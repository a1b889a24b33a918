"""Packing of tokenized documents into training windows of several lengths.

Documents are cut into pieces of at most one full window, and each piece is
routed to the tier of its length: windows of 4096, 2048, 1024, ... tokens.
Tiers are packed from long to short.  The gap that a piece leaves in its window
is filled with the longest pieces of shorter tiers that fit, and what then
remains is filled by cutting one more piece, so a window is exactly as long as
its tier says and needs no padding.  Windows of one length are dealt to training
steps so that the steps hold equally many tokens and nearly equal attention
cost (the sum of squared piece lengths).

The work is one pass without a shuffle: a task tokenizes the documents of its
partition and packs them in blocks of bounded size.  Window and step ids hold
the partition number, so a task that runs again gives the same ids.
"""

from __future__ import annotations

import json
import os
import struct
from bisect import bisect_right, insort
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECES = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, window int, step_id bigint"
)

# Tokens of one packing block, and words whose ids a task keeps at a time.
BLOCK_TOKENS = 2_000_000
CACHED_WORDS = 600_000


@lru_cache(maxsize=1)
def word_encoder(path: str) -> Callable[[str], bytes]:
    """Text to token ids (little-endian unsigned 32-bit) by the tokenizer file ``path``.

    For tokenizers that first keep the matches of a pattern and drop white
    space, so that the ids of a text are those of its words.  Each distinct word
    is split once, and each distinct match goes through the vocabulary once.
    """
    import regex
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    # Added tokens may hold anything, and pattern engines disagree on which control
    # characters are white space: texts with either take the tokenizer's own path.
    added = [regex.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()]
    unusual = regex.compile("|".join([r"[\x00-\x08\x0e-\x1f\x7f]", *added])).search
    normalize = tokenizer.normalizer.normalize_str
    printable = "".join(map(chr, range(33, 127)))
    lowers = normalize(printable) == printable.lower()
    steps = json.loads(tokenizer.to_str())["pre_tokenizer"]["pretokenizers"]
    matches = regex.compile(steps[0]["pattern"]["Regex"]).findall

    class Pieces(dict):
        def __missing__(self, piece: str) -> bytes:
            coded = [piece] if piece.isascii() else [p for p, _ in tokenizer.pre_tokenizer.pre_tokenize_str(piece)]
            self[piece] = out = _uint32([t.id for p in coded for t in tokenizer.model.tokenize(p)])
            return out

    class Words(dict):
        def __missing__(self, word: str) -> bytes:
            plain = word.lower() if lowers and word.isascii() else normalize(word)
            self[word] = out = b"".join([pieces[p] for p in matches(plain)])
            return out

    pieces, words = Pieces(), Words()

    def encode(text: str) -> bytes:
        if len(words) > CACHED_WORDS:
            words.clear()
            pieces.clear()
        if unusual(text):
            return _uint32(tokenizer.encode(text, add_special_tokens=False).ids)
        return b"".join(map(words.__getitem__, text.split(" ")))

    return encode


def _uint32(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def pack_lengths(lengths: list[int], window: int) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """Windows for documents of the given token counts: ``(size, [(document, start, length)])``.

    ``window`` is a power of two.  Every token lies in exactly one piece and
    every window is full.
    """
    out = []
    pool: list[tuple[int, int, int]] = []  # (length, document, start), shortest first
    for d, n in enumerate(lengths):
        full = n - n % window
        out += [(window, [(d, s, window)]) for s in range(0, full, window)]
        if n > full:
            pool.append((n - full, d, full))
    pool.sort()
    left = sum(p[0] for p in pool)
    while pool:
        length, d, start = pool.pop()
        size = 1 << (length - 1).bit_length()
        if left < size:  # the last tokens of the block: the largest window they fill
            size = 1 << (left.bit_length() - 1)
        left -= size
        pieces, gap = [], size
        while True:
            used = min(length, gap)
            pieces.append((d, start, used))
            gap -= used
            if used < length:
                insort(pool, (length - used, d, start + used))
            if not gap:
                break
            k = bisect_right(pool, (gap, len(lengths), 0))
            length, d, start = pool.pop(max(k - 1, 0))
        out.append((size, pieces))
    return out


def balanced_steps(windows: list[tuple[int, list]], step_tokens: int) -> list[int]:
    """The step of each window: windows of one length, dealt by falling attention cost."""
    steps, first = [0] * len(windows), 0
    for size in sorted({w[0] for w in windows}, reverse=True):
        own = [i for i, w in enumerate(windows) if w[0] == size]
        own.sort(key=lambda i: (-sum(p[2] ** 2 for p in windows[i][1]), i))
        n = -(-len(own) * size // step_tokens)
        for k, i in enumerate(own):
            lap, at = divmod(k, n)
            steps[i] = first + (at if lap % 2 == 0 else n - 1 - at)
        first += n
    return steps


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    window: int = 4096,
    end_id: int = 2,
    step_tokens: int = 65_536,
) -> DataFrame:
    """One row per piece of every document of ``docs(doc_id, text)``.

    A document is the token ids of its text (NULL: empty) and ``end_id``.  ``ids``
    holds a piece's ids as little-endian unsigned 32-bit numbers; ``start`` is
    its place in the document, ``offset`` its place in the window
    ``sequence_id`` of ``window`` tokens, and ``step_id`` the window's training step.
    Repeated rows are packed like any others; an empty table gives no rows.
    ``tokenizer_path`` defaults to ``word_bpe_49k.json`` in the folder that
    ``TOKENIZER_DIR`` names in the tasks' environment.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        encode, end = word_encoder(path), _uint32([end_id])
        base = TaskContext.get().partitionId() << 33
        ids, coded, held, windows_out, steps_out = [], [], 0, 0, 0

        def block() -> pa.RecordBatch:
            nonlocal windows_out, steps_out
            windows = pack_lengths([len(c) // 4 for c in coded], window)
            steps = balanced_steps(windows, step_tokens)
            rows = []
            for w, ((size, pieces), step) in enumerate(zip(windows, steps, strict=True)):
                at = 0
                for d, start, n in pieces:
                    part = coded[d][4 * start : 4 * (start + n)]
                    rows.append((ids[d], start, n, part, len(coded[d]) // 4,
                                 base + windows_out + w, at, size, base + steps_out + step))
                    at += n
            windows_out += len(windows)
            steps_out += max(steps) + 1
            types = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3 + [pa.int32(), pa.int64()]
            names = [c.split()[0] for c in PIECES.split(", ")]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)], names
            )

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids.append(doc_id)
                coded.append(encode(text.as_py() or "") + end)
                held += len(coded[-1]) // 4
                if held >= BLOCK_TOKENS:
                    yield block()
                    ids, coded, held = [], [], 0
        if coded:
            yield block()

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        pack, PIECES
    )
