"""Secret scans that link the parts of one credential.

Some parts are secret by their form alone: an assignment to a telling name, an
access key id, a long hexadecimal string.  Others are weak candidates: an
account name, an endpoint or an opaque string means nothing by itself.  A weak
candidate is reported only where complementary parts stand near it: an opaque
string beside an identifier, or an identifier and an endpoint beside a secret.

Tasks find the parts of each text; Spark then joins the intervals of parts.
Parts meet in scopes, stretches of fixed length, and each also goes to the
next scope, so two parts within reach share a scope.  The parts of one scope
are few, whatever the length of the text, so the join grows with the text and
a text full of parts is spread over many scopes.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.session import reliable_checkpoint

# Code points between parts that still belong to one credential.
SCOPE = 400

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
_ASSIGN_WORDS = ("passw", "secret", "token", "api")

#: Parts that are reported by themselves: kind, pattern, group that must be long enough, its length.
BASE = (
    ("assign", _ASSIGN, 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]{32,}"), 0, 32),
)

#: Weak candidates: kind, role, pattern, a text that every match holds (or None).
WEAK = (
    ("account", "identifier",
     re.compile(r"""(?:user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?[\w.@-]{3,}""", re.I | re.A), ("=", ":")),
    ("endpoint", "endpoint",
     re.compile(r"""\b(?:[a-z][a-z0-9+]{1,15}://[^\s"'<>]{4,}|(?:\d{1,3}\.){3}\d{1,3}:\d{2,5})""", re.A), ("://", ":")),
    ("opaque", "secret",
     re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[a-z+/_=-]*[A-Z0-9])(?=[A-Z0-9+/_=-]*[a-z])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{20,}"), None),
)
_ROLES = {"assign": "secret", "access": "identifier", "hex": "secret"} | {w[0]: w[1] for w in WEAK}


_LONG_RUN = re.compile(r"[A-Za-z0-9+/_=-]{20}")
_PART = "struct<kind:string,start:int,end:int>"


def _base_parts(text: str) -> list[tuple[str, int, int]]:
    found, lowered = [], text.lower()
    for order, (kind, pattern, group, least) in enumerate(BASE):
        if kind == "assign" and not any(w in lowered for w in _ASSIGN_WORDS):
            continue
        if kind == "access" and "AKIA" not in text:
            continue
        found += [
            (m.start(), order, kind, m.end())
            for m in pattern.finditer(text)
            if len(m[group]) >= least
        ]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def _weak_parts(text: str, base: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    # Parts of different kinds can overlap: ``ends`` has the furthest end so far.
    found, starts = [], [start for _, start, _ in base]
    ends = list(accumulate((end for _, _, end in base), max))
    for kind, _, pattern, needs in WEAK:
        if needs is None and not _LONG_RUN.search(text) or needs and not any(n in text for n in needs):
            continue
        at = 0
        for m in pattern.finditer(text):
            # Both lists go from left to right, so parts that end before this match are done with.
            while at < len(ends) and ends[at] <= m.start():
                at += 1
            if at == len(ends) or m.end() <= starts[at]:
                found.append((kind, m.start(), m.end()))
    return found


def find_parts(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_assign, n_access, n_hex, base_sha256, base, weak)`` per row of ``docs``."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                base = _base_parts(text or "")
                listed = ",".join(f"{k}:{s}:{e}" for k, s, e in base)
                kinds = [k for k, _, _ in base]
                rows.append((doc_id, *(kinds.count(k) for k, *_ in BASE),
                             hashlib.sha256(listed.encode()).hexdigest(), base, _weak_parts(text or "", base)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "base", "weak"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInPandas(
        scan,
        "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, "
        f"base array<{_PART}>, weak array<{_PART}>",
    )


def link_parts(parts: DataFrame) -> DataFrame:
    """``(doc_id, text_key, kind, start, end)``: the weak candidates with complementary parts near.

    ``parts`` has those columns and ``weak``.  An opaque string needs an
    identifier, an account name needs a secret, and an endpoint needs both.
    """
    role = F.create_map(*[F.lit(x) for pair in _ROLES.items() for x in pair])[F.col("kind")]
    end_scope = F.floor(F.col("end") / SCOPE)
    # The earlier part also goes to the next scope, the later one stays in its own.
    early = parts.select(
        "doc_id", "text_key", F.explode(F.array(end_scope, end_scope + 1)).alias("scope"),
        F.struct("kind", "start", "end", "weak", role.alias("role")).alias("a"),
    )
    late = parts.select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.floor(F.col("start") / SCOPE).alias("_scope"),
        F.struct("kind", "start", "end", "weak", role.alias("role")).alias("b"),
    )
    same = (
        F.col("doc_id").eqNullSafe(F.col("_id"))
        & (F.col("text_key") == F.col("_key"))
        & (F.col("scope") == F.col("_scope"))
    )
    near = early.join(late, same).where(
        (F.col("b.start") >= F.col("a.end"))
        & (F.col("b.start") - F.col("a.end") <= SCOPE)
        & (F.col("a.role") != F.col("b.role"))
        & (F.col("a.weak") | F.col("b.weak"))
    )
    both = F.array(
        F.struct(F.col("a").alias("part"), F.col("b.role").alias("other")),
        F.struct(F.col("b").alias("part"), F.col("a.role").alias("other")),
    )
    has = lambda r: F.max((F.col("other") == r).cast("int")) == 1
    linked = (
        near.select("doc_id", "text_key", F.explode(both).alias("link"))
        .select("doc_id", "text_key", "link.part.*", "link.other")
        .where("weak")
        .groupBy("doc_id", "text_key", "kind", "start", "end", "role")
        .agg(has("identifier").alias("identifier"), has("secret").alias("secret"))
    )
    needed = (
        F.when(F.col("role") == "secret", F.col("identifier"))
        .when(F.col("role") == "identifier", F.col("secret"))
        .otherwise(F.col("identifier") & F.col("secret"))
    )
    return linked.where(needed).select("doc_id", "text_key", "kind", "start", "end")


def scan_secrets(docs: DataFrame) -> DataFrame:
    """The secrets of every row of ``docs(doc_id, text)``.

    Returns ``(doc_id, n_assign, n_access, n_hex, base_sha256, spans)``: the number
    of parts of each kind that stand by themselves, a digest of their places, and
    all places, linked candidates included, as ``array<struct<start, kind, end>>``
    in code points, ends exclusive, by start.  NULL and empty texts have none;
    repeated rows are reported each.
    """
    found = reliable_checkpoint(
        find_parts(docs).withColumn("text_key", F.xxhash64("base", "weak"))
    )
    candidates = found.where(F.size("weak") > 0).dropDuplicates(["doc_id", "text_key"])
    part = lambda column, weak: candidates.select(
        "doc_id", "text_key", F.explode(column).alias("p"), F.lit(weak).alias("weak")
    ).select("doc_id", "text_key", "p.*", "weak")
    linked = (
        link_parts(part("base", False).unionByName(part("weak", True)))
        .groupBy("doc_id", "text_key")
        .agg(F.collect_list(F.struct("kind", "start", "end")).alias("linked"))
        .select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "linked")
    )
    order = F.array(*[F.lit(k) for k in _ROLES])
    placed = lambda p: F.struct(
        p["start"].alias("start"), F.array_position(order, p["kind"]).alias("order"),
        p["kind"].alias("kind"), p["end"].alias("end"),
    )
    spans = F.array_sort(
        F.transform(F.concat("base", F.coalesce("linked", F.expr("cast(array() as " + f"array<{_PART}>)"))), placed)
    )
    return found.join(
        linked, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left"
    ).select(
        "doc_id", "n_assign", "n_access", "n_hex", "base_sha256",
        F.transform(spans, lambda p: p.dropFields("order")).alias("spans"),
    )
