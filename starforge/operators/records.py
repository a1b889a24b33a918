"""Operators over landed records: latest versions and distinct-record counts.

Records land more than once: exact replays, and restatements of a record
with later values.  Analyses either count a record id once per group, or use
its latest landed version.  Both are hash aggregations with map-side partial
aggregation, so a record id never meets all its copies in one task beyond its
own few rows, and a hot group (a port with a tenth of all rows) is spread
over the shuffle by the record id in the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_rows(
    df: DataFrame,
    key: str = "cicid",
    order_by: Sequence[str] = ("ingested_at",),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``key``: its row with the greatest ``order_by`` tuple.

    Returns ``key`` plus ``columns`` (default: all other columns).  Rows that
    tie on ``order_by`` are decided by their values (greatest first, NULL
    lowest), so the choice is the same on every run.
    """
    cols = [c for c in (columns or df.columns) if c != key]
    ranked = F.struct(
        F.struct(*order_by).alias("o"), F.struct(*[F.col(c) for c in cols]).alias("v")
    )
    return (
        df.groupBy(key)
        .agg(F.max(ranked).alias("_latest"))
        .select(key, *[F.col(f"_latest.v.{c}").alias(c) for c in cols])
    )


def distinct_count(
    df: DataFrame,
    group_by: Sequence[str | Column],
    counted: str = "cicid",
    alias: str = "arrivals",
) -> DataFrame:
    """Number of distinct ``counted`` values per group.

    Planned as an aggregation on ``(group, counted)`` followed by a count per
    group, both with partial aggregation before their shuffles.
    """
    return df.groupBy(*group_by).agg(F.count_distinct(counted).alias(alias))
