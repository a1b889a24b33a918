"""Travellers: arrival records linked through shared person and admission numbers.

Two record ids belong to one traveller when any of their rows share an INS
number made only of digits, or share an admission number; the relation is
taken transitively with ``connected_components``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.linkage import connected_components


def traveller_edges(arrivals: DataFrame) -> DataFrame:
    """``(node, link)``: each record id with each identifier it carries."""
    person = F.when(
        F.regexp_like(F.col("insnum"), F.lit(r"\A[0-9]+\z")), F.concat(F.lit("ins:"), F.col("insnum"))
    )
    admission = F.when(
        F.col("admnum").isNotNull(), F.concat(F.lit("adm:"), F.col("admnum").cast("string"))
    )
    ids = arrivals.select(
        F.col("cicid").alias("node"), F.explode(F.array(person, admission)).alias("link")
    )
    return ids.where(F.col("link").isNotNull())


def link_travellers(arrivals: DataFrame) -> DataFrame:
    """``(cicid, traveller_id, group_size)`` for every distinct record id.

    ``traveller_id`` is the least record id of the traveller's group and
    ``group_size`` the number of record ids in it (1 when unlinked).
    """
    nodes = arrivals.select(F.col("cicid").alias("node")).where(F.col("node").isNotNull())
    labels = connected_components(traveller_edges(arrivals), nodes)
    sizes = labels.groupBy("component").agg(F.count("*").alias("group_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("cicid"),
        F.col("component").alias("traveller_id"),
        F.col("group_size").cast("bigint").alias("group_size"),
    )


def visit_frequency(linked: DataFrame) -> DataFrame:
    """Travellers per group size: ``(group_size, travellers, records, share)``."""
    groups = linked.select("traveller_id", "group_size").distinct()
    per_size = groups.groupBy("group_size").agg(F.count("*").alias("travellers"))
    total = F.sum("travellers").over(Window.partitionBy())
    return per_size.select(
        "group_size",
        "travellers",
        (F.col("travellers") * F.col("group_size")).alias("records"),
        (F.col("travellers") / total).alias("share"),
    )
