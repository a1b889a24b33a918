"""Lookups: decoding codes into labels and finding dimension ids.

Lookup tables (code lists, codebook labels, dimensions) are joined onto large
record tables.  Spark broadcasts a lookup when its size in bytes allows it, also at run
time; otherwise the join shuffles, and Spark splits skewed keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def decode_labels(
    df: DataFrame,
    code_col: str | Column,
    labels: DataFrame,
    label_col: str,
    keep_unknown: bool = True,
) -> DataFrame:
    """Add ``label_col``: the label of the code in ``labels(code, label)``.

    An unlisted code is its own label when ``keep_unknown`` (otherwise NULL);
    a NULL code gives a NULL label.  ``labels`` must have one row per code.
    """
    code = F.col(code_col) if isinstance(code_col, str) else code_col
    tag = f"_code_for_{label_col}"
    lookup = labels.select(F.col("code").alias(tag), F.col("label").alias(f"_label_{label_col}"))
    joined = df.join(lookup, code == F.col(tag), "left")
    label = F.col(f"_label_{label_col}")
    if keep_unknown:
        label = F.coalesce(label, code)
    return joined.withColumn(label_col, label).drop(tag, f"_label_{label_col}")


def lookup_ids(
    df: DataFrame,
    keys: Sequence[tuple[Column, str]],
    dimension: DataFrame,
    id_col: str,
    null_safe: bool = True,
) -> DataFrame:
    """Add ``id_col`` from ``dimension`` matched on ``keys``.

    ``keys`` pairs an expression over ``df`` with the dimension column it must
    equal.  With ``null_safe`` NULL matches NULL, as dimensions of observed
    combinations keep tuples with missing parts.  The dimension must have one
    row per key tuple, so the row count of ``df`` never changes.
    """
    dim = dimension.select(
        *[F.col(c).alias(f"_dim_{c}") for _, c in keys], F.col(id_col).alias(f"_dim_{id_col}")
    )
    cond = None
    for expr, c in keys:
        other = F.col(f"_dim_{c}")
        term = expr.eqNullSafe(other) if null_safe else expr == other
        cond = term if cond is None else cond & term
    joined = df.join(dim, cond, "left")
    return joined.withColumn(id_col, F.col(f"_dim_{id_col}")).drop(
        *[f"_dim_{c}" for _, c in keys], f"_dim_{id_col}"
    )
