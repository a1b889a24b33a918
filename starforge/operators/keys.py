"""Dense surrogate keys that are identical on every run and need no single task.

``row_number().over(Window.orderBy(...))`` moves a whole table into one
partition.  ``assign_dense_ids`` gives the same numbers 1..N with a
distributed plan instead:

1. range-partition the rows by the ordering columns and sort each partition,
   so partition ``p`` holds a contiguous slice of the global order;
2. tag every row with ``monotonically_increasing_id()``, which encodes the
   partition index in the upper bits and the row's position within its
   partition in the lower 33 bits;
3. checkpoint reliably, so the sampled range bounds and the tags are fixed for
   every later use, even after executor loss;
4. count rows per partition (one small row per partition), turn the counts
   into offsets, and add ``offset + position + 1``.

The only data that meets in one place is one count per partition.  Because
the order is total over distinct rows, the ids depend only on the data, never
on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.session import reliable_checkpoint

_POSITION_BITS = 33


def _order_exprs(order_by: Sequence[str | Column]) -> list[Column]:
    exprs = []
    for c in order_by:
        exprs.append(F.col(c).asc_nulls_first() if isinstance(c, str) else c)
    return exprs


def assign_dense_ids(
    df: DataFrame,
    order_by: Sequence[str | Column],
    id_col: str,
    id_type: str = "int",
    start: int = 1,
) -> DataFrame:
    """Number the rows of ``df`` ``start``, ``start + 1``, ... in ``order_by`` order.

    Strings order by Unicode code point and NULLs come first unless ``order_by``
    gives explicit orderings.  Rows that tie on every ordering column get
    distinct but arbitrary numbers, so order by a key that is unique.
    """
    exprs = _order_exprs(order_by)
    tagged = (
        df.repartitionByRange(*exprs)
        .sortWithinPartitions(*exprs)
        .withColumn("_row_tag", F.monotonically_increasing_id())
    )
    tagged = reliable_checkpoint(tagged)
    part = F.shiftright(F.col("_row_tag"), _POSITION_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows"))
    # One row per partition: a bounded table, so a single-partition window
    # and a broadcast join are safe here.
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_rows").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    position = F.col("_row_tag").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    numbered = tagged.join(F.broadcast(offsets), part == F.col("_part")).withColumn(
        id_col, (F.col("_offset") + position + F.lit(start)).cast(id_type)
    )
    return numbered.drop("_row_tag", "_part", "_offset")
