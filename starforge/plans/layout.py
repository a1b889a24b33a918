"""A file layout that lets readers skip most files, whichever of two columns they filter on.

Parquet readers skip a file if the value asked for lies outside the file's range.  Sorting by one column
makes its ranges narrow and leaves those of the other as wide as the table.  Here the table is cut into
stripes along the first column, and each stripe into files along the second, so both ranges are narrow.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FILES = 64


def _file_numbers(rows: DataFrame, first: str, second: str, files: int) -> DataFrame:
    """``(first, second, begin, n, total)``: where the rows of each pair of values stand in the layout.

    There is one row per pair of values, not per row of the table, so a single task can order them.
    """
    pairs = rows.groupBy(first, second).agg(F.count("*").alias("n"))
    everything = Window.partitionBy()
    before = lambda *order: F.coalesce(F.sum("n").over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    stripes = max(round(math.sqrt(files)), 1)
    striped = pairs.withColumn("total", F.sum("n").over(everything)).withColumn(
        "stripe", F.floor((before(first, second) + F.col("n") / 2) * stripes / F.col("total"))
    )
    return striped.withColumn("begin", before("stripe", second, first)).drop("stripe")


def write_for_two_filters(rows: DataFrame, path: str, first: str, second: str, files: int = FILES) -> None:
    """Write ``rows`` to the new folder ``path`` as ``files`` files with narrow ranges of ``first`` and ``second``.

    Files hold about equally many rows.  Rows with a pair of values that is frequent enough to fill files
    of its own are dealt over these by a hash of the row.
    """
    places = _file_numbers(rows, first, second, files).select(
        F.col(first).alias("_first"), F.col(second).alias("_second"), "begin", "n", "total"
    )
    share = F.pmod(F.xxhash64(*rows.columns), F.lit(1 << 30)) / (1 << 30)
    number = F.floor((F.col("begin") + share * F.col("n")) * files / F.col("total")).cast("int")
    placed = rows.join(places, rows[first].eqNullSafe(F.col("_first")) & rows[second].eqNullSafe(F.col("_second")))
    numbered = placed.select(*[rows[c] for c in rows.columns], F.least(number, F.lit(files - 1)).alias("_file"))
    numbered.repartitionById(files, "_file").drop("_file").write.parquet(path)


def files_per_value(stored: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """``(filter_column, filter_value, fact_rows, files_read)`` for every value of ``columns`` in a stored table.

    ``files_read`` counts the files whose range of the column includes the value.
    """
    out = None
    for column in columns:
        rows = stored.select(F.col(column).alias("value"), F.col("_metadata.file_path").alias("file")).where("value is not null")
        # One row per file.
        ranges = rows.groupBy("file").agg(F.min("value").alias("least"), F.max("value").alias("most"))
        values = rows.groupBy("value").agg(F.count("*").alias("fact_rows"))
        read = values.join(F.broadcast(ranges), F.col("value").between(F.col("least"), F.col("most"))).groupBy("value", "fact_rows")
        part = read.agg(F.count("*").alias("files_read")).select(
            F.lit(column).alias("filter_column"), F.col("value").cast("string").alias("filter_value"), "fact_rows", "files_read"
        )
        out = part if out is None else out.unionByName(part)
    return out
