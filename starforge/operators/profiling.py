"""Profiles of raw tables: counts, schemas, text lengths, NULLs and extremes.

Each profile reads a table once with one aggregate over all its columns and
unpivots the single result row with ``inline``; only schemas (metadata) are
read on the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _union(parts: list[DataFrame]) -> DataFrame:
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def string_length_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Shortest and longest value of every string column, in code points.

    Columns are chosen by type.  Returns ``(table_name, column_name,
    min_length, max_length)``; an all-NULL column has NULL lengths.
    """
    parts = []
    for name, df in tables.items():
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        if not columns:
            continue
        stats = F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.min(F.length(F.col(c))).cast("int").alias("min_length"),
                    F.max(F.length(F.col(c))).cast("int").alias("max_length"),
                )
                for c in columns
            ]
        )
        parts.append(df.agg(stats.alias("s")).select(F.lit(name).alias("table_name"), F.inline("s")))
    if not parts:
        spark = next(iter(tables.values())).sparkSession
        return spark.createDataFrame(
            [], "table_name string, column_name string, min_length int, max_length int"
        )
    return _union(parts)


def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count and schema: ``(table_name, column_name, ordinal, data_type, row_count)``."""
    spark = next(iter(tables.values())).sparkSession
    schema_rows = [
        (name, f.name, i + 1, f.dataType.simpleString())
        for name, df in tables.items()
        for i, f in enumerate(df.schema.fields)
    ]
    schemas = spark.createDataFrame(
        schema_rows, "table_name string, column_name string, ordinal int, data_type string"
    )
    counts = _union(
        [
            df.agg(F.count("*").alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"
            )
            for name, df in tables.items()
        ]
    )
    return schemas.join(counts, "table_name").select(
        "table_name", "column_name", "ordinal", "data_type", "row_count"
    )


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NULLs per column: ``(table_name, column_name, null_count, row_count, null_share)``.

    NaN, empty text and the text ``NA`` are values, not NULLs.
    """
    parts = []
    for name, df in tables.items():
        stats = F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.count_if(F.col(c).isNull()).cast("bigint").alias("null_count"),
                )
                for c in df.columns
            ]
        )
        parts.append(
            df.agg(stats.alias("s"), F.count("*").alias("row_count")).select(
                F.lit(name).alias("table_name"), F.inline("s"), "row_count"
            )
        )
    return _union(parts).select(
        "table_name",
        "column_name",
        "null_count",
        "row_count",
        F.when(F.col("row_count") > 0, F.col("null_count") / F.col("row_count")).alias(
            "null_share"
        ),
    )


def min_max_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Least and greatest value and non-NULL count of numeric columns, in one pass.

    NaN ranks above every number, as in Spark's ordering.  Returns
    ``(column_name, min_value, max_value, non_null)``.
    """
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    stats = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.min(c).cast("double").alias("min_value"),
                F.max(c).cast("double").alias("max_value"),
                F.count(c).cast("bigint").alias("non_null"),
            )
            for c in columns
        ]
    )
    return df.agg(stats.alias("s")).select(F.inline("s"))


def population_extremes(city_demographics: DataFrame) -> DataFrame:
    """The least and the most populous city, ties to the smaller city, then state.

    A city is the set of rows equal in ``city`` and ``state``; its population
    is the largest whole number its rows give.
    """
    population = F.col("total_population").try_cast("double")
    population = F.when(population == F.floor(population), population.try_cast("bigint"))
    cities = (
        city_demographics.groupBy("city", "state")
        .agg(F.max(population).alias("total_population"))
        .where(F.col("total_population").isNotNull())
    )
    smallest = cities.orderBy(
        F.asc("total_population"), F.asc("city"), F.asc("state")
    ).limit(1)
    largest = cities.orderBy(F.desc("total_population"), F.asc("city"), F.asc("state")).limit(1)
    return smallest.select(F.lit("smallest").alias("extreme"), "city", "state", "total_population").unionByName(
        largest.select(F.lit("largest").alias("extreme"), "city", "state", "total_population")
    )


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows, unchanged (all rows when there are fewer)."""
    return df.limit(n)
