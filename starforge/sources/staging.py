"""Staging of landed arrival record files into one typed table.

Landed files are read in parallel with the declared record schema (missing
columns become NULL, extra columns are ignored), missing values are made
uniform, and the result is written as Parquet for the builders.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.sources.tables import ARRIVAL_RECORD_SCHEMA, read_arrival_records

# Text made only of these characters is a missing value.
_BLANK = r"^[ \t\r\n]*$"


def uniform_missing(df: DataFrame) -> DataFrame:
    """NaN doubles and blank strings (only spaces, tabs, CR, LF) become NULL.

    Every other value, including inner and edge spaces, stays unchanged.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c)
        elif isinstance(f.dataType, T.StringType):
            c = F.when(~F.regexp_like(c, F.lit(_BLANK)), c)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def stage_arrival_records(
    spark: SparkSession, landed: str | Iterable[str], output_path: str | None = None
) -> DataFrame:
    """Typed staging rows of the landed files, one per landed row.

    When ``output_path`` is given the staging table is written there as
    Parquet and returned as read back.
    """
    staged = uniform_missing(read_arrival_records(spark, landed))
    if output_path is None:
        return staged
    staged.write.mode("overwrite").parquet(output_path)
    return spark.read.schema(ARRIVAL_RECORD_SCHEMA).parquet(output_path)
