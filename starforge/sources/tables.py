"""Readers for the raw input tables.

Raw inputs arrive as Parquet tables (one folder or file per table).  The
arrival records have a declared schema: landed files are read with it, so a
column missing from one file is NULL for its rows and an extra column is
ignored, and many files are read in parallel as one scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The six raw inputs of the warehouse.
RAW_TABLES = (
    "arrival_records",
    "city_temperatures",
    "city_demographics",
    "airport_codes",
    "codebook_texts",
    "code_pages",
)

_D = T.DoubleType()
_S = T.StringType()

# Declared columns of a landed arrival record: 28 record columns plus the
# landing file name and the landing time.
ARRIVAL_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("cicid", _D),
        T.StructField("i94yr", _D),
        T.StructField("i94mon", _D),
        T.StructField("i94cit", _D),
        T.StructField("i94res", _D),
        T.StructField("i94port", _S),
        T.StructField("arrdate", _D),
        T.StructField("i94mode", _D),
        T.StructField("i94addr", _S),
        T.StructField("depdate", _D),
        T.StructField("i94bir", _D),
        T.StructField("i94visa", _D),
        T.StructField("count", _D),
        T.StructField("dtadfile", _S),
        T.StructField("visapost", _S),
        T.StructField("occup", _S),
        T.StructField("entdepa", _S),
        T.StructField("entdepd", _S),
        T.StructField("entdepu", _S),
        T.StructField("matflag", _S),
        T.StructField("biryear", _D),
        T.StructField("dtaddto", _S),
        T.StructField("gender", _S),
        T.StructField("insnum", _S),
        T.StructField("airline", _S),
        T.StructField("admnum", _D),
        T.StructField("fltno", _S),
        T.StructField("visatype", _S),
        T.StructField("source_file", _S),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

ARRIVAL_COLUMNS = tuple(f.name for f in ARRIVAL_RECORD_SCHEMA.fields)

# Double-typed record columns, in record order.
ARRIVAL_DOUBLE_COLUMNS = tuple(
    f.name for f in ARRIVAL_RECORD_SCHEMA.fields if isinstance(f.dataType, T.DoubleType)
)


def table_path(data_dir: str, name: str) -> str:
    """Location of raw table ``name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``data_dir`` as stored."""
    return spark.read.parquet(table_path(data_dir, name))


def read_arrival_records(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Read landed arrival record files with the declared schema.

    ``paths`` may be one path (file, folder or glob) or many; all are read as
    one parallel scan.
    """
    if isinstance(paths, str):
        paths = [paths]
    return spark.read.schema(ARRIVAL_RECORD_SCHEMA).parquet(*list(paths))


def arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The arrival records of ``data_dir`` with their declared schema."""
    return read_arrival_records(spark, table_path(data_dir, "arrival_records"))
