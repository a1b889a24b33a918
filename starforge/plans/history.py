"""The history of arrival records: every version, with the period in which it was the known one.

Records land again when something about them changes, and not always in order.  A version is
valid from its landing to the next landing of the same record id, so a report can be
repeated as the data stood at any moment: ``records_as_of``.

A stored history is split by the month in which versions ended.  Reading it as of a moment
skips all months before, and a landed file rewrites only what it touches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.functions import utc_date
from starforge.sources.tables import ARRIVAL_COLUMNS, ARRIVAL_RECORD_SCHEMA

LANDED_AT = "ingested_at"
VERSION_COLUMNS = tuple(c for c in ARRIVAL_COLUMNS if c != LANDED_AT)

# The month in which a version ended, as a partition of the stored table.
_ENDED = "ended_month"
_CURRENT = "current"

_STORED = T.StructType(
    [
        *(f for f in ARRIVAL_RECORD_SCHEMA.fields if f.name != LANDED_AT),
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("valid_to", T.TimestampType()),
        T.StructField("is_current", T.BooleanType()),
        T.StructField(_ENDED, T.StringType()),
    ]
)


def record_history(landed: DataFrame) -> DataFrame:
    """Every version of the records of ``landed``, with ``valid_from``, ``valid_to`` and ``is_current``.

    Rows that repeat in all columns are one version.  ``valid_to`` is the next later landing of the
    record id, NULL for its last one; versions that landed at the same moment share their
    period.  The order in which rows landed does not matter.
    """
    # One shuffle serves both the removal of repeats and the periods.  It goes by a hash of the record
    # id, since windows over a floating-point column don't make use of rows that are spread by it.
    rows = landed.select(F.xxhash64("cicid").alias("_spread"), *ARRIVAL_COLUMNS)
    versions = rows.repartition("_spread").dropDuplicates()
    latest_first = Window.partitionBy("_spread", "cicid").orderBy(F.desc(LANDED_AT))
    before = F.lag(LANDED_AT).over(latest_first)
    return (
        versions.withColumn("_next", F.when(before > F.col(LANDED_AT), before))
        .withColumn("valid_to", F.last("_next", ignorenulls=True).over(latest_first.rowsBetween(Window.unboundedPreceding, 0)))
        .select(*VERSION_COLUMNS, F.col(LANDED_AT).alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"))
    )


def extend_history(history: DataFrame, landed: DataFrame) -> DataFrame:
    """``history`` with the rows of ``landed``, as if all had been there from the start.

    Rows may land late, before versions that are known already; they then split a period.
    Only record ids that ``landed`` has are worked out anew.
    """
    touched = landed.select("cicid").distinct()
    known = history.withColumnRenamed("valid_from", LANDED_AT).select(*ARRIVAL_COLUMNS)
    renewed = record_history(known.join(touched, "cicid", "left_semi").unionByName(landed.select(*ARRIVAL_COLUMNS)))
    return history.join(touched, "cicid", "left_anti").select(*renewed.columns).unionByName(renewed)


def _ended_month(ended: Column) -> Column:
    return F.coalesce(F.date_format(utc_date(ended), "yyyy-MM"), F.lit(_CURRENT))


def store_history(history: DataFrame, path: str) -> None:
    """Write ``history`` to the new folder ``path``, split by the month in which versions ended.

    Each task writes one file for every month that it has versions of.  The history comes
    spread by record id, so whole rows need not be shuffled again for that.
    """
    ended = history.withColumn(_ENDED, _ended_month(F.col("valid_to")))
    ended.sortWithinPartitions(_ENDED, "valid_from").write.partitionBy(_ENDED).parquet(path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The history stored at ``path``."""
    return spark.read.schema(_STORED).parquet(path).drop(_ENDED)


def records_as_of(spark: SparkSession, path: str, moment: dt.datetime) -> DataFrame:
    """The records as they were known at ``moment`` (with a time zone), from the history stored at ``path``.

    Only the months that had not ended at ``moment`` are read.
    """
    at = F.timestamp_micros(F.lit(round(moment.timestamp() * 1_000_000)))
    month = moment.astimezone(dt.timezone.utc).strftime("%Y-%m")
    stored = spark.read.schema(_STORED).parquet(path).where((F.col(_ENDED) >= month) | (F.col(_ENDED) == _CURRENT))
    known = stored.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
    return known.drop(_ENDED)
