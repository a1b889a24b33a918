"""Arrival figures per port and month, kept right while records land and land again.

A record that lands with new values takes its old ones out of the figures and puts the new ones
in.  So a landed file costs as much as it changes; nothing that stands is counted again.

Two tables hold the state, with one folder per micro-batch:

* ``changes`` -- for each record id and landed file that changed it, the version before and after;
* ``figures`` -- the figures of the ports and months that a file changed, as they stand after it.

A batch reads only folders of earlier batches and replaces its own, so a replayed batch changes
nothing, and neither does a file that lands twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions import sas_date
from starforge.streaming.landing import batch_path, read_batches, run_available

FIGURES = ("arrivals", "departed", "stay_days")


def _versions(rows: DataFrame) -> DataFrame:
    """``(cicid, source_file, version)``; the greater version is the later one."""
    version = F.struct(
        "ingested_at", "source_file", sas_date("arrdate").alias("arrival"), sas_date("depdate").alias("departure"), "i94port"
    )
    return rows.select("cicid", "source_file", version.alias("version"))


def version_changes(rows: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """``(cicid, source_file, before, after)``: how each file of ``rows`` changes the latest versions.

    ``earlier`` has the changes up to now.  Files apply in the order of their names.
    """
    # One shuffle serves both the latest version of each file and the steps between files.  It goes by a
    # hash of the record id, since windows over a floating-point column don't make use of rows spread by it.
    spread = F.xxhash64("cicid").alias("_spread")
    landed = _versions(rows).select(spread, "*").repartition("_spread").groupBy("_spread", "cicid", "source_file").agg(F.max("version").alias("version"))
    landed = landed.withColumn("known", F.lit(False))
    if earlier is not None:
        touched = earlier.join(landed.select("cicid").distinct(), "cicid", "left_semi")
        known = touched.groupBy("cicid").agg(F.max("after").alias("version"))
        landed = landed.unionByName(
            known.select(spread, "cicid", F.lit(None).cast("string").alias("source_file"), "version", F.lit(True).alias("known"))
        )
    by_file = Window.partitionBy("_spread", "cicid").orderBy(F.desc("known"), "source_file")
    latest = landed.withColumn("after", F.max("version").over(by_file.rowsBetween(Window.unboundedPreceding, 0)))
    steps = latest.withColumn("before", F.lag("after").over(by_file))
    return steps.where(~F.col("known") & ~F.col("after").eqNullSafe(F.col("before"))).select("cicid", "source_file", "before", "after")


def figure_changes(changes: DataFrame) -> DataFrame:
    """What ``changes`` add to the figures of each file, port and month, without those that stay the same."""
    signed = changes.select(
        "source_file",
        F.inline(F.array(F.struct(F.lit(-1).alias("sign"), F.col("before").alias("v")), F.struct(F.lit(1).alias("sign"), F.col("after").alias("v")))),
    ).where("v.arrival is not null and v.i94port is not null")
    stay = F.when(F.col("v.departure") >= F.col("v.arrival"), F.datediff("v.departure", "v.arrival"))
    sums = signed.groupBy("source_file", F.col("v.i94port").alias("port_code"), F.trunc("v.arrival", "month").alias("month")).agg(
        F.sum("sign").alias("arrivals"),
        F.sum(F.when(stay.isNotNull(), F.col("sign")).otherwise(0)).alias("departed"),
        F.sum(F.coalesce(F.col("sign") * stay, F.lit(0))).alias("stay_days"),
    )
    return sums.where(" or ".join(f"{f} != 0" for f in FIGURES))


def port_month_ledger(spark: SparkSession, stream: DataFrame, state_dir: str) -> DataFrame:
    """Run the stream; return the figures after every file that changed them.

    A record id counts once, in the port and arrival month of its latest version so far; lacking
    either, nowhere.  Returns ``source_file``, ``port_code``, ``month``, ``arrivals``, ``departed`` (those who
    left, not before they arrived) and ``stay_days``, their days in sum.
    """
    root = state_dir.rstrip("/")

    def before(table: str, batch_id: int) -> DataFrame | None:
        stored = read_batches(spark, f"{root}/{table}")
        return None if stored is None else stored.where(F.col("batch_id") < batch_id)

    def batch(rows: DataFrame, batch_id: int) -> None:
        path = batch_path(f"{root}/changes", batch_id)
        version_changes(rows, before("changes", batch_id)).write.mode("overwrite").parquet(path)
        figures = figure_changes(spark.read.parquet(path))
        so_far = Window.partitionBy("port_code", "month").orderBy("source_file").rowsBetween(Window.unboundedPreceding, 0)
        figures = figures.select("source_file", "port_code", "month", *[F.sum(f).over(so_far).alias(f) for f in FIGURES])
        standing = before("figures", batch_id)
        if standing is not None:
            last = F.max_by(F.struct(*FIGURES), F.struct("batch_id", "source_file")).alias("last")
            figures = figures.join(standing.groupBy("port_code", "month").agg(last), ["port_code", "month"], "left").select(
                "source_file", "port_code", "month", *[(F.col(f) + F.coalesce(f"last.{f}", F.lit(0))).alias(f) for f in FIGURES]
            )
        figures.write.mode("overwrite").parquet(batch_path(f"{root}/figures", batch_id))

    run_available(stream, batch, f"{root}/checkpoint")
    stored = read_batches(spark, f"{root}/figures")
    if stored is None:
        return spark.createDataFrame([], "source_file string, port_code string, month date, arrivals bigint, departed bigint, stay_days bigint")
    return stored.select("source_file", "port_code", "month", *FIGURES)
