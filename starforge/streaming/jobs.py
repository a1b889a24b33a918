"""Incremental jobs over the landing stream of arrival records.

* ``daily_port_counts`` -- arrivals per arrival day and port, dropping rows
  that land more than ``late_after_days`` after their arrival day (counted in
  a side output).
* ``dedup_records`` -- each distinct landed row once.
* ``upsert_latest`` -- the latest version of each record id.
* ``incremental_visa_keys`` -- the visa dimension extended batch by batch
  with stable ids.
* ``incremental_refresh`` -- the daily load: dimensions extended with stable
  ids and fact rows appended.

All state lives in Parquet tables under a state folder, written per
micro-batch id, so a replayed batch overwrites its own output and a restart
resumes at the next unprocessed file.  Results are read from those tables,
so their correctness does not depend on how files were grouped into batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions import sas_date, utc_date
from starforge.operators.keys import assign_dense_ids
from starforge.operators.lookups import decode_labels
from starforge.operators.records import latest_rows
from starforge.plans import dimensions, fact
from starforge.sources.codebook import attribute_labels
from starforge.sources.tables import ARRIVAL_COLUMNS
from starforge.streaming.landing import (
    batch_path,
    finished_values,
    partition_values,
    read_batches,
    run_available,
)

MICROS_PER_DAY = 86_400_000_000

# A row landing more than this many days after the start of its arrival day
# is too late for the daily port counts.
LATE_AFTER_DAYS = 30


# -- daily port counts --------------------------------------------------------


def daily_port_counts(
    spark: SparkSession, stream: DataFrame, state_dir: str, late_after_days: int = LATE_AFTER_DAYS
) -> tuple[DataFrame, DataFrame]:
    """Run the stream; return ``(counts, too_late)``.

    ``counts`` is ``(arrival_date, port_code, arrivals)`` with distinct record
    ids over all counted rows; ``too_late`` is ``(arrival_date, port_code,
    late_rows)``.

    Each batch stores the ``(arrival_date, port_code, cicid)`` keys of its rows
    under ``keys/arrival_month=<m>/batch_id=<b>``, replacing only its own
    folders.  Repeated keys are left to the count, which must find those of
    different batches anyway, so a batch shuffles nothing.  Counts are kept as a snapshot ``counts/upto=<batch>``; a run
    recounts only the arrival months that newer batches touched (reading just
    those month folders) and keeps the snapshot's rows for the other months.
    """
    root = state_dir.rstrip("/")
    keys_root = f"{root}/keys"

    def batch(df: DataFrame, batch_id: int) -> None:
        rows = df.where(F.col("arrdate").isNotNull() & F.col("i94port").isNotNull()).select(
            sas_date("arrdate").alias("arrival_date"),
            F.col("i94port").alias("port_code"),
            "cicid",
            F.unix_micros("ingested_at").alias("landed"),
        ).where(F.col("arrival_date").isNotNull())
        deadline = (F.unix_date("arrival_date") + late_after_days) * F.lit(MICROS_PER_DAY)
        late = F.col("landed") > deadline
        keys = rows.where(~late).select("arrival_date", "port_code", "cicid")
        keys.withColumn("arrival_month", F.date_format(F.trunc("arrival_date", "month"), "yyyy-MM")).withColumn(
            "batch_id", F.lit(batch_id)
        ).sortWithinPartitions("arrival_month").write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("arrival_month", "batch_id").parquet(keys_root)
        rows.where(late).groupBy("arrival_date", "port_code").agg(
            F.count("*").alias("late_rows")
        ).write.mode("overwrite").parquet(batch_path(f"{root}/late", batch_id))

    run_available(stream, batch, f"{root}/checkpoint")

    snapshots = sorted(int(v) for v in finished_values(spark, f"{root}/counts", "upto"))
    done = snapshots[-1] if snapshots else -1
    touched, newest = set(), done
    for month in partition_values(spark, keys_root, "arrival_month"):
        for b in partition_values(spark, f"{keys_root}/arrival_month={month}", "batch_id"):
            if int(b) > done:
                touched.add(month)
                newest = max(newest, int(b))
    if touched:
        fresh = (
            spark.read.option("basePath", keys_root)
            .parquet(*[f"{keys_root}/arrival_month={m}" for m in sorted(touched)])
            .groupBy("arrival_date", "port_code")
            .agg(F.count_distinct("cicid").alias("arrivals"))
        )
        if snapshots:
            kept = spark.read.parquet(f"{root}/counts/upto={done}").where(
                ~F.date_format(F.trunc("arrival_date", "month"), "yyyy-MM").isin(sorted(touched))
            )
            fresh = kept.unionByName(fresh)
        fresh.write.mode("overwrite").parquet(f"{root}/counts/upto={newest}")
        done = newest
    if done < 0:
        counts = spark.createDataFrame([], "arrival_date date, port_code string, arrivals bigint")
    else:
        counts = spark.read.parquet(f"{root}/counts/upto={done}")
    late = read_batches(spark, f"{root}/late")
    too_late = late.groupBy("arrival_date", "port_code").agg(
        F.sum("late_rows").alias("late_rows")
    )
    return counts, too_late


# -- exact replays ------------------------------------------------------------


def _null_safe_match(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> Column:
    cond = None
    for c in columns:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def dedup_records(spark: SparkSession, stream: DataFrame, state_dir: str) -> DataFrame:
    """Run the stream; return each distinct landed row once.

    The output table is partitioned by the UTC landing month.  A batch drops
    its own repeats, then, with an anti join against the stored rows of the
    same landing months only (partition pruning), the rows already emitted;
    replays of a batch therefore add nothing.  Rows are sorted by month within
    each task before writing, so a task writes one file per month it holds.
    """
    root = state_dir.rstrip("/")
    out = f"{root}/rows"

    def batch(df: DataFrame, batch_id: int) -> None:
        rows = df.repartition("cicid").dropDuplicates().withColumn(
            "ingest_month", F.trunc(utc_date("ingested_at"), "month")
        )
        if partition_values(spark, out, "ingest_month"):
            months = [r[0] for r in rows.select("ingest_month").distinct().collect()]
            stored = spark.read.parquet(out).where(F.col("ingest_month").isin(months))
            rows = rows.join(
                stored,
                _null_safe_match(rows, stored, ARRIVAL_COLUMNS)
                & (rows["ingest_month"] == stored["ingest_month"]),
                "left_anti",
            )
        rows.sortWithinPartitions("ingest_month").write.mode("append").partitionBy(
            "ingest_month"
        ).parquet(out)

    run_available(stream, batch, f"{root}/checkpoint")
    return spark.read.parquet(out).select(*ARRIVAL_COLUMNS)


# -- latest version per record --------------------------------------------------


def upsert_latest(spark: SparkSession, stream: DataFrame, state_dir: str) -> DataFrame:
    """Run the stream; return the current-state table, one row per record id.

    Each batch upserts its latest version of every record id it carries into
    the versions table (one folder per batch, replaced on replay).  The
    current state is a compacted snapshot ``current/upto=<batch>``: a run
    merges the previous snapshot with the versions of newer batches only,
    keeping per record id the version with the greatest ``(ingested_at,
    source_file)``.  The merge is commutative, so the order batches arrive in
    does not change the result.
    """
    root = state_dir.rstrip("/")
    order = ("ingested_at", "source_file")

    def batch(df: DataFrame, batch_id: int) -> None:
        # Few records land twice in a batch, so sorting whole rows before the shuffle would only cost.
        latest_rows(df.repartition("cicid"), "cicid", order).write.mode("overwrite").parquet(
            batch_path(f"{root}/versions", batch_id)
        )

    run_available(stream, batch, f"{root}/checkpoint")
    batches = sorted(int(v) for v in finished_values(spark, f"{root}/versions", "batch_id"))
    snapshots = sorted(int(v) for v in finished_values(spark, f"{root}/current", "upto"))
    done = snapshots[-1] if snapshots else -1
    if not batches or batches[-1] <= done:
        return spark.read.parquet(f"{root}/current/upto={done}")
    fresh = [b for b in batches if b > done]
    merged = spark.read.parquet(*[batch_path(f"{root}/versions", b) for b in fresh]).select(
        *ARRIVAL_COLUMNS
    )
    if snapshots:
        merged = merged.unionByName(spark.read.parquet(f"{root}/current/upto={done}"))
    if snapshots or len(fresh) > 1:
        merged = latest_rows(merged.repartition("cicid"), "cicid", order).select(*ARRIVAL_COLUMNS)
    target = f"{root}/current/upto={fresh[-1]}"
    merged.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# -- dimensions with stable ids ---------------------------------------------------


def extend_dimension(
    spark: SparkSession,
    tuples: DataFrame,
    key: Sequence[str],
    id_col: str,
    dim_root: str,
    batch_id: int,
) -> DataFrame:
    """New members of a dimension in this batch, numbered after the stored ones.

    ``tuples`` has the ``key`` columns and ``first_file``, the earliest landed
    file of the batch holding the tuple.  Members stored by earlier batches
    keep their ids; new ones get ``max_id + 1, ...`` in (first_file, key)
    order, which equals processing the batch's files one by one in name
    order.  Only batches before ``batch_id`` count as stored, so a replayed
    batch computes the same new members and ids.
    """
    stored = read_batches(spark, dim_root)
    if stored is not None:
        stored = stored.where(F.col("batch_id") < batch_id)
        max_id = stored.agg(F.max(id_col)).collect()[0][0] or 0
        cond = None
        for k in key:
            term = tuples[k].eqNullSafe(stored[k])
            cond = term if cond is None else cond & term
        new = tuples.join(stored, cond, "left_anti")
    else:
        max_id = 0
        new = tuples
    order = [F.col("first_file").asc_nulls_first()] + [F.col(k).asc_nulls_first() for k in key]
    return assign_dense_ids(new, order, id_col, start=max_id + 1)


def _batch_tuples(df: DataFrame, columns: list[Column], key: Sequence[str]) -> DataFrame:
    # The least text can't be kept in a hash aggregation; made distinct first, few rows are left to sort.
    return df.select(*columns, "source_file").distinct().groupBy(*key).agg(
        F.min("source_file").alias("first_file")
    )


def incremental_visa_keys(
    spark: SparkSession, stream: DataFrame, codebook_entries: DataFrame, state_dir: str
) -> DataFrame:
    """Run the stream; return the visa dimension extended file by file.

    Returns ``(visa_type, visa_issuer, visa_category_code, visa_category,
    visa_id, first_file)``.
    """
    root = state_dir.rstrip("/")
    dim_root = f"{root}/visa"
    labels = attribute_labels(codebook_entries, "I94VISA")

    def batch(df: DataFrame, batch_id: int) -> None:
        tuples = _batch_tuples(df, dimensions.visa_tuple(), dimensions.VISA_KEY)
        new = extend_dimension(spark, tuples, dimensions.VISA_KEY, "visa_id", dim_root, batch_id)
        new = decode_labels(new, "visa_category_code", labels, "visa_category")
        new.select(*dimensions.VISA_KEY, "visa_category", "visa_id", "first_file").write.mode(
            "overwrite"
        ).parquet(batch_path(dim_root, batch_id))

    run_available(stream, batch, f"{root}/checkpoint")
    return read_batches(spark, dim_root).select(
        *dimensions.VISA_KEY, "visa_category", "visa_id", "first_file"
    )


def incremental_refresh(
    spark: SparkSession, stream: DataFrame, codebook_entries: DataFrame, state_dir: str
) -> DataFrame:
    """Run the daily load; return rows stored per table.

    Every batch extends the visa, status-flag and arrival-mode dimensions
    with stable ids, adds new calendar dates, and appends its fact rows with
    ids looked up in the extended dimensions.  All outputs are written per
    batch id, so replays and restarts are safe.  Returns ``(table_name,
    row_count)`` over the stored tables.
    """
    root = state_dir.rstrip("/")
    visa_labels = attribute_labels(codebook_entries, "I94VISA")
    mode_labels = attribute_labels(codebook_entries, "I94MODE")
    specs = {
        "visa": (dimensions.VISA_KEY, "visa_id"),
        "status_flag": (dimensions.STATUS_FLAG_KEY, "status_flag_id"),
        "arrival_mode": (dimensions.ARRIVAL_MODE_KEY, "arrival_mode_id"),
    }

    def batch(df: DataFrame, batch_id: int) -> None:
        members = dimensions.observed_members(df, "source_file")
        for name, (key, id_col) in specs.items():
            columns = [F.col(f"c{i + 1}").alias(k) for i, k in enumerate(key)]
            tuples = _batch_tuples(members.where(F.col("dimension") == name), columns, key)
            new = extend_dimension(spark, tuples, key, id_col, f"{root}/{name}", batch_id)
            if name == "visa":
                new = decode_labels(new, "visa_category_code", visa_labels, "visa_category")
            elif name == "arrival_mode":
                new = decode_labels(new, "mode_code", mode_labels, "mode")
            new.drop("first_file").write.mode("overwrite").parquet(
                batch_path(f"{root}/{name}", batch_id)
            )
        dims = {
            name: read_batches(spark, f"{root}/{name}").where(F.col("batch_id") <= batch_id)
            for name in specs
        }
        dates = members.where(F.col("dimension") == "date").select("date").distinct()
        stored_dates = read_batches(spark, f"{root}/date")
        if stored_dates is not None:
            dates = dates.join(
                stored_dates.where(F.col("batch_id") < batch_id).select("date"), "date", "left_anti"
            )
        dimensions.calendar_parts(dates).write.mode("overwrite").parquet(
            batch_path(f"{root}/date", batch_id)
        )
        fact.build_fact(df, dims["visa"], dims["status_flag"], dims["arrival_mode"]).write.mode(
            "overwrite"
        ).parquet(batch_path(f"{root}/immigrant_application", batch_id))

    run_available(stream, batch, f"{root}/checkpoint")
    counts = []
    for name in ("visa", "status_flag", "arrival_mode", "date", "immigrant_application"):
        counts.append((name, read_batches(spark, f"{root}/{name}").count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def landing_lateness(arrivals: DataFrame, threshold_days: int = 7) -> DataFrame:
    """How late rows land after the arrival they describe, per landing file.

    ``delay_days`` is the UTC landing date minus the arrival day.  Returns
    ``(source_file, landed_rows, late_rows, max_delay_days)``.  Works on a
    batch DataFrame, or on a stream in complete output mode.
    """
    delay = F.datediff(utc_date("ingested_at"), sas_date("arrdate"))
    return arrivals.groupBy("source_file").agg(
        F.count("*").alias("landed_rows"),
        F.count_if(delay > threshold_days).alias("late_rows"),
        F.max(delay).cast("int").alias("max_delay_days"),
    )


__all__ = [
    "daily_port_counts",
    "dedup_records",
    "upsert_latest",
    "extend_dimension",
    "incremental_visa_keys",
    "incremental_refresh",
    "landing_lateness",
]
