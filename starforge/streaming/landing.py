"""Landed arrival record files as a stream, processed batch by batch.

Landed files are read with Structured Streaming's file source and the
declared record schema.  Jobs run with ``trigger(availableNow=True)``: every
file landed so far is processed, in micro-batches, and the query stops; the
checkpoint folder records which files were processed, so the next run (or a
restart after a stop) resumes with the next unprocessed file.

Batch functions write their results keyed by the micro-batch id (one folder
per batch, replaced whole), so a batch that is replayed after a failure
rewrites the same folder and nothing is applied twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starforge.sources.tables import ARRIVAL_RECORD_SCHEMA


def landing_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the arrival record files landing under ``path``.

    ``path`` is a landing folder, or one landed file (then its folder is
    watched for that file name only).  With ``max_files_per_trigger=1`` each
    micro-batch is one landed file; files are taken oldest first.
    """
    reader = spark.readStream.schema(ARRIVAL_RECORD_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if not is_directory(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        reader = reader.option("pathGlobFilter", name)
        path = folder
    return reader.parquet(path)


def run_available(
    stream: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    checkpoint_location: str,
    name: str | None = None,
) -> None:
    """Process everything available now through ``batch_fn``, then stop."""
    writer = (
        stream.writeStream.foreachBatch(batch_fn)
        .option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def batch_path(root: str, batch_id: int) -> str:
    """Folder of one micro-batch's output under ``root``."""
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def read_batches(spark: SparkSession, root: str) -> DataFrame | None:
    """All finished batch folders under ``root``, or None when nothing is stored yet."""
    batches = finished_values(spark, root, "batch_id")
    if not batches:
        return None
    return spark.read.option("basePath", root).parquet(*[batch_path(root, int(b)) for b in batches])


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop) file system."""
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder on its (Hadoop) file system."""
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def partition_values(spark: SparkSession, root: str, column: str) -> list[str]:
    """Values of the ``column=value`` folders directly under ``root``."""
    fs, hpath = _file_system(spark, root)
    if not fs.exists(hpath):
        return []
    prefix = f"{column}="
    names = [status.getPath().getName() for status in fs.listStatus(hpath) if status.isDirectory()]
    return [n[len(prefix):] for n in names if n.startswith(prefix)]


def finished_values(spark: SparkSession, root: str, column: str) -> list[str]:
    """Those of ``partition_values`` whose folders were written to the end."""
    values = partition_values(spark, root, column)
    return [v for v in values if path_exists(spark, f"{root}/{column}={v}/_SUCCESS")]
