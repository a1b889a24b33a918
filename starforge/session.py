"""Session-level helpers: shared checkpoint storage and per-run work folders.

Jobs that must cut lineage (dense keys, iterative linkage) or store
intermediate tables write to the cluster's shared checkpoint folder, which the
deployment names in ``spark.checkpoint.dir``.  Nothing here falls back to a
machine-local temporary folder: a job that needs shared storage fails loudly
when none is configured.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Whether Spark deletes shuffle files at the end of the query that wrote them.
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of this application.

    Uses the folder already set on the SparkContext, else the one named by
    ``spark.checkpoint.dir`` in the session configuration.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "No shared checkpoint folder: set spark.checkpoint.dir to a folder "
            "every executor can reach (HDFS, object store or shared file system)."
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, kind: str, name: str) -> str:
    """Where a job keeps ``name``: below the folder that ``spark.starforge.<kind>`` names.

    Without that setting it is a fresh folder of this run, so nothing is found again later.
    """
    folder = spark.conf.get(f"spark.starforge.{kind}", None)
    return f"{folder.rstrip('/')}/{name}" if folder else work_dir(spark, name)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    A reliable checkpoint survives the loss of executors, so results that
    depend on one particular evaluation (sampled range bounds, generated row
    positions) stay fixed for every later use.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def written_table(df: DataFrame) -> DataFrame:
    """``df`` written as a Parquet table in the shared checkpoint folder and read from there.

    Cuts lineage as ``reliable_checkpoint`` does, takes less space, and lets the
    planner see how large the table is.  What was shuffled to make the table is deleted
    as soon as it is written, so the disks hold the shuffles of one table at a time.
    """
    spark = df.sparkSession
    folder = work_dir(spark, "table")
    before = spark.conf.get(_SHUFFLE_CLEANUP, None)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(folder)
    finally:
        if before is None:
            spark.conf.unset(_SHUFFLE_CLEANUP)
        else:
            spark.conf.set(_SHUFFLE_CLEANUP, before)
    return spark.read.parquet(folder)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def remove_run_folder(spark: SparkSession, path: str) -> None:
    """Delete ``path``, a folder the calling job created earlier in the same run.

    Only for a job's own scratch output (such as a staging folder with a
    fresh unique name); never for a path that came from a caller.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        fs.delete(hpath, True)
