"""Watching the landing feed: how much lands when, and whether its codes change from file to file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.keys import assign_dense_ids
from starforge.session import written_table

#: The coded columns whose mix is watched.
WATCHED = ("i94port", "i94cit", "i94res", "i94addr", "i94mode", "i94visa", "visatype", "airline", "gender")


def port_hourly_load(arrivals: DataFrame) -> DataFrame:
    """Landed rows per admission port and UTC hour of landing, repeats included; NULL is a port of its own."""
    landed = F.unix_seconds("ingested_at")
    hour = F.timestamp_seconds(landed - F.pmod(landed, F.lit(3600)))
    return arrivals.groupBy(F.col("i94port").alias("port_code"), hour.alias("landing_hour")).agg(
        F.count("*").alias("landed_rows")
    )


def landing_drift(arrivals: DataFrame, columns: tuple[str, ...] = WATCHED) -> DataFrame:
    """How far each landed file's mix of codes is from that of the file before it, by name of the file.

    ``drift`` is half the sum of the differences between the shares of each value: 0 for the same mix, 1 if
    no value is in both.  ``new_values`` counts values that no earlier file has.  NULL counts as a value of
    the mix, never as a new one.  Rows without a file name belong to no file.
    """
    kinds = dict(arrivals.dtypes)

    def value(c: str) -> Column:
        # Zero has two forms as a number, and they are equal.
        return F.col(c) if kinds[c] == "string" else (F.col(c) + F.lit(0)).cast("string")

    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), value(c).alias("value")) for c in columns]))
    # Counted per file and value first: all later steps are as small as the codes are few.
    counts = written_table(
        arrivals.where("source_file is not null").select("source_file", cells.alias("cell"))
        .groupBy("source_file", "cell.column_name", "cell.value").agg(F.count("*").alias("n"))
    )
    rows = counts.where(F.col("column_name") == columns[0]).groupBy("source_file").agg(F.sum("n").alias("rows"))
    files = assign_dense_ids(rows, ["source_file"], "file")
    shares = counts.join(files, "source_file").select("file", "column_name", "value", (F.col("n") / F.col("rows")).alias("share"))
    # Each share counts for its own file and against the next one.
    signed = F.explode(F.array(
        F.struct(F.col("file"), F.col("share")), F.struct((F.col("file") + 1).alias("file"), (-F.col("share")).alias("share"))
    ))
    drift = (
        shares.select("column_name", "value", signed.alias("part"))
        .groupBy("part.file", "column_name", "value").agg(F.abs(F.sum("part.share")).alias("change"))
        .groupBy("file", "column_name").agg((F.sum("change") / 2).alias("drift"))
    )
    new = (
        shares.where("value is not null").groupBy("column_name", "value").agg(F.min("file").alias("file"))
        .groupBy("file", "column_name").agg(F.count("*").alias("new_values"))
    )
    before = files.select((F.col("file") + 1).alias("file"), F.col("source_file").alias("previous_file"))
    return (
        files.select("file", "source_file").join(before, "file").join(drift, "file").join(new, ["file", "column_name"], "left")
        .select("source_file", "column_name", "previous_file", "drift", F.coalesce("new_values", F.lit(0)).cast("bigint").alias("new_values"))
    )
