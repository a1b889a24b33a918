"""Arrivals with all subtotals, so that a dashboard answers any drill-down from one small table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions import sas_date, whole_number_text

CUBE_COLUMNS = ("month", "port_code", "visa_category_code", "residence_country")


def _subset_names() -> Column:
    """The columns that a row of a cube is grouped by, joined by commas."""
    last = len(CUBE_COLUMNS) - 1
    used = [F.when(F.getbit("_without", F.lit(last - i)) == 0, F.lit(c)) for i, c in enumerate(CUBE_COLUMNS)]
    return F.concat_ws(",", *used)


def arrivals_cube(arrivals: DataFrame) -> DataFrame:
    """Distinct record ids for every combination of values of every subset of ``CUBE_COLUMNS``.

    Returns ``grouped_by`` (the subset), the four columns (NULL outside the subset) and ``arrivals``.

    Distinct ids can't be added up, unless an id has one combination of values only.  Nearly all
    have, so these are counted per combination first, and the small table of counts is summed for each
    subset.  Only the ids that landed with different values are compared subset by subset.
    """
    combinations = arrivals.select(
        "cicid",
        F.trunc(sas_date("arrdate"), "month").alias("month"),
        F.col("i94port").alias("port_code"),
        whole_number_text("i94visa").alias("visa_category_code"),
        whole_number_text("i94res").alias("residence_country"),
    ).distinct()
    changed = combinations.groupBy("cicid").count().where("count > 1").select("cicid")
    without = F.grouping_id().alias("_without")
    # A missing id is no arrival, but its combinations still occur.
    single = combinations.join(changed, "cicid", "left_anti").groupBy(*CUBE_COLUMNS).agg(F.count("cicid").alias("n"))
    parts = [
        single.cube(*CUBE_COLUMNS).agg(without, F.sum("n").alias("n")),
        combinations.join(changed, "cicid", "left_semi").cube(*CUBE_COLUMNS).agg(without, F.count_distinct("cicid").alias("n")),
    ]
    total = parts[0].unionByName(parts[1]).groupBy("_without", *CUBE_COLUMNS).agg(F.sum("n").alias("arrivals"))
    return total.select(_subset_names().alias("grouped_by"), *CUBE_COLUMNS, "arrivals")
