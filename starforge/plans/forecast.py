"""Next month's arrivals per origin country, from its monthly history.

The monthly series per origin is the gap-filled series of ``arrival_trend``,
followed by zeros up to the last month in the data, so every origin is forecast for
the same month.  The forecast fits a least-squares line over all months
(``regr_slope`` / ``regr_intercept`` over the month index) and extends it one month;
a single month forecasts itself.  Forecasts below zero are zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.plans.analytics import arrival_trend


def forecast_next_month(arrivals: DataFrame, group_column: str = "i94res") -> DataFrame:
    """``(origin, last_month, forecast_month, last_arrivals, months_used,
    trend_per_month, forecast_arrivals)`` per origin."""
    monthly = arrival_trend(arrivals, group_column).select("origin", "month", "arrivals")
    last = monthly.agg(F.max("month")).first()[0]
    silent = (
        monthly.groupBy("origin")
        .agg(F.add_months(F.max("month"), 1).alias("first"))
        .where(F.col("first") <= F.lit(last))
        .select(
            "origin",
            F.explode(F.sequence("first", F.lit(last), F.expr("interval 1 month"))).alias("month"),
            F.lit(0).cast("bigint").alias("arrivals"),
        )
    )
    index = F.months_between("month", F.lit("1960-01-01").cast("date")).cast("double")
    fitted = monthly.unionByName(silent).groupBy("origin").agg(
        F.max("month").alias("last_month"),
        F.max_by("arrivals", "month").alias("last_arrivals"),
        F.count("*").alias("months_used"),
        F.regr_slope(F.col("arrivals").cast("double"), index).alias("slope"),
        F.regr_intercept(F.col("arrivals").cast("double"), index).alias("intercept"),
    )
    next_month = F.add_months("last_month", 1)
    next_index = F.months_between(next_month, F.lit("1960-01-01").cast("date"))
    line = F.col("intercept") + F.col("slope") * next_index
    value = F.when(F.col("months_used") >= 2, line).otherwise(F.col("last_arrivals").cast("double"))
    return fitted.select(
        "origin",
        "last_month",
        next_month.alias("forecast_month"),
        "last_arrivals",
        "months_used",
        F.coalesce("slope", F.lit(0.0)).alias("trend_per_month"),
        F.greatest(F.coalesce(value, F.col("last_arrivals").cast("double")), F.lit(0.0)).alias(
            "forecast_arrivals"
        ),
    )
