"""How many travellers are in each state on each day, from the days they arrive and depart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions import sas_date
from starforge.operators.records import latest_rows


def travellers_present(arrivals: DataFrame) -> DataFrame:
    """Travellers who arrive, depart and stay, per state of intended stay and day with a change.

    Each record id counts once, as its latest landed row has it.  A departure before the arrival counts
    as none, and a traveller without a departure stays.  Stays become two events each, which are summed
    per state and day before the running balance, so no task holds the travellers of a state.
    """
    stays = latest_rows(
        arrivals.select(
            "cicid", "ingested_at", sas_date("arrdate").alias("arrival"), sas_date("depdate").alias("departure"),
            F.col("i94addr").alias("state_code"),
        ),
        columns=("arrival", "departure", "state_code"),
    ).where("arrival is not null")
    one, none = F.lit(1), F.lit(0)
    events = F.array(
        F.struct(F.col("arrival").alias("day"), one.alias("arrived"), none.alias("departed")),
        F.struct(F.when(F.col("departure") >= F.col("arrival"), F.col("departure")).alias("day"), none.alias("arrived"), one.alias("departed")),
    )
    daily = (
        stays.select("state_code", F.inline(events))
        .where("day is not null")
        .groupBy("state_code", "day")
        .agg(F.sum("arrived").alias("arrived"), F.sum("departed").alias("departed"))
    )
    so_far = Window.partitionBy("state_code").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("present", F.sum(F.col("arrived") - F.col("departed")).over(so_far))
