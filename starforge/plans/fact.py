"""Builder of the fact table, immigrant_application.

One typed row per arrival record; repeats and restatements stay, and no code
is filtered.  The visa, status-flag and arrival-mode ids come from the stored
dimensions, matched on the same converted tuples with NULL equal to NULL, so
every record finds its id.  Dimensions whose size has been checked are
broadcast; a larger one is joined by shuffle, where AQE splits skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions import (
    digits_only_long,
    sas_date,
    strict_date,
    truncate_int,
    truncate_long,
    whole_number_text,
)
from starforge.operators.lookups import lookup_ids
from starforge.plans.dimensions import (
    ARRIVAL_MODE_KEY,
    STATUS_FLAG_KEY,
    VISA_KEY,
    arrival_mode_tuple,
    status_flag_tuple,
    visa_tuple,
)


def build_fact(
    arrivals: DataFrame,
    visa: DataFrame,
    status_flag: DataFrame,
    arrival_mode: DataFrame,
) -> DataFrame:
    """immigrant_application: one typed fact row per arrival record."""
    keyed = arrivals.select(
        "*",
        *[c.alias(f"_v_{k}") for c, k in zip(visa_tuple(), VISA_KEY)],
        *[c.alias(f"_s_{k}") for c, k in zip(status_flag_tuple(), STATUS_FLAG_KEY)],
        *[c.alias(f"_m_{k}") for c, k in zip(arrival_mode_tuple(), ARRIVAL_MODE_KEY)],
    )
    keyed = lookup_ids(
        keyed, [(F.col(f"_v_{k}"), k) for k in VISA_KEY], visa, "visa_id"
    )
    keyed = lookup_ids(
        keyed,
        [(F.col(f"_s_{k}"), k) for k in STATUS_FLAG_KEY],
        status_flag,
        "status_flag_id",
    )
    keyed = lookup_ids(
        keyed,
        [(F.col(f"_m_{k}"), k) for k in ARRIVAL_MODE_KEY],
        arrival_mode,
        "arrival_mode_id",
    )
    return keyed.select(
        truncate_long("cicid").alias("file_id"),
        digits_only_long("insnum").alias("ins_number"),
        truncate_long("admnum").alias("admission_number"),
        truncate_int("i94bir").alias("applicant_age"),
        truncate_int("biryear").alias("applicant_birth_year"),
        F.col("gender"),
        F.col("occup").alias("occupation"),
        F.col("visa_id"),
        strict_date("dtadfile", "yyyyMMdd").alias("application_date"),
        F.col("i94port").alias("admission_port_code"),
        F.col("i94addr").alias("arrival_state_code"),
        F.col("arrival_mode_id"),
        sas_date("arrdate").alias("arrival_date"),
        sas_date("depdate").alias("departure_date"),
        strict_date("dtaddto", "MMddyyyy").alias("limit_date"),
        F.col("status_flag_id"),
        whole_number_text("i94cit").alias("birth_country"),
        whole_number_text("i94res").alias("residence_country"),
    )
