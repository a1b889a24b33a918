"""Admission ports and the airports of their cities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions import normalize_name
from starforge.plans.dimensions import HOME_COUNTRY

# A port's label: its city, a comma, the state code and sometimes more.
_CITY = r"(?s)\A(.*),"
_STATE = r"(?s)\A.*,\s*([^\s,]+)"


def port_airports(ports: DataFrame, airports: DataFrame, home_country: str = HOME_COUNTRY) -> DataFrame:
    """Every port with each home-country airport of its city, or with NULLs if there is none.

    ``ports`` and ``airports`` are ``admission_port`` and ``world_airports``.  A port and an airport belong
    together if city and state agree; case and extra white space do not matter.
    """
    label = F.col("admission_port")
    # NULL where the label has no such part, which joins with nothing.
    part = lambda pattern: normalize_name(F.nullif(F.regexp_extract(label, pattern, 1), F.lit("")))
    places = ports.select("admission_port_code", "admission_port", part(_CITY).alias("city"), part(_STATE).alias("state"))
    served = airports.where(F.col("country_code") == home_country).select(
        normalize_name("municipality").alias("city"), normalize_name("region_code").alias("state"),
        "airport_id", "airport_name", "airport_type",
    )
    return places.join(served, ["city", "state"], "left").drop("city", "state")
