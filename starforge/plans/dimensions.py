"""Builders of the warehouse's ten dimensions.

Each builder takes raw DataFrames and returns the dimension with its declared
columns and types; none does I/O.  Dimensions of observed combinations
(visa, status flags, arrival modes) are distinct tuples numbered 1..N in the
order of the whole tuple, NULLs first, so their ids are identical on every
run over the same input (``assign_dense_ids``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions import (
    region_suffix,
    sas_date,
    size_class,
    split_coordinate,
    strict_date,
    text_number,
    whole_number_text,
)
from starforge.operators.keys import assign_dense_ids
from starforge.session import reliable_checkpoint
from starforge.operators.lookups import decode_labels
from starforge.sources.code_lists import (
    DEFAULT_PAGES,
    CodeListPages,
    continent_codes,
    country_codes,
    home_states,
    unique_lookup,
)
from starforge.sources.codebook import attribute_labels, drop_invalid_labels

# Airport types kept in world_airports.
AIRPORT_TYPES = ("small_airport", "medium_airport", "large_airport")

# Fixed label corrections applied after cleaning the country codebook.
ORIGIN_COUNTRY_OVERRIDES = (("582", "MEXICO"),)

# The home country's code in the airport list.
HOME_COUNTRY = "US"

# Columns of a city temperature reading; a row missing any of them is dropped.
TEMPERATURE_COLUMNS = (
    "dt",
    "AverageTemperature",
    "AverageTemperatureUncertainty",
    "City",
    "Country",
    "Latitude",
    "Longitude",
)

# Demographic measures: summed per state, and averaged over cities.
DEMOGRAPHIC_SUMS = (
    "total_population",
    "male_population",
    "female_population",
    "number_of_veterans",
    "foreign_born",
)
DEMOGRAPHIC_MEANS = ("median_age", "average_household_size")


# -- tuples shared by dimensions and the fact ------------------------------


def visa_tuple() -> list:
    """``(visa_type, visa_issuer, visa_category_code)`` of arrival records."""
    return [
        F.col("visatype").alias("visa_type"),
        F.col("visapost").alias("visa_issuer"),
        whole_number_text("i94visa").alias("visa_category_code"),
    ]


def status_flag_tuple() -> list:
    """The four one-letter record flags, unchanged."""
    return [
        F.col("entdepa").alias("arrival_flag"),
        F.col("entdepd").alias("departure_flag"),
        F.col("entdepu").alias("update_flag"),
        F.col("matflag").alias("match_flag"),
    ]


def arrival_mode_tuple() -> list:
    """``(mode_code, airline, flight_number)`` of arrival records."""
    return [
        whole_number_text("i94mode").alias("mode_code"),
        F.col("airline"),
        F.col("fltno").alias("flight_number"),
    ]


VISA_KEY = ("visa_type", "visa_issuer", "visa_category_code")
STATUS_FLAG_KEY = ("arrival_flag", "departure_flag", "update_flag", "match_flag")
ARRIVAL_MODE_KEY = ("mode_code", "airline", "flight_number")


# -- dimensions of observed combinations ----------------------------------


def _visa_from(tuples: DataFrame, codebook_entries: DataFrame) -> DataFrame:
    labelled = decode_labels(
        tuples, "visa_category_code", attribute_labels(codebook_entries, "I94VISA"), "visa_category"
    )
    return assign_dense_ids(labelled, VISA_KEY, "visa_id").select(
        *VISA_KEY, "visa_category", "visa_id"
    )


def _status_flag_from(tuples: DataFrame) -> DataFrame:
    return assign_dense_ids(tuples, STATUS_FLAG_KEY, "status_flag_id").select(
        *STATUS_FLAG_KEY, "status_flag_id"
    )


def _arrival_mode_from(
    tuples: DataFrame, codebook_entries: DataFrame
) -> DataFrame:
    labelled = decode_labels(
        tuples, "mode_code", attribute_labels(codebook_entries, "I94MODE"), "mode"
    )
    return assign_dense_ids(labelled, ARRIVAL_MODE_KEY, "arrival_mode_id").select(
        *ARRIVAL_MODE_KEY, "mode", "arrival_mode_id"
    )


def build_visa(arrivals: DataFrame, codebook_entries: DataFrame) -> DataFrame:
    """visa: observed (class, post, category) tuples, category label, dense id."""
    return _visa_from(arrivals.select(*visa_tuple()).distinct(), codebook_entries)


def build_status_flag(arrivals: DataFrame) -> DataFrame:
    """status_flag: observed combinations of the four flags, dense id."""
    return _status_flag_from(arrivals.select(*status_flag_tuple()).distinct())


def build_arrival_mode(arrivals: DataFrame, codebook_entries: DataFrame) -> DataFrame:
    """arrival_mode: observed (mode, carrier, flight) tuples, mode label, dense id."""
    return _arrival_mode_from(arrivals.select(*arrival_mode_tuple()).distinct(), codebook_entries)


def observed_members(arrivals: DataFrame, *also: str) -> DataFrame:
    """Every distinct visa, status-flag and arrival-mode tuple and date, in one pass.

    Each record contributes one row per dimension (and one per date it
    carries) in a common layout ``(dimension, c1, c2, c3, c4, date)``; a single
    distinct aggregation, combined map-side, then reduces them.  The result
    is small (the dimensions' size) and is checkpointed, so the four
    dimensions built from it read the records once instead of four times.
    Members are distinct together with the columns ``also`` of their records.
    """

    def member(name: str, columns: list, date=None):
        texts = [c.cast("string") for c in columns] + [F.lit(None).cast("string")] * (4 - len(columns))
        return F.struct(
            F.lit(name).alias("dimension"),
            *[t.alias(f"c{i + 1}") for i, t in enumerate(texts)],
            (date if date is not None else F.lit(None).cast("date")).alias("date"),
        )

    rows = [
        member("visa", visa_tuple()),
        member("status_flag", status_flag_tuple()),
        member("arrival_mode", arrival_mode_tuple()),
        member("date", [], strict_date("dtaddto", "MMddyyyy")),
        member("date", [], strict_date("dtadfile", "yyyyMMdd")),
        member("date", [], sas_date("arrdate")),
        member("date", [], sas_date("depdate")),
    ]
    members = arrivals.select(*also, F.inline(F.array(*rows))).where(
        (F.col("dimension") != "date") | F.col("date").isNotNull()
    )
    return reliable_checkpoint(members.distinct())


def build_observed_dimensions(
    arrivals: DataFrame, codebook_entries: DataFrame
) -> dict[str, DataFrame]:
    """visa, status_flag, arrival_mode and date from one pass over the records."""
    members = observed_members(arrivals)

    def of(name: str, keys: tuple[str, ...]) -> DataFrame:
        return members.where(F.col("dimension") == name).select(
            *[F.col(f"c{i + 1}").alias(k) for i, k in enumerate(keys)]
        )

    return {
        "visa": _visa_from(of("visa", VISA_KEY), codebook_entries),
        "status_flag": _status_flag_from(
            of("status_flag", STATUS_FLAG_KEY)
        ),
        "arrival_mode": _arrival_mode_from(
            of("arrival_mode", ARRIVAL_MODE_KEY), codebook_entries
        ),
        "date": calendar_parts(members.where(F.col("dimension") == "date").select("date")),
    }


# -- dimensions from code lists -------------------------------------------


def build_origin_country(codebook_entries: DataFrame) -> DataFrame:
    """applicant_origin_country: valid country codes of the codebook, with overrides."""
    valid = drop_invalid_labels(attribute_labels(codebook_entries, "I94CIT"))
    spark = codebook_entries.sparkSession
    overrides = spark.createDataFrame(list(ORIGIN_COUNTRY_OVERRIDES), "code string, label string")
    kept = valid.join(overrides.select("code"), "code", "left_anti")
    return kept.unionByName(overrides).select(
        F.col("code").alias("origin_country_code"), F.col("label").alias("origin_country")
    )


def build_port(codebook_entries: DataFrame) -> DataFrame:
    """admission_port: valid port codes of the codebook and their labels."""
    valid = drop_invalid_labels(attribute_labels(codebook_entries, "I94PORT"))
    return valid.select(
        F.col("code").alias("admission_port_code"), F.col("label").alias("admission_port")
    )


def build_states(pages: DataFrame, sources: CodeListPages = DEFAULT_PAGES) -> DataFrame:
    """us_states: state names and two-letter codes from the stored states page."""
    return home_states(pages, sources).select("state", "state_code")


# -- calendar ---------------------------------------------------------------


def record_dates(arrivals: DataFrame) -> DataFrame:
    """Every date the records carry, one row per (record, column), NULLs dropped.

    The four date columns are read in one scan and exploded, instead of a
    union of four scans.
    """
    dates = F.array(
        strict_date("dtaddto", "MMddyyyy"),
        strict_date("dtadfile", "yyyyMMdd"),
        sas_date("arrdate"),
        sas_date("depdate"),
    )
    return arrivals.select(F.explode(dates).alias("date")).where(F.col("date").isNotNull())


def calendar_parts(dates: DataFrame) -> DataFrame:
    """Seven calendar parts of a ``date`` column (ISO week, Sunday = 1)."""
    d = F.col("date")
    return dates.select(
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.weekofyear(d).alias("week_of_year"),
        F.dayofweek(d).alias("day_of_week"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
    )


def build_date(arrivals: DataFrame) -> DataFrame:
    """date: every calendar date observed in the records' four date columns."""
    return calendar_parts(record_dates(arrivals).distinct())


# -- climate, demographics, airports ----------------------------------------


def build_temperature(city_temperatures: DataFrame) -> DataFrame:
    """country_temperature_evolution: monthly mean temperature per country.

    Rows missing any of the seven reading columns are dropped; the rest are
    averaged per country (as written) and calendar month.  Non-numeric
    readings are left out of the means.  ``temperature_id`` is a dense id in
    (country, year, month) order, stable across runs.
    """
    complete = city_temperatures.na.drop("any", subset=list(TEMPERATURE_COLUMNS))
    day = F.try_to_date(F.col("dt"), "yyyy-MM-dd")
    monthly = complete.groupBy(
        F.col("Country").alias("country"),
        F.year(day).alias("year"),
        F.month(day).alias("month"),
    ).agg(
        F.avg(text_number("AverageTemperature")).alias("average_temperature"),
        F.avg(text_number("AverageTemperatureUncertainty")).alias(
            "average_temperature_uncertainty"
        ),
    )
    return assign_dense_ids(
        monthly,
        ("country", "year", "month"),
        "temperature_id",
        id_type="bigint",
    ).select(
        "country",
        "year",
        "month",
        "average_temperature",
        "average_temperature_uncertainty",
        "temperature_id",
    )


def build_demographic(
    city_demographics: DataFrame, city_key: tuple[str, ...] | None = ("city", "state_code")
) -> DataFrame:
    """demographic: city figures rolled up to one row per state code.

    The source repeats a city's figures on one row per race group, so each
    city (rows equal in ``city_key``) is reduced to one set of figures first;
    sums and unweighted means over cities follow.  ``city_key=None`` sums the
    rows as they are, repeats included.
    """
    measures = DEMOGRAPHIC_SUMS + DEMOGRAPHIC_MEANS
    if city_key is None:
        cities = city_demographics.select(
            "state_code", *[text_number(m).alias(m) for m in measures]
        )
    else:
        cities = city_demographics.groupBy(*city_key).agg(
            *[F.max(text_number(m)).alias(m) for m in measures]
        )
    return cities.groupBy("state_code").agg(
        *[F.sum(m).try_cast("bigint").alias(m) for m in DEMOGRAPHIC_SUMS],
        *[F.avg(m).cast("float").alias(m) for m in DEMOGRAPHIC_MEANS],
    )


def build_airports(
    airport_codes: DataFrame,
    pages: DataFrame,
    sources: CodeListPages = DEFAULT_PAGES,
    home_country: str | None = HOME_COUNTRY,
) -> DataFrame:
    """world_airports: small, medium and large airports with place names.

    The region name comes from the home country's state list and only for
    home-country airports (``home_country=None`` names any airport whose
    region code matches a state code); the country code is kept when the
    country list does not have it.  Exact repeated rows appear once.
    """
    airports = airport_codes.where(F.col("type").isin(*AIRPORT_TYPES)).distinct()
    airports = airports.withColumn("_region_code", region_suffix("iso_region"))

    continents = unique_lookup(continent_codes(pages, sources), "continent_code", "continent")
    countries = unique_lookup(country_codes(pages, sources), "country_code", "country")
    states = unique_lookup(home_states(pages, sources), "state_code", "state")

    joined = (
        airports.join(
            continents.select(
                F.col("continent_code").alias("_continent_code"),
                F.col("continent").alias("_continent_name"),
            ),
            F.col("continent") == F.col("_continent_code"),
            "left",
        )
        .join(
            countries.select(
                F.col("country_code").alias("_country_code"),
                F.col("country").alias("_country_name"),
            ),
            F.col("iso_country") == F.col("_country_code"),
            "left",
        )
        .join(
            states.select(
                F.col("state_code").alias("_state_code"), F.col("state").alias("_state_name")
            ),
            (F.col("_region_code") == F.col("_state_code"))
            & (F.lit(True) if home_country is None else F.col("iso_country") == F.lit(home_country)),
            "left",
        )
    )
    return joined.select(
        F.col("ident").alias("airport_id"),
        F.col("name").alias("airport_name"),
        size_class("type").alias("airport_type"),
        F.col("iata_code"),
        F.col("local_code").alias("municipality_code"),
        F.col("municipality"),
        F.col("_region_code").alias("region_code"),
        F.col("_state_name").alias("region"),
        F.col("iso_country").alias("country_code"),
        F.col("_country_name").alias("country"),
        F.col("continent").alias("continent_code"),
        F.col("_continent_name").alias("continent"),
        text_number("elevation_ft").cast("float").alias("elevation_ft"),
        split_coordinate("coordinates", 1).alias("latitude"),
        split_coordinate("coordinates", 0).alias("longitude"),
    )
