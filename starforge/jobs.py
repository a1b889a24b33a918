"""Entry points: one function ``(spark, data_dir)`` per job.

Each reads the raw tables it needs from ``data_dir`` (``<name>.parquet``
per table), runs the job with the library's operators and returns the
result as a DataFrame, lazily where the job allows.  Jobs that write tables
(the warehouse, publishing, streaming loads) write below the folders that
``spark.starforge.warehouse``, ``.published`` and ``.state`` name, or else to a fresh
folder in the session's shared checkpoint folder, and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators import profiling, quality
from starforge.plans import analytics, climate, cube, dimensions, fact, feeds, forecast, history, layout, places, ports, presence
from starforge.plans import records, revisions, travellers, warehouse
from starforge.session import job_dir, work_dir
from starforge.sources import code_lists, codebook, html_tables, staging
from starforge.sources.tables import ARRIVAL_DOUBLE_COLUMNS, RAW_TABLES, read_table, table_path
from starforge.sources.tables import arrivals as read_arrivals
from starforge.streaming import jobs as streams
from starforge.streaming import landing, ledger


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return codebook.current_entries(read_table(spark, data_dir, "codebook_texts"))


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "code_pages")


# -- sources ------------------------------------------------------------------


def codebook_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code-label pairs of every attribute of every codebook file."""
    return codebook.extract_codebook_entries(read_table(spark, data_dir, "codebook_texts"))


def html_table_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every HTML table row of every stored page, as cell texts."""
    return html_tables.extract_html_tables(_pages(spark, data_dir))


def country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country names and two-letter codes from the stored countries page."""
    return code_lists.country_codes(_pages(spark, data_dir))


def continent_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continent codes and names from the stored continents page."""
    return code_lists.continent_codes(_pages(spark, data_dir))


# -- dimensions and fact ------------------------------------------------------
#
# Each job checks and stores its table in the warehouse folder and returns what is stored.


def _stored(spark: SparkSession, name: str, table: DataFrame) -> DataFrame:
    return warehouse.store_table(spark, name, table, job_dir(spark, "warehouse", "warehouse"))


def dim_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """country_temperature_evolution: mean monthly temperature per country, with a dense id."""
    table = dimensions.build_temperature(read_table(spark, data_dir, "city_temperatures"))
    return _stored(spark, "country_temperature_evolution", table)


def dim_demographic(spark: SparkSession, data_dir: str) -> DataFrame:
    """demographic: city population figures rolled up to one row per state."""
    table = dimensions.build_demographic(read_table(spark, data_dir, "city_demographics"))
    return _stored(spark, "demographic", table)


def dim_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """world_airports: small, medium and large airports with place names and position."""
    table = dimensions.build_airports(read_table(spark, data_dir, "airport_codes"), _pages(spark, data_dir))
    return _stored(spark, "world_airports", table)


def dim_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """us_states: state names and two-letter codes from the stored states page."""
    table = dimensions.build_states(_pages(spark, data_dir))
    return _stored(spark, "us_states", table)


def dim_visa(spark: SparkSession, data_dir: str) -> DataFrame:
    """visa: observed (class, post, category) tuples with category label and dense id."""
    table = dimensions.build_visa(read_arrivals(spark, data_dir), _entries(spark, data_dir))
    return _stored(spark, "visa", table)


def dim_origin_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """applicant_origin_country: valid country codes of the current codebook."""
    table = dimensions.build_origin_country(_entries(spark, data_dir))
    return _stored(spark, "applicant_origin_country", table)


def dim_status_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """status_flag: observed combinations of the four record flags, with a dense id."""
    table = dimensions.build_status_flag(read_arrivals(spark, data_dir))
    return _stored(spark, "status_flag", table)


def dim_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """admission_port: valid port codes of the current codebook and their labels."""
    table = dimensions.build_port(_entries(spark, data_dir))
    return _stored(spark, "admission_port", table)


def dim_arrival_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """arrival_mode: observed (mode, carrier, flight) tuples with mode label and dense id."""
    table = dimensions.build_arrival_mode(read_arrivals(spark, data_dir), _entries(spark, data_dir))
    return _stored(spark, "arrival_mode", table)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """date: every date the records carry, with seven calendar parts."""
    table = dimensions.build_date(read_arrivals(spark, data_dir))
    return _stored(spark, "date", table)


def fact_application(spark: SparkSession, data_dir: str) -> DataFrame:
    """immigrant_application: one typed row per record with the ids of the stored dimensions."""
    records = read_arrivals(spark, data_dir)
    dims = dimensions.build_observed_dimensions(records, _entries(spark, data_dir))
    stored = [_stored(spark, name, dims[name]) for name in ("visa", "status_flag", "arrival_mode")]
    return _stored(spark, warehouse.FACT_TABLE, fact.build_fact(records, *stored))


# -- analyses -----------------------------------------------------------------


def top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten home states most arriving travellers intend to stay in."""
    return analytics.top_destinations(
        read_arrivals(spark, data_dir), dimensions.build_states(_pages(spark, data_dir))
    )


def age_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arriving travellers per ten-year age band."""
    return analytics.age_distribution(read_arrivals(spark, data_dir))


def arrival_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-on-month change in arrivals per residence country."""
    return analytics.arrival_trend(read_arrivals(spark, data_dir))


def arrivals_by_port_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per admission port and month, with the port label."""
    return analytics.arrivals_by_port_month(
        read_arrivals(spark, data_dir), dimensions.build_port(_entries(spark, data_dir))
    )


def arrivals_by_origin_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per country of birth, with the country name."""
    return analytics.arrivals_by_origin_country(
        read_arrivals(spark, data_dir), dimensions.build_origin_country(_entries(spark, data_dir))
    )


def stay_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of stay per visa category."""
    return analytics.stay_length_distribution(read_arrivals(spark, data_dir))


def overstay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Travellers past their admitted date, per class of admission."""
    return analytics.overstay_report(read_arrivals(spark, data_dir))


def overstay_by_origin_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overstays per residence country, with the country name and overstay rate."""
    return analytics.overstay_by_origin_country(
        read_arrivals(spark, data_dir), dimensions.build_origin_country(_entries(spark, data_dir))
    )


def airline_share_by_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's share of arrivals at each port."""
    return analytics.airline_share_by_port(read_arrivals(spark, data_dir))


def state_arrivals_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per 100,000 residents of each state."""
    return analytics.state_arrivals_per_capita(
        read_arrivals(spark, data_dir),
        dimensions.build_demographic(read_table(spark, data_dir, "city_demographics")),
    )


def airports_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home-country airports per state and size class."""
    return analytics.airports_per_state(
        dimensions.build_airports(read_table(spark, data_dir, "airport_codes"), _pages(spark, data_dir))
    )


def port_busiest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each port's busiest arrival day."""
    return analytics.port_busiest_day(read_arrivals(spark, data_dir))


def weekday_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly rhythm of arrivals per mode of travel."""
    return analytics.weekday_pattern(read_arrivals(spark, data_dir))


def travellers_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Travellers arriving, departing and present per state and day."""
    return presence.travellers_present(read_arrivals(spark, data_dir))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals with all subtotals over month, port, visa category and residence country, stored for dashboards."""
    path = f"{work_dir(spark, 'dashboard')}/arrivals_cube"
    cube.arrivals_cube(read_arrivals(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def port_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every admission port with the airports of its city."""
    airports = dimensions.build_airports(read_table(spark, data_dir, "airport_codes"), _pages(spark, data_dir))
    return ports.port_airports(dimensions.build_port(_entries(spark, data_dir)), airports)


def gender_by_visa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals by visa category and gender."""
    return analytics.gender_by_visa(read_arrivals(spark, data_dir))


# -- climate ------------------------------------------------------------------


def _temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.build_temperature(read_table(spark, data_dir, "city_temperatures"))


def country_warming_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-run warming rate per country, in degrees per decade."""
    return climate.warming_slopes(_temperature(spark, data_dir))


def warming_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation across countries of warming rate and arrivals."""
    return climate.warming_correlation(
        read_arrivals(spark, data_dir),
        dimensions.build_origin_country(_entries(spark, data_dir)),
        _temperature(spark, data_dir),
    )


def warming_unmatched_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country names the warming correlation could not pair, by side."""
    return climate.unmatched_country_names(
        read_arrivals(spark, data_dir),
        dimensions.build_origin_country(_entries(spark, data_dir)),
        _temperature(spark, data_dir),
    )


def temperature_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country-month temperatures against the country's usual month."""
    return climate.temperature_anomaly(_temperature(spark, data_dir))


def hottest_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's three hottest recorded months."""
    return climate.hottest_months(_temperature(spark, data_dir))


def world_temperature_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """How warm each month was worldwide, whichever places had readings by then."""
    return places.world_temperature_course(read_table(spark, data_dir, "city_temperatures"))


def airport_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usual monthly temperatures of the place nearest to each airport."""
    airports = dimensions.build_airports(read_table(spark, data_dir, "airport_codes"), _pages(spark, data_dir))
    return places.airport_climate(airports, read_table(spark, data_dir, "city_temperatures"))


def country_name_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codebook country labels paired with temperature-source country names."""
    countries = codebook.attribute_labels(_entries(spark, data_dir), "I94CIT")
    return climate.align_country_names(
        countries, read_table(spark, data_dir, "city_temperatures").select(F.col("Country").alias("country"))
    )


# -- records ------------------------------------------------------------------


def port_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows per admission port and landing hour."""
    return feeds.port_hourly_load(read_arrivals(spark, data_dir))


def landing_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each landed file's mix of codes is from that of the file before it."""
    return feeds.landing_drift(read_arrivals(spark, data_dir))


def repeated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record ids landed more than once: replays versus restatements."""
    return records.repeated_records(read_arrivals(spark, data_dir))


def _valid_codes(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    entries = _entries(spark, data_dir)
    port_codes = dimensions.build_port(entries).select(F.col("admission_port_code").alias("code"))
    countries = dimensions.build_origin_country(entries).select(
        F.col("origin_country_code").alias("code")
    )
    states = dimensions.build_states(_pages(spark, data_dir)).select(F.col("state_code").alias("code"))
    return port_codes, countries, states


def quarantine_invalid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival records failing validation, one row per reason, stored.

    The quarantine table is written under a fresh folder of the shared
    checkpoint folder and returned as stored.
    """
    _, quarantine = records.validate_records(read_arrivals(spark, data_dir), *_valid_codes(spark, data_dir))
    path = f"{work_dir(spark, 'quarantine')}/quarantine"
    quarantine.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def bucket_unknown_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw state codes with their bucketed code (unlisted codes become 99)."""
    return records.bucket_unknown_codes(read_arrivals(spark, data_dir), _entries(spark, data_dir))


def record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every arrival record with its period of validity, as stored."""
    path = f"{work_dir(spark, 'history')}/record_history"
    history.store_history(history.record_history(read_arrivals(spark, data_dir)), path)
    return history.read_history(spark, path)


def codebook_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes that the current codebook adds, removes or relabels, and the arrivals that have them."""
    return revisions.codebook_changes(read_table(spark, data_dir, "codebook_texts"), read_arrivals(spark, data_dir))


def labels_as_of_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every arrival record with the labels of the codebook in force when it landed."""
    return revisions.labels_as_of_landing(read_arrivals(spark, data_dir), read_table(spark, data_dir, "codebook_texts"))


def arrivals_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every arrival record with codebook labels beside its codes."""
    return records.decode_records(read_arrivals(spark, data_dir), _entries(spark, data_dir))


def approx_distinct_travellers_by_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct admission numbers per port."""
    return records.approx_distinct_travellers_by_port(read_arrivals(spark, data_dir))


def approx_age_quantiles_by_visa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated age quartiles per visa category."""
    return records.approx_age_quantiles_by_visa(read_arrivals(spark, data_dir))


def approx_top_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ports carrying the largest shares of landed rows."""
    return records.approx_top_ports(read_arrivals(spark, data_dir))


def approx_distinct_flights_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct flight numbers per carrier."""
    return records.approx_distinct_flights_by_airline(read_arrivals(spark, data_dir))


def traveller_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record ids linked into travellers through shared person and admission numbers."""
    return travellers.link_travellers(read_arrivals(spark, data_dir))


def repeat_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the same traveller arrives."""
    return travellers.visit_frequency(travellers.link_travellers(read_arrivals(spark, data_dir)))


def arrival_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's arrivals per residence country, from its monthly history."""
    return forecast.forecast_next_month(read_arrivals(spark, data_dir))


# -- profiles and checks ------------------------------------------------------


def _raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in RAW_TABLES}


def profile_string_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shortest and longest value of every text column of every raw table."""
    return profiling.string_length_profile(_raw_tables(spark, data_dir))


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and schema of every raw table."""
    return profiling.table_profile(_raw_tables(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of every raw table."""
    return profiling.null_profile(_raw_tables(spark, data_dir))


def global_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least and greatest value of every numeric arrival record column."""
    return profiling.min_max_profile(read_arrivals(spark, data_dir), ARRIVAL_DOUBLE_COLUMNS)


def population_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The least and the most populous city."""
    return profiling.population_extremes(read_table(spark, data_dir, "city_demographics"))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five raw arrival records."""
    return profiling.preview(read_arrivals(spark, data_dir))


def _inputs(spark: SparkSession, data_dir: str) -> warehouse.RawInputs:
    return warehouse.RawInputs(
        arrival_records=read_arrivals(spark, data_dir),
        city_temperatures=read_table(spark, data_dir, "city_temperatures"),
        city_demographics=read_table(spark, data_dir, "city_demographics"),
        airport_codes=read_table(spark, data_dir, "airport_codes"),
        codebook_texts=read_table(spark, data_dir, "codebook_texts"),
        code_pages=_pages(spark, data_dir),
    )


def _built(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The stored warehouse, or tables built for this job alone where no whole one is stored."""
    folder = job_dir(spark, "warehouse", "warehouse")
    if warehouse.is_whole(spark, folder):
        return warehouse.read_warehouse(spark, folder)
    return warehouse.stage_tables(spark, _inputs(spark, data_dir), work_dir(spark, "staged"))


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emptiness and NULL-key checks of all eleven tables; fails, naming the tables, if one does not pass."""
    report = quality.quality_report(_built(spark, data_dir))
    return spark.createDataFrame(quality.enforce_quality_gate(report), report.schema)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values held by more than one row, per declared key."""
    return quality.duplicate_keys(_built(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact values missing from their dimension."""
    tables = _built(spark, data_dir)
    return quality.dangling_foreign_keys(tables[warehouse.FACT_TABLE], tables)


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """NOT NULL and maximum-length violations of the built tables."""
    return quality.column_violations(_built(spark, data_dir))


def check_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One fact row per source record?"""
    return quality.row_count_match(read_arrivals(spark, data_dir), _built(spark, data_dir)[warehouse.FACT_TABLE])


# -- storage ------------------------------------------------------------------


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, gate and store all eleven tables; rows written per table."""
    return warehouse.build_warehouse(
        spark, _inputs(spark, data_dir), job_dir(spark, "warehouse", "warehouse")
    )


def publish_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every stored table to a target location; builds the warehouse first where no whole one is stored."""
    folder = job_dir(spark, "warehouse", "warehouse")
    if not warehouse.is_whole(spark, folder):
        warehouse.build_warehouse(spark, _inputs(spark, data_dir), folder)
    stored = warehouse.read_warehouse(spark, folder)
    return warehouse.publish_tables(spark, stored, job_dir(spark, "published", "published"))


def partitioned_temperature_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """country_temperature_evolution stored by country; rows per stored country."""
    stored = warehouse.write_partitioned_temperature(
        spark, _temperature(spark, data_dir), f"{work_dir(spark, 'temperature')}/by_country"
    )
    return warehouse.rows_per_country(stored)


def fact_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact stored for filters on port or arrival date; files that each value's filter reads."""
    path, columns = f"{work_dir(spark, 'layout')}/{warehouse.FACT_TABLE}", ("admission_port_code", "arrival_date")
    layout.write_for_two_filters(fact_application(spark, data_dir), path, *columns)
    return layout.files_per_value(spark.read.parquet(path), columns)


def stage_arrival_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed arrival records as a typed staging table with uniform missing values."""
    return staging.stage_arrival_records(
        spark,
        table_path(data_dir, "arrival_records"),
        f"{work_dir(spark, 'staging')}/arrival_records",
    )


# -- streams ------------------------------------------------------------------


def _landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing stream; all files landed since the last run make one micro-batch.

    A batch costs several jobs and a look at the stored state, however small it is, so a run must
    not take more batches because more files landed.  It also keeps together the rows of a
    ``source_file`` that are stored in several files.
    """
    return landing.landing_stream(spark, table_path(data_dir, "arrival_records"))


def stream_daily_port_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per arrival day and port from the landing stream."""
    counts, _ = streams.daily_port_counts(
        spark, _landing(spark, data_dir), job_dir(spark, "state", "port_counts")
    )
    return counts


def stream_dedup_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct landed row once, from the landing stream."""
    return streams.dedup_records(spark, _landing(spark, data_dir), job_dir(spark, "state", "dedup"))


def stream_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of each record id, merged from the landing stream."""
    return streams.upsert_latest(spark, _landing(spark, data_dir), job_dir(spark, "state", "upsert"))


def port_month_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival figures per port and month after every landed file that changed them."""
    return ledger.port_month_ledger(spark, _landing(spark, data_dir), job_dir(spark, "state", "ledger"))


def stream_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late rows land after their arrival, per landing file."""
    return streams.landing_lateness(read_arrivals(spark, data_dir))


def incremental_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visa dimension extended file by file with stable ids."""
    return streams.incremental_visa_keys(
        spark, _landing(spark, data_dir), _entries(spark, data_dir), job_dir(spark, "state", "visa_keys")
    )


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily load: dimensions extended with stable ids, fact rows appended."""
    return streams.incremental_refresh(
        spark, _landing(spark, data_dir), _entries(spark, data_dir), job_dir(spark, "state", "refresh")
    )
