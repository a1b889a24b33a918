"""Jobs over landed arrival records: repeats, validation, decoding and sketches.

* ``repeated_records`` tells exact replays from restatements.
* ``validate_records`` splits records into clean rows and quarantined
  ``(cicid, ingested_at, reason)`` rows.
* ``bucket_unknown_codes`` maps unlisted state codes to the catch-all ``99``.
* ``decode_records`` labels every coded field from the current codebook.
* ``approx_*`` answer distinct counts, quantiles and heavy hitters with
  mergeable sketches (HyperLogLog++, Greenwald-Khanna) or one partial
  aggregation, never a full distinct shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions import sas_day_number, strict_date, whole_number_text
from starforge.operators.lookups import decode_labels
from starforge.sources.codebook import attribute_labels
from starforge.sources.tables import ARRIVAL_COLUMNS

# Catch-all state code the codebook prescribes for unlisted codes.
CATCH_ALL_STATE = "99"

# Relative standard deviation of the HyperLogLog++ distinct-count sketches;
# 0.01 keeps the error under 5% with a wide margin.
DISTINCT_RSD = 0.01

# Accuracy of percentile_approx: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000

# Ports whose share of rows reaches this cut are reported as top ports.
TOP_PORT_SHARE = 0.0175


def repeated_records(arrivals: DataFrame) -> DataFrame:
    """Record ids landed more than once, with their number of distinct versions.

    Rows are first reduced to distinct versions (all columns, NULL equal to
    NULL) with their copy counts, then per record id.  Versions of a record id
    are told apart by a 128-bit digest of the whole row, so that only the
    digests are shuffled.
    """
    # The hash functions pass over NULL; the array says which columns hold one.
    row = [F.array(*[F.isnull(c) for c in ARRIVAL_COLUMNS]), *ARRIVAL_COLUMNS]
    digest = [F.xxhash64(F.lit(half), *row).alias(f"digest_{half}") for half in (1, 2)]
    versions = (
        arrivals.select("cicid", "ingested_at", *digest)
        .groupBy("cicid", "ingested_at", "digest_1", "digest_2")
        .agg(F.count("*").alias("copies"))
    )
    per_id = versions.groupBy("cicid").agg(
        F.sum("copies").alias("landed_rows"),
        F.count("*").alias("versions"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    return per_id.where(F.col("landed_rows") > 1).select(
        "cicid",
        F.col("landed_rows").cast("bigint").alias("landed_rows"),
        F.col("versions").cast("bigint").alias("versions"),
        "first_ingested_at",
        "last_ingested_at",
    )


def _listed(df: DataFrame, code: Column, codes: DataFrame, flag: str) -> DataFrame:
    """Add boolean ``flag``: ``code`` is one of ``codes(code)``."""
    listed = codes.select(F.col("code").alias(f"_{flag}")).distinct()
    return df.join(listed, code == F.col(f"_{flag}"), "left").withColumn(
        flag, F.col(f"_{flag}").isNotNull()
    ).drop(f"_{flag}")


def record_failures(
    arrivals: DataFrame, ports: DataFrame, countries: DataFrame, states: DataFrame
) -> DataFrame:
    """Each record with ``reasons``: the validation rules it breaks.

    ``ports``, ``countries`` and ``states`` are the valid codes, each as a
    ``code`` column.  Rules: unknown port, birth or residence country, or
    state; missing arrival; departure before arrival; unreadable limit date.
    """
    birth = whole_number_text("i94cit")
    residence = whole_number_text("i94res")
    df = arrivals
    df = _listed(df, F.col("i94port"), ports, "_port_ok")
    df = _listed(df, birth, countries, "_birth_ok")
    df = _listed(df, residence, countries, "_residence_ok")
    df = _listed(df, F.col("i94addr"), states, "_state_ok")
    arrival_day = sas_day_number("arrdate")
    departure_day = sas_day_number("depdate")
    limit_text = F.col("dtaddto")
    bad_limit = (
        limit_text.isNotNull()
        & (limit_text != "D/S")
        & strict_date(limit_text, "MMddyyyy").isNull()
    )
    rules = [
        ("unknown_port", ~F.col("_port_ok")),
        ("unknown_birth_country", ~F.col("_birth_ok")),
        ("unknown_residence_country", ~F.col("_residence_ok")),
        ("unknown_state", ~F.col("_state_ok")),
        ("missing_arrival", F.col("arrdate").isNull() | F.isnan("arrdate")),
        (
            "departure_before_arrival",
            arrival_day.isNotNull() & departure_day.isNotNull() & (departure_day < arrival_day),
        ),
        ("bad_limit_date", bad_limit),
    ]
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda r: r.isNotNull()
    )
    return df.withColumn("reasons", reasons).drop("_port_ok", "_birth_ok", "_residence_ok", "_state_ok")


def validate_records(
    arrivals: DataFrame, ports: DataFrame, countries: DataFrame, states: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split records into ``(clean, quarantine)``.

    ``clean`` keeps the input columns of rows breaking no rule; ``quarantine``
    has one row per distinct ``(cicid, ingested_at, reason)`` with the row's
    ``source_file``.
    """
    checked = record_failures(arrivals, ports, countries, states)
    clean = checked.where(F.size("reasons") == 0).select(*arrivals.columns)
    quarantine = (
        checked.where(F.size("reasons") > 0)
        .select("cicid", "ingested_at", F.explode("reasons").alias("reason"), "source_file")
        .dropDuplicates(["cicid", "ingested_at", "reason"])
    )
    return clean, quarantine


def bucket_unknown_codes(arrivals: DataFrame, codebook_entries: DataFrame) -> DataFrame:
    """Raw state codes with their bucketed code and record counts.

    Codes the codebook lists under I94ADDR stay; others become ``99``; NULL
    stays NULL.  Counting comes first, so the lookup only meets one row per
    distinct raw code.
    """
    counts = arrivals.groupBy(F.col("i94addr").alias("raw_code")).agg(
        F.count("*").alias("records")
    )
    listed = attribute_labels(codebook_entries, "I94ADDR").select(
        F.col("code").alias("_listed")
    )
    joined = counts.join(listed, F.col("raw_code") == F.col("_listed"), "left")
    state = (
        F.when(F.col("raw_code").isNull(), F.lit(None).cast("string"))
        .when(F.col("_listed").isNotNull(), F.col("raw_code"))
        .otherwise(F.lit(CATCH_ALL_STATE))
    )
    return joined.select("raw_code", state.alias("state_code"), "records")


# Coded record fields and the codebook attribute that labels each.
DECODED_FIELDS = (
    ("birth_country", "I94CIT"),
    ("residence_country", "I94CIT"),
    ("port", "I94PORT"),
    ("mode", "I94MODE"),
    ("visa_category", "I94VISA"),
    ("state", "I94ADDR"),
)


def decode_records(arrivals: DataFrame, codebook_entries: DataFrame) -> DataFrame:
    """Every arrival record with each coded field beside its codebook label.

    Labels are uncleaned; an unlisted code is its own label; NULL stays NULL.
    The label tables are bounded by the codebook's size and are broadcast
    after a row-count check.
    """
    coded = arrivals.select(
        "cicid",
        whole_number_text("i94cit").alias("birth_country_code"),
        whole_number_text("i94res").alias("residence_country_code"),
        F.col("i94port").alias("port_code"),
        whole_number_text("i94mode").alias("mode_code"),
        whole_number_text("i94visa").alias("visa_category_code"),
        F.col("i94addr").alias("state_code"),
    )
    code_columns = {
        "birth_country": "birth_country_code",
        "residence_country": "residence_country_code",
        "port": "port_code",
        "mode": "mode_code",
        "visa_category": "visa_category_code",
        "state": "state_code",
    }
    lookups = {}
    for label, attribute in DECODED_FIELDS:
        if attribute not in lookups:
            lookups[attribute] = attribute_labels(codebook_entries, attribute)
        coded = decode_labels(coded, code_columns[label], lookups[attribute], label)
    return coded.select(
        "cicid",
        "birth_country_code",
        "birth_country",
        "residence_country_code",
        "residence_country",
        "port_code",
        "port",
        "mode_code",
        "mode",
        "visa_category_code",
        "visa_category",
        "state_code",
        "state",
    )


def approx_distinct_by(df: DataFrame, group: str, counted: str, alias: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``counted`` per ``group`` (NULLs skipped)."""
    rows = df.where(F.col(group).isNotNull() & F.col(counted).isNotNull())
    return rows.groupBy(group).agg(
        F.approx_count_distinct(counted, rsd).cast("double").alias(alias)
    )


def approx_distinct_travellers_by_port(arrivals: DataFrame) -> DataFrame:
    """Estimated distinct admission numbers per port."""
    return approx_distinct_by(
        arrivals.withColumnRenamed("i94port", "port_code"), "port_code", "admnum", "approx_distinct"
    )


def approx_distinct_flights_by_airline(arrivals: DataFrame) -> DataFrame:
    """Estimated distinct flight numbers (exact text) per carrier."""
    return approx_distinct_by(arrivals, "airline", "fltno", "approx_flights")


def approx_age_quantiles_by_visa(arrivals: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate age quartiles per visa category, with exact row counts."""
    aged = arrivals.where(
        F.col("i94bir").isNotNull() & ~F.isnan("i94bir") & (F.col("i94bir") >= 0)
    )
    q = F.percentile_approx("i94bir", [0.25, 0.5, 0.75], accuracy)
    stats = aged.groupBy(whole_number_text("i94visa").alias("visa_category_code")).agg(
        q.alias("q"), F.count("*").alias("rows")
    )
    return stats.select(
        "visa_category_code",
        F.col("q")[0].cast("double").alias("q25"),
        F.col("q")[1].cast("double").alias("q50"),
        F.col("q")[2].cast("double").alias("q75"),
        "rows",
    )


def approx_top_ports(arrivals: DataFrame, min_share: float = TOP_PORT_SHARE) -> DataFrame:
    """Ports carrying at least ``min_share`` of all landed rows, in one pass.

    One partially aggregated count per port (NULL port included) is all that
    is shuffled; the shares over those few rows follow.
    """
    counts = arrivals.groupBy(F.col("i94port").alias("port_code")).agg(F.count("*").alias("n"))
    shares = counts.select(
        "port_code", (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("est_share")
    )
    return shares.where(F.col("est_share") >= min_share)

