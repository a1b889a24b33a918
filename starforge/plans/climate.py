"""Climate analyses over country_temperature_evolution, and their link to arrivals.

Temperatures are monthly means per country; arrivals are per codebook
country code.  The two sources spell countries differently (case, spacing,
qualifiers such as ``(Disputed)``), so names are compared in normalised form,
and ``align_country_names`` pairs the two name lists through equi-joins on
normalised and core names, never by comparing every pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions import normalize_name, whole_number_text
from starforge.operators.records import distinct_count


def _measured(temperature: DataFrame) -> DataFrame:
    return temperature.where(F.col("average_temperature").isNotNull())


def warming_slopes(temperature: DataFrame) -> DataFrame:
    """Least-squares warming rate per normalised country, in degrees per decade.

    ``t = year + (month - 1) / 12``; the slope is NULL with fewer than two
    distinct ``t``.  Returns ``(country, first_year, last_year, months,
    slope_per_decade)``.
    """
    t = F.col("year") + (F.col("month") - 1) / F.lit(12.0)
    rows = _measured(temperature).select(
        normalize_name("country").alias("country"),
        "year",
        t.alias("t"),
        F.col("average_temperature").alias("y"),
    )
    fitted = rows.groupBy("country").agg(
        F.min("year").cast("int").alias("first_year"),
        F.max("year").cast("int").alias("last_year"),
        F.count("*").alias("months"),
        F.regr_slope("y", "t").alias("slope"),
        F.count_distinct("t").alias("distinct_t"),
    )
    return fitted.select(
        "country",
        "first_year",
        "last_year",
        "months",
        F.when(F.col("distinct_t") >= 2, F.col("slope") * 10).alias("slope_per_decade"),
    )


def temperature_anomaly(temperature: DataFrame) -> DataFrame:
    """Each country-month's departure from the country's mean for that calendar month.

    The baseline is a window per (country, calendar month), which spans the
    years of one country's month only.
    """
    baseline = F.avg("average_temperature").over(Window.partitionBy("country", "month"))
    rows = _measured(temperature).select(
        "country", "year", "month", "average_temperature", baseline.alias("baseline")
    )
    return rows.withColumn("anomaly", F.col("average_temperature") - F.col("baseline"))


def hottest_months(temperature: DataFrame, n: int = 3) -> DataFrame:
    """Each country's ``n`` hottest recorded months (earlier months win ties)."""
    order = Window.partitionBy("country").orderBy(
        F.desc("average_temperature"), F.asc("year"), F.asc("month")
    )
    ranked = _measured(temperature).withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= n).select(
        "country", "rank", "year", "month", "average_temperature"
    )


def arrivals_by_residence(arrivals: DataFrame, countries: DataFrame) -> DataFrame:
    """Distinct arrivals per residence country with a codebook label.

    Labels are normalised and codes sharing a normalised label add up.
    Returns ``(country, arrivals)``.
    """
    coded = arrivals.select(whole_number_text("i94res").alias("code"), "cicid").where(
        F.col("code").isNotNull()
    )
    per_code = distinct_count(coded, ["code"])
    labelled = per_code.join(
        countries.select(
            F.col("origin_country_code").alias("code"),
            normalize_name("origin_country").alias("country"),
        ),
        "code",
    )
    return labelled.groupBy("country").agg(F.sum("arrivals").alias("arrivals"))


def _origin_slope_pairs(arrivals: DataFrame, countries: DataFrame, temperature: DataFrame) -> DataFrame:
    origins = arrivals_by_residence(arrivals, countries).withColumn("has_origin", F.lit(True))
    slopes = (
        warming_slopes(temperature)
        .where(F.col("slope_per_decade").isNotNull())
        .select("country", "slope_per_decade", F.lit(True).alias("has_slope"))
    )
    return origins.join(slopes, "country", "full")


def pearson(x: Column, y: Column, n: Column) -> Column:
    """Pearson correlation; NULL with fewer than three points or a constant side."""
    sx, sy = F.stddev_samp(x), F.stddev_samp(y)
    return F.when(
        (n >= 3) & (sx > 0) & (sy > 0), F.try_divide(F.covar_samp(x, y), sx * sy)
    )


def warming_correlation(arrivals: DataFrame, countries: DataFrame, temperature: DataFrame) -> DataFrame:
    """Correlation across countries of warming rate and arrivals.

    Returns one row ``(matched_countries, correlation, unmatched_origins,
    unmatched_temperature)``.
    """
    pairs = _origin_slope_pairs(arrivals, countries, temperature)
    matched = F.col("has_origin").isNotNull() & F.col("has_slope").isNotNull()
    x = F.when(matched, F.col("slope_per_decade"))
    y = F.when(matched, F.col("arrivals").cast("double"))
    n = F.count_if(matched)
    return pairs.agg(
        n.cast("bigint").alias("matched_countries"),
        pearson(x, y, n).alias("correlation"),
        F.count_if(F.col("has_slope").isNull() & (F.col("arrivals") > 0))
        .cast("bigint")
        .alias("unmatched_origins"),
        F.count_if(F.col("has_origin").isNull()).cast("bigint").alias("unmatched_temperature"),
    )


def unmatched_country_names(arrivals: DataFrame, countries: DataFrame, temperature: DataFrame) -> DataFrame:
    """Side output of the correlation: names found on one side only.

    Returns ``(side, country)`` with side ``origin`` or ``temperature``.
    """
    pairs = _origin_slope_pairs(arrivals, countries, temperature)
    side = (
        F.when(F.col("has_slope").isNull() & (F.col("arrivals") > 0), F.lit("origin"))
        .when(F.col("has_origin").isNull(), F.lit("temperature"))
    )
    return pairs.select(side.alias("side"), "country").where(F.col("side").isNotNull())


def core_name(c: Column | str) -> Column:
    """A name without qualifiers: invalid-code markers, bracketed and comma parts.

    ``'MIBELIA (air and sea arrivals)'`` and ``'Mibelia, Republic'`` both give
    ``MIBELIA``.
    """
    n = normalize_name(c)
    n = F.regexp_replace(n, r"^(INVALID|COLLAPSED INTO|COLLAPSED)[:\s]*", "")
    n = F.regexp_replace(n, r"\s*\(.*$", "")
    n = F.regexp_replace(n, r"\s*,.*$", "")
    return F.trim(n)


def _allowed_edits(name: Column) -> Column:
    """How many letters may be wrong in a name: one from five letters on, two from nine on."""
    return F.when(F.length(name) >= 9, 2).when(F.length(name) >= 5, 1).otherwise(0)


def _letter_pairs(name: Column) -> Column:
    """The different pairs of neighbouring letters of a name, with its start and end."""
    framed = F.concat(F.lit("^"), name, F.lit("$"))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(framed) - 1), lambda i: F.substring(framed, i, F.lit(2))))


def misspelt_pairs(names: DataFrame, labels: DataFrame) -> DataFrame:
    """``(name, label)``: each of ``names(name)`` with the ``labels(label)`` nearest to it, if few letters differ.

    Every wrong letter changes at most two letter pairs, so close names share at least one pair; only names
    that do are compared.  Labels at the same distance are all returned.
    """
    near = (
        names.distinct().select("name", F.explode(_letter_pairs(F.col("name"))).alias("pair"))
        .join(labels.distinct().select("label", F.explode(_letter_pairs(F.col("label"))).alias("pair")), "pair")
        .where(F.abs(F.length("name") - F.length("label")) <= 2)
        .select("name", "label").distinct()
        .withColumn("edits", F.levenshtein("name", "label"))
        .where(F.col("edits") <= F.least(_allowed_edits(F.col("name")), _allowed_edits(F.col("label"))))
    )
    nearest = near.groupBy("name").agg(F.min("edits").alias("edits"))
    return near.join(nearest, ["name", "edits"]).select("name", "label")


def align_country_names(codebook_countries: DataFrame, temperature_countries: DataFrame) -> DataFrame:
    """Pair codebook country labels with temperature-source country names.

    ``codebook_countries`` has ``(code, label)``; ``temperature_countries``
    has ``country``.  Names match first on their normalised form, then on
    their core name; what neither side could match then pairs by spelling,
    so ``Irak`` never takes a label that has its own name.  Returns ``(temperature_country, origin_country_code,
    origin_country, match)`` with one row per pair and one row with NULL
    codebook columns for each temperature name left unmatched.
    """
    labels = codebook_countries.select(
        F.col("code").alias("origin_country_code"),
        F.col("label").alias("origin_country"),
        normalize_name("label").alias("_norm"),
        core_name("label").alias("_core"),
    )
    names = temperature_countries.select(F.col("country").alias("temperature_country")).distinct()
    names = names.select(
        "temperature_country",
        normalize_name("temperature_country").alias("_norm"),
        core_name("temperature_country").alias("_core"),
    )
    exact = names.join(labels.drop("_core"), "_norm").select(
        "temperature_country", "origin_country_code", "origin_country", F.lit("exact").alias("match")
    )
    rest = names.join(exact.select("temperature_country"), "temperature_country", "left_anti")
    core = (
        rest.where(F.col("_core") != "")
        .join(labels.drop("_norm"), "_core")
        .select(
            "temperature_country",
            "origin_country_code",
            "origin_country",
            F.lit("core").alias("match"),
        )
    )
    matched = exact.unionByName(core)
    left = rest.join(core.select("temperature_country"), "temperature_country", "left_anti")
    free = labels.join(names.select("_core"), "_core", "left_anti")
    pairs = misspelt_pairs(left.select(F.col("_core").alias("name")), free.select(F.col("_core").alias("label")))
    misspelt = (
        left.join(pairs, F.col("_core") == F.col("name")).drop("_core", "_norm")
        .join(free, F.col("label") == F.col("_core"))
        .select("temperature_country", "origin_country_code", "origin_country", F.lit("spelling").alias("match"))
    )
    matched = matched.unionByName(misspelt)
    unmatched = names.join(matched.select("temperature_country"), "temperature_country", "left_anti").select(
        "temperature_country",
        F.lit(None).cast("string").alias("origin_country_code"),
        F.lit(None).cast("string").alias("origin_country"),
        F.lit(None).cast("string").alias("match"),
    )
    return matched.unionByName(unmatched)
