"""Quality checks of the warehouse tables.

* ``quality_report`` -- emptiness and NULL keys, one aggregate per table; the
  gate (``enforce_quality_gate``) raises before anything is published.
* ``duplicate_keys`` -- key values held by more than one row.
* ``dangling_foreign_keys`` -- fact values missing from their dimension, found
  in one pass over the fact.
* ``column_violations`` -- NOT NULL and maximum-length declarations of the
  target schema.
* ``row_count_match`` -- one fact row per source record.

Each check is a Spark aggregation; only its small report reaches the driver,
and only when the gate must decide.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Primary key of each warehouse table.
TABLE_KEYS = {
    "country_temperature_evolution": "temperature_id",
    "demographic": "state_code",
    "world_airports": "airport_id",
    "us_states": "state_code",
    "visa": "visa_id",
    "applicant_origin_country": "origin_country_code",
    "status_flag": "status_flag_id",
    "admission_port": "admission_port_code",
    "arrival_mode": "arrival_mode_id",
    "date": "date",
    "immigrant_application": "file_id",
}

# Further unique columns declared by the target schema, as (table, column).
UNIQUE_COLUMNS = (("us_states", "state"),)

# Foreign keys of the fact: (fact column, dimension table, dimension column).
FACT_FOREIGN_KEYS = (
    ("visa_id", "visa", "visa_id"),
    ("admission_port_code", "admission_port", "admission_port_code"),
    ("arrival_state_code", "us_states", "state_code"),
    ("arrival_mode_id", "arrival_mode", "arrival_mode_id"),
    ("status_flag_id", "status_flag", "status_flag_id"),
    ("arrival_date", "date", "date"),
    ("departure_date", "date", "date"),
    ("limit_date", "date", "date"),
    ("birth_country", "applicant_origin_country", "origin_country_code"),
    ("residence_country", "applicant_origin_country", "origin_country_code"),
)

# Column declarations of the target relational schema, as
# table: [(column, declared type, NOT NULL)], with the schema's spellings
# "arriaval" and "foregin" read as "arrival" and "foreign".
DECLARED_COLUMNS = {
    "country_temperature_evolution": [
        ("temperature_id", "integer", False),
        ("country", "varchar(35)", True),
        ("year", "integer", True),
        ("month", "integer", True),
        ("average_temperature", "FLOAT", True),
        ("average_temperature_uncertainty", "FLOAT", True),
    ],
    "demographic": [
        ("state_code", "TEXT(2)", True),
        ("total_population", "integer", True),
        ("male_population", "integer", True),
        ("female_population", "integer", True),
        ("number_of_veterans", "integer", True),
        ("foreign_born", "integer", True),
        ("median_age", "FLOAT", True),
        ("average_household_size", "FLOAT", True),
    ],
    "world_airports": [
        ("airport_id", "varchar(7)", True),
        ("airport_name", "varchar(100)", True),
        ("airport_type", "varchar(6)", True),
        ("iata_code", "varchar(4)", False),
        ("municipality_code", "varchar(8)", False),
        ("municipality", "varchar(65)", False),
        ("region_code", "varchar(5)", False),
        ("region", "varchar(25)", False),
        ("country_code", "TEXT(2)", False),
        ("country", "varchar(35)", False),
        ("continent_code", "TEXT(2)", False),
        ("continent", "varchar(13)", False),
        ("elevation_ft", "FLOAT", False),
        ("latitude", "FLOAT", False),
        ("longitude", "FLOAT", False),
    ],
    "us_states": [
        ("state_code", "TEXT(2)", True),
        ("state", "varchar(20)", True),
    ],
    "visa": [
        ("visa_id", "integer", True),
        ("visa_type", "varchar(3)", False),
        ("visa_issuer", "TEXT(3)", False),
        ("visa_category_code", "TEXT(1)", False),
        ("visa_category", "varchar(10)", False),
    ],
    "applicant_origin_country": [
        ("origin_country_code", "TEXT(3)", True),
        ("origin_country", "varchar(35)", True),
    ],
    "status_flag": [
        ("status_flag_id", "integer", True),
        ("arrival_flag", "TEXT(1)", False),
        ("departure_flag", "TEXT(1)", False),
        ("update_flag", "TEXT(1)", False),
        ("match_flag", "TEXT(1)", False),
    ],
    "admission_port": [
        ("admission_port_code", "TEXT(3)", True),
        ("admission_port", "varchar(43)", True),
    ],
    "arrival_mode": [
        ("arrival_mode_id", "integer", True),
        ("mode_code", "TEXT(1)", False),
        ("airline", "varchar(5)", False),
        ("flight_number", "varchar(10)", False),
        ("mode", "varchar(15)", False),
    ],
    "date": [
        ("date", "DATE", True),
        ("year", "integer", True),
        ("quarter", "integer", True),
        ("month", "integer", True),
        ("week_of_year", "integer", True),
        ("day_of_week", "integer", True),
        ("day_of_month", "integer", True),
        ("day_of_year", "integer", True),
    ],
    "immigrant_application": [
        ("file_id", "integer", True),
        ("ins_number", "integer", False),
        ("admission_number", "integer", False),
        ("applicant_age", "integer", False),
        ("applicant_birth_year", "integer", False),
        ("gender", "TEXT(1)", False),
        ("occupation", "TEXT(3)", False),
        ("visa_id", "integer", False),
        ("application_date", "DATE", False),
        ("admission_port_code", "TEXT(3)", False),
        ("arrival_state_code", "TEXT(2)", False),
        ("arrival_mode_id", "integer", False),
        ("arrival_date", "DATE", False),
        ("departure_date", "DATE", False),
        ("limit_date", "DATE", False),
        ("status_flag_id", "integer", False),
        ("birth_country", "TEXT(3)", False),
        ("residence_country", "TEXT(3)", False),
    ],
}

_LENGTH = re.compile(r"\((\d+)\)")


class QualityGateError(RuntimeError):
    """A warehouse table failed a quality check."""


def as_text(c: Column | str) -> Column:
    """A key value as text: whole numbers without decimals, dates ``yyyy-MM-dd``."""
    return (F.col(c) if isinstance(c, str) else c).cast("string")


def table_checks(tables: Mapping[str, DataFrame], keys: Mapping[str, str] = TABLE_KEYS) -> DataFrame:
    """``(table_name, rows, null_keys)`` per table, each table read by one aggregate."""
    parts = [
        df.agg(
            F.count("*").alias("rows"), F.count_if(F.col(keys[name]).isNull()).alias("null_keys")
        ).select(F.lit(name).alias("table_name"), "rows", "null_keys")
        for name, df in tables.items()
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def quality_report(tables: Mapping[str, DataFrame], keys: Mapping[str, str] = TABLE_KEYS) -> DataFrame:
    """Two checks per table: ``not_empty`` and ``key_not_null``.

    Returns ``(table_name, check, violations, passed)``.  Each table is read
    once by one aggregate.
    """
    return report_from_checks(table_checks(tables, keys))


def report_from_checks(checks: DataFrame) -> DataFrame:
    """The gate's report rows from ``table_checks`` output."""
    pairs = F.array(
        F.struct(
            F.lit("not_empty").alias("check"),
            F.when(F.col("rows") == 0, 1).otherwise(0).cast("bigint").alias("violations"),
        ),
        F.struct(
            F.lit("key_not_null").alias("check"),
            F.col("null_keys").cast("bigint").alias("violations"),
        ),
    )
    return checks.select("table_name", F.inline(pairs)).withColumn(
        "passed", F.col("violations") == 0
    )


def enforce_quality_gate(report: DataFrame) -> list:
    """Raise ``QualityGateError`` naming every failed table; return the report rows."""
    rows = report.collect()
    failed = [r for r in rows if not r["passed"]]
    if failed:
        detail = ", ".join(f"{r['table_name']} ({r['check']}: {r['violations']})" for r in failed)
        raise QualityGateError(f"Quality gate failed for {detail}")
    return rows


def duplicate_keys(
    tables: Mapping[str, DataFrame],
    keys: Mapping[str, str] = TABLE_KEYS,
    unique_columns: Sequence[tuple[str, str]] = UNIQUE_COLUMNS,
) -> DataFrame:
    """Key values held by more than one row, per table and declared key.

    Returns ``(table_name, key_column, key_value, occurrences)``; NULL keys
    are not reported.
    """
    declared = [(t, k) for t, k in keys.items() if t in tables]
    declared += [(t, c) for t, c in unique_columns if t in tables]
    parts = []
    for table, column in declared:
        counts = (
            tables[table]
            .where(F.col(column).isNotNull())
            .groupBy(as_text(column).alias("key_value"))
            .agg(F.count("*").alias("occurrences"))
            .where(F.col("occurrences") > 1)
        )
        parts.append(
            counts.select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("key_column"),
                "key_value",
                "occurrences",
            )
        )
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def dangling_foreign_keys(
    fact: DataFrame,
    dimensions: Mapping[str, DataFrame],
    foreign_keys: Sequence[tuple[str, str, str]] = FACT_FOREIGN_KEYS,
) -> DataFrame:
    """Non-NULL fact values with no equal key in their dimension.

    The fact is read once: every foreign key value is unpivoted into
    ``(fk_column, value)`` and counted; the dimensions' keys are unpivoted the
    same way and removed with an anti join.  Returns ``(fk_column,
    missing_value, fact_rows)``.
    """
    pairs = F.array(
        *[
            F.struct(F.lit(fk).alias("fk_column"), as_text(fk).alias("missing_value"))
            for fk, _, _ in foreign_keys
        ]
    )
    values = (
        fact.select(F.inline(pairs))
        .where(F.col("missing_value").isNotNull())
        .groupBy("fk_column", "missing_value")
        .agg(F.count("*").alias("fact_rows"))
    )
    known = None
    for fk, table, column in foreign_keys:
        keys = dimensions[table].select(
            F.lit(fk).alias("fk_column"), as_text(column).alias("missing_value")
        )
        known = keys if known is None else known.unionByName(keys)
    return values.join(known.distinct(), ["fk_column", "missing_value"], "left_anti")


def declared_constraints(declared: Mapping[str, list] = DECLARED_COLUMNS) -> list[tuple]:
    """``(table, column, check, limit)`` for every declared constraint."""
    out = []
    for table, columns in declared.items():
        for column, sql_type, not_null in columns:
            if not_null:
                out.append((table, column, "not_null", None))
            m = _LENGTH.search(sql_type)
            if m:
                out.append((table, column, "max_length", int(m.group(1))))
    return out


def column_violations(
    tables: Mapping[str, DataFrame], declared: Mapping[str, list] = DECLARED_COLUMNS
) -> DataFrame:
    """Values breaking NOT NULL and maximum-length declarations.

    One aggregate per table counts all its constraints at once.  Returns
    ``(table_name, column_name, check, limit, violations)``, with 0 for
    constraints that hold.
    """
    constraints = declared_constraints(declared)
    parts = []
    for table, df in tables.items():
        mine = [c for c in constraints if c[0] == table]
        if not mine:
            continue
        counts = []
        for _, column, check, limit in mine:
            if check == "not_null":
                bad = F.col(column).isNull()
            else:
                bad = F.length(F.col(column).cast("string")) > limit
            counts.append(
                F.struct(
                    F.lit(column).alias("column_name"),
                    F.lit(check).alias("check"),
                    F.lit(limit).cast("int").alias("limit"),
                    F.count_if(bad).cast("bigint").alias("violations"),
                )
            )
        parts.append(
            df.agg(F.array(*counts).alias("c")).select(
                F.lit(table).alias("table_name"), F.inline("c")
            )
        )
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def row_count_match(source: DataFrame, fact: DataFrame) -> DataFrame:
    """``(source_rows, fact_rows, equal)``: one fact row per source record?"""
    tagged = source.select(F.lit("source").alias("side")).unionByName(
        fact.select(F.lit("fact").alias("side"))
    )
    counts = tagged.agg(
        F.count_if(F.col("side") == "source").cast("bigint").alias("source_rows"),
        F.count_if(F.col("side") == "fact").cast("bigint").alias("fact_rows"),
    )
    return counts.withColumn("equal", F.col("source_rows") == F.col("fact_rows"))


def spark_type_name(dtype: T.DataType) -> str:
    """A column type's short name: string, double, bigint, date, timestamp, ..."""
    return dtype.simpleString()
