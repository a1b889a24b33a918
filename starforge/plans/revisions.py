"""Revisions of the codebook: what each changed, and which one a record was landed under."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.functions import utc_date, whole_number_text
from starforge.plans.records import DECODED_FIELDS
from starforge.session import written_table
from starforge.sources.codebook import extract_codebook_entries


def _code_text(records: DataFrame, column: str) -> Column:
    """A record column as the codebook writes its codes."""
    numeric = isinstance(records.schema[column].dataType, T.NumericType)
    return whole_number_text(F.col(column).cast("double")) if numeric else F.col(column)


def entry_changes(codebook_texts: DataFrame) -> DataFrame:
    """``(attribute, code, change, old_label, new_label)`` between the two latest revisions.

    ``change`` is ``added``, ``removed`` or ``relabelled``; equal entries are left out.  Of revisions of one
    day the greater ``codebook_id`` is the later.  A first codebook adds all its codes.
    """
    # One row per codebook file, so a single task can order them.
    latest_first = Window.orderBy(F.desc("revised_on"), F.desc("codebook_id"))
    recent = codebook_texts.withColumn("age", F.row_number().over(latest_first)).where("age <= 2")
    entries = extract_codebook_entries(recent).join(recent.select("codebook_id", "age"), "codebook_id")
    label = lambda age: F.max(F.when(F.col("age") == age, F.col("label")))
    both = entries.groupBy("attribute", "code").agg(label(2).alias("old_label"), label(1).alias("new_label"))
    change = (
        F.when(F.col("old_label").isNull(), "added")
        .when(F.col("new_label").isNull(), "removed")
        .when(F.col("old_label") != F.col("new_label"), "relabelled")
    )
    return both.withColumn("change", change).where("change is not null")


def codebook_changes(codebook_texts: DataFrame, arrivals: DataFrame) -> DataFrame:
    """``entry_changes`` with ``arrivals``: the distinct record ids that have the code in the attribute's column.

    The codes decide which columns are read.  ``arrivals`` is NULL for an attribute that the records lack.
    """
    changes = written_table(entry_changes(codebook_texts))  # as small as the codebook
    columns = {c.upper(): c for c in arrivals.columns}
    attributes = [r[0] for r in changes.select("attribute").distinct().collect() if r[0] in columns]
    if not attributes:
        return changes.withColumn("arrivals", F.lit(None).cast("long"))
    codes = F.array(*[F.struct(F.lit(a).alias("attribute"), _code_text(arrivals, columns[a]).alias("code")) for a in attributes])
    touched = (
        arrivals.select("cicid", F.inline(codes))
        .join(changes.select("attribute", "code"), ["attribute", "code"])
        .groupBy("attribute", "code")
        .agg(F.count_distinct("cicid").alias("n"))
    )
    found = F.when(F.col("attribute").isin(attributes), F.coalesce("n", F.lit(0)))
    return changes.join(touched, ["attribute", "code"], "left").select(
        "attribute", "code", "change", "old_label", "new_label", found.alias("arrivals")
    )


def revision_in_force(codebook_texts: DataFrame, days: DataFrame) -> DataFrame:
    """``days(day)`` with the ``codebook_id`` of the latest revision up to each day, NULL before the first."""
    revised = codebook_texts.groupBy(F.col("revised_on").alias("day")).agg(F.max("codebook_id").alias("codebook_id"))
    both = days.withColumn("codebook_id", F.lit(None).cast("long")).withColumn("asked", F.lit(True)).unionByName(
        revised.select("day", F.col("codebook_id").cast("long")).withColumn("asked", F.lit(False))
    )
    # Days and revisions are few, whatever the number of records.  The range takes in revisions of the same day.
    up_to_day = Window.orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    latest = both.withColumn("codebook_id", F.last("codebook_id", ignorenulls=True).over(up_to_day))
    return latest.where("asked").drop("asked")


def labels_as_of_landing(arrivals: DataFrame, codebook_texts: DataFrame) -> DataFrame:
    """Every arrival record with the labels of the codebook that was in force on the UTC day it landed.

    A code that this codebook does not list is its own label; with no codebook yet, all are.  A later
    revision never changes the labels of records that landed before it.
    """
    columns = dict(birth_country="i94cit", residence_country="i94res", port="i94port", mode="i94mode", visa_category="i94visa", state="i94addr")
    coded = arrivals.select(
        "cicid", "ingested_at", utc_date("ingested_at").alias("day"), *[_code_text(arrivals, c).alias(label) for label, c in columns.items()]
    )
    # Stored, so that Spark sees how small these are and sends them to the records.
    days = written_table(revision_in_force(codebook_texts, coded.select("day").distinct()))
    entries = written_table(extract_codebook_entries(codebook_texts))
    out = coded.join(days, "day", "left")
    for label, attribute in DECODED_FIELDS:
        known = entries.where(F.col("attribute") == attribute).select("codebook_id", F.col("code").alias(label), F.col("label").alias("_label"))
        out = out.join(known, ["codebook_id", label], "left").withColumn(label, F.coalesce("_label", label)).drop("_label")
    return out.select("cicid", "ingested_at", "codebook_id", *columns)
