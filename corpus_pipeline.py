"""The corpus pipeline: from raw documents to packed training windows.

``STAGES`` lists its steps.  Each takes ``(spark, docs, data_dir)`` and returns the
documents that it keeps, with their columns; the last returns packed pieces.
``run`` writes what a step returns as Parquet below the session's shared
checkpoint folder, and the next step reads it from there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import lines, mixing, packing, quality, simhash
from starforge.session import remove_run_folder, work_dir
from starforge.sources.tables import read_table


def _keyed(docs: DataFrame, other: DataFrame) -> Column:
    """Joins a document to what an operator says of it, by id and text."""
    return docs["doc_id"].cast("bigint").eqNullSafe(other["doc_id"]) & (F.xxhash64(docs["text"]) == other["text_hash"])


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out the documents that the quality classifier rejects."""
    scored = quality.score_quality(docs, read_table(spark, data_dir, "labels"))
    rejected = scored.where(F.col("predicted") == 0).select("doc_id", "text_hash")
    return docs.join(rejected, _keyed(docs, rejected), "left_anti")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that repeat an earlier one, and documents of which nothing else is left."""
    kept = lines.without_lines(docs, lines.repeated_lines(docs))
    kept = kept.where(F.regexp_like("text", F.lit(r"\S")))
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near-duplicates."""
    groups = simhash.near_duplicates(docs)
    by_id = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    first = groups.groupBy("group_key").agg(F.min(by_id).alias("first")).select("first.*")
    kept = docs.join(first, _keyed(docs, first), "left_semi")
    return kept.withColumn("_text_hash", F.xxhash64("text")).dropDuplicates(["doc_id", "_text_hash"]).drop("_text_hash")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their target shares."""
    mix = mixing.mix_sources(docs).groupBy("doc_id", "text_hash").agg(F.max("copies").alias("copies"))
    mix = mix.where(F.col("copies") > 0).select("doc_id", "text_hash", F.sequence(F.lit(1).cast("bigint"), "copies").alias("copies"))
    taken = docs.join(mix, _keyed(docs, mix)).select(*[docs[c] for c in docs.columns], F.explode(mix["copies"]).alias("_copy"))
    return taken.drop("_copy")


def pack_windows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training windows."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("simhash near-dedup", keep_one_of_near_duplicates),
    ("mixing sources", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed pieces of the documents in ``data_dir`` that pass all steps."""
    docs, before = read_table(spark, data_dir, "documents"), None
    for _, stage in STAGES:
        folder = work_dir(spark, "corpus")
        stage(spark, docs, data_dir).write.parquet(folder)
        if before:
            remove_run_folder(spark, before)
        docs, before = spark.read.parquet(folder), folder
    return docs
