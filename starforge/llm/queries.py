"""The operators applied to whole tables: one ``(spark, data_dir)`` function each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import licenses, likelihood, lines, merkle, mixing, packing, phrases, quality, rules, secrets, simhash, topk
from starforge.sources.tables import read_table


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document, packed into windows of at most 4096 tokens."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, over fingerprints of 3-word shingles."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents")).drop("group_key")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix by source weights takes of every document."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents")).drop("text_hash")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from the labelled ones."""
    return quality.score_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document: counts, a digest of their places, and the places."""
    found = secrets.scan_secrets(read_table(spark, data_dir, "documents"))
    place = lambda p: F.concat_ws(":", p["kind"], p["start"], p["end"])
    return found.withColumn("spans", F.array_join(F.transform("spans", place), ","))


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every 20th vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    whole = vectors.select("vec_id", topk.whole_numbers("embedding", 64).alias("vector"))
    return topk.top_k(whole.where(F.col("vec_id") % 20 == 0), whole, k=20)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license references of every document."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document, its edited copy and their likeness."""
    return merkle.edit_from_next(read_table(spark, data_dir, "documents"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of every document that repeat an earlier line of the corpus."""
    return lines.removed_lines(read_table(spark, data_dir, "documents"))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the words of every document follow from their neighbours."""
    return likelihood.score_texts(read_table(spark, data_dir, "documents"))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counts behind the quality rules for every document, and whether it is kept."""
    return rules.judge_documents(read_table(spark, data_dir, "documents"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best collocations of each language of the documents."""
    return phrases.collocations(read_table(spark, data_dir, "documents"))
