"""Document fingerprints: Merkle trees over pieces, paragraphs and sections.

A section ends at a blank line and a paragraph at a line break; long paragraphs
are cut into pieces.  Each node's hash is the hash of its children's, so equal
roots mean equal texts, and where roots differ, only the branches with different
hashes hold edits.  The share of pieces that two trees have in common tells how
alike the texts are.

All steps are Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.keys import assign_dense_ids

# Code points of a piece.
PIECE = 64


def pieces(text: Column) -> Column:
    """Hashes of the pieces of ``text``: one array per paragraph, in one array per section."""
    cut = lambda p: F.transform(F.regexp_extract_all(p, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0)), lambda x: F.xxhash64(x))
    paragraphs = lambda s: F.transform(F.split(s, r"(?<=\n)(?!$)"), cut)
    return F.transform(F.split(text, r"(?<=\n\n)(?!$)"), paragraphs)


def paragraph_hashes(tree: Column) -> Column:
    """Hashes of the paragraphs of each section, from ``pieces``."""
    return F.transform(tree, lambda s: F.transform(s, lambda p: F.xxhash64(p)))


def root(tree: Column) -> Column:
    """The fingerprint: 64 hexadecimal digits over the section hashes of ``tree``."""
    sections = F.transform(paragraph_hashes(tree), lambda s: F.hex(F.xxhash64(s)))
    return F.sha2(F.array_join(sections, ","), 256)


def leaves(tree: Column) -> Column:
    """The distinct piece hashes of ``tree``."""
    return F.array_distinct(F.flatten(F.flatten(tree)))


def likeness(a: Column, b: Column) -> Column:
    """Share of the pieces of two texts that both hold, from their ``leaves``; 1 for two empty texts."""
    every = F.size(F.array_union(a, b))
    return F.when(every == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / every)


def _differing(old: Column, new: Column) -> Column:
    """``array<struct<at, old, new>>``: the children in which two nodes differ.

    What both begin and end with is the same; between, children are compared by position.
    """
    # 0 if all are equal; the shorter one's missing children are NULL and equal to none.
    first = lambda a, b: F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False).cast("int")
    shorter = F.least(F.size(old), F.size(new))
    head = F.when(first(old, new) == 0, shorter).otherwise(first(old, new) - 1)
    tail = F.least(first(F.reverse(old), F.reverse(new)) - 1, shorter - head)
    tail = F.greatest(tail, F.lit(0))
    between = lambda x: F.slice(x, head + 1, F.size(x) - head - tail)
    pairs = F.zip_with(between(old), between(new), lambda x, y: F.struct(x.alias("old"), y.alias("new")))
    placed = F.transform(pairs, lambda x, i: F.struct((head + i).alias("at"), x["old"].alias("old"), x["new"].alias("new")))
    return F.filter(placed, lambda x: ~x["old"].eqNullSafe(x["new"]))


def changed_paragraphs(before: DataFrame, after: DataFrame) -> DataFrame:
    """``(doc_id, section, paragraph)``: where texts of ``after`` differ from those of ``before``.

    Both have unique ``doc_id`` and ``text``.  Texts with equal roots are settled by
    them, equal sections by their hashes, and only the others are opened.  Numbers
    count from 0.  A place is reported if the texts have different paragraphs there or
    only one of them has any, so removed and moved paragraphs count too; a text
    that only one table has differs everywhere.
    """
    node = lambda df, name: df.select("doc_id", pieces(F.coalesce("text", F.lit(""))).alias("tree")).select(
        "doc_id", root(F.col("tree")).alias(f"{name}_root"), paragraph_hashes(F.col("tree")).alias(name)
    )
    changed = node(after, "new").join(node(before, "old"), "doc_id", "full").where(
        ~F.col("new_root").eqNullSafe(F.col("old_root"))
    )
    none = lambda kind: F.array().cast(kind)
    opened = lambda kind: _differing(F.coalesce("old", none(kind)), F.coalesce("new", none(kind)))
    sections = changed.select("doc_id", F.explode(opened("array<array<bigint>>")).alias("s"))
    return (
        sections.select("doc_id", F.col("s.at").alias("section"), "s.old", "s.new")
        .select("doc_id", "section", F.explode(opened("array<bigint>")).alias("p"))
        .select("doc_id", "section", F.col("p.at").alias("paragraph"))
    )


def edit_from_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text, of an edited copy, and how alike they and the next text are.

    The edited copy of a row of ``docs(doc_id, text)`` ends with the start of the next
    document instead of its own last half.  The next document is that of the
    next smaller id, after the last the first.  Rows with one id follow each other by
    a hash of their text, and rows that repeat id and text have the same next
    document; NULL texts count as empty and NULL ids come last.  Returns ``(doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next)``.
    """
    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("bigint").cast("string"), F.lit("")).alias("id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    ).withColumn("hash", F.xxhash64("text"))
    row = texts.groupBy("id", "hash").agg(F.max(F.length("text")).alias("n"))
    placed = assign_dense_ids(
        row, [F.col("id").try_cast("bigint").desc_nulls_last(), "hash"], "place", "bigint"
    )
    rows = placed.count()
    # Whose edited copy takes the start of a text, and how much of it.
    takers = placed.select(
        F.col("id").alias("to_id"), F.col("hash").alias("to_hash"),
        F.floor(F.col("n") / 2).cast("int").alias("take"), (F.col("place") % max(rows, 1) + 1).alias("place"),
    )
    routes = placed.join(takers, "place").select("id", "hash", "to_id", "to_hash", "take")
    sent = (
        texts.join(routes, ["id", "hash"])
        .select(
            F.col("to_id").alias("id"), F.col("to_hash").alias("hash"),
            F.expr("substring(text, 1, take)").alias("head"), leaves(pieces(F.col("text"))).alias("next_leaves"),
        )
        .groupBy("id", "hash")
        .agg(F.any_value("head").alias("head"), F.any_value("next_leaves").alias("next_leaves"))
    )
    edited = (
        texts.join(sent, ["id", "hash"])
        .withColumn("n_chars", F.length("text").cast("bigint"))
        .withColumn("edited", F.concat(F.expr("substring(text, 1, cast(n_chars - n_chars div 2 as int))"), "head"))
        .select(
            F.col("id").try_cast("bigint").alias("doc_id"), "n_chars", "next_leaves",
            F.sha2("edited", 256).alias("edited_sha256"),
            pieces(F.col("text")).alias("tree"), pieces(F.col("edited")).alias("edited_tree"),
        )
    )
    return edited.select(
        "doc_id", "n_chars", "edited_sha256",
        root(F.col("tree")).alias("fingerprint"), root(F.col("edited_tree")).alias("edited_fingerprint"),
        likeness(leaves(F.col("tree")), leaves(F.col("edited_tree"))).alias("near_edited"),
        likeness(leaves(F.col("tree")), F.col("next_leaves")).alias("near_next"),
    )
