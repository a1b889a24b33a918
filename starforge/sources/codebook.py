"""Code-label pairs from SAS format codebooks, for many codebooks in one job.

A codebook is a text file of blocks separated by empty lines.  Each block
opens with a comment naming the attributes it describes (``/* I94CIT & I94RES
- ... */``) and lists entries ``code = 'label'``, ``'code' = 'label'`` or, in
comments, ``1 = Business``.  Parsing is pure DataFrame work: the text is split
into blocks and lines with ``posexplode`` (which also gives line order), the
entry sides are read with regular expressions, and the last label of a
repeated code wins through ``max_by`` over the line position.  No Python runs
per line, and many codebooks parse in parallel.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words that mark a label as describing an invalid or retired code.
INVALID_LABEL_TERMS = ("invalid", "collapsed", "no country", "no port")

# An entry line splits at its first '=' that is not inside quotes.
_ENTRY = r"(?s)^((?:[^'=]++|'[^']*+')*+)=(.*)$"
# Quoted text; a doubled quote inside stands for one quote.
_QUOTED = r"(?s)'((?:[^']++|'')*)'"
# Attribute names sit between '/*' and the first ' - ' of a block's first line.
_HEADER = r"^\s*/\*(.*?) - "


def _side_value(side: Column) -> Column:
    quoted = F.trim(
        F.replace(F.regexp_extract(side, _QUOTED, 1), F.lit("''"), F.lit("'")),
        F.lit(" \t"),
    )
    bare = F.trim(F.regexp_replace(F.replace(side, F.lit("\t"), F.lit("")), r";\s*$", ""))
    return F.when(side.contains("'"), quoted).otherwise(bare)


def extract_codebook_entries(codebooks: DataFrame) -> DataFrame:
    """Every attribute's code-label pairs of every codebook row.

    ``codebooks`` needs ``codebook_id`` and ``text``.  Returns
    ``(codebook_id, attribute, code, label)`` with one row per codebook,
    attribute and code; codes stay text, so ``060`` keeps its zero.
    """
    text = F.regexp_replace(F.col("text"), r"\r(?=\n|$)", "")
    text = F.regexp_replace(text, r"^\n+", "")
    blocks = codebooks.select(
        F.col("codebook_id").cast("bigint").alias("codebook_id"),
        F.posexplode(F.split(text, r"\n\n+")).alias("block_no", "block"),
    )
    blocks = blocks.select(
        "codebook_id",
        "block_no",
        F.split(F.col("block"), "\n").alias("lines"),
    ).withColumn(
        "attributes",
        F.filter(
            F.transform(
                F.split(F.regexp_extract(F.col("lines")[0], _HEADER, 1), "[&,]"),
                lambda a: F.upper(F.trim(a)),
            ),
            lambda a: a != F.lit(""),
        ),
    ).where(F.size("attributes") > 0)

    lines = blocks.select(
        "codebook_id",
        "block_no",
        "attributes",
        F.posexplode("lines").alias("line_no", "line"),
    ).where(F.regexp_like(F.col("line"), F.lit(_ENTRY)))

    entries = lines.select(
        "codebook_id",
        F.explode("attributes").alias("attribute"),
        _side_value(F.regexp_extract("line", _ENTRY, 1)).alias("code"),
        _side_value(F.regexp_extract("line", _ENTRY, 2)).alias("label"),
        F.struct("block_no", "line_no").alias("position"),
    )
    return entries.groupBy("codebook_id", "attribute", "code").agg(
        F.max_by("label", "position").alias("label")
    )


def current_codebook(codebook_texts: DataFrame) -> DataFrame:
    """The codebook row with the latest ``revised_on`` (the current revision)."""
    latest = codebook_texts.groupBy().agg(
        F.max_by("codebook_id", "revised_on").alias("codebook_id")
    )
    return codebook_texts.join(latest, "codebook_id", "left_semi")


def current_entries(codebook_texts: DataFrame) -> DataFrame:
    """Code-label pairs of the current codebook only."""
    return extract_codebook_entries(current_codebook(codebook_texts))


def attribute_labels(entries: DataFrame, attribute: str) -> DataFrame:
    """``(code, label)`` pairs of one attribute, e.g. ``I94PORT``."""
    return entries.where(F.col("attribute") == attribute.upper()).select("code", "label")


def drop_invalid_labels(
    df: DataFrame, label_col: str = "label", terms: Iterable[str] = INVALID_LABEL_TERMS
) -> DataFrame:
    """Drop rows whose label contains any of ``terms``, in any case."""
    lowered = F.lower(F.col(label_col))
    keep = F.lit(True)
    for term in terms:
        keep = keep & ~lowered.contains(term.lower())
    return df.where(keep)
