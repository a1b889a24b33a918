"""Readers and writers for raw inputs that arrive as delimited text.

Source extracts of temperatures, demographics and airports come as CSV with
a header row.  They are read with every column as a string, exactly as the
text holds it: an unquoted empty field and a quoted empty field are missing
values, while the text ``NA`` stays a value (it is a continent code).  Quoted fields
may hold separators, line breaks and doubled quotes; a backslash is a character like any
other.  Typing happens later, in the builders, with conversions that never fail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_delimited(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """A header CSV file or folder with all columns as strings.

    ``sep=";"`` reads the semicolon-separated demographics extract, whose
    headers contain spaces and hyphens; names are kept as written.  A file is read in one
    task, since only its beginning tells which line breaks lie inside fields.
    """
    return (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("inferSchema", False)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", None)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with ``df`` as unpartitioned Parquet."""
    df.write.mode("overwrite").parquet(path)
