"""Ticker and user-name list files.

A list row is one raw line of a file.  Lines are stripped of all surrounding
white space and lower-cased; blank lines are dropped and repeats merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.functions import normalize_symbol


def list_entries(lists: DataFrame, list_name: str | None = None) -> DataFrame:
    """Distinct normalised ``(list_name, symbol)`` entries of one list or of all lists."""
    df = lists if list_name is None else lists.where(F.col("list_name") == list_name)
    return (df.select("list_name", normalize_symbol("line").alias("symbol"))
            .where(F.col("symbol").isNotNull())
            .distinct())


def list_symbols(lists: DataFrame, list_name: str | None = None) -> DataFrame:
    """The distinct normalised names of one list, or of all lists, as ``symbol``."""
    return list_entries(lists, list_name).select("symbol").distinct()


def read_text_list(spark: SparkSession, path: str, list_name: str = "list") -> DataFrame:
    """Read a plain text file, one name per line, into list rows."""
    lines = spark.read.text(path)
    return lines.select(F.lit(list_name).alias("list_name"),
                        F.lit(None).cast("int").alias("line_no"),
                        F.col("value").alias("line"))
