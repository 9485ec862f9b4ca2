"""File exports: per-symbol CSV series and plain text name lists.

Each writer has a matching reader that reads the files back with a fixed
schema, so a round trip gives typed columns without inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_symbol_csv(series: DataFrame, path: str, columns: dict[str, str]) -> None:
    """Write a per-symbol daily series as CSV with a header, one folder per symbol.

    ``columns`` maps output header names to source columns, in file order.  Each
    symbol's rows go to one task and are sorted by day, so every folder holds
    one file whose lines run in date order.  A symbol's daily series is bounded
    by the calendar, so one task per symbol never holds an unbounded group.
    """
    (series.repartition("symbol")
     .sortWithinPartitions("symbol", "day")
     .select("symbol", *[F.col(src).alias(name) for name, src in columns.items()])
     .write.mode("errorifexists")
     .option("header", True)
     .option("dateFormat", "yyyy-MM-dd")
     .partitionBy("symbol")
     .csv(path))


def read_symbol_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read per-symbol CSV folders back; ``schema`` lists the file columns in order."""
    return (spark.read.schema(f"{schema}, symbol string")
            .option("header", True)
            .option("dateFormat", "yyyy-MM-dd")
            .csv(path))


def write_list_volume_csv(volume: DataFrame, entries: DataFrame, path: str) -> None:
    """Daily volume of each listed symbol as a CSV file of ``day,n``, in a folder per list and symbol."""
    (volume.join(entries, "symbol").repartition("list_name", "symbol")
     .sortWithinPartitions("list_name", "symbol", "day")
     .select("list_name", "symbol", "day", "n")
     .write.mode("errorifexists").option("header", True).option("dateFormat", "yyyy-MM-dd")
     .partitionBy("list_name", "symbol").csv(path))


def read_list_volume_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_symbol_csv(spark, path, "day date, n bigint, list_name string")


def write_volume_csv(volume: DataFrame, path: str) -> None:
    """Daily post volume (symbol, day, n) as CSV files of ``day,n``."""
    write_symbol_csv(volume, path, {"day": "day", "n": "n"})


def read_volume_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_symbol_csv(spark, path, "day date, n bigint").select("symbol", "day", "n")


def write_sentiment_csv(sentiment: DataFrame, path: str) -> None:
    """Daily sentiment (symbol, day, sentiment) as CSV files of ``date,Sentiment``."""
    write_symbol_csv(sentiment, path, {"date": "day", "Sentiment": "sentiment"})


def read_sentiment_csv(spark: SparkSession, path: str) -> DataFrame:
    df = read_symbol_csv(spark, path, "date date, Sentiment double")
    return df.select("symbol", F.col("date").alias("day"), F.col("Sentiment").alias("sentiment"))


def write_lines(lines: DataFrame, column: str, path: str) -> None:
    """Write one column as plain text, one value per line, in part files under ``path``."""
    lines.select(F.col(column).alias("value")).write.mode("errorifexists").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select(F.col("value").alias("line"))
