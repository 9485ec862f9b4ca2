"""The live post store: a folder that is replaced as a whole.

A base folder holds complete stores and a small table of versions.  Readers
take the store that the newest version names.  A new store becomes visible by
one appended row after all its files are written, so a failed run leaves the
old one in use.  Replaced stores stay until an administrator removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.sources.messages import read_store

VERSIONS = "version long, path string"


def publish_store(spark: SparkSession, base: str, path: str) -> None:
    """Make the complete store folder ``path`` the live one of ``base``."""
    versions = f"{base}/versions"
    spark.createDataFrame([], VERSIONS).write.mode("append").parquet(versions)
    newest = spark.read.schema(VERSIONS).parquet(versions).agg(F.max("version")).first()[0] or 0
    spark.createDataFrame([(newest + 1, path)], VERSIONS).coalesce(1).write.mode("append").parquet(versions)


def live_store(spark: SparkSession, base: str) -> DataFrame:
    """The posts of the live store of ``base``."""
    newest = spark.read.schema(VERSIONS).parquet(f"{base}/versions").agg(F.max_by("path", "version")).first()[0]
    return read_store(spark, newest)
