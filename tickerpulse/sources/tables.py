"""Reading the raw tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Tables are read with fixed schemas, so no inference scan runs and Catalyst can
prune columns (nested fields included) and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerpulse import schemas

TABLE_SCHEMAS = {
    "messages": schemas.MESSAGES,
    "responses": schemas.RESPONSES,
    "prices": schemas.PRICES,
    "symbol_pages": schemas.SYMBOL_PAGES,
    "user_messages": schemas.USER_MESSAGES,
    "watchlists": schemas.NAME_LISTS,
    "user_lists": schemas.NAME_LISTS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` of the data folder ``root`` with its fixed schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))
