"""Named jobs: file exports, each read back with a fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.operators import activity, sentiment
from tickerpulse.plans.activity import (
    ACTIVE_USERS_SQL,
    DAILY_VOLUME_SQL,
    EXPORT_LIST,
    LIST_SYMBOLS_SQL,
)
from tickerpulse.plans.common import posts, table
from tickerpulse.plans.sentiment import SESSION_DAY_INDEX_SQL
from tickerpulse.session import work_dir
from tickerpulse.sources import exports
from tickerpulse.sources.lists import list_entries, list_symbols
from tickerpulse.sources.messages import only_symbols


def export_volume_csv(spark: SparkSession, root: str) -> DataFrame:
    """Daily post volume written as CSV, one folder per symbol, and read back."""
    path = work_dir(spark, "export_volume_csv")
    exports.write_volume_csv(activity.daily_volume(posts(spark, root)), path)
    return exports.read_volume_csv(spark, path)


def export_list_volumes(spark: SparkSession, root: str) -> DataFrame:
    """Per list and ticker, what its daily-volume CSV holds; tickers without posts have no file."""
    path = work_dir(spark, "export_list_volumes")
    entries = list_entries(table(spark, root, "watchlists")).where("symbol is not null")
    volume = activity.daily_volume(only_symbols(posts(spark, root), entries.select("symbol").distinct()))
    exports.write_list_volume_csv(volume, entries, path)
    written = exports.read_list_volume_csv(spark, path).groupBy("list_name", "symbol").agg(
        F.count(F.lit(1)).alias("days"), F.sum("n").alias("posts"),
        F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    return entries.join(written, ["list_name", "symbol"], "left").fillna(0, ["days", "posts"])


def export_sentiment_csv(spark: SparkSession, root: str, list_name: str = EXPORT_LIST) -> DataFrame:
    """Daily sentiment of one list's symbols, one CSV file of date and Sentiment each."""
    path = work_dir(spark, "export_sentiment_csv")
    listed = list_symbols(table(spark, root, "watchlists"), list_name)
    daily = sentiment.daily_sentiment(only_symbols(posts(spark, root), listed))
    exports.write_sentiment_csv(daily, path)
    return exports.read_sentiment_csv(spark, path)


def export_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Lower-cased names of active users written as text, one per line, and read back."""
    path = work_dir(spark, "export_active_users")
    active = activity.active_users(activity.user_counts(table(spark, root, "user_messages")))
    exports.write_lines(active.select(F.lower("username").alias("name")), "name", path)
    return exports.read_lines(spark, path)


# Reference SQL (DuckDB) for the jobs above: what reads back from the files.
EXPORTED_VOLUME_SQL = DAILY_VOLUME_SQL
EXPORTED_SENTIMENT_SQL = f"""
SELECT symbol, day, sentiment FROM ({SESSION_DAY_INDEX_SQL})
WHERE symbol IN (SELECT symbol FROM ({LIST_SYMBOLS_SQL}) WHERE list_name = '{EXPORT_LIST}')"""
EXPORTED_USER_LINES_SQL = f"SELECT lower(username) AS line FROM ({ACTIVE_USERS_SQL})"
LIST_VOLUMES_SQL = f"""
SELECT l.list_name, l.symbol, count(v.day) AS days, CAST(coalesce(sum(v.n), 0) AS BIGINT) AS posts,
       min(v.day) AS first_day, max(v.day) AS last_day
FROM ({LIST_SYMBOLS_SQL}) l LEFT JOIN ({DAILY_VOLUME_SQL}) v ON v.symbol = l.symbol
GROUP BY l.list_name, l.symbol"""
