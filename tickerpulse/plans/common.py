"""Shared readers for the named jobs: each job reads the tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerpulse.sources.messages import flatten_messages
from tickerpulse.sources.tables import read_table


def posts(spark: SparkSession, root: str) -> DataFrame:
    """The stored posts of a data folder in the flat store layout."""
    return flatten_messages(read_table(spark, root, "messages"))


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# Reference SQL (DuckDB dialect) shared by the SQL statements that state what
# the jobs return.  Views are named after the tables of a data folder.

# A post's time: the weekday-prefixed text parsed with its offset, else NULL.
POST_TIME_SQL = (
    "try_strptime(regexp_extract(created_at, "
    "'(?i)^(?:mon|tue|wed|thu|fri|sat|sun), (\\d{2} [a-z]{3} \\d{4} \\d{2}:\\d{2}:\\d{2} [+-]\\d{4})$', 1), "
    "'%d %b %Y %H:%M:%S %z')"
)


def utc_day_sql(ts: str, cutoff_hour: int = 0) -> str:
    """SQL for the UTC date of ``ts`` shifted back by ``cutoff_hour`` hours."""
    return f"(DATE '1970-01-01' + CAST(floor((epoch({ts}) - {cutoff_hour * 3600}) / 86400) AS INTEGER))"


# Distinct posts of the store, flattened, with the parsed time.
DISTINCT_POSTS_SQL = f"""
SELECT symbol, id, created_at, body, sentiment_class, username, user_id, {POST_TIME_SQL} AS ts
FROM (
  SELECT symbol, id, any_value(created_at) AS created_at, any_value(body) AS body,
         any_value(sentiment['class']) AS sentiment_class,
         any_value("user"['username']) AS username, any_value("user"['id']) AS user_id
  FROM messages GROUP BY symbol, id
)"""

# Distinct price bars in the default study range, symbol stripped and lower-cased.
DEFAULT_BARS_SQL = """
SELECT sym AS symbol, day, any_value(open) AS open, any_value(high) AS high, any_value(low) AS low,
       any_value(close) AS close, any_value(volume) AS volume
FROM (SELECT nullif(lower(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')), '') AS sym, * FROM prices)
WHERE sym IS NOT NULL AND day BETWEEN DATE '2015-06-01' AND DATE '2017-06-21'
GROUP BY sym, day"""

# Normalised entries of the ticker lists.
LIST_ENTRIES_SQL = """
SELECT DISTINCT list_name, nullif(lower(regexp_replace(line, '^\\s+|\\s+$', '', 'g')), '') AS symbol
FROM watchlists"""
