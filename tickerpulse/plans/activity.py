"""Named jobs: lists, volume, bounds, symbol and user activity."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.functions import display_symbol
from tickerpulse.functions import normalize_symbol as normalized
from tickerpulse.operators import activity as ops
from tickerpulse.operators import gaps, reach
from tickerpulse.plans.common import DISTINCT_POSTS_SQL, LIST_ENTRIES_SQL, posts, table, utc_day_sql
from tickerpulse.session import work_dir
from tickerpulse.sources.lists import list_entries, list_symbols
from tickerpulse.sources.messages import distinct_posts, only_symbols

EXPORT_LIST = "best_stocks"
VOLUME_LIST = "top_stocks"
USER_LIST = "watched_users"
CLIP_FROM = dt.date(2016, 1, 1)
CLIP_TO = dt.date(2017, 6, 1)


def read_watchlist(spark: SparkSession, root: str) -> DataFrame:
    """Distinct normalised symbols of every ticker list."""
    return list_entries(table(spark, root, "watchlists"))


def scan_messages(spark: SparkSession, root: str, list_name: str = EXPORT_LIST) -> DataFrame:
    """The stored posts of the symbols on one ticker list, each key once."""
    listed = list_symbols(table(spark, root, "watchlists"), list_name)
    chosen = only_symbols(posts(spark, root), listed)
    return distinct_posts(chosen, "created_at", "body", "sentiment_class", "username")


def symbols_present(spark: SparkSession, root: str) -> DataFrame:
    """Whether each symbol named in any ticker list has stored posts."""
    return ops.symbols_present(list_symbols(table(spark, root, "watchlists")), posts(spark, root))


def normalize_symbol(spark: SparkSession, root: str) -> DataFrame:
    """Stored and display forms of every raw ticker text among prices and lists."""
    raw = (table(spark, root, "prices").select(F.col("symbol").alias("raw"))
           .unionByName(table(spark, root, "watchlists").select(F.col("line").alias("raw")))
           .distinct())
    return raw.select("raw", normalized("raw").alias("symbol"), display_symbol("raw").alias("display"))


def daily_volume(spark: SparkSession, root: str) -> DataFrame:
    """Posts per symbol and UTC day, zero-filled between each symbol's first and last day."""
    return ops.daily_volume(posts(spark, root))


def clip_volume_range(spark: SparkSession, root: str, start: dt.date = CLIP_FROM,
                      end: dt.date = CLIP_TO) -> DataFrame:
    """Daily volume rows within ``[start, end]``; zero-filling is decided before clipping."""
    return ops.clip_days(ops.daily_volume(posts(spark, root)), start, end)


def watchlist_daily_volume(spark: SparkSession, root: str, list_name: str = VOLUME_LIST) -> DataFrame:
    """Daily volume of the symbols on one ticker list."""
    listed = list_symbols(table(spark, root, "watchlists"), list_name)
    return ops.daily_volume(only_symbols(posts(spark, root), listed))


def id_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Smallest and largest stored id per symbol."""
    return ops.id_bounds(posts(spark, root))


def time_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Times of each symbol's smallest-id and largest-id posts."""
    return gaps.time_bounds(posts(spark, root))


def symbol_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct stored ids per symbol."""
    return ops.symbol_counts(posts(spark, root))


def user_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ids per user collection."""
    return ops.user_counts(table(spark, root, "user_messages"))


def active_users(spark: SparkSession, root: str) -> DataFrame:
    """User collections with more than 50 posts."""
    return ops.active_users(ops.user_counts(table(spark, root, "user_messages")))


def user_summary(spark: SparkSession, root: str) -> DataFrame:
    """Number of user collections and of active ones."""
    return ops.user_summary(ops.user_counts(table(spark, root, "user_messages")))


def listed_user_counts(spark: SparkSession, root: str, list_name: str = USER_LIST) -> DataFrame:
    """Post counts of the users named in one list, ignoring case on both sides."""
    names = list_symbols(table(spark, root, "user_lists"), list_name)
    return ops.listed_user_counts(table(spark, root, "user_messages"), names)


def activity_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Symbols above 100 posts and all users, ranked by count ascending."""
    return ops.activity_ranking(ops.symbol_counts(posts(spark, root)),
                                ops.user_counts(table(spark, root, "user_messages")))


def author_reach(spark: SparkSession, root: str, spans: Sequence[int] = reach.SPANS) -> DataFrame:
    """About how many different authors discussed each symbol over the last days.

    The daily summaries are stored first; any other spans can be read from them.
    """
    path = work_dir(spark, "author_reach")
    reach.daily_authors(posts(spark, root)).write.parquet(path)
    return reach.author_reach(spark.read.parquet(path), spans)


def cross_posted_messages(spark: SparkSession, root: str) -> DataFrame:
    """Post ids stored under more than one symbol."""
    return ops.cross_posted(posts(spark, root))


def approx_distinct_authors(spark: SparkSession, root: str) -> DataFrame:
    """Exact posts and estimated distinct authors per symbol."""
    return ops.distinct_authors(posts(spark, root)).select(
        "symbol", "posts", F.col("authors").cast("long"))


def approx_volume_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median and 90th percentile of each symbol's daily volume."""
    return ops.volume_quantiles(ops.daily_volume(posts(spark, root)))


# Reference SQL (DuckDB) for the jobs above, over views named after the tables.
LIST_SYMBOLS_SQL = f"SELECT list_name, symbol FROM ({LIST_ENTRIES_SQL}) WHERE symbol IS NOT NULL"

LISTED_POSTS_SQL = f"""
SELECT symbol, id, created_at, body, sentiment_class, username FROM ({DISTINCT_POSTS_SQL})
WHERE symbol IN (SELECT symbol FROM ({LIST_SYMBOLS_SQL}) WHERE list_name = '{EXPORT_LIST}')"""

PRESENT_SYMBOLS_SQL = f"""
SELECT symbol, symbol IN (SELECT symbol FROM messages) AS present
FROM (SELECT DISTINCT symbol FROM ({LIST_SYMBOLS_SQL}))"""


def _volume_sql(where: str = "TRUE") -> str:
    return f"""
WITH d AS (SELECT symbol, {utc_day_sql('ts')} AS day FROM ({DISTINCT_POSTS_SQL}) WHERE ts IS NOT NULL AND {where}),
     c AS (SELECT symbol, day, count(*) AS n FROM d GROUP BY symbol, day),
     s AS (SELECT symbol, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS t
           FROM c GROUP BY symbol)
SELECT s.symbol, CAST(s.t AS DATE) AS day, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM s LEFT JOIN c ON c.symbol = s.symbol AND c.day = CAST(s.t AS DATE)"""


DAILY_VOLUME_SQL = _volume_sql()
CLIPPED_VOLUME_SQL = (f"SELECT * FROM ({DAILY_VOLUME_SQL}) "
                      f"WHERE day BETWEEN DATE '{CLIP_FROM}' AND DATE '{CLIP_TO}'")
LISTED_VOLUME_SQL = _volume_sql(
    f"symbol IN (SELECT symbol FROM ({LIST_SYMBOLS_SQL}) WHERE list_name = '{VOLUME_LIST}')")

ID_BOUNDS_SQL = "SELECT symbol, min(id) AS min_id, max(id) AS max_id FROM messages GROUP BY symbol"
ID_TIME_BOUNDS_SQL = f"""
SELECT m.symbol, t.first_ts, t.last_ts
FROM (SELECT DISTINCT symbol FROM messages) m
LEFT JOIN (SELECT symbol, arg_min(ts, id) AS first_ts, arg_max(ts, id) AS last_ts
           FROM ({DISTINCT_POSTS_SQL}) WHERE ts IS NOT NULL GROUP BY symbol) t ON t.symbol = m.symbol"""
POSTS_PER_SYMBOL_SQL = "SELECT symbol, count(DISTINCT id) AS n FROM messages GROUP BY symbol"
POSTS_PER_USER_SQL = "SELECT username, count(DISTINCT id) AS n FROM user_messages GROUP BY username"
ACTIVE_USERS_SQL = f"SELECT * FROM ({POSTS_PER_USER_SQL}) WHERE n > 50"
USER_TOTALS_SQL = (f"SELECT count(*) AS users, CAST(count_if(n > 50) AS BIGINT) AS active "
                   f"FROM ({POSTS_PER_USER_SQL})")
LISTED_USER_POSTS_SQL = f"""
SELECT l.symbol AS username, count(DISTINCT u.id) AS n
FROM (SELECT DISTINCT nullif(lower(regexp_replace(line, '^\\s+|\\s+$', '', 'g')), '') AS symbol
      FROM user_lists WHERE list_name = '{USER_LIST}') l
JOIN user_messages u ON lower(u.username) = l.symbol
GROUP BY l.symbol"""
ACTIVITY_RANKS_SQL = f"""
SELECT kind, name, n, CAST(row_number() OVER (PARTITION BY kind ORDER BY n, name COLLATE C) AS INTEGER) AS rank
FROM (SELECT 'symbol' AS kind, symbol AS name, n FROM ({POSTS_PER_SYMBOL_SQL}) WHERE n > 100
      UNION ALL SELECT 'user', username, n FROM ({POSTS_PER_USER_SQL}))"""
CROSS_POSTED_SQL = """
SELECT id, count(DISTINCT symbol) AS n_symbols, list_sort(list(DISTINCT symbol)) AS symbols
FROM messages GROUP BY id HAVING count(DISTINCT symbol) >= 2"""
SYMBOL_FORMS_SQL = """
SELECT raw, nullif(lower(regexp_replace(raw, '^\\s+|\\s+$', '', 'g')), '') AS symbol,
       upper(nullif(lower(regexp_replace(raw, '^\\s+|\\s+$', '', 'g')), '')) AS display
FROM (SELECT symbol AS raw FROM prices UNION SELECT line FROM watchlists)"""
