"""Named jobs: per-post fields and the daily sentiment series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.functions import calendar_day as calendar_day_of
from tickerpulse.functions import is_tagged, parse_created_at as parse_time, sentiment_label
from tickerpulse.functions import session_day as session_day_of
from tickerpulse.operators import sentiment as ops
from tickerpulse.plans.common import DISTINCT_POSTS_SQL, posts, utc_day_sql
from tickerpulse.sources.messages import distinct_posts


def parse_created_at(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct post with its raw time text and the parsed instant (NULL if bad)."""
    return (distinct_posts(posts(spark, root), "created_at")
            .select("symbol", "id", "created_at", parse_time("created_at").alias("ts")))


def calendar_day(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct post's UTC calendar date."""
    return (distinct_posts(posts(spark, root), "created_at")
            .select("symbol", "id", calendar_day_of(parse_time("created_at")).alias("day")))


def session_day(spark: SparkSession, root: str, cutoff_hour: int = ops.SESSION_CUTOFF_HOUR) -> DataFrame:
    """Each distinct post's session day (12:00 UTC to 12:00 UTC by default)."""
    return (distinct_posts(posts(spark, root), "created_at")
            .select("symbol", "id",
                    session_day_of(parse_time("created_at"), cutoff_hour).alias("day")))


def classify_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct post's label: bullish, bearish or neither."""
    return (distinct_posts(posts(spark, root), "sentiment_class")
            .select("symbol", "id", sentiment_label("sentiment_class").alias("label")))


def filter_tagged(spark: SparkSession, root: str) -> DataFrame:
    """Distinct posts that carry a tag of any class."""
    return (distinct_posts(posts(spark, root).where(is_tagged("sentiment_class")),
                           "sentiment_class")
            .select("symbol", "id", "sentiment_class"))


def daily_counts_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Bullish and bearish posts per symbol and UTC calendar day."""
    return ops.daily_counts(posts(spark, root), cutoff_hour=0)


def daily_counts_session(spark: SparkSession, root: str,
                         cutoff_hour: int = ops.SESSION_CUTOFF_HOUR) -> DataFrame:
    """Bullish and bearish posts per symbol and session day."""
    return ops.daily_counts(posts(spark, root), cutoff_hour)


def daily_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Counts and bullishness index per symbol and session day."""
    return ops.daily_sentiment(posts(spark, root))


def rolling_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """The index over rolling count sums of the last 1, 3 and 7 observed session days."""
    return ops.rolling_sentiment(ops.daily_counts(posts(spark, root)))


def symbol_bullishness(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's index over its whole stored history."""
    return ops.symbol_bullishness(posts(spark, root))


def approx_daily_posters(spark: SparkSession, root: str) -> DataFrame:
    """Session-day counts with an estimate of distinct authors."""
    return ops.daily_posters(posts(spark, root)).select(
        "symbol", "day", "bullish", "bearish", F.col("posters").cast("long"))


# Reference SQL (DuckDB) for the jobs above, over views named after the tables.
_LABEL_SQL = ("CASE WHEN lower(sentiment_class) = 'bullish' THEN 'bullish' "
              "WHEN lower(sentiment_class) = 'bearish' THEN 'bearish' ELSE 'neither' END")

PARSED_TIMES_SQL = f"SELECT symbol, id, created_at, ts FROM ({DISTINCT_POSTS_SQL})"
CALENDAR_DAYS_SQL = f"SELECT symbol, id, {utc_day_sql('ts')} AS day FROM ({DISTINCT_POSTS_SQL})"
SESSION_DAYS_SQL = f"SELECT symbol, id, {utc_day_sql('ts', 12)} AS day FROM ({DISTINCT_POSTS_SQL})"
POST_LABELS_SQL = f"SELECT symbol, id, {_LABEL_SQL} AS label FROM ({DISTINCT_POSTS_SQL})"
TAGGED_POSTS_SQL = (f"SELECT symbol, id, sentiment_class FROM ({DISTINCT_POSTS_SQL}) "
                    "WHERE sentiment_class IS NOT NULL")


def _counts_sql(cutoff_hour: int) -> str:
    return f"""
SELECT symbol, {utc_day_sql('ts', cutoff_hour)} AS day,
       CAST(count_if(lower(sentiment_class) = 'bullish') AS BIGINT) AS bullish,
       CAST(count_if(lower(sentiment_class) = 'bearish') AS BIGINT) AS bearish
FROM ({DISTINCT_POSTS_SQL})
WHERE ts IS NOT NULL AND lower(sentiment_class) IN ('bullish', 'bearish')
GROUP BY 1, 2"""


CALENDAR_DAY_COUNTS_SQL = _counts_sql(0)
SESSION_DAY_COUNTS_SQL = _counts_sql(12)
SESSION_DAY_INDEX_SQL = f"""
SELECT symbol, day, bullish, bearish, ln((1.0 + bullish) / (1.0 + bearish)) AS sentiment
FROM ({SESSION_DAY_COUNTS_SQL})"""


def _rolling_sql(k: int) -> str:
    frame = f"OVER (PARTITION BY symbol ORDER BY day ROWS BETWEEN {k - 1} PRECEDING AND CURRENT ROW)"
    return (f"CASE WHEN count(*) {frame} = {k} THEN ln((1.0 + sum(bullish) {frame}) / "
            f"(1.0 + sum(bearish) {frame})) END AS sentiment_{k}d")


ROLLING_INDEX_SQL = f"""
SELECT symbol, day, bullish, bearish, {_rolling_sql(1)}, {_rolling_sql(3)}, {_rolling_sql(7)}
FROM ({SESSION_DAY_COUNTS_SQL})"""

WHOLE_HISTORY_INDEX_SQL = f"""
SELECT symbol, bullish, bearish, ln((1.0 + bullish) / (1.0 + bearish)) AS sentiment FROM (
  SELECT symbol, CAST(count_if(lower(sentiment_class) = 'bullish') AS BIGINT) AS bullish,
         CAST(count_if(lower(sentiment_class) = 'bearish') AS BIGINT) AS bearish
  FROM ({DISTINCT_POSTS_SQL}) WHERE lower(sentiment_class) IN ('bullish', 'bearish') GROUP BY symbol)"""


def sentiment_surprise(spark: SparkSession, root: str) -> DataFrame:
    """Each session day's index against the symbol's previous 20 days, as a z-score."""
    return ops.sentiment_surprise(ops.daily_sentiment(posts(spark, root)))


SENTIMENT_SURPRISE_SQL = f"""
SELECT symbol, day, sentiment,
       CASE WHEN count(*) OVER w = 20 AND stddev_samp(sentiment) OVER w > 0
            THEN (sentiment - avg(sentiment) OVER w) / stddev_samp(sentiment) OVER w END AS surprise
FROM ({SESSION_DAY_INDEX_SQL})
WINDOW w AS (PARTITION BY symbol ORDER BY day ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)"""
