"""Named jobs: price bars, returns and their alignment with sentiment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.operators import gaps, market, quality
from tickerpulse.operators import sentiment as senti
from tickerpulse.plans.common import (
    DEFAULT_BARS_SQL,
    DISTINCT_POSTS_SQL,
    LIST_ENTRIES_SQL,
    posts,
    table,
    utc_day_sql,
)
from tickerpulse.plans.gaps import COVERAGE_WINDOWS_SQL
from tickerpulse.plans.sentiment import ROLLING_INDEX_SQL, SESSION_DAY_INDEX_SQL
from tickerpulse.sources.lists import list_entries
from tickerpulse.sources.messages import post_symbols
from tickerpulse.sources.prices import DEFAULT_END, DEFAULT_START, daily_bars
from tickerpulse.sources.prices import project_prices as drop_high_low


def _bars(spark: SparkSession, root: str, start: dt.date | None = DEFAULT_START,
          end: dt.date | None = DEFAULT_END) -> DataFrame:
    return daily_bars(table(spark, root, "prices"), start, end)


def scan_prices(spark: SparkSession, root: str, start: dt.date = DEFAULT_START,
                end: dt.date = DEFAULT_END) -> DataFrame:
    """Distinct daily bars within ``[start, end]``, keyed by the stored ticker form."""
    return _bars(spark, root, start, end)


def project_prices(spark: SparkSession, root: str, keep_volume: bool = True) -> DataFrame:
    """Open, close and volume of each bar in the default range."""
    return drop_high_low(_bars(spark, root), keep_volume)


def forward_return(spark: SparkSession, root: str, days: int = market.FORWARD_DAYS) -> DataFrame:
    """The n-row forward return of each bar in the default range."""
    return market.forward_return(_bars(spark, root), days)


def forward_return_tail(spark: SparkSession, root: str) -> DataFrame:
    """The last 5 rows of each symbol's 7-day forward-return series."""
    tail = market.last_days(market.forward_return(_bars(spark, root)), market.TAIL_ROWS, "k")
    return tail.select("symbol", "day", F.col("k").cast("int"), "open", "close", "return_7d")


def intraday_return(spark: SparkSession, root: str) -> DataFrame:
    """Each bar's open-to-close return."""
    return market.intraday_changes(_bars(spark, root))


def next_day_return(spark: SparkSession, root: str) -> DataFrame:
    """Each bar beside the next trading row's open-to-close return."""
    return market.next_day_return(_bars(spark, root))


def _sentiment_vs_returns(spark: SparkSession, root: str) -> DataFrame:
    stored = posts(spark, root)
    rolling = senti.rolling_sentiment(senti.daily_counts(stored))
    return market.sentiment_vs_returns(_bars(spark, root), rolling, post_symbols(stored))


def sentiment_vs_returns(spark: SparkSession, root: str) -> DataFrame:
    """7-day forward return beside 3-day and 7-day rolling sentiment per trading day."""
    return _sentiment_vs_returns(spark, root)


def return_sentiment_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol, Pearson correlation of 7-day sentiment with the 7-day forward return."""
    return market.return_sentiment_correlation(_sentiment_vs_returns(spark, root))


def trading_day_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Each trading day's session counts and index; the last row's index is 0."""
    stored = posts(spark, root)
    return market.trading_day_sentiment(_bars(spark, root), senti.daily_sentiment(stored),
                                        post_symbols(stored))


def _covered(spark: SparkSession, root: str, stored: DataFrame) -> DataFrame:
    return market.prices_in_coverage(_bars(spark, root, None, None), gaps.coverage_start(stored))


def prices_in_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Bars from each symbol's coverage start to the time of its largest post id."""
    return _covered(spark, root, posts(spark, root))


def price_sentiment_outer(spark: SparkSession, root: str) -> DataFrame:
    """Covered prices merged with daily counts and index, keeping days of both sides."""
    stored = posts(spark, root)
    return market.price_sentiment_outer(_covered(spark, root, stored), senti.daily_sentiment(stored))


def series_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first 20 days of each symbol's merged price and sentiment history."""
    merged = price_sentiment_outer(spark, root)
    first = market.first_days(merged, market.PREVIEW_DAYS, "n")
    return first.select("symbol", "day", F.col("n").cast("int"), "open", "close", "volume",
                        "bullish", "bearish", "sentiment")


def price_quality(spark: SparkSession, root: str) -> DataFrame:
    """Daily bars that returns and joins cannot trust, with the issue."""
    return quality.price_quality(table(spark, root, "prices"))


# Reference SQL (DuckDB) for the jobs above, over views named after the tables.
BARS_IN_RANGE_SQL = f"SELECT symbol, day, open, high, low, close, volume FROM ({DEFAULT_BARS_SQL})"
OPEN_CLOSE_VOLUME_SQL = f"SELECT symbol, day, open, close, volume FROM ({DEFAULT_BARS_SQL})"

_RETURN_SQL = ("CASE WHEN lead(open, 1) OVER w <> 0 THEN (lead(close, 7) OVER w - lead(open, 1) OVER w) "
               "/ lead(open, 1) OVER w END")
SEVEN_DAY_RETURNS_SQL = f"""
SELECT symbol, day, open, close, {_RETURN_SQL} AS return_7d
FROM ({DEFAULT_BARS_SQL}) WINDOW w AS (PARTITION BY symbol ORDER BY day)"""
LAST_FIVE_RETURNS_SQL = f"""
SELECT symbol, day, k, open, close, return_7d FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY symbol ORDER BY day DESC) AS INTEGER) AS k
  FROM ({SEVEN_DAY_RETURNS_SQL})) WHERE k <= 5"""
OPEN_TO_CLOSE_SQL = (f"SELECT symbol, day, CASE WHEN open <> 0 THEN (close - open) / open END AS change "
                     f"FROM ({DEFAULT_BARS_SQL})")
NEXT_ROW_CHANGE_SQL = f"""
SELECT symbol, day, change,
       CASE WHEN lead(day) OVER w IS NULL THEN change ELSE lead(change) OVER w END AS next_change
FROM ({OPEN_TO_CLOSE_SQL}) WINDOW w AS (PARTITION BY symbol ORDER BY day)"""
RETURNS_BESIDE_SENTIMENT_SQL = f"""
SELECT f.symbol, f.day, f.return_7d, r.sentiment_3d, r.sentiment_7d
FROM ({SEVEN_DAY_RETURNS_SQL}) f
LEFT JOIN ({ROLLING_INDEX_SQL}) r ON r.symbol = f.symbol AND r.day = f.day
WHERE f.symbol IN (SELECT symbol FROM messages)"""
RETURN_SENTIMENT_CORR_SQL = f"""
SELECT symbol, CAST(count_if(sentiment_7d IS NOT NULL AND return_7d IS NOT NULL) AS BIGINT) AS n_pairs,
       CASE WHEN count_if(sentiment_7d IS NOT NULL AND return_7d IS NOT NULL) >= 3
             AND var_pop(CASE WHEN return_7d IS NOT NULL THEN sentiment_7d END) > 0
             AND var_pop(CASE WHEN sentiment_7d IS NOT NULL THEN return_7d END) > 0
            THEN corr(sentiment_7d, return_7d) END AS corr
FROM ({RETURNS_BESIDE_SENTIMENT_SQL}) GROUP BY symbol"""
TRADING_DAY_INDEX_SQL = f"""
SELECT b.symbol, b.day, s.bullish, s.bearish,
       CASE WHEN lead(b.day) OVER (PARTITION BY b.symbol ORDER BY b.day) IS NULL THEN 0.0
            ELSE s.sentiment END AS sentiment
FROM ({DEFAULT_BARS_SQL}) b
LEFT JOIN ({SESSION_DAY_INDEX_SQL}) s ON s.symbol = b.symbol AND s.day = b.day
WHERE b.symbol IN (SELECT symbol FROM messages)"""
_ALL_BARS_SQL = DEFAULT_BARS_SQL.replace(
    "AND day BETWEEN DATE '2015-06-01' AND DATE '2017-06-21'", "")
COVERED_BARS_SQL = f"""
SELECT b.symbol, b.day, b.open, b.close, b.volume
FROM ({_ALL_BARS_SQL}) b JOIN ({COVERAGE_WINDOWS_SQL}) c ON c.symbol = b.symbol
WHERE c.start_ts IS NOT NULL AND c.end_ts IS NOT NULL
  AND b.day BETWEEN {utc_day_sql('c.start_ts')} AND {utc_day_sql('c.end_ts')}"""
PRICES_AND_INDEX_SQL = f"""
SELECT coalesce(p.symbol, s.symbol) AS symbol, coalesce(p.day, s.day) AS day, p.open, p.close, p.volume,
       s.bullish, s.bearish, s.sentiment
FROM ({COVERED_BARS_SQL}) p FULL OUTER JOIN ({SESSION_DAY_INDEX_SQL}) s
  ON s.symbol = p.symbol AND s.day = p.day"""
FIRST_TWENTY_DAYS_SQL = f"""
SELECT symbol, day, n, open, close, volume, bullish, bearish, sentiment FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY symbol ORDER BY day) AS INTEGER) AS n
  FROM ({PRICES_AND_INDEX_SQL})) WHERE n <= 20"""


def user_hit_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per author: bullish/bearish calls on trading days, and how many the 7-day return confirmed."""
    labelled = senti.labelled_posts(posts(spark, root), senti.SESSION_CUTOFF_HOUR, "username")
    return market.user_hit_rate(labelled, market.forward_return(_bars(spark, root)))


USER_HIT_RATE_SQL = f"""
SELECT username, count(*) AS calls,
       CAST(count_if((bull AND r > 0) OR (NOT bull AND r < 0)) AS BIGINT) AS hits,
       count_if((bull AND r > 0) OR (NOT bull AND r < 0)) / count(*) AS hit_rate
FROM (SELECT p.username, lower(p.sentiment_class) = 'bullish' AS bull, f.return_7d AS r
      FROM ({DISTINCT_POSTS_SQL}) p
      JOIN ({SEVEN_DAY_RETURNS_SQL}) f ON f.symbol = p.symbol AND f.day = {utc_day_sql('p.ts', 12)}
      WHERE p.ts IS NOT NULL AND lower(p.sentiment_class) IN ('bullish', 'bearish')
        AND f.return_7d IS NOT NULL AND p.username IS NOT NULL)
GROUP BY username"""

BAR_ISSUES_SQL = """
WITH b AS (
  SELECT nullif(lower(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')), '') AS symbol, day,
         count(*) AS copies, any_value(open) AS open, any_value(high) AS high, any_value(low) AS low,
         any_value(close) AS close, any_value(volume) AS volume
  FROM prices GROUP BY 1, day)
SELECT symbol, day, 'repeated' AS issue FROM b WHERE copies > 1
UNION ALL SELECT symbol, day, 'null_open' FROM b WHERE open IS NULL
UNION ALL SELECT symbol, day, 'null_close' FROM b WHERE close IS NULL
UNION ALL SELECT symbol, day, 'null_volume' FROM b WHERE volume IS NULL
UNION ALL SELECT symbol, day, 'zero_open' FROM b WHERE open = 0
UNION ALL SELECT symbol, day, 'out_of_range' FROM b
  WHERE coalesce(high < low, FALSE) OR coalesce(open < low OR open > high, FALSE)
     OR coalesce(close < low OR close > high, FALSE)"""


def watchlist_sentiment_panel(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker list and trading day: mean 3-day sentiment and mean 7-day return of its symbols."""
    return market.watchlist_panel(_sentiment_vs_returns(spark, root), list_entries(table(spark, root, "watchlists")))


WATCHLIST_PANEL_SQL = f"""
SELECT l.list_name, j.day, count(*) AS symbols, avg(j.sentiment_3d) AS mean_sentiment_3d,
       avg(j.return_7d) AS mean_return_7d
FROM ({RETURNS_BESIDE_SENTIMENT_SQL}) j
JOIN (SELECT DISTINCT list_name, symbol FROM ({LIST_ENTRIES_SQL}) WHERE symbol IS NOT NULL) l
  ON l.symbol = j.symbol
GROUP BY l.list_name, j.day"""
