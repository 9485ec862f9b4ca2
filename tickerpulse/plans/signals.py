"""Named jobs: how well sentiment tells later returns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickerpulse.operators import sentiment as senti
from tickerpulse.operators import signals
from tickerpulse.plans import market
from tickerpulse.plans.common import DEFAULT_BARS_SQL, DISTINCT_POSTS_SQL, posts, utc_day_sql
from tickerpulse.plans.sentiment import ROLLING_INDEX_SQL
from tickerpulse.sources.messages import post_symbols


def _rolling(spark: SparkSession, root: str, windows: Sequence[int] = senti.ROLLING_WINDOWS) -> DataFrame:
    return senti.rolling_sentiment(senti.daily_counts(posts(spark, root)), windows)


def sentiment_backtest(spark: SparkSession, root: str, groups: int = signals.GROUPS) -> DataFrame:
    """Per trading day, 7-day returns of the most bullish fifth of symbols and the most bearish one."""
    return signals.sentiment_backtest(market.sentiment_vs_returns(spark, root), groups)


def signal_grid(spark: SparkSession, root: str, windows: Sequence[int] = senti.ROLLING_WINDOWS,
                horizons: Sequence[int] = signals.HORIZONS) -> DataFrame:
    """How well sentiment over each window ranks symbols by their return over each horizon."""
    return signals.signal_grid(market.scan_prices(spark, root), _rolling(spark, root, tuple(dict.fromkeys(windows))),
                               windows, horizons)


def walk_forward_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Per month, the line from sentiment to returns known by then, and its error in that month."""
    return signals.walk_forward_forecast(market.scan_prices(spark, root), _rolling(spark, root, (7,)))


def opening_sentiment(spark: SparkSession, root: str, bell_hour: int = signals.BELL_HOUR) -> DataFrame:
    """The sentiment of all posts since the previous opening bell, beside the return of buying at this one."""
    stored = posts(spark, root)
    return signals.opening_sentiment(market.scan_prices(spark, root), senti.daily_counts(stored, bell_hour),
                                     post_symbols(stored))


def proven_author_sentiment(spark: SparkSession, root: str, outcomes: int = signals.PROVEN_OUTCOMES) -> DataFrame:
    """The daily index of authors whose earlier calls had mostly come true."""
    calls = senti.labelled_posts(posts(spark, root), senti.SESSION_CUTOFF_HOUR, "user_id")
    return signals.proven_author_sentiment(market.scan_prices(spark, root), calls, outcomes)


# Reference SQL (DuckDB) for the jobs above, over views named after the tables.
SENTIMENT_FIFTHS_SQL = f"""
SELECT day, n AS symbols, n // 5 AS held, avg(r) FILTER (place <= n // 5) AS long_return,
       avg(r) FILTER (place > n - n // 5) AS short_return,
       avg(r) FILTER (place <= n // 5) - avg(r) FILTER (place > n - n // 5) AS spread
FROM (SELECT day, return_7d AS r, count(*) OVER (PARTITION BY day) AS n,
             row_number() OVER (PARTITION BY day ORDER BY sentiment_7d DESC, symbol COLLATE C) AS place
      FROM ({market.RETURNS_BESIDE_SENTIMENT_SQL}) WHERE sentiment_7d IS NOT NULL)
WHERE n >= 5 GROUP BY day, n"""

_RETURNS_SQL = ", ".join(
    f"CASE WHEN lead(open, 1) OVER w <> 0 THEN (lead(close, {n}) OVER w - lead(open, 1) OVER w) / lead(open, 1) OVER w END AS y{n}"
    for n in signals.HORIZONS)
_DATED_RETURNS_SQL = f"""
SELECT symbol, day, lead(day, 7) OVER w AS known_on, {_RETURNS_SQL}
FROM ({DEFAULT_BARS_SQL}) WINDOW w AS (PARTITION BY symbol ORDER BY day)"""
_GRID_SQL = " UNION ALL ".join(
    f"SELECT {k} AS k, {n} AS n, day, sentiment_{k}d AS x, y{n} AS y FROM j WHERE sentiment_{k}d IS NOT NULL AND y{n} IS NOT NULL"
    for k in senti.ROLLING_WINDOWS for n in signals.HORIZONS)
_COMBINATIONS_SQL = ", ".join(f"({k}, {n})" for k in senti.ROLLING_WINDOWS for n in signals.HORIZONS)
RANK_CORRELATIONS_SQL = f"""
WITH j AS (SELECT * FROM ({_DATED_RETURNS_SQL}) JOIN ({ROLLING_INDEX_SQL}) USING (symbol, day)),
     r AS (SELECT *, rank() OVER (PARTITION BY k, n, day ORDER BY x) + (count(*) OVER (PARTITION BY k, n, day, x) - 1) / 2 AS rx,
                  rank() OVER (PARTITION BY k, n, day ORDER BY y) + (count(*) OVER (PARTITION BY k, n, day, y) - 1) / 2 AS ry
           FROM ({_GRID_SQL})),
     d AS (SELECT k, n, day, count(*) AS pairs, corr(rx, ry) AS ic FROM r GROUP BY k, n, day
           HAVING count(*) >= 3 AND min(x) < max(x) AND min(y) < max(y))
SELECT g.k AS window_days, g.n AS horizon, count(d.day) AS days, CAST(coalesce(sum(d.pairs), 0) AS BIGINT) AS pairs,
       avg(d.ic) AS mean_ic, stddev_samp(d.ic) AS sd_ic
FROM (VALUES {_COMBINATIONS_SQL}) g(k, n) LEFT JOIN d ON d.k = g.k AND d.n = g.n GROUP BY g.k, g.n"""

MONTHLY_LINES_SQL = f"""
WITH r AS (SELECT CAST(date_trunc('month', day) AS DATE) AS month, known_on, sentiment_7d AS x, y7 AS y
           FROM ({_DATED_RETURNS_SQL}) JOIN ({ROLLING_INDEX_SQL}) USING (symbol, day)
           WHERE sentiment_7d IS NOT NULL AND y7 IS NOT NULL),
     f AS (SELECT m.month, count(r.x) AS train_rows, count(r.x) >= 3 AND min(r.x) < max(r.x) AS usable,
                  regr_intercept(r.y, r.x) AS a, regr_slope(r.y, r.x) AS b, avg(r.y) AS mean_y
           FROM (SELECT DISTINCT month FROM r) m LEFT JOIN r ON r.known_on < m.month GROUP BY m.month)
SELECT f.month, f.train_rows, count(*) AS test_rows, any_value(CASE WHEN usable THEN a END) AS intercept,
       any_value(CASE WHEN usable THEN b END) AS slope, avg(CASE WHEN usable THEN (y - a - b * x) ^ 2 END) AS model_error,
       avg(CASE WHEN usable THEN (y - mean_y) ^ 2 END) AS base_error
FROM f JOIN r ON r.month = f.month GROUP BY f.month, f.train_rows"""

_CALLS_SQL = f"""
SELECT symbol, id, user_id, epoch(ts) AS at, {utc_day_sql("ts", 12)} AS day, lower(sentiment_class) = 'bullish' AS bull
FROM ({DISTINCT_POSTS_SQL}) WHERE ts IS NOT NULL AND lower(sentiment_class) IN ('bullish', 'bearish')"""
OPENING_BELLS_SQL = f"""
WITH bells AS (
  SELECT symbol, day, epoch(day) + 43200 AS bell, lag(epoch(day) + 43200) OVER w AS earlier, lag(return_7d) OVER w AS return_7d
  FROM ({market.SEVEN_DAY_RETURNS_SQL}) WHERE symbol IN (SELECT symbol FROM messages)
  WINDOW w AS (PARTITION BY symbol ORDER BY day))
SELECT b.symbol, b.day, count(*) FILTER (c.bull) AS bullish, count(*) FILTER (NOT c.bull) AS bearish,
       ln((1.0 + count(*) FILTER (c.bull)) / (1.0 + count(*) FILTER (NOT c.bull))) AS sentiment, any_value(b.return_7d) AS return_7d
FROM bells b LEFT JOIN ({_CALLS_SQL}) c ON c.symbol = b.symbol AND c.at >= b.earlier AND c.at < b.bell
WHERE b.earlier IS NOT NULL GROUP BY b.symbol, b.day"""


def proven_authors_sql(outcomes: int = signals.PROVEN_OUTCOMES) -> str:
    """SQL for the index of authors with more than ``outcomes`` known outcomes, most of them right."""
    return f"""
WITH calls AS MATERIALIZED (SELECT * FROM ({_CALLS_SQL}) WHERE user_id IS NOT NULL),
results AS (
  SELECT c.user_id, r.known_on, c.bull = (r.y7 > 0) AS correct
  FROM calls c JOIN ({_DATED_RETURNS_SQL}) r ON r.symbol = c.symbol AND r.day = c.day
  WHERE r.y7 <> 0 AND NOT isnan(r.y7)),
proven AS (
  SELECT d.user_id, d.day FROM (SELECT DISTINCT user_id, day FROM calls) d
  JOIN results r ON r.user_id = d.user_id AND r.known_on < d.day
  GROUP BY d.user_id, d.day HAVING count(*) > {outcomes} AND 2 * count_if(correct) > count(*))
SELECT symbol, day, count_if(bull) AS bullish, count_if(NOT bull) AS bearish,
       ln((1.0 + count_if(bull)) / (1.0 + count_if(NOT bull))) AS sentiment
FROM calls JOIN proven USING (user_id, day) GROUP BY symbol, day"""


PROVEN_AUTHORS_SQL = proven_authors_sql()
