"""Prices against sentiment: forward returns, lookups and merged histories.

Shifts count price rows, so weekends, holidays and missing days are skipped.
Per-symbol windows here run over daily bars or daily sentiment rows, which are
bounded by the calendar (one row per symbol and day).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.functions import calendar_day, intraday_return, simple_return

FORWARD_DAYS = 7
PREVIEW_DAYS = 20
TAIL_ROWS = 5
MIN_CORRELATION_PAIRS = 3



def _by_day() -> Window:
    return Window.partitionBy("symbol").orderBy("day")


def forward_returns(bars: DataFrame, horizons: Sequence[int], *columns: str) -> DataFrame:
    """The n-row forward return for each n of ``horizons``: buy at the next row's open,
    sell at the close n rows ahead.  NULL when fewer rows follow, a price is NULL or
    the buy open is 0."""
    buy = F.lead("open", 1).over(_by_day())
    return bars.select("symbol", "day", "open", "close", *columns, *[
        simple_return(buy, F.lead("close", n).over(_by_day())).alias(f"return_{n}d") for n in dict.fromkeys(horizons)])


def forward_return(bars: DataFrame, days: int = FORWARD_DAYS) -> DataFrame:
    """The ``days``-row forward return; see :func:`forward_returns`."""
    return forward_returns(bars, [days])


def intraday_changes(bars: DataFrame) -> DataFrame:
    """Each bar's open-to-close return."""
    return bars.select("symbol", "day", intraday_return("open", "close").alias("change"))


def next_day_return(bars: DataFrame) -> DataFrame:
    """Each bar beside the next row's open-to-close return; the last row repeats its own."""
    changes = intraday_changes(bars)
    is_last = F.lead("day").over(_by_day()).isNull()
    nxt = F.when(is_last, F.col("change")).otherwise(F.lead("change").over(_by_day()))
    return changes.select("symbol", "day", "change", nxt.alias("next_change"))


def sentiment_vs_returns(bars: DataFrame, rolling: DataFrame, post_symbols: DataFrame,
                         days: int = FORWARD_DAYS) -> DataFrame:
    """Forward return beside rolling sentiment for each trading day.

    Rolling comes first, over all session days (weekends included); the join
    comes second, so weekend posts enter the sums though weekend rows never
    appear.  Nothing is filled forward.  Session day D ends at 12:00 UTC on
    D + 1, before the next open, so no later post is used.
    """
    fwd = forward_return(bars, days).join(post_symbols, "symbol", "left_semi")
    roll = rolling.select("symbol", "day", "sentiment_3d", "sentiment_7d")
    return (fwd.join(roll, ["symbol", "day"], "left")
            .select("symbol", "day", f"return_{days}d", "sentiment_3d", "sentiment_7d"))


def trading_day_sentiment(bars: DataFrame, daily: DataFrame, post_symbols: DataFrame) -> DataFrame:
    """Each trading day's session counts and index; the last trading row's index is 0."""
    rows = bars.select("symbol", "day").join(post_symbols, "symbol", "left_semi")
    looked = rows.join(daily.select("symbol", "day", "bullish", "bearish", "sentiment"),
                       ["symbol", "day"], "left")
    is_last = F.lead("day").over(_by_day()).isNull()
    return looked.select("symbol", "day", "bullish", "bearish",
                         F.when(is_last, F.lit(0.0)).otherwise(F.col("sentiment"))
                         .alias("sentiment"))


def prices_in_coverage(bars: DataFrame, coverage: DataFrame) -> DataFrame:
    """Bars from the UTC date of each symbol's coverage start to that of its end.

    Symbols whose start or end is NULL give no rows.
    """
    window = (coverage.where(F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull())
              .select("symbol", calendar_day("start_ts").alias("_from"),
                      calendar_day("end_ts").alias("_to")))
    joined = bars.join(window, "symbol", "inner")
    return (joined.where(F.col("day").between(F.col("_from"), F.col("_to")))
            .select("symbol", "day", "open", "close", "volume"))


def price_sentiment_outer(covered: DataFrame, daily: DataFrame) -> DataFrame:
    """Full outer merge of covered prices with daily counts and index on (symbol, day)."""
    merged = covered.join(daily.select("symbol", "day", "bullish", "bearish", "sentiment"),
                          ["symbol", "day"], "full_outer")
    return merged.select("symbol", "day", "open", "close", "volume", "bullish", "bearish",
                         "sentiment")


def first_days(series: DataFrame, k: int = PREVIEW_DAYS, rank: str = "n") -> DataFrame:
    """The ``k`` earliest rows of each symbol, with their 1-based rank by day."""
    ranked = series.withColumn(rank, F.row_number().over(_by_day()))
    return ranked.where(F.col(rank) <= k)


def last_days(series: DataFrame, k: int = TAIL_ROWS, rank: str = "k") -> DataFrame:
    """The ``k`` latest rows of each symbol, 1 for the latest day."""
    latest_first = Window.partitionBy("symbol").orderBy(F.col("day").desc())
    ranked = series.withColumn(rank, F.row_number().over(latest_first))
    return ranked.where(F.col(rank) <= k)


def correlation(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation of a group; NULL when a side doesn't vary (where ``corr`` would raise an error)."""
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def return_sentiment_correlation(joined: DataFrame, days: int = FORWARD_DAYS,
                                 min_pairs: int = MIN_CORRELATION_PAIRS) -> DataFrame:
    """Pearson correlation of 7-day rolling sentiment with the forward return.

    Only days with both values count.  NULL below ``min_pairs`` pairs or when a
    variance is 0.  The moments merge map-side per symbol.
    """
    ret = F.col(f"return_{days}d")
    both = F.col("sentiment_7d").isNotNull() & ret.isNotNull()
    x = F.when(both, F.col("sentiment_7d"))
    y = F.when(both, ret)
    agg = joined.groupBy("symbol").agg(
        F.count_if(both).alias("n_pairs"),
        correlation(x, y).alias("_corr"),
        F.var_pop(x).alias("_vx"),
        F.var_pop(y).alias("_vy"),
    )
    ok = ((F.col("n_pairs") >= min_pairs) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
          & F.col("_corr").isNotNull() & ~F.isnan("_corr"))
    corr = F.when(ok, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("_corr"))))
    return agg.select("symbol", "n_pairs", corr.alias("corr"))


def user_hit_rate(labelled: DataFrame, returns: DataFrame, days: int = FORWARD_DAYS) -> DataFrame:
    """How often each author's bullish or bearish calls were followed by a return of that sign.

    ``labelled`` holds distinct timed posts with ``symbol``, ``day`` (session
    day), ``bullish`` (boolean) and ``username``; ``returns`` is a forward-return
    frame.  A call counts when its session day is a trading day with a known
    return; it is a hit when a bullish call meets a positive return or a bearish
    call a negative one.  The returns side has one row per symbol and trading
    day, and the per-user aggregate merges map-side, so a prolific account never
    gathers its posts in one task.
    """
    ret = F.col(f"return_{days}d")
    calls = labelled.join(returns.where(ret.isNotNull()).select("symbol", "day", ret.alias("_ret")),
                          ["symbol", "day"], "inner")
    hit = (F.col("bullish") & (F.col("_ret") > 0)) | (~F.col("bullish") & (F.col("_ret") < 0))
    agg = (calls.where(F.col("username").isNotNull())
           .groupBy("username").agg(F.count(F.lit(1)).alias("calls"), F.count_if(hit).alias("hits")))
    return agg.select("username", "calls", "hits",
                      (F.col("hits") / F.col("calls")).alias("hit_rate"))


def watchlist_panel(joined: DataFrame, entries: DataFrame, days: int = FORWARD_DAYS) -> DataFrame:
    """Per list and trading day, the mean 3-day sentiment and mean forward return of its symbols.

    ``joined`` is a sentiment-against-returns frame and ``entries`` holds
    ``(list_name, symbol)``.  Means skip NULLs; ``symbols`` counts the list's
    symbols trading that day.  Lists are small next to the daily series, and
    the aggregate merges map-side per list and day.
    """
    ret = f"return_{days}d"
    rows = joined.join(entries.select("list_name", "symbol").distinct(), "symbol", "inner")
    return rows.groupBy("list_name", "day").agg(
        F.count(F.lit(1)).alias("symbols"),
        F.avg("sentiment_3d").alias("mean_sentiment_3d"),
        F.avg(ret).alias(f"mean_{ret}"))
