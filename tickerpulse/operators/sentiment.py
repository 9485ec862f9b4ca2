"""Daily bullish/bearish counts, the bullishness index and its rolling form.

Counts are over distinct ``(symbol, id)`` posts whose time parses.  A day exists
only where a bullish or bearish post exists: there are no (0, 0) rows.  Label
and day are computed before de-duplication, so the shuffle carries four narrow
columns, and the partial aggregates shrink the data before each exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.functions import (
    BULLISH,
    NEITHER,
    bullishness,
    parse_created_at,
    sentiment_label,
    utc_day,
)

SESSION_CUTOFF_HOUR = 12
ROLLING_WINDOWS = (1, 3, 7)


def label_days(posts: DataFrame, cutoff_hour: int = SESSION_CUTOFF_HOUR, *columns: str) -> DataFrame:
    """Bullish or bearish posts with ``day`` (NULL when the time does not parse) and ``bullish``.

    ``bullish`` is a boolean (false means bearish), so aggregate buffers stay
    fixed-width and run as hash aggregates.  No de-duplication happens here.
    """
    label = sentiment_label("sentiment_class")
    return posts.select(
        "symbol", "id",
        utc_day(parse_created_at("created_at"), cutoff_hour).alias("day"),
        (label == BULLISH).alias("bullish"),
        *columns,
    ).where(label != NEITHER)


def labelled_posts(posts: DataFrame, cutoff_hour: int = SESSION_CUTOFF_HOUR,
                   *columns: str) -> DataFrame:
    """Distinct bullish or bearish posts with a parsed time, with ``day`` and ``bullish``."""
    # The cheap label filter runs before the shuffle; the day filter runs after
    # it, so the time is parsed once per row.
    return (label_days(posts, cutoff_hour, *columns)
            .dropDuplicates(["symbol", "id"]).where(F.col("day").isNotNull()))


def label_counts() -> list:
    return [
        F.count_if(F.col("bullish")).alias("bullish"),
        F.count_if(~F.col("bullish")).alias("bearish"),
    ]


def daily_counts(posts: DataFrame, cutoff_hour: int = SESSION_CUTOFF_HOUR) -> DataFrame:
    """Bullish and bearish post counts per symbol and day.

    ``cutoff_hour=12`` gives session days (12:00 UTC to 12:00 UTC); ``0`` gives
    UTC calendar days.
    """
    return labelled_posts(posts, cutoff_hour).groupBy("symbol", "day").agg(*label_counts())


def with_index(counts: DataFrame, bullish: str = "bullish", bearish: str = "bearish",
               name: str = "sentiment") -> DataFrame:
    """Add the bullishness index of two count columns."""
    return counts.withColumn(name, bullishness(bullish, bearish))


def daily_sentiment(posts: DataFrame, cutoff_hour: int = SESSION_CUTOFF_HOUR) -> DataFrame:
    """Counts and bullishness index per symbol and session day."""
    return with_index(daily_counts(posts, cutoff_hour))


def rolling_sentiment(counts: DataFrame, windows: Sequence[int] = ROLLING_WINDOWS) -> DataFrame:
    """The index over rolling sums of counts across the last k observed days.

    Frames count rows, not calendar days, so days without posts are skipped;
    ``sentiment_<k>d`` is NULL until k rows exist.  It is not a mean of daily
    indexes.  All widths share one sort.  A symbol's daily series is bounded by
    the calendar, so the per-symbol window holds at most one row per day.
    """
    by_day = Window.partitionBy("symbol").orderBy("day")
    cols = []
    for k in windows:
        frame = by_day.rowsBetween(-(k - 1), 0)
        full = F.count(F.lit(1)).over(frame) == k
        index = bullishness(F.sum("bullish").over(frame), F.sum("bearish").over(frame))
        cols.append(F.when(full, index).alias(f"sentiment_{k}d"))
    return counts.select("symbol", "day", "bullish", "bearish", *cols)


def symbol_bullishness(posts: DataFrame) -> DataFrame:
    """Counts and index per symbol over its whole history, parsed time or not."""
    label = sentiment_label("sentiment_class")
    labelled = (posts.select("symbol", "id", (label == BULLISH).alias("bullish"))
                .where(label != NEITHER)
                .dropDuplicates(["symbol", "id"]))
    return with_index(labelled.groupBy("symbol").agg(*label_counts()))


def daily_posters(posts: DataFrame, cutoff_hour: int = SESSION_CUTOFF_HOUR) -> DataFrame:
    """Session-day counts plus the number of distinct authors of those posts.

    Posts are first counted per author, so no set of authors is ever gathered.
    """
    per_author = labelled_posts(posts, cutoff_hour, "user_id").groupBy("symbol", "day", "user_id").agg(*label_counts())
    return per_author.groupBy("symbol", "day").agg(
        F.sum("bullish").alias("bullish"), F.sum("bearish").alias("bearish"), F.count("user_id").alias("posters"))


SURPRISE_LOOKBACK = 20


def sentiment_surprise(daily: DataFrame, lookback: int = SURPRISE_LOOKBACK) -> DataFrame:
    """How unusual each day's index is against the symbol's previous ``lookback`` days.

    ``surprise`` is the day's index minus the mean of the previous ``lookback``
    observed days, in units of their sample standard deviation; NULL until that
    many earlier days exist or when they are all equal.  The window runs over a
    symbol's daily rows, which the calendar bounds.
    """
    prior = Window.partitionBy("symbol").orderBy("day").rowsBetween(-lookback, -1)
    n = F.count(F.lit(1)).over(prior)
    mean = F.avg("sentiment").over(prior)
    sd = F.stddev_samp("sentiment").over(prior)
    surprise = F.when((n == lookback) & (sd > 0), (F.col("sentiment") - mean) / sd)
    return daily.select("symbol", "day", "sentiment", surprise.alias("surprise"))
