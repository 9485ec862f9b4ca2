"""Quarantine checks for posts and price bars that downstream jobs cannot trust.

One aggregate per key both de-duplicates and counts copies, so each check is a
single shuffle; issues are emitted as rows, one per key and issue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpulse.functions import BEARISH, BULLISH, normalize_symbol, parse_created_at


def _issues(*checks: tuple[str, Column]) -> Column:
    flags = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return F.filter(flags, lambda x: x.isNotNull())


def invalid_messages(posts: DataFrame) -> DataFrame:
    """Issues of each stored post, one row per ``(symbol, id)`` and issue.

    ``bad_time``: the time is NULL or does not parse.  ``untagged``: no class.
    ``unknown_class``: a class that is neither bullish nor bearish ignoring
    case (so ' Bullish' and Neutral).  ``repeated``: the key is stored more than
    once.  Clean posts give no row.
    """
    cls = F.col("sentiment_class")
    flagged = posts.select(
        "symbol", "id",
        parse_created_at("created_at").isNull().alias("_bad_time"),
        cls.isNull().alias("_untagged"),
        (cls.isNotNull() & ~F.lower(cls).isin(BULLISH, BEARISH)).alias("_unknown"),
    )
    # Flags are computed per row (copies agree), so the aggregate buffer is
    # fixed-width and runs as a hash aggregate.
    keyed = flagged.groupBy("symbol", "id").agg(
        F.count(F.lit(1)).alias("_copies"),
        *[F.first(c).alias(c) for c in ("_bad_time", "_untagged", "_unknown")],
    )
    issues = _issues(
        ("bad_time", F.col("_bad_time")),
        ("untagged", F.col("_untagged")),
        ("unknown_class", F.col("_unknown")),
        ("repeated", F.col("_copies") > 1),
    )
    return keyed.select("symbol", "id", F.explode(issues).alias("issue"))


def price_quality(prices: DataFrame) -> DataFrame:
    """Issues of each daily bar, one row per ``(symbol, day)`` and issue.

    ``repeated``, ``null_open``, ``null_close``, ``null_volume``, ``zero_open``
    and ``out_of_range`` (high below low, or an open or close outside
    ``[low, high]``).  Clean bars give no row.
    """
    keyed = (prices.select(normalize_symbol("symbol").alias("symbol"), "day", "open", "high",
                           "low", "close", "volume")
             .groupBy("symbol", "day").agg(
                 F.count(F.lit(1)).alias("_copies"),
                 *[F.first(c).alias(c) for c in ("open", "high", "low", "close", "volume")]))
    o, h, lo, c = F.col("open"), F.col("high"), F.col("low"), F.col("close")

    def outside(v: Column) -> Column:
        return v.isNotNull() & ((v < lo) | (v > h))

    issues = _issues(
        ("repeated", F.col("_copies") > 1),
        ("null_open", o.isNull()),
        ("null_close", c.isNull()),
        ("null_volume", F.col("volume").isNull()),
        ("zero_open", o == 0),
        ("out_of_range", F.coalesce(h < lo, F.lit(False)) | F.coalesce(outside(o), F.lit(False))
         | F.coalesce(outside(c), F.lit(False))),
    )
    return keyed.select("symbol", "day", F.explode(issues).alias("issue"))
