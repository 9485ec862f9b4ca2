"""Distinct authors over any span of days, from one small summary per symbol and day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.functions import calendar_day, parse_created_at

SPANS = (7, 30)
SKETCH_BITS = 12  # a standard error of about 1.6 %; counts of a few hundred are nearly exact


def daily_authors(posts: DataFrame) -> DataFrame:
    """A sketch of the authors of each symbol and UTC calendar day with a parsed post.

    Sketches merge without loss, so those of any days together tell the number
    of different authors in them.  A day without known authors has a NULL sketch.
    """
    dated = posts.select("symbol", "user_id", calendar_day(parse_created_at("created_at")).alias("day"))
    sketches = dated.where(F.col("user_id").isNotNull()).groupBy("symbol", "day").agg(
        F.hll_sketch_agg("user_id", SKETCH_BITS).alias("authors"))
    days = dated.where(F.col("day").isNotNull()).select("symbol", "day").distinct()
    return days.join(sketches, ["symbol", "day"], "left")


def author_reach(daily: DataFrame, spans: Sequence[int] = SPANS) -> DataFrame:
    """About how many authors discussed each symbol in the last days, for each of ``spans``.

    ``daily`` comes from :func:`daily_authors`.  Every day from a symbol's first to
    its last has a row.  Sketches are merged over daily rows, which the
    calendar bounds.
    """
    if any(n < 1 for n in spans):
        raise ValueError("a span has at least one day")
    by_day = Window.partitionBy("symbol").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.col("day"))
    filled = daily.withColumn("until", until).select(
        "symbol", F.col("day").alias("observed"), "authors", F.explode(F.sequence("day", "until")).alias("day"))
    filled = filled.select("symbol", "day", F.when(F.col("day") == F.col("observed"), F.col("authors")).alias("authors"))
    return filled.select("symbol", "day", *[
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("authors").over(by_day.rowsBetween(1 - n, 0))), F.lit(0)).alias(f"authors_{n}d")
        for n in dict.fromkeys(spans)])
