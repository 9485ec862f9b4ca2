"""Activity reports: post volume, id bounds, symbol and user counts, rankings.

All counts are of distinct ids: copies left by a replayed append count once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.functions import calendar_day, parse_created_at
from tickerpulse.operators.sequence import ordered_neighbours
from tickerpulse.sources.messages import distinct_posts, post_symbols

# Activity thresholds of the reference reports.
ACTIVE_USER_POSTS = 50      # a user collection is active above 50 posts
RANKED_SYMBOL_POSTS = 100   # the symbol ranking lists symbols above 100 posts


def daily_volume(posts: DataFrame) -> DataFrame:
    """Posts per symbol and UTC calendar day, with 0 for empty days in between.

    Every day from a symbol's first to its last day with a post appears once.
    Posts whose time does not parse are left out.  Each observed day also
    emits the empty days up to the symbol's next observed day, found with
    ``lead`` over the symbol's daily rows (bounded by the calendar), so no
    second pass over the posts and no join is needed.
    """
    days = (posts.select("symbol", "id", calendar_day(parse_created_at("created_at")).alias("day"))
            .dropDuplicates(["symbol", "id"])
            .where(F.col("day").isNotNull()))
    counts = days.groupBy("symbol", "day").agg(F.count(F.lit(1)).alias("n"))
    next_day = F.lead("day").over(Window.partitionBy("symbol").orderBy("day"))
    spans = counts.select("symbol", "n", F.col("day").alias("_observed"),
                          F.coalesce(F.date_sub(next_day, 1), F.col("day")).alias("_until"))
    filled = spans.select("symbol", "n", "_observed",
                          F.explode(F.sequence("_observed", "_until")).alias("day"))
    n = F.when(F.col("day") == F.col("_observed"), F.col("n")).otherwise(F.lit(0))
    return filled.select("symbol", "day", n.cast("long").alias("n"))


def clip_days(series: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Rows of a daily series with ``start <= day <= end``."""
    return series.where(F.col("day").between(F.lit(start), F.lit(end)))


def id_bounds(posts: DataFrame) -> DataFrame:
    """Smallest and largest post id per stored symbol (copies do not matter)."""
    return posts.groupBy("symbol").agg(F.min("id").alias("min_id"), F.max("id").alias("max_id"))


def symbol_counts(posts: DataFrame) -> DataFrame:
    """Distinct post ids per stored symbol."""
    return (distinct_posts(posts).groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("n")))


def user_counts(user_messages: DataFrame) -> DataFrame:
    """Distinct post ids per user collection; names are compared exactly."""
    return (user_messages.select("username", "id").distinct()
            .groupBy("username").agg(F.count(F.lit(1)).alias("n")))


def active_users(counts: DataFrame, more_than: int = ACTIVE_USER_POSTS) -> DataFrame:
    """User collections holding more than ``more_than`` posts."""
    return counts.where(F.col("n") > more_than)


def user_summary(counts: DataFrame, more_than: int = ACTIVE_USER_POSTS) -> DataFrame:
    """One row: the number of user collections and of active ones."""
    return counts.agg(F.count(F.lit(1)).alias("users"),
                      F.count_if(F.col("n") > more_than).alias("active"))


def listed_user_counts(user_messages: DataFrame, names: DataFrame) -> DataFrame:
    """Post counts for listed names, matching collection names ignoring case.

    ``names`` holds normalised (lower-case) names as ``symbol``.  A name's count
    covers the distinct ids of every collection whose name equals it ignoring
    case; names matching none are left out.
    """
    folded = (user_messages.select(F.lower("username").alias("username"), "id").distinct()
              .groupBy("username").agg(F.count(F.lit(1)).alias("n")))
    listed = names.select(F.col("symbol").alias("username")).distinct()
    return folded.join(listed, "username", "inner")


def activity_ranking(symbols: DataFrame, users: DataFrame,
                     more_than: int = RANKED_SYMBOL_POSTS) -> DataFrame:
    """Symbols above ``more_than`` posts and all users, ranked by count ascending.

    ``symbols`` and ``users`` are count frames (``symbol``/``username``, ``n``).
    Ties are broken by name in binary order, so ranks are unique per kind.  The
    rank is a global position within each kind, computed over range-partitioned
    chunks, so the ranking never runs in a single task.
    """
    both = (symbols.where(F.col("n") > more_than)
            .select(F.lit("symbol").alias("kind"), F.col("symbol").alias("name"), "n")
            .unionByName(users.select(F.lit("user").alias("kind"),
                                      F.col("username").alias("name"), "n")))
    ranked = ordered_neighbours(both, "kind", ["n", "name"])
    return ranked.select("kind", "name", "n", F.col("position").cast("int").alias("rank"))


def cross_posted(posts: DataFrame) -> DataFrame:
    """Post ids stored under at least two symbols, with the symbols sorted.

    One post is stored under a handful of symbols at most, so the per-id symbol
    list stays small; copies are merged before the exchange.
    """
    pairs = posts.select("id", "symbol").distinct()
    grouped = pairs.groupBy("id").agg(F.count(F.lit(1)).alias("n_symbols"),
                                      F.sort_array(F.collect_list("symbol")).alias("symbols"))
    return grouped.where(F.col("n_symbols") >= 2)


def symbols_present(requested: DataFrame, posts: DataFrame) -> DataFrame:
    """For each requested symbol, whether the store holds at least one post of it."""
    stored = post_symbols(posts).withColumn("present", F.lit(True))
    return (requested.select("symbol").distinct()
            .join(stored, "symbol", "left")
            .select("symbol", F.coalesce("present", F.lit(False)).alias("present")))


def distinct_authors(posts: DataFrame) -> DataFrame:
    """Distinct posts and distinct authors per stored symbol.

    Posts are first counted per author, so no set of authors is ever gathered.
    """
    return (distinct_posts(posts, "user_id").groupBy("symbol", "user_id").agg(F.count(F.lit(1)).alias("_posts"))
            .groupBy("symbol").agg(F.sum("_posts").alias("posts"), F.count("user_id").alias("authors")))


def volume_quantiles(volume: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Estimated median and 90th percentile of each symbol's daily post volume.

    Greenwald-Khanna summaries merge map-side; ``accuracy`` bounds the rank
    error to about ``days / accuracy`` positions.
    """
    q = F.percentile_approx("n", [0.5, 0.9], accuracy)
    agg = volume.groupBy("symbol").agg(F.count(F.lit(1)).alias("days"), q.alias("_q"))
    return agg.select("symbol", "days", F.col("_q")[0].cast("long").alias("p50"),
                      F.col("_q")[1].cast("long").alias("p90"))
