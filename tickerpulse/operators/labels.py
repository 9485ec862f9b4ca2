"""Labels for posts whose authors left them untagged, learned from the tagged ones.

A word counts for a label by how much more often the bullish posts hold it than
the bearish ones.  Word counts stay in Spark as a table that is joined by word,
so neither the vocabulary nor the posts ever gather in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpulse.functions import is_bearish, is_bullish, is_tagged
from tickerpulse.functions.sentiment import BEARISH, BULLISH, NEITHER
from tickerpulse.sources.messages import distinct_posts

UNDECIDED = 1e-9


def words(body: Column | str) -> Column:
    """The distinct lower-cased words of a post, between spaces, tabs and line breaks; none for NULL."""
    pieces = F.split(F.lower(body), r"[ \t\r\n]+")
    return F.coalesce(F.array_remove(F.array_distinct(pieces), ""), F.array().cast("array<string>"))


def word_weights(tagged: DataFrame, bullish: int, bearish: int) -> DataFrame:
    """The weight of each word of ``tagged`` (``body``, ``is_bullish``): positive for bullish words.

    ``bullish`` and ``bearish`` are the numbers of posts of each kind; one is
    added to every count, so that words of one kind only stay finite.
    """
    counts = (tagged.select("is_bullish", F.explode(words("body")).alias("word"))
              .groupBy("word").agg(F.count_if("is_bullish").alias("p"), F.count_if(~F.col("is_bullish")).alias("q")))
    return counts.select("word", (F.ln((1 + F.col("p")) / F.lit(2.0 + bullish))
                                  - F.ln((1 + F.col("q")) / F.lit(2.0 + bearish))).alias("weight"))


def untagged_posts(store: DataFrame, flat: DataFrame) -> DataFrame:
    """Untagged posts of the store, and those of landed pages that are tagged nowhere, each key once.

    ``flat`` holds flattened responses.  A stored body comes first, then that of
    the earliest-fetched copy.
    """
    stored = distinct_posts(store, "body", "sentiment_class").select(
        "symbol", "id", F.struct(F.lit(None).cast("timestamp").alias("fetched_at"), F.lit(None).cast("long").alias("response_id"),
                                 F.lit(-1).alias("pos")).alias("copy"),
        "body", is_tagged("sentiment_class").alias("tagged"))
    landed = flat.where(F.col("id").isNotNull()).select(
        "symbol", "id", F.struct("fetched_at", "response_id", "pos").alias("copy"), "body",
        is_tagged("sentiment_class").alias("tagged"))
    # NULL times come first, so a stored copy is the smallest one.
    posts = stored.unionByName(landed).groupBy("symbol", "id").agg(
        F.min_by(F.struct("body", "tagged"), "copy").alias("first"), F.max("tagged").alias("tagged"),
        F.min("copy.pos").alias("pos"))
    untagged = F.when(F.col("pos") < 0, ~F.col("first.tagged")).otherwise(~F.col("tagged"))
    return posts.where(untagged).select("symbol", "id", F.col("first.body").alias("body"))


def infer_labels(store: DataFrame, flat: DataFrame) -> DataFrame:
    """A score and label for every untagged post of the store and of landed pages.

    The score is the log-odds of a naive Bayes model over the words of all
    bullish and bearish posts; words it doesn't know don't count.
    """
    tagged = (distinct_posts(store, "body", "sentiment_class")
              .where(is_bullish("sentiment_class") | is_bearish("sentiment_class"))
              .select("body", is_bullish("sentiment_class").alias("is_bullish")))
    bullish, bearish = tagged.agg(F.count_if("is_bullish"), F.count_if(~F.col("is_bullish"))).first()
    posts = untagged_posts(store, flat).select("symbol", "id", F.explode_outer(words("body")).alias("word"))
    score = (F.lit(1.0 + bullish) / F.lit(1.0 + bearish))
    scored = (posts.join(word_weights(tagged, bullish, bearish), "word", "left").groupBy("symbol", "id")
              .agg((F.ln(score) + F.coalesce(F.sum("weight"), F.lit(0.0))).alias("score")))
    label = (F.when(F.col("score") > UNDECIDED, BULLISH).when(F.col("score") < -UNDECIDED, BEARISH).otherwise(NEITHER))
    return scored.select("symbol", "id", "score", label.alias("label"))
