"""Which id ranges of each symbol are still to fetch.

A gap of several days between two seen posts may hold posts that were never
fetched, or the symbol was silent.  It was silent if one fetched page reaches
from one side to the other, since a page leaves nothing out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.functions import parse_created_at
from tickerpulse.operators.gaps import RESUME_GAP_DAYS, id_steps

SEEN = ("symbol", "id", "created_at", "fetched_at", "response_id", "pos")


def landed_pages(pages: DataFrame) -> DataFrame:
    """Per valid page (see ``parse_payloads``), whether it is empty."""
    return pages.where(F.col("posts").isNotNull()).select("symbol", "response_id", (F.size("posts") == 0).alias("empty"))


def backfill_ranges(seen: DataFrame, pages: DataFrame, min_days: int = RESUME_GAP_DAYS) -> DataFrame:
    """The id ranges still to fetch, per symbol.

    ``seen`` holds every copy of every seen post (``SEEN``); stored posts have no
    ``fetched_at`` and count first, then the earliest-fetched copy.  ``pages``
    holds ``symbol`` and ``empty`` for each valid page.  Returns a row from
    ``from_id`` down to ``to_id`` for each gap of at least ``min_days`` days that no
    single page spans, and one from each symbol's smallest id down to its
    beginning, unless an empty page marked the end of its history.
    """
    posts = seen.where(F.col("id").isNotNull()).groupBy("symbol", "id").agg(
        F.min_by("created_at", F.struct("fetched_at", "response_id", "pos")).alias("created_at"))
    timed = posts.select("symbol", "id", parse_created_at("created_at").alias("ts")).where(F.col("ts").isNotNull())
    gaps = id_steps(timed).where(F.col("gap_days") >= min_days).select(
        "symbol", F.col("id").alias("from_id"), F.col("prev_id").alias("to_id"), "gap_days")

    # Gaps last days, so a symbol has few, and its pages meet them as one list.
    spans = seen.where(F.col("response_id").isNotNull()).groupBy("symbol", "response_id").agg(
        F.min("id").alias("low"), F.max("id").alias("high"))
    lists = gaps.groupBy("symbol").agg(F.collect_list(F.struct("from_id", "to_id")).alias("gaps"))
    silent = (spans.join(lists, "symbol")
              .select("symbol", F.explode(F.filter("gaps", lambda g: (F.col("low") <= g.to_id) & (F.col("high") >= g.from_id))).alias("gap"))
              .select("symbol", F.col("gap.from_id").alias("from_id")).distinct())
    ended = pages.where("empty").select("symbol").distinct()
    beginnings = (posts.groupBy("symbol").agg(F.min("id").alias("from_id")).join(ended, "symbol", "left_anti")
                  .select("symbol", "from_id", F.lit(None).cast("long").alias("to_id"), F.lit(None).cast("long").alias("gap_days")))
    return gaps.join(silent, ["symbol", "from_id"], "left_anti").select("symbol", "from_id", "to_id", "gap_days").unionByName(beginnings)
