"""Gap summaries, backfill plans, author reach and label inference on small cases.

All posts and pages here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tickerpulse import schemas
from tickerpulse.operators.labels import infer_labels
from tickerpulse.operators.reach import author_reach, daily_authors
from tickerpulse.plans import activity
from tickerpulse.plans.common import posts
from tickerpulse.sources.responses import flatten_responses
from tickerpulse.streaming.backfill import current_plan, start_backfill_plan

START = dt.datetime(2017, 1, 2, tzinfo=dt.timezone.utc)


def _time(day: float) -> str:
    return (START + dt.timedelta(days=day)).strftime("%a, %d %b %Y %H:%M:%S -0000")


def _store(spark, rows):
    """Stored posts from (symbol, id, day, class, body)."""
    return spark.createDataFrame(
        [(s, i, None if day is None else _time(day), body, tag, "u", 1) for s, i, day, tag, body in rows], schemas.STORE)


def _page(symbol, number, *found):
    messages = [{"id": i, "created_at": _time(day), "body": "x", "sentiment": None} for i, day in found]
    return number, symbol, START + dt.timedelta(minutes=number), json.dumps({"messages": messages})


def test_backfill_plan_follows_pages_and_restarts(spark, scratch_dir):
    stored = _store(spark, [("a", 10, 0, "Bullish", ""), ("a", 20, 9, "Bullish", ""), ("a", 30, 18, "Bullish", ""),
                            ("b", 5, 0, "Bullish", "")])
    landed = f"{scratch_dir}/landed"

    def land(*pages):
        spark.createDataFrame(list(pages), schemas.RESPONSES).write.mode("append").parquet(landed)
        start_backfill_plan(stored, landed, f"{scratch_dir}/plan").awaitTermination()
        return {tuple(r) for r in current_plan(spark, f"{scratch_dir}/plan").collect()}

    # One page spans the silence between 10 and 20; the other side stays open.
    first = land(_page("a", 1, (20, 9), (10, 0)))
    assert first == {("a", 30, 20, 9), ("a", 10, None, None), ("b", 5, None, None)}
    # A post in the middle narrows the gap; an empty page ends the history of b.
    second = land(_page("a", 2, (25, 17)), _page("b", 3))
    assert second == {("a", 25, 20, 8), ("a", 10, None, None)}
    assert land(_page("a", 4, (25, 17))) == second


def test_author_reach_is_close_to_exact_counts(spark, sf001):
    exact = {}
    rows = (posts(spark, sf001).select("symbol", "user_id", F.to_date(F.try_to_timestamp(
        F.substring("created_at", 6, 30), F.lit("dd MMM yyyy HH:mm:ss Z"))).alias("day")).where("day is not null").distinct())
    for r in rows.collect():
        exact.setdefault(r.symbol, {}).setdefault(r.day, set()).add(r.user_id)
    reach = activity.author_reach(spark, sf001).collect()
    volume = {(r.symbol, r.day) for r in activity.daily_volume(spark, sf001).collect()}
    assert {(r.symbol, r.day) for r in reach} == volume and len(reach) == len(volume)
    for r in reach[::7]:
        for days, found in ((7, r.authors_7d), (30, r.authors_30d)):
            authors = set().union(*(exact[r.symbol].get(r.day - dt.timedelta(k), set()) for k in range(days))) - {None}
            assert abs(found - len(authors)) <= max(2, 0.1 * len(authors))


def test_reach_of_other_spans_and_unknown_authors(spark):
    stored = _store(spark, [("a", 1, 0, None, ""), ("a", 2, 2, None, "")]).withColumn(
        "user_id", F.when(F.col("id") == 1, F.lit(7)).cast("long"))
    daily = daily_authors(stored)
    got = {(r.day - START.date()).days: (r.authors_1d, r.authors_2d) for r in author_reach(daily, [1, 2]).collect()}
    assert got == {0: (1, 1), 1: (0, 1), 2: (0, 0)}
    with pytest.raises(ValueError):
        author_reach(daily, [0])


def test_labels_follow_the_words_of_tagged_posts(spark):
    stored = _store(spark, [("a", 1, 0, "Bullish", "Up up and away"), ("a", 2, 0, "BEARISH", "down\tand out"), ("a", 3, 0, None, "UP"),
                            ("a", 4, 0, None, "down"), ("a", 5, 0, None, "and"), ("a", 6, 0, None, None), ("a", 7, 0, "Neutral", "up")])
    page = {"messages": [{"id": 8, "body": "away"}, {"id": 3, "body": "down", "sentiment": {"class": "Bearish"}},
                         {"id": 9, "body": "up"}, {"id": 9, "body": "up", "sentiment": {"class": "Bullish"}}, {"id": "x", "body": "up"}]}
    landed = spark.createDataFrame([(1, "a", START, json.dumps(page))], schemas.RESPONSES)
    got = {r.id: (r.label, round(r.score, 9)) for r in infer_labels(stored, flatten_responses(landed)).collect()}
    two = round(0.69314718056, 9)
    assert got == {3: ("bullish", two), 4: ("bearish", -two), 5: ("neither", 0.0), 6: ("neither", 0.0), 8: ("bullish", two)}
