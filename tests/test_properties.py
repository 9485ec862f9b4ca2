"""Properties of the sentiment and ingest jobs on generated posts.

All posts here are generated for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickerpulse import schemas
from tickerpulse.operators import activity, ingest, sentiment

BASE = dt.datetime(2017, 1, 1)
CLASSES = ["Bullish", "bearish", "BEARISH", " Bullish", "Neutral", None]

post = st.tuples(
    st.sampled_from(["a", "b", "c"]),          # symbol
    st.integers(1, 60),                         # id
    st.integers(0, 24 * 40),                    # hours after BASE
    st.sampled_from(CLASSES),                   # class
    st.booleans(),                              # time text parses
)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def to_rows(items):
    """Store rows; a (symbol, id) keeps its first generated content, and copies repeat it."""
    first = {}
    rows = []
    for sym, pid, hours, cls, ok in items:
        key = (sym, pid)
        if key not in first:
            t = BASE + dt.timedelta(hours=hours, minutes=pid)
            text = t.strftime("%a, %d %b %Y %H:%M:%S -0000") if ok else t.isoformat() + "Z"
            first[key] = (sym, pid, text, None, cls, f"u{pid % 7}", pid % 7)
        rows.append(first[key])
    return rows


def frame(spark, rows):
    return spark.createDataFrame(rows, schemas.STORE)


@SETTINGS
@given(st.lists(post, min_size=1, max_size=80))
def test_swapping_labels_negates_the_index(spark, items):
    rows = to_rows(items)
    swap = {"bullish": "bearish", "bearish": "bullish"}
    swapped = [r[:4] + ((swap.get(r[4].lower(), r[4]) if r[4] else r[4]),) + r[5:] for r in rows]
    a = {(r.symbol, r.day): r.sentiment for r in sentiment.daily_sentiment(frame(spark, rows)).collect()}
    b = {(r.symbol, r.day): r.sentiment for r in sentiment.daily_sentiment(frame(spark, swapped)).collect()}
    assert a.keys() == b.keys()
    assert all(math.isclose(a[k], -b[k], abs_tol=1e-12) for k in a)


@SETTINGS
@given(st.lists(post, min_size=1, max_size=80))
def test_one_day_window_equals_daily_index_and_counts_match_brute_force(spark, items):
    rows = to_rows(items)
    df = frame(spark, rows)
    counts = sentiment.daily_counts(df)
    rolled = {(r.symbol, r.day): r.sentiment_1d for r in sentiment.rolling_sentiment(counts).collect()}
    daily = {(r.symbol, r.day): r.sentiment for r in sentiment.with_index(counts).collect()}
    assert rolled == daily
    expected = {}
    for sym, pid, text, _, cls, _, _ in set(rows):
        low = (cls or "").lower()
        if text.endswith("Z") or low not in ("bullish", "bearish"):
            continue
        t = dt.datetime.strptime(text, "%a, %d %b %Y %H:%M:%S -0000")
        key = (sym, (t - dt.timedelta(hours=12)).date())
        b, r = expected.get(key, (0, 0))
        expected[key] = (b + (low == "bullish"), r + (low == "bearish"))
    assert {(r.symbol, r.day): (r.bullish, r.bearish) for r in counts.collect()} == expected


@SETTINGS
@given(st.lists(post, min_size=1, max_size=80))
def test_daily_volume_sums_to_timed_posts(spark, items):
    rows = to_rows(items)
    df = frame(spark, rows)
    vol = activity.daily_volume(df).groupBy("symbol").agg(F.sum("n").alias("n"))
    timed = {}
    for sym, _, text, *_ in set(rows):
        if not text.endswith("Z"):
            timed[sym] = timed.get(sym, 0) + 1
    assert {r.symbol: r.n for r in vol.collect()} == timed


@SETTINGS
@given(st.lists(post, min_size=1, max_size=60), st.lists(post, min_size=0, max_size=60))
def test_all_new_ingest_is_idempotent(spark, stored, landed):
    store = frame(spark, to_rows(stored))
    flat = frame(spark, to_rows(landed)).select(
        F.lit(1).cast("long").alias("response_id"), "symbol",
        F.lit(BASE).alias("fetched_at"), F.col("id").cast("int").alias("pos"), "id", "created_at",
        "body", "sentiment_class", "username", "user_id")
    first = ingest.new_posts(flat, store)
    grown = store.unionByName(first.select(*schemas.STORE_COLUMNS))
    assert ingest.new_posts(flat, grown).count() == 0
    keys = {(r.symbol, r.id) for r in first.collect()}
    assert not keys & {(r.symbol, r.id) for r in store.collect()}
    assert len(keys) == first.count()


page = st.lists(st.tuples(st.integers(1, 25), st.booleans()), min_size=0, max_size=8)


def landed(spark, pages):
    """Responses for generated pages of (symbol, [(id, tagged)]), fetched in list order."""
    import json
    rows = []
    for k, (sym, items) in enumerate(pages):
        msgs = [{"id": pid, "body": "b", "created_at": "Mon, 05 Jun 2017 10:00:00 -0000",
                 "user": {"id": 1, "username": "u"},
                 "sentiment": {"class": "Bullish"} if tagged else None} for pid, tagged in items]
        rows.append((k + 1, sym, BASE + dt.timedelta(minutes=k), json.dumps({"messages": msgs})))
    return spark.createDataFrame(rows, schemas.RESPONSES)


def sequential_replay(stored, pages):
    known = {}
    for sym, pid in stored:
        known.setdefault(sym, set()).add(pid)
    steps: dict = {}
    out = set()
    for sym, items in pages:
        steps[sym] = steps.get(sym, 0) + 1
        seen_here: set = set()
        ids = known.setdefault(sym, set())
        for pos, (pid, tagged) in enumerate(items):
            if tagged:
                if pid in ids or pid in seen_here:
                    break
                out.add((sym, pid, steps[sym], pos))
            seen_here.add(pid)
        ids |= {pid for (s, pid, st_, _) in out if s == sym and st_ == steps[sym]}
    return out
