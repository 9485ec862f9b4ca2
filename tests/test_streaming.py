"""Streaming ingest and live counts: results, restart and replay."""

from __future__ import annotations

import os
import shutil

import brute
import pandas as pd
from compare import assert_same_rows

from tickerpulse.plans import streams
from tickerpulse.plans.common import posts
from tickerpulse.sources.messages import distinct_posts
from tickerpulse.streaming.counts import current_counts, start_session_counts
from tickerpulse.streaming.ingest import start_ingest, store_view

STORE_COLS = ["symbol", "id", "created_at", "body", "sentiment_class", "username"]


def grown_store(data: str) -> pd.DataFrame:
    stored = brute.distinct_posts(data)[STORE_COLS]
    new = brute.ingest_responses(data)[STORE_COLS]
    return pd.concat([stored, new], ignore_index=True)


def test_stream_ingest_named_job(spark, sf001):
    assert_same_rows(streams.stream_ingest(spark, sf001), grown_store(sf001), ["symbol", "id"])


def test_stream_ingest_watchlist_named_job(spark, sf001):
    listed = brute.list_names(sf001, "watchlists", "need_more")
    want = grown_store(sf001)
    assert_same_rows(streams.stream_ingest_watchlist(spark, sf001), want[want.symbol.isin(listed)],
                     ["symbol", "id"])


def test_stream_session_counts_named_job(spark, sf001):
    grown = grown_store(sf001)
    counts: dict = {}
    for r in grown.itertuples():
        ts = brute.parse_time(r.created_at)
        lab = brute.label(r.sentiment_class)
        if ts is None or lab == "neither":
            continue
        k = (r.symbol, brute.utc_date(ts, 12))
        b, e = counts.get(k, (0, 0))
        counts[k] = (b + (lab == "bullish"), e + (lab == "bearish"))
    want = pd.DataFrame([(s, d, b, e) for (s, d), (b, e) in counts.items()],
                        columns=["symbol", "day", "bullish", "bearish"])
    assert_same_rows(streams.stream_session_counts(spark, sf001), want, ["symbol", "day"])


def _land(spark, data: str, landing: str, response_ids: list[int], name: str) -> None:
    """Copy some landed responses into ``landing`` as one new file."""
    r = brute.load(data, "responses")
    part = r[r.response_id.isin(response_ids)]
    part.to_parquet(f"{landing}/{name}.parquet", index=False)


def test_restart_and_replay_add_nothing(spark, sf001, scratch_dir):
    landing = f"{scratch_dir}/landing"
    os.makedirs(landing)
    ids = sorted(brute.load(sf001, "responses").response_id)
    half = len(ids) // 2
    _land(spark, sf001, landing, ids[:half], "first")
    base = posts(spark, sf001)
    store, cp = f"{scratch_dir}/store", f"{scratch_dir}/cp"

    start_ingest(spark, landing, store, cp, base=base).awaitTermination()
    after_first = store_view(spark, store).count()
    assert after_first > 0

    # More files land; the restarted query resumes and takes only the new ones.
    _land(spark, sf001, landing, ids[half:], "second")
    start_ingest(spark, landing, store, cp, base=base).awaitTermination()
    grown = distinct_posts(store_view(spark, store, base), *STORE_COLS[2:])
    assert_same_rows(grown, grown_store(sf001), ["symbol", "id"])
    total = store_view(spark, store).count()

    # Restarting with nothing new, and replaying every file under a new checkpoint,
    # append nothing.
    start_ingest(spark, landing, store, cp, base=base).awaitTermination()
    start_ingest(spark, landing, store, f"{scratch_dir}/cp2", base=base).awaitTermination()
    assert store_view(spark, store).count() == total
    # The store layer never holds a key twice.
    layer = store_view(spark, store)
    assert layer.select("symbol", "id").distinct().count() == layer.count()


def test_session_counts_survive_restart_and_relanded_files(spark, sf001, scratch_dir):
    landing = f"{scratch_dir}/landing"
    os.makedirs(landing)
    ids = sorted(brute.load(sf001, "responses").response_id)
    half = len(ids) // 2
    stored = posts(spark, sf001)
    store, log = f"{scratch_dir}/store", f"{scratch_dir}/log"

    def run_both():
        start_ingest(spark, landing, store, f"{scratch_dir}/cp-ingest", base=stored).awaitTermination()
        start_session_counts(spark, store, log, f"{scratch_dir}/cp-counts").awaitTermination()

    _land(spark, sf001, landing, ids[:half], "first")
    run_both()
    _land(spark, sf001, landing, ids[half:], "second")
    run_both()
    once = current_counts(spark, stored, log).toPandas()
    grown = distinct_posts(store_view(spark, store, stored), *STORE_COLS[2:])
    from tickerpulse.operators.sentiment import daily_counts
    assert_same_rows(daily_counts(grown), once, ["symbol", "day"])

    # The same responses land again under new file names: counts do not change.
    shutil.copy(f"{landing}/first.parquet", f"{landing}/first-again.parquet")
    run_both()
    assert_same_rows(current_counts(spark, stored, log), once, ["symbol", "day"])
