"""Odd pages and odd landed responses, with hand-written results.

All pages, posts and payloads here are made up for the tests.
"""

from __future__ import annotations

import json
import shutil

import pytest
from pyspark.sql import functions as F

from tickerpulse import schemas
from tickerpulse.functions import parse_created_at
from tickerpulse.operators.ingest import new_posts, next_cursor, poll_step, replay_until_seen
from tickerpulse.plans import ingest, streams
from tickerpulse.plans.common import posts
from tickerpulse.sources.live_store import live_store, publish_store
from tickerpulse.sources.messages import write_store
from tickerpulse.sources.responses import flatten_responses, invalid_responses


def test_time_with_a_trailing_line_break_does_not_parse(spark):
    row = spark.createDataFrame([("Mon, 05 Jun 2017 12:00:00 -0000\n",)], "t string")
    assert row.select(parse_created_at("t")).first()[0] is None


def _landed(spark, *payloads):
    return (spark.createDataFrame([(i, "abc", p) for i, p in enumerate(payloads)], "response_id long, symbol string, payload string")
            .withColumn("fetched_at", F.timestamp_seconds(F.col("response_id"))))


def _post(i, **more):
    return {"id": i, "body": "x", "created_at": "", "user": {"id": 1, "username": "u"}, "sentiment": {"class": "Bullish"}} | more


def test_a_field_of_another_type_costs_no_other_post(spark):
    page = json.dumps({"messages": [_post(1), _post("x"), _post(3, user={"id": "y"}), _post(4, sentiment="Bullish")]})
    landed = _landed(spark, page, page[:50])
    flat = flatten_responses(landed)
    assert [r.id for r in flat.orderBy("pos").collect()] == [1, None, 3, 4]
    assert [(r.response_id, r.reason) for r in invalid_responses(landed).collect()] == [(1, "invalid_json")]
    store = spark.createDataFrame([], schemas.STORE)
    assert sorted(r.id for r in new_posts(flat, store).collect()) == [1, 3]


def test_only_json_counts_as_a_page(spark):
    page = json.dumps({"messages": [_post(1)]})
    odd = [page + " x", page + page, page + ",{}", page + "] x", page[:-1] + "}} x", page.replace('"', "'"), "", " ", "NaN", page[:-2]]
    other = ["7", "[]", f"[{page}]", '{"messages": {}}', '{"messages": null}', '{"errors": ["limit"]}', '"text"', "null"]
    fine = [page, f" {page}\n", '{"messages": []}', '{"seal": 1, "messages": []}']
    landed = _landed(spark, *odd, *other, *fine, None)
    reasons = {r.response_id: r.reason for r in invalid_responses(landed).collect()}
    assert reasons == {i: "invalid_json" if i < len(odd) else "no_messages" for i in range(len(odd + other))} | {
        len(odd + other + fine): "invalid_json"}
    assert flatten_responses(landed).count() == 2


def test_an_untagged_copy_does_not_stop_a_walk(spark):
    page = json.dumps({"messages": [_post(5, sentiment=None), _post(5), _post(6), _post(6, sentiment={})]})
    store = spark.createDataFrame([], schemas.STORE)
    landed = _landed(spark, page)
    added = poll_step(landed, store).where("added")
    assert [(r.id, r.pos) for r in added.orderBy("pos").collect()] == [(5, 1), (6, 2)]
    assert next_cursor(landed, store).collect()[0].cursor == 6
    assert sorted(r.id for r in replay_until_seen(landed, store).collect()) == [5, 6]


def test_replay_without_a_valid_response_adds_nothing(spark):
    assert replay_until_seen(_landed(spark, "{"), spark.createDataFrame([], schemas.STORE)).count() == 0


def test_replay_follows_a_chain_of_dependent_pages(spark):
    # Page s holds posts s and s - 1; each walk stops at the post that the page before added.
    pages = [json.dumps({"messages": [_post(s), _post(s - 1), _post(100 + s)]}) for s in range(1, 7)]
    added = replay_until_seen(_landed(spark, *pages), spark.createDataFrame([], schemas.STORE))
    assert sorted(r.id for r in added.collect()) == [0, 1, 2, 3, 4, 5, 6, 101]


def test_streams_read_a_folder_like_a_single_file(spark, sf001, scratch_dir):
    for name in ("messages", "responses"):
        shutil.copyfile(f"{sf001}/{name}.parquet", f"{scratch_dir}/{name}.parquet")
    folder = f"{scratch_dir}/parts"
    spark.read.parquet(f"{sf001}/responses.parquet").repartition(3).write.parquet(f"{folder}/responses.parquet")
    shutil.copyfile(f"{sf001}/messages.parquet", f"{folder}/messages.parquet")
    single, parts = (streams.stream_ingest(spark, d).select("symbol", "id") for d in (scratch_dir, folder))
    assert single.count() == parts.count() > posts(spark, sf001).select("symbol", "id").distinct().count()


def test_readers_switch_only_to_a_complete_store(spark, sf001, scratch_dir, monkeypatch):
    some = posts(spark, sf001).limit(20)
    write_store(some, f"{scratch_dir}/first")
    publish_store(spark, scratch_dir, f"{scratch_dir}/first")

    def fail(*_):
        raise OSError("disk full")

    with monkeypatch.context() as patched:
        patched.setattr(ingest, "compact_store", fail)
        with pytest.raises(OSError):
            ingest.replace_store(posts(spark, sf001), scratch_dir)
    assert live_store(spark, scratch_dir).count() == 20
    everything = posts(spark, sf001).select("symbol", "id").distinct().count()
    assert ingest.replace_store(posts(spark, sf001), scratch_dir).count() == everything
    assert live_store(spark, scratch_dir).count() == everything


def test_refreshed_store_only_gains_counts(spark, sf001):
    changed = ingest.refresh_live_store(spark, sf001).toPandas()
    assert len(changed)
    assert (changed.bullish >= changed.old_bullish).all() and (changed.bearish >= changed.old_bearish).all()
