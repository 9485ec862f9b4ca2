"""The post store: appends, batch ingest replays and compaction."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tickerpulse import schemas
from tickerpulse.plans.common import posts, table
from tickerpulse.plans.ingest import compact_store, ingest
from tickerpulse.sources.messages import read_store, write_store
from tickerpulse.streaming.ingest import store_view


def test_appending_twice_doubles_and_keeps_values(spark, sf001, scratch_dir):
    rows = posts(spark, sf001)
    path = f"{scratch_dir}/store"
    write_store(rows, path)
    write_store(rows, path)
    back = read_store(spark, path)
    assert back.count() == 2 * rows.count()
    assert back.exceptAll(rows.unionByName(rows)).count() == 0
    # one folder per symbol
    folders = {d for d in os.listdir(path) if d.startswith("symbol=")}
    assert len(folders) == rows.select("symbol").distinct().count()


def test_batch_ingest_replay_appends_nothing(spark, sf001, scratch_dir):
    base = posts(spark, sf001)
    responses = table(spark, sf001, "responses")
    target = f"{scratch_dir}/store"
    first = ingest(responses, base, target, quarantine=f"{scratch_dir}/quarantine")
    added = first.count()
    assert added > 0
    assert spark.read.parquet(f"{scratch_dir}/quarantine").where(F.col("payload").isNull()).count() == 0
    again = ingest(responses, store_view(spark, target, base), target)
    assert again.count() == 0
    assert read_store(spark, target).count() == added


def test_compaction_leaves_the_old_store_and_holds_each_key_once(spark, sf001, scratch_dir):
    old = f"{scratch_dir}/old"
    write_store(posts(spark, sf001), old)
    before = read_store(spark, old).count()
    compacted = compact_store(read_store(spark, old), f"{scratch_dir}/new")
    assert compacted.count() == compacted.select("symbol", "id").distinct().count()
    assert read_store(spark, old).count() == before
    assert compacted.columns == schemas.STORE_COLUMNS


def test_sentiment_export_writes_one_sorted_file_per_symbol(spark, sf001, scratch_dir):
    import csv
    import glob

    from tickerpulse.operators.sentiment import daily_sentiment
    from tickerpulse.sources.exports import read_sentiment_csv, write_sentiment_csv

    daily = daily_sentiment(posts(spark, sf001))
    path = f"{scratch_dir}/export"
    write_sentiment_csv(daily, path)
    folders = glob.glob(f"{path}/symbol=*")
    assert len(folders) == daily.select("symbol").distinct().count()
    for folder in folders:
        files = glob.glob(f"{folder}/*.csv")
        assert len(files) == 1
        with open(files[0], newline="") as fh:
            rows = list(csv.reader(fh))
        assert rows[0] == ["date", "Sentiment"]
        days = [r[0] for r in rows[1:]]
        assert days == sorted(days)
    assert read_sentiment_csv(spark, path).count() == daily.count()
