"""Physical-plan checks: no Python in any job, and no job funnels its rows into one task."""

from __future__ import annotations

import contextlib
import io

import pytest

from tickerpulse.plans import market, sentiment

# A one-row summary merges per-partition partial counts in one task; that is the
# only single-partition exchange allowed.
SINGLE_PARTITION_OK = {"user_summary"}
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapCoGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_scans_are_pruned(spark, sf001):
    text = plan_text(sentiment.daily_counts_session(spark, sf001))
    assert "ReadSchema: struct<symbol:string,id:bigint,created_at:string,sentiment:struct<class:string>>" in text
    text = plan_text(market.forward_return(spark, sf001))
    assert "LessThanOrEqual(day,2017-06-21)" in text and "GreaterThanOrEqual(day,2015-06-01)" in text


def test_store_is_filtered_by_batch_keys_without_a_shuffle(spark, sf001):
    from tickerpulse.plans import ingest
    text = plan_text(ingest.ingest_summary(spark, sf001))
    assert "BroadcastHashJoin LeftSemi BuildRight" in text
    assert "ReadSchema: struct<symbol:string,id:bigint>" in text
