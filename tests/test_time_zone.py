"""Days and instants do not move with the session time zone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tickerpulse.plans import activity, market, sentiment


def instants(df):
    cols = [F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
    return sorted(map(tuple, df.select(*cols).collect()), key=repr)


@pytest.mark.parametrize("job", [sentiment.daily_counts_session, sentiment.calendar_day,
                                 market.prices_in_coverage, activity.daily_volume])
def test_same_result_in_any_session_zone(spark, sf001, job):
    results = []
    for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            results.append(instants(job(spark, sf001)))
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert results[0] == results[1] == results[2]
