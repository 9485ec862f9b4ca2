"""Links between sentiment and returns on small hand-made series."""

from __future__ import annotations

import datetime as dt

from tickerpulse.operators import market, signals

DAY = dt.date(2016, 1, 4)


def test_constant_sentiment_has_no_correlation(spark):
    rows = [("flat", DAY + dt.timedelta(i), 0.5, i / 10) for i in range(4)]
    rows += [("up", DAY + dt.timedelta(i), i / 2, i / 10) for i in range(4)]
    joined = spark.createDataFrame(rows, "symbol string, day date, sentiment_7d double, return_7d double")
    found = {r.symbol: r.corr for r in market.return_sentiment_correlation(joined).collect()}
    assert found["flat"] is None and abs(found["up"] - 1) < 1e-12


def test_backtest_chooses_symbols_before_returns_are_known(spark):
    rows = [(s, DAY, x, r) for s, x, r in
            [("a", 0.1, None), ("b", 0.1, 0.2), ("c", 0.0, 0.9), ("d", -0.2, 0.9), ("e", -0.2, 0.05), ("f", None, 1.0)]]
    joined = spark.createDataFrame(rows, "symbol string, day date, sentiment_7d double, return_7d double")
    assert [tuple(r) for r in signals.sentiment_backtest(joined).collect()] == [(DAY, 5, 1, None, 0.05, None)]


def test_grid_has_a_row_for_windows_without_days(spark):
    bars = spark.createDataFrame([("a", DAY, 1.0, 2.0)], "symbol string, day date, open double, close double")
    rolling = spark.createDataFrame([("a", DAY, 0.3)], "symbol string, day date, sentiment_2d double")
    assert [tuple(r) for r in signals.signal_grid(bars, rolling, [2, 2], [5]).collect()] == [(2, 5, 0, 0, None, None)]
