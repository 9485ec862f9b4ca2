"""Daily price bars keyed by the stored (lower-case) ticker form."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.functions import normalize_symbol

# Default history window of the sentiment-against-returns studies.
DEFAULT_START = dt.date(2015, 6, 1)
DEFAULT_END = dt.date(2017, 6, 21)


def daily_bars(prices: DataFrame, start: dt.date | None = DEFAULT_START,
               end: dt.date | None = DEFAULT_END) -> DataFrame:
    """One bar per ``(symbol, day)`` within ``[start, end]`` (``None`` leaves a side open).

    The symbol is stripped and lower-cased; repeated rows are copies and count
    once.  Prices and volume are unchanged, NULLs and zero opens included.  The
    day filter is pushed into the Parquet scan.
    """
    df = prices
    if start is not None:
        df = df.where(F.col("day") >= F.lit(start))
    if end is not None:
        df = df.where(F.col("day") <= F.lit(end))
    return (df.select(normalize_symbol("symbol").alias("symbol"), "day", "open", "high",
                      "low", "close", "volume")
            .where(F.col("symbol").isNotNull())
            .dropDuplicates(["symbol", "day"]))


def project_prices(bars: DataFrame, keep_volume: bool = True) -> DataFrame:
    """Drop high and low, and optionally volume."""
    cols = ["symbol", "day", "open", "close"] + (["volume"] if keep_volume else [])
    return bars.select(*cols)
