"""Price return expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def simple_return(buy: Column | str, sell: Column | str) -> Column:
    """(sell - buy) / buy; NULL when either price is NULL or the buy price is 0."""
    buy_c, sell_c = _col(buy), _col(sell)
    return F.when(buy_c != 0, (sell_c - buy_c) / buy_c)


def intraday_return(open_: Column | str = "open", close: Column | str = "close") -> Column:
    """The open-to-close return of one bar."""
    return simple_return(open_, close)
