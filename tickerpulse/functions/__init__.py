"""Column expressions shared by all jobs; all run inside the JVM (no Python UDFs)."""
from tickerpulse.functions.returns import intraday_return, simple_return
from tickerpulse.functions.sentiment import (
    BEARISH,
    BULLISH,
    NEITHER,
    bullishness,
    is_bearish,
    is_bullish,
    is_tagged,
    sentiment_label,
)
from tickerpulse.functions.text import display_symbol, normalize_symbol, strip_edges
from tickerpulse.functions.times import (
    calendar_day,
    elapsed_days,
    parse_created_at,
    session_day,
    utc_day,
)

__all__ = [
    "BEARISH", "BULLISH", "NEITHER", "bullishness", "calendar_day", "display_symbol",
    "intraday_return", "is_bearish", "is_bullish", "is_tagged",
    "normalize_symbol", "parse_created_at", "sentiment_label", "session_day",
    "simple_return", "strip_edges", "utc_day",
]
