"""Sentiment labels and the bullishness index."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BULLISH = "bullish"
BEARISH = "bearish"
NEITHER = "neither"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_tagged(sentiment_class: Column | str) -> Column:
    """A post is tagged when its class is a non-NULL string, of any value."""
    return _col(sentiment_class).isNotNull()


def sentiment_label(sentiment_class: Column | str) -> Column:
    """'bullish', 'bearish' or 'neither', comparing the class ignoring case only.

    White space counts: ' Bullish' is neither.
    """
    lowered = F.lower(_col(sentiment_class))
    return (F.when(lowered == BULLISH, F.lit(BULLISH))
            .when(lowered == BEARISH, F.lit(BEARISH))
            .otherwise(F.lit(NEITHER)))


def is_bullish(sentiment_class: Column | str) -> Column:
    return F.coalesce(F.lower(_col(sentiment_class)) == BULLISH, F.lit(False))


def is_bearish(sentiment_class: Column | str) -> Column:
    return F.coalesce(F.lower(_col(sentiment_class)) == BEARISH, F.lit(False))


def bullishness(bullish: Column | str, bearish: Column | str) -> Column:
    """The bullishness index ln((1 + bullish) / (1 + bearish)).

    Swapping the two counts negates it and equal counts give 0.  It is the
    measure of Antweiler and Frank, Journal of Finance, 2004.
    """
    b = _col(bullish).cast("double")
    r = _col(bearish).cast("double")
    return F.ln((F.lit(1.0) + b) / (F.lit(1.0) + r))
