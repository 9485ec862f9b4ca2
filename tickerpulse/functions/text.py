"""Symbol and name normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space of any kind: spaces, tabs, carriage returns,
# line feeds and other Unicode spaces.  Spark's trim() removes only spaces.
EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_edges(text: Column | str) -> Column:
    """Remove all leading and trailing white space; inner white space is kept."""
    return F.regexp_replace(_col(text), EDGE_SPACE, "")


def normalize_symbol(raw: Column | str) -> Column:
    """The stored form of a ticker or name: stripped and lower-cased, NULL if blank."""
    return F.nullif(F.lower(strip_edges(raw)), F.lit(""))


def display_symbol(raw: Column | str) -> Column:
    """The display form of a ticker: the stored form upper-cased."""
    return F.upper(normalize_symbol(raw))
