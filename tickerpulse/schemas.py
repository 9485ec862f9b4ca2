"""Fixed schemas of the raw tables and of the flattened post store.

Reading with a fixed schema avoids inference scans and keeps jobs stable when a
file holds odd rows.
"""

from pyspark.sql import types as T

SENTIMENT = T.StructType([T.StructField("class", T.StringType())])
USER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("username", T.StringType()),
])

# The post store as it is held: one row per post and symbol, nested tag and author.
MESSAGES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("sentiment", SENTIMENT),
    T.StructField("user", USER),
])

# The store written by this library: tag and author flattened to plain columns.
STORE = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("sentiment_class", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("user_id", T.LongType()),
])
STORE_COLUMNS = [f.name for f in STORE.fields]

RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

# One element of a response's ``messages`` array.  Fields the jobs never read
# (such as the post's own symbol list) are left out, so they cost nothing.
POST = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("body", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("user", USER),
    T.StructField("sentiment", SENTIMENT),
])

PRICES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])

SYMBOL_PAGES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

USER_MESSAGES = T.StructType([
    T.StructField("username", T.StringType()),
    T.StructField("id", T.LongType()),
])

# Ticker and user-name list files, one raw line per row.
NAME_LISTS = T.StructType([
    T.StructField("list_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])
