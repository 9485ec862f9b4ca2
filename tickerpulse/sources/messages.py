"""The post store: flattening, distinct posts, reading and writing.

The store's key is ``(symbol, id)``: one post may be stored under several
symbols, and a replayed append can leave exact copies of a row.  Jobs work on
the flat layout of ``schemas.STORE``; nested input is flattened by a projection
that Catalyst prunes to the fields a job really reads.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse import schemas
from tickerpulse.functions import parse_created_at


def flatten_messages(messages: DataFrame) -> DataFrame:
    """Nested post rows (``sentiment`` and ``user`` structs) to the flat store layout."""
    return messages.select(
        "symbol",
        "id",
        "created_at",
        "body",
        F.col("sentiment.class").alias("sentiment_class"),
        F.col("user.username").alias("username"),
        F.col("user.id").alias("user_id"),
    )


def only_symbols(posts: DataFrame, symbols: DataFrame) -> DataFrame:
    """Posts whose symbol is one of ``symbols`` (a one-column ``symbol`` frame)."""
    return posts.join(symbols.select("symbol").distinct(), "symbol", "left_semi")


def distinct_posts(posts: DataFrame, *columns: str) -> DataFrame:
    """One row per ``(symbol, id)``, keeping ``columns``.

    Rows sharing a key are copies, so any one stands, and a ``distinct`` over
    the kept columns gives one row per key.  It runs as a hash aggregate even
    for text columns (keeping text beside a key would need a sort-based
    aggregate); projecting first keeps the shuffle narrow, and the partial
    aggregate drops copies before the exchange.
    """
    keep = ["symbol", "id", *[c for c in columns if c not in ("symbol", "id")]]
    return posts.select(*keep).distinct()


def timed_posts(posts: DataFrame, *columns: str) -> DataFrame:
    """Distinct posts whose time parses, with the parsed instant as ``ts``.

    The NULL-time filter sits above the de-duplication, so Catalyst cannot push
    it below the projection and the time is parsed once per row.
    """
    extra = [c for c in columns if c not in ("symbol", "id", "ts")]
    parsed = posts.select("symbol", "id", parse_created_at("created_at").alias("ts"), *extra)
    return parsed.dropDuplicates(["symbol", "id"]).where(F.col("ts").isNotNull())


def post_symbols(posts: DataFrame) -> DataFrame:
    """The distinct symbols that hold at least one stored post."""
    return posts.select("symbol").distinct()


def read_store(spark: SparkSession, path: str, symbols: Iterable[str] | None = None) -> DataFrame:
    """Read a store folder written by :func:`write_store`, optionally for some symbols.

    A symbol filter prunes whole partition folders.
    """
    df = spark.read.schema(schemas.STORE).parquet(path).select(*schemas.STORE_COLUMNS)
    if symbols is not None:
        df = df.where(F.col("symbol").isin(list(symbols)))
    return df


def write_store(posts: DataFrame, path: str, mode: str = "append") -> None:
    """Write flat posts to a store folder with one sub-folder per symbol.

    Range partitioning on ``(symbol, id)`` gives balanced write tasks even when
    one symbol holds a large share of the rows, and keeps each symbol in few
    files sorted by id, so later id-range filters skip row groups.
    """
    (posts.select(*schemas.STORE_COLUMNS)
     .repartitionByRange("symbol", "id")
     .sortWithinPartitions("symbol", "id")
     .write.mode(mode)
     .partitionBy("symbol")
     .parquet(path))


def store_keys(store: DataFrame) -> DataFrame:
    """The ``(symbol, id)`` columns of a store, the only ones de-duplication reads."""
    return store.select("symbol", "id")
