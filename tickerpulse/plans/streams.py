"""Named jobs: streaming ingest and live counts over the landed responses.

The landed responses of a data folder are read as a file stream (the
``responses`` dataset), with the stored posts as the starting store.  Each job
runs its stream to completion with ``availableNow`` and returns the state it
maintains, read back from the written folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerpulse.plans.activity import LIST_SYMBOLS_SQL
from tickerpulse.plans.common import POST_TIME_SQL, posts, table, utc_day_sql
from tickerpulse.plans.ingest import GROWN_STORE_SQL, RESPONSE_POSTS_SQL, VALID_PAGE_SQL
from tickerpulse.session import reliable_checkpoint, work_dir
from tickerpulse.sources.lists import list_symbols
from tickerpulse.sources.messages import distinct_posts, only_symbols
from tickerpulse.streaming.backfill import current_plan, start_backfill_plan
from tickerpulse.streaming.counts import current_counts, start_session_counts
from tickerpulse.streaming.ingest import start_ingest, store_view

WATCH_LIST = "need_more"
# In braces, the name is a pattern; a stream takes a single file only through one.
RESPONSES = "{responses.parquet}"
STORE_COLUMNS = ("created_at", "body", "sentiment_class", "username")


def _run_ingest(spark: SparkSession, root: str, job: str, symbols: DataFrame | None) -> DataFrame:
    base_dir = work_dir(spark, job)
    stored = posts(spark, root)
    if symbols is not None:
        stored = only_symbols(stored, symbols)
    query = start_ingest(spark, f"{root.rstrip('/')}/{RESPONSES}", f"{base_dir}/store", f"{base_dir}/checkpoint",
                         base=stored, symbols=symbols)
    query.awaitTermination()
    grown = store_view(spark, f"{base_dir}/store", stored)
    return distinct_posts(grown, *STORE_COLUMNS)


def stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The post store after streaming every landed response into it."""
    return _run_ingest(spark, root, "stream_ingest", None)


def stream_ingest_watchlist(spark: SparkSession, root: str, list_name: str = WATCH_LIST) -> DataFrame:
    """The store of one list's symbols after streaming their landed responses into it.

    The list is read once per run and checkpointed, so every micro-batch joins
    the same symbols.
    """
    symbols = reliable_checkpoint(list_symbols(table(spark, root, "watchlists"), list_name))
    return _run_ingest(spark, root, "stream_ingest_watchlist", symbols)


def stream_session_counts(spark: SparkSession, root: str) -> DataFrame:
    """Session-day counts over the store grown by the streamed responses.

    The ingest stream appends new posts to a store layer; the counting stream
    follows that layer and keeps the counts in its checkpoint.
    """
    base_dir = work_dir(spark, "stream_session_counts")
    stored = posts(spark, root)
    store = f"{base_dir}/store"
    start_ingest(spark, f"{root.rstrip('/')}/{RESPONSES}", store, f"{base_dir}/ingest-checkpoint",
                 base=stored).awaitTermination()
    start_session_counts(spark, store, f"{base_dir}/changelog",
                         f"{base_dir}/counts-checkpoint").awaitTermination()
    return current_counts(spark, stored, f"{base_dir}/changelog")


def backfill_plan(spark: SparkSession, root: str) -> DataFrame:
    """The id ranges still to fetch per symbol, after all landed responses."""
    base = work_dir(spark, "backfill_plan")
    start_backfill_plan(posts(spark, root), f"{root.rstrip('/')}/{RESPONSES}", base).awaitTermination()
    return current_plan(spark, base)


# Reference SQL (DuckDB) for the jobs above: the state each stream maintains.
STREAMED_STORE_SQL = GROWN_STORE_SQL
STREAMED_LIST_STORE_SQL = f"""
SELECT * FROM ({GROWN_STORE_SQL})
WHERE symbol IN (SELECT symbol FROM ({LIST_SYMBOLS_SQL}) WHERE list_name = '{WATCH_LIST}')"""
STREAMED_SESSION_COUNTS_SQL = f"""
SELECT symbol, {utc_day_sql(POST_TIME_SQL, 12)} AS day,
       CAST(count_if(lower(sentiment_class) = 'bullish') AS BIGINT) AS bullish,
       CAST(count_if(lower(sentiment_class) = 'bearish') AS BIGINT) AS bearish
FROM ({GROWN_STORE_SQL})
WHERE {POST_TIME_SQL} IS NOT NULL AND lower(sentiment_class) IN ('bullish', 'bearish')
GROUP BY 1, 2"""

BACKFILL_RANGES_SQL = f"""
WITH valid AS (SELECT *, json_array_length(payload, '$.messages') AS n FROM responses WHERE {VALID_PAGE_SQL}),
landed AS (SELECT p.symbol, p.id, p.created_at, r.fetched_at, p.response_id, p.pos
           FROM ({RESPONSE_POSTS_SQL}) p JOIN responses r ON r.response_id = p.response_id WHERE p.id IS NOT NULL),
seen AS (
  SELECT symbol, id, any_value(created_at) AS created_at FROM messages GROUP BY symbol, id
  UNION ALL
  SELECT symbol, id, arg_min(struct_pack(c := created_at), (fetched_at, response_id, pos)).c FROM landed l
  WHERE NOT EXISTS (SELECT 1 FROM messages m WHERE m.symbol = l.symbol AND m.id = l.id) GROUP BY symbol, id),
timed AS (SELECT symbol, id, epoch_us({POST_TIME_SQL}) AS us FROM seen WHERE {POST_TIME_SQL} IS NOT NULL),
steps AS (SELECT symbol, id AS from_id, lag(id) OVER w AS to_id,
                 CAST(floor((us - lag(us) OVER w) / 86400000000.0) AS BIGINT) AS gap_days
          FROM timed WINDOW w AS (PARTITION BY symbol ORDER BY id)),
spans AS (SELECT symbol, min(id) AS low, max(id) AS high FROM landed GROUP BY symbol, response_id)
SELECT * FROM steps s WHERE gap_days >= 3
  AND NOT EXISTS (SELECT 1 FROM spans p WHERE p.symbol = s.symbol AND p.low <= s.to_id AND p.high >= s.from_id)
UNION ALL
SELECT symbol, min(id), NULL, NULL FROM seen WHERE symbol NOT IN (SELECT symbol FROM valid WHERE n = 0) GROUP BY symbol"""
