"""Named jobs: landed responses, batch ingest, poll steps and store maintenance.

Jobs that write take a fresh folder under the session's shared checkpoint root
(see :mod:`tickerpulse.session`), so their output survives executor loss and
never lands on a machine-local disk.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse import schemas
from tickerpulse.functions import bullishness, parse_created_at
from tickerpulse.operators import ingest as ops
from tickerpulse.operators import quality
from tickerpulse.operators.sentiment import daily_counts
from tickerpulse.plans.common import POST_TIME_SQL, posts, table
from tickerpulse.session import reliable_checkpoint, work_dir
from tickerpulse.sources import responses as resp
from tickerpulse.sources.live_store import live_store, publish_store
from tickerpulse.sources.messages import distinct_posts, read_store, write_store


def flatten_responses(spark: SparkSession, root: str) -> DataFrame:
    """One row per post of each valid landed response, with its page position."""
    flat = resp.flatten_responses(table(spark, root, "responses"))
    return flat.select("response_id", "symbol", "pos", "id", "created_at", "body",
                       "sentiment_class", "username", "user_id")


def quarantine_responses(responses: DataFrame, path: str) -> None:
    """Write responses without a usable messages array, with reason and raw payload."""
    resp.invalid_responses(responses).write.mode("errorifexists").parquet(path)


def invalid_responses(spark: SparkSession, root: str) -> DataFrame:
    """Landed responses without a usable messages array, quarantined with the reason."""
    path = work_dir(spark, "invalid_responses")
    quarantine_responses(table(spark, root, "responses"), path)
    return (spark.read.parquet(path)
            .select("response_id", "symbol", "fetched_at", "reason"))


def ingest(responses: DataFrame, store: DataFrame, target: str,
           quarantine: str | None = None) -> DataFrame:
    """Append the new tagged posts of ``responses`` to the store folder ``target``.

    ``store`` is the current store (every layer that holds posts, including
    ``target`` once it exists).  New posts are checkpointed before the append,
    so the returned frame is exactly what was appended even though the store
    changes underneath it.  Running again with the grown store appends nothing.
    """
    if quarantine is not None:
        quarantine_responses(responses, quarantine)
    # The flattened batch feeds both sides of the store filter; caching it for
    # the one checkpoint job parses the JSON once.
    flat = resp.flatten_responses(responses).persist()
    try:
        fresh = reliable_checkpoint(
            ops.new_posts(flat, store).withColumn("ts", parse_created_at("created_at")))
    finally:
        flat.unpersist()
    write_store(fresh.drop("ts"), target, mode="append")
    return fresh


def ingest_responses(spark: SparkSession, root: str) -> DataFrame:
    """Batch ingest of all landed responses into a new store layer over the stored posts."""
    base = work_dir(spark, "ingest_responses")
    new = ingest(table(spark, root, "responses"), posts(spark, root), f"{base}/store",
                 quarantine=f"{base}/quarantine")
    return new.select("symbol", "id", "created_at", "body", "sentiment_class", "username", "ts")


def ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: how many new tagged posts the responses bring and their span."""
    fresh = ops.new_posts(resp.flatten_responses(table(spark, root, "responses")), posts(spark, root))
    timed = fresh.withColumn("ts", parse_created_at("created_at"))
    return timed.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("new_posts"),
        F.min("id").alias("min_id"), F.max("id").alias("max_id"),
        F.min("ts").alias("oldest_ts"), F.max("ts").alias("newest_ts"))


def ingest_batch(spark: SparkSession, root: str) -> DataFrame:
    """One until-seen poll step per symbol: the posts its newest page adds."""
    walked = ops.poll_step(table(spark, root, "responses"), posts(spark, root))
    return walked.where(F.col("added")).select("symbol", "id", "pos", "created_at", "sentiment_class")


def next_cursor(spark: SparkSession, root: str) -> DataFrame:
    """The id each symbol should poll from after one until-seen step."""
    return ops.next_cursor(table(spark, root, "responses"), posts(spark, root))


def scrape_replay(spark: SparkSession, root: str) -> DataFrame:
    """Every landed response replayed per symbol in fetch order, until seen."""
    return ops.replay_until_seen(table(spark, root, "responses"), posts(spark, root))


def write_messages(spark: SparkSession, root: str) -> DataFrame:
    """Write every stored row to a new per-symbol store folder and read it back."""
    path = work_dir(spark, "write_messages")
    write_store(posts(spark, root), path, mode="append")
    return read_store(spark, path)


def compact_store(store: DataFrame, new_path: str) -> DataFrame:
    """Write ``store`` with each ``(symbol, id)`` once to the new folder ``new_path``.

    The old store is only read.  ``new_path`` is complete once this returns
    (Spark commits the job as a whole), so readers switch to it only then.
    """
    write_store(distinct_posts(store, *schemas.STORE_COLUMNS), new_path, mode="errorifexists")
    return read_store(store.sparkSession, new_path)


def replace_store(store: DataFrame, base: str) -> DataFrame:
    """Compact ``store`` into a new folder under ``base`` and switch its readers to it."""
    spark = store.sparkSession
    path = f"{base}/store-{uuid.uuid4().hex}"
    compact_store(store, path)
    publish_store(spark, base, path)
    return live_store(spark, base)


def dedupe_store(spark: SparkSession, root: str) -> DataFrame:
    """Replace the live store by one that holds each (symbol, id) once."""
    return replace_store(posts(spark, root), work_dir(spark, "dedupe_store"))


def refresh_live_store(spark: SparkSession, root: str) -> DataFrame:
    """Add all landed posts to the live store, and report the sentiment days that changed."""
    base = work_dir(spark, "refresh_live_store")
    # Readers find the old store until the new one is complete.
    write_store(posts(spark, root), f"{base}/store")
    publish_store(spark, base, f"{base}/store")
    before = live_store(spark, base)
    new = ingest(table(spark, root, "responses"), before, f"{base}/incoming", quarantine=f"{base}/quarantine")
    after = replace_store(before.unionByName(new.select(*before.columns)), base)
    old = daily_counts(before).select("symbol", "day", F.col("bullish").alias("old_bullish"),
                                      F.col("bearish").alias("old_bearish"),
                                      bullishness("bullish", "bearish").alias("old_sentiment"))
    counts = daily_counts(after).join(old, ["symbol", "day"], "left")
    was = lambda c: F.coalesce(c, F.lit(0).cast("long"))
    return counts.where((was("old_bullish") != F.col("bullish")) | (was("old_bearish") != F.col("bearish"))).select(
        "symbol", "day", was("old_bullish").alias("old_bullish"), was("old_bearish").alias("old_bearish"),
        "old_sentiment", "bullish", "bearish", bullishness("bullish", "bearish").alias("sentiment"))


def invalid_messages(spark: SparkSession, root: str) -> DataFrame:
    """Stored posts that time- or label-based jobs cannot use, quarantined with the issue."""
    path = work_dir(spark, "invalid_messages")
    quality.invalid_messages(posts(spark, root)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select("symbol", "id", "issue")


# Reference SQL (DuckDB) for the jobs above, over views named after the tables.
VALID_PAGE_SQL = ("CASE WHEN json_valid(payload) THEN coalesce(json_type(payload, '$.messages') = 'ARRAY', FALSE) "
              "ELSE FALSE END")


def _post_field(path: str) -> str:
    return f"json_extract_string(payload, '$.messages[' || pos || ']{path}')"


RESPONSE_POSTS_SQL = f"""
SELECT response_id, symbol, CAST(pos AS INTEGER) AS pos,
       CAST(json_extract(payload, '$.messages[' || pos || '].id') AS BIGINT) AS id,
       {_post_field('.created_at')} AS created_at, {_post_field('.body')} AS body,
       {_post_field('.sentiment.class')} AS sentiment_class,
       {_post_field('.user.username')} AS username,
       CAST(json_extract(payload, '$.messages[' || pos || '].user.id') AS BIGINT) AS user_id
FROM (SELECT response_id, symbol, payload,
             unnest(range(CAST(json_array_length(payload, '$.messages') AS BIGINT))) AS pos
      FROM responses WHERE {VALID_PAGE_SQL})"""
QUARANTINED_RESPONSES_SQL = f"""
SELECT response_id, symbol, fetched_at,
       CASE WHEN json_valid(payload) THEN 'no_messages' ELSE 'invalid_json' END AS reason
FROM responses WHERE NOT ({VALID_PAGE_SQL})"""
NEW_TAGGED_POSTS_SQL = f"""
SELECT symbol, id, created_at, body, sentiment_class, username, {POST_TIME_SQL} AS ts FROM (
  SELECT p.*, row_number() OVER (PARTITION BY p.symbol, p.id ORDER BY r.fetched_at, p.response_id, p.pos) AS k
  FROM ({RESPONSE_POSTS_SQL}) p JOIN responses r ON r.response_id = p.response_id
  WHERE p.sentiment_class IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM messages m WHERE m.symbol = p.symbol AND m.id = p.id))
WHERE k = 1"""
NEW_POSTS_PER_SYMBOL_SQL = f"""
SELECT symbol, count(*) AS new_posts, min(id) AS min_id, max(id) AS max_id,
       min(ts) AS oldest_ts, max(ts) AS newest_ts
FROM ({NEW_TAGGED_POSTS_SQL}) GROUP BY symbol"""
POST_ISSUES_SQL = f"""
WITH p AS (
  SELECT symbol, id, count(*) AS copies, any_value(created_at) AS created_at,
         any_value(sentiment['class']) AS sentiment_class
  FROM messages GROUP BY symbol, id)
SELECT symbol, id, 'bad_time' AS issue FROM p WHERE {POST_TIME_SQL} IS NULL
UNION ALL SELECT symbol, id, 'untagged' FROM p WHERE sentiment_class IS NULL
UNION ALL SELECT symbol, id, 'unknown_class' FROM p
  WHERE sentiment_class IS NOT NULL AND lower(sentiment_class) NOT IN ('bullish', 'bearish')
UNION ALL SELECT symbol, id, 'repeated' FROM p WHERE copies > 1"""
_FLAT_MESSAGES_SQL = """
SELECT symbol, id, created_at, body, sentiment['class'] AS sentiment_class,
       "user"['username'] AS username, "user"['id'] AS user_id FROM messages"""
STORE_ROWS_SQL = _FLAT_MESSAGES_SQL
DISTINCT_STORE_ROWS_SQL = f"SELECT DISTINCT * FROM ({_FLAT_MESSAGES_SQL})"
GROWN_STORE_SQL = f"""
SELECT symbol, id, created_at, body, sentiment_class, username FROM ({DISTINCT_STORE_ROWS_SQL})
UNION ALL
SELECT symbol, id, created_at, body, sentiment_class, username FROM ({NEW_TAGGED_POSTS_SQL})"""
_POLL_WALK_SQL = f"""
WITH newest AS (
  SELECT symbol, arg_max(response_id, (fetched_at, response_id)) AS response_id,
         arg_max(json_array_length(payload, '$.messages'), (fetched_at, response_id)) AS n_posts
  FROM responses WHERE {VALID_PAGE_SQL} GROUP BY symbol),
e AS (
  SELECT p.*, p.sentiment_class IS NOT NULL AS tagged,
         EXISTS (SELECT 1 FROM messages m WHERE m.symbol = p.symbol AND m.id = p.id) AS stored,
         coalesce(p.pos > min(CASE WHEN p.sentiment_class IS NOT NULL THEN p.pos END)
                            OVER (PARTITION BY p.response_id, p.id), FALSE) AS repeat
  FROM ({RESPONSE_POSTS_SQL}) p WHERE p.response_id IN (SELECT response_id FROM newest)),
s AS (SELECT *, min(CASE WHEN tagged AND (stored OR repeat) THEN pos END)
                  OVER (PARTITION BY response_id) AS stop FROM e)"""
POLL_STEP_ADDS_SQL = f"""{_POLL_WALK_SQL}
SELECT symbol, id, pos, created_at, sentiment_class FROM s
WHERE tagged AND (stop IS NULL OR pos < stop)"""
NEXT_POLL_CURSOR_SQL = f"""{_POLL_WALK_SQL},
summary AS (SELECT symbol, bool_or(stop IS NOT NULL) AS stopped, arg_max(id, pos) AS last_id
            FROM s GROUP BY symbol),
hist AS (
  SELECT symbol, id, created_at FROM messages
  WHERE symbol IN (SELECT symbol FROM summary WHERE stopped)
  UNION ALL
  SELECT symbol, id, created_at FROM s
  WHERE tagged AND (stop IS NULL OR pos < stop) AND symbol IN (SELECT symbol FROM summary WHERE stopped)),
timed AS (SELECT DISTINCT symbol, id, ts FROM (SELECT symbol, id, {POST_TIME_SQL} AS ts FROM hist)
          WHERE ts IS NOT NULL),
steps AS (
  SELECT symbol, id,
         floor((epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY symbol ORDER BY id))) / 86400000000.0) AS gap,
         count(*) OVER (PARTITION BY symbol) AS n
  FROM timed),
resume AS (
  SELECT symbol, CASE WHEN max(n) >= 2 THEN coalesce(max(CASE WHEN gap >= 3 THEN id END), min(id)) END AS cursor
  FROM steps GROUP BY symbol)
SELECT r.symbol,
       CAST(CASE WHEN nw.n_posts IS NULL OR nw.n_posts = 0 THEN NULL
                 WHEN sm.stopped THEN rs.cursor ELSE sm.last_id END AS BIGINT) AS cursor
FROM (SELECT DISTINCT symbol FROM responses) r
LEFT JOIN newest nw ON nw.symbol = r.symbol
LEFT JOIN summary sm ON sm.symbol = r.symbol
LEFT JOIN resume rs ON rs.symbol = r.symbol"""
REPLAYED_ADDS_SQL = f"""
WITH RECURSIVE
steps AS (
  SELECT response_id, symbol,
         CAST(row_number() OVER (PARTITION BY symbol ORDER BY fetched_at, response_id) AS INTEGER) AS step
  FROM responses WHERE {VALID_PAGE_SQL}),
el AS (
  SELECT p.response_id, p.pos, p.id, p.sentiment_class IS NOT NULL AS tagged,
         coalesce(p.pos > min(CASE WHEN p.sentiment_class IS NOT NULL THEN p.pos END)
                            OVER (PARTITION BY p.response_id, p.id), FALSE) AS repeat
  FROM ({RESPONSE_POSTS_SQL}) p),
pages AS (
  SELECT s.symbol, s.step,
         coalesce(list({{'pos': e.pos, 'id': e.id, 'tagged': e.tagged, 'repeat': e.repeat}} ORDER BY e.pos)
                  FILTER (WHERE e.pos IS NOT NULL), []) AS items
  FROM steps s LEFT JOIN el e ON e.response_id = s.response_id GROUP BY s.symbol, s.step),
walk(symbol, step, known, added) AS (
  SELECT s.symbol, 0, coalesce(m.known, CAST([] AS BIGINT[])),
         CAST([] AS STRUCT(pos INTEGER, id BIGINT, tagged BOOLEAN, repeat BOOLEAN)[])
  FROM (SELECT DISTINCT symbol FROM steps) s
  LEFT JOIN (SELECT symbol, list(DISTINCT id) AS known FROM messages GROUP BY symbol) m ON m.symbol = s.symbol
  UNION ALL
  SELECT symbol, step, list_concat(known, list_transform(adds, lambda x: x.id)), adds
  FROM (
    SELECT symbol, step, known,
           list_filter(items, lambda x: x.tagged AND (stop IS NULL OR x.pos < stop)) AS adds
    FROM (
      SELECT w.symbol, p.step, w.known, p.items,
             list_min(list_transform(
                 list_filter(p.items, lambda y: y.tagged AND (list_contains(w.known, y.id) OR y.repeat)),
                 lambda y: y.pos)) AS stop
      FROM walk w JOIN pages p ON p.symbol = w.symbol AND p.step = w.step + 1)))
SELECT symbol, a.id AS id, step, CAST(a.pos AS INTEGER) AS pos
FROM (SELECT symbol, step, unnest(added) AS a FROM walk WHERE step > 0)"""
