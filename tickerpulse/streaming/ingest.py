"""Continuous ingest of landed responses into the post store.

Responses are read as a file stream with a fixed schema.  Each micro-batch is
flattened, reduced to tagged posts not yet stored (earliest-fetched copy
first) and appended to the store, partitioned by symbol.  De-duplication is an
anti-join against the store itself, not a watermark: backfill moves backwards
in time, so very old posts are normal and must never be dropped as late.

Progress lives in the checkpoint: a restart resumes after the last committed
micro-batch, and a re-run of a micro-batch, or a replay of the same files,
finds its posts already stored and appends nothing.  A failed write raises and
fails the query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerpulse import schemas
from tickerpulse.operators.ingest import new_posts
from tickerpulse.sources.messages import read_store, write_store
from tickerpulse.sources.responses import flatten_responses


def response_stream(spark: SparkSession, source_dir: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed response files under ``source_dir`` (a folder or a pattern) as a stream with a fixed schema."""
    reader = spark.readStream.schema(schemas.RESPONSES)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def ensure_store(spark: SparkSession, path: str) -> None:
    """Create an empty store folder at ``path`` if none is there yet (appends nothing)."""
    empty = spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name)
                                    for f in schemas.STORE.fields])
    empty.write.mode("append").partitionBy("symbol").parquet(path)


def store_view(spark: SparkSession, store_path: str, base: DataFrame | None = None) -> DataFrame:
    """The current store: the folder at ``store_path`` plus an optional read-only base layer."""
    layer = read_store(spark, store_path)
    if base is None:
        return layer
    return base.select(*schemas.STORE_COLUMNS).unionByName(layer)


def _ingest_batch(spark: SparkSession, store_path: str, base: DataFrame | None):
    def run(batch: DataFrame, batch_id: int) -> None:
        # The flattened batch is read three times (bounds, candidates, keys), so
        # it is cached for the micro-batch; lost blocks recompute from the files.
        flat = flatten_responses(batch).persist()
        try:
            bounds = flat.agg(F.min("id"), F.max("id")).first()
            if bounds is None or bounds[0] is None:
                return
            # Only keys inside the batch's id range can collide; the range filter
            # is pushed into the store scan and skips row groups by their id
            # statistics.
            store = store_view(spark, store_path, base).where(
                F.col("id").between(bounds[0], bounds[1]))
            # The range-partitioned write samples its input in a pass of its
            # own; caching the new posts keeps that pass from redoing the joins.
            fresh = new_posts(flat, store).persist()
            try:
                write_store(fresh, store_path, mode="append")
            finally:
                fresh.unpersist()
        finally:
            flat.unpersist()
    return run


def start_ingest(spark: SparkSession, source_dir: str, store_path: str, checkpoint: str,
                 base: DataFrame | None = None, symbols: DataFrame | None = None,
                 available_now: bool = True,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the ingest stream from ``source_dir`` into the store folder ``store_path``.

    ``base`` is an optional read-only layer of already stored posts; ``symbols``
    (a one-column ``symbol`` frame) restricts ingest to those symbols through a
    stream-static semi-join.  ``available_now`` processes what has landed and
    stops; otherwise the query keeps running.
    """
    ensure_store(spark, store_path)
    stream = response_stream(spark, source_dir, max_files_per_trigger)
    if symbols is not None:
        stream = stream.join(symbols.select("symbol").distinct(), "symbol", "left_semi")
    writer = (stream.writeStream
              .foreachBatch(_ingest_batch(spark, store_path, base))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
