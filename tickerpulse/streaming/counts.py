"""Live session-day counts over the posts that stream into the store.

The ingest stream (:mod:`tickerpulse.streaming.ingest`) appends each new post
to the store layer once.  This second stream reads the files of that layer as
they are committed and keeps running bullish/bearish counts per symbol and
session day in its checkpoint.  Its state is one row per symbol and day, so it
is bounded by the calendar, and no micro-batch ever reads the whole store.
There is no watermark: old posts still update old days.

Each micro-batch appends the counts it changed, tagged with the batch id, to a
change log; the current value of a day is its latest entry.  A re-run of a
micro-batch rewrites identical entries, and landing the same responses again
adds no store rows, so no count changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerpulse import schemas
from tickerpulse.operators.sentiment import SESSION_CUTOFF_HOUR, daily_counts, label_counts, label_days

CHANGELOG_SCHEMA = "symbol string, day date, bullish long, bearish long, batch_id long"


def start_session_counts(spark: SparkSession, store_path: str, changelog: str, checkpoint: str,
                         cutoff_hour: int = SESSION_CUTOFF_HOUR,
                         available_now: bool = True,
                         state_partitions: int | None = None) -> StreamingQuery:
    """Start counting the posts appended to the store folder ``store_path``.

    The folder is the layer written by the ingest stream, in which every key is
    new and held once; posts stored before it are counted by
    :func:`current_counts`.  ``state_partitions`` sets the number of state
    partitions (fixed by the first run of a checkpoint); by default it is the
    cluster's default parallelism.  It applies to a child session, so the
    caller's settings are left alone.
    """
    parts = state_partitions or spark.sparkContext.defaultParallelism
    stream_session = spark.newSession()
    stream_session.conf.set("spark.sql.shuffle.partitions", str(parts))
    appended = stream_session.readStream.schema(schemas.STORE).parquet(store_path)
    counts = (label_days(appended, cutoff_hour).where(F.col("day").isNotNull())
              .groupBy("symbol", "day").agg(*label_counts()))

    empty = spark.range(0).select(
        *[F.lit(None).cast(t).alias(n) for n, t in
          (f.split(" ") for f in CHANGELOG_SCHEMA.split(", "))])
    empty.write.mode("append").parquet(changelog)

    def log(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(changelog)

    writer = (counts.writeStream.outputMode("update").foreachBatch(log)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_counts(spark: SparkSession, base: DataFrame, changelog: str,
                   cutoff_hour: int = SESSION_CUTOFF_HOUR) -> DataFrame:
    """Session-day counts over the grown store: the base layer plus the streamed posts."""
    stored = daily_counts(base, cutoff_hour)
    latest = (spark.read.schema(CHANGELOG_SCHEMA).parquet(changelog).groupBy("symbol", "day")
              .agg(F.max_by(F.struct("bullish", "bearish"), "batch_id").alias("_c"))
              .select("symbol", "day", F.col("_c.bullish").alias("s_bull"),
                      F.col("_c.bearish").alias("s_bear")))
    both = stored.join(latest, ["symbol", "day"], "full_outer")
    return both.select(
        "symbol", "day",
        (F.coalesce("bullish", F.lit(0)) + F.coalesce("s_bull", F.lit(0))).alias("bullish"),
        (F.coalesce("bearish", F.lit(0)) + F.coalesce("s_bear", F.lit(0))).alias("bearish"))
