"""A plan of the id ranges still to fetch that follows the landed responses.

Each micro-batch appends what its pages show to a folder of facts, and plans
the symbols it touched anew, from all facts and the stored posts.  A symbol's
plan is the one of its latest micro-batch.  Facts may repeat, so a micro-batch
that runs again after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerpulse.operators.backfill import SEEN, backfill_ranges, landed_pages
from tickerpulse.sources.responses import flatten_responses, parse_payloads
from tickerpulse.streaming.ingest import response_stream

SEEN_SCHEMA = "symbol string, id long, created_at string, fetched_at timestamp, response_id long, pos int"
PAGES_SCHEMA = "symbol string, response_id long, empty boolean"
PLAN_SCHEMA = "symbol string, batch long, ranges array<struct<from_id: long, to_id: long, gap_days: long>>"


def _publish(seen: DataFrame, pages: DataFrame, symbols: DataFrame, batch: int, path: str) -> None:
    """Append the plans of ``symbols``, one row each, also where nothing is left to fetch."""
    ranges = backfill_ranges(seen, pages).groupBy("symbol").agg(
        F.collect_list(F.struct("from_id", "to_id", "gap_days")).alias("ranges"))
    (symbols.join(ranges, "symbol", "left").select("symbol", F.lit(batch).cast("long").alias("batch"), "ranges")
     .write.mode("append").parquet(path))


def start_backfill_plan(stored: DataFrame, source_dir: str, base: str) -> StreamingQuery:
    """Start planning under the folder ``base``, from ``stored`` posts and the responses that land in ``source_dir``.

    Processes what has landed and stops; the next start with the same ``base``
    goes on from there.  Read the plan with :func:`current_plan`.
    """
    spark = stored.sparkSession
    known = stored.select("symbol", "id", "created_at", F.lit(None).cast("timestamp").alias("fetched_at"),
                          F.lit(None).cast("long").alias("response_id"), F.lit(None).cast("int").alias("pos"))
    for name, schema in (("seen", SEEN_SCHEMA), ("pages", PAGES_SCHEMA)):
        spark.createDataFrame([], schema).write.mode("append").parquet(f"{base}/{name}")
    # Symbols without responses need a plan too; any micro-batch replaces it.
    _publish(known, spark.createDataFrame([], PAGES_SCHEMA), stored.select("symbol").distinct(), -1, f"{base}/plan")

    def update(batch: DataFrame, number: int) -> None:
        flatten_responses(batch).select(*SEEN).write.mode("append").parquet(f"{base}/seen")
        landed_pages(parse_payloads(batch)).write.mode("append").parquet(f"{base}/pages")
        symbols = batch.select("symbol").distinct().persist()
        touched = lambda rows: rows.join(symbols, "symbol", "left_semi")
        seen = known.unionByName(spark.read.schema(SEEN_SCHEMA).parquet(f"{base}/seen"))
        try:
            _publish(touched(seen), touched(spark.read.schema(PAGES_SCHEMA).parquet(f"{base}/pages")), symbols, number, f"{base}/plan")
        finally:
            symbols.unpersist()

    return (response_stream(spark, source_dir).writeStream.foreachBatch(update)
            .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start())


def current_plan(spark: SparkSession, base: str) -> DataFrame:
    """The ranges still to fetch, as of the last micro-batch of each symbol."""
    latest = (spark.read.schema(PLAN_SCHEMA).parquet(f"{base}/plan").groupBy("symbol")
              .agg(F.max_by("ranges", "batch").alias("ranges")))
    return latest.select("symbol", F.inline("ranges"))
