"""Ingest of landed poll responses into the post store.

Two policies:

* ``all_new`` (:func:`new_posts`) takes every tagged post that is not stored
  yet, once, from its earliest-fetched copy.  It loses nothing and is safe to
  replay: a second run finds everything stored and adds nothing.
* ``until_seen`` (:func:`poll_step`, :func:`replay_until_seen`) follows the
  polling scraper: a page is walked in order and abandoned at the first tagged
  post already stored (or repeated earlier on the page).  Untagged posts are
  skipped and never stop a walk.

De-duplication first keeps the store keys that occur in the batch
(:func:`seen_keys`, a semi-join with the store as the streamed side, reading
only the key columns), then anti-joins the batch against that small result.
Joins hash the full ``(symbol, id)`` key, not the symbol alone, so a hot
symbol does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.functions import is_tagged
from tickerpulse.operators.gaps import resume_cursor
from tickerpulse.operators.sequence import ordered_neighbours
from tickerpulse.session import reliable_checkpoint
from tickerpulse.sources.messages import store_keys
from tickerpulse.sources.responses import flatten_responses, response_sizes

POST_FIELDS = ("created_at", "body", "sentiment_class", "username", "user_id")


def new_posts(flat: DataFrame, store: DataFrame) -> DataFrame:
    """Tagged posts of flattened responses not yet in ``store``, each key once.

    A post repeated within or across responses is taken from the response with
    the earliest ``fetched_at``, then smallest ``response_id``, then earliest
    position.  The choice is a ``min_by`` aggregate, merged map-side.
    """
    tagged = flat.where(is_tagged("sentiment_class") & F.col("id").isNotNull())
    first = tagged.groupBy("symbol", "id").agg(
        F.min_by(F.struct(*POST_FIELDS), F.struct("fetched_at", "response_id", "pos")).alias("_p"))
    fresh = first.join(seen_keys(first, store), ["symbol", "id"], "left_anti")
    return fresh.select("symbol", "id", *[F.col(f"_p.{c}").alias(c) for c in POST_FIELDS])


def seen_keys(candidates: DataFrame, store: DataFrame) -> DataFrame:
    """The store keys that also occur among ``candidates`` (a frame with ``symbol, id``).

    The store is the streamed side of a semi-join whose build side is the
    batch's keys: when the batch is small, adaptive execution broadcasts it and
    the store is filtered where it is read (no shuffle of the store), and a
    symbol-partitioned store gets dynamic partition pruning.  A large batch
    falls back to a shuffle join on the full key.
    """
    keys = candidates.select("symbol", "id")
    return store_keys(store).join(keys, ["symbol", "id"], "left_semi")


def _flag_stored(elements: DataFrame, store: DataFrame) -> DataFrame:
    """Add ``in_store``: whether the element's ``(symbol, id)`` is in the store."""
    keys = elements.select("symbol", "id").distinct()
    stored = seen_keys(keys, store).distinct()
    return (elements.join(stored.withColumn("in_store", F.lit(True)), ["symbol", "id"], "left")
            .withColumn("in_store", F.coalesce("in_store", F.lit(False))))


def _flag_repeats(elements: DataFrame) -> DataFrame:
    """Add ``repeat``: a tagged post with the same id appears earlier in the same page.

    Untagged copies were skipped, so they don't count.  Windows here are per
    page, which the poll API bounds to a fixed size.
    """
    tagged = F.min(F.when(is_tagged("sentiment_class"), F.col("pos"))).over(Window.partitionBy("response_id", "id"))
    return elements.withColumn("repeat", F.coalesce(F.col("pos") > tagged, F.lit(False)))


def newest_valid_responses(responses: DataFrame) -> DataFrame:
    """Per symbol, its newest valid response (latest fetched_at, then largest id)."""
    valid = response_sizes(responses).where(F.col("valid"))
    newest = valid.groupBy("symbol").agg(
        F.max(F.struct("fetched_at", "response_id", "n_posts")).alias("_r"))
    return newest.select("symbol", "_r.fetched_at", "_r.response_id", "_r.n_posts")


def poll_step(responses: DataFrame, store: DataFrame, newest: DataFrame | None = None) -> DataFrame:
    """One ``until_seen`` poll step per symbol, from its newest valid response.

    Returns every element of those pages with ``tagged``, ``stop_pos`` (the
    first tagged position that is stored or repeated; NULL when the walk ran
    to the end) and ``added`` (a tagged post passed before the stop).
    ``newest`` may pass in :func:`newest_valid_responses` when the caller
    already has it.
    """
    if newest is None:
        newest = newest_valid_responses(responses)
    chosen = responses.join(newest.select("response_id"), "response_id", "left_semi")
    flat = flatten_responses(chosen)
    flagged = _flag_repeats(_flag_stored(flat, store))
    tagged = is_tagged("sentiment_class") & F.col("id").isNotNull()
    stops = F.when(tagged & (F.col("in_store") | F.col("repeat")), F.col("pos"))
    walked = (flagged.withColumn("tagged", tagged)
              .withColumn("stop_pos", F.min(stops).over(Window.partitionBy("response_id"))))
    added = F.col("tagged") & (F.col("stop_pos").isNull() | (F.col("pos") < F.col("stop_pos")))
    return walked.withColumn("added", added)


def next_cursor(responses: DataFrame, store: DataFrame) -> DataFrame:
    """The id each symbol should poll from after one ``until_seen`` step.

    NULL when the symbol has no valid response or its newest page is empty.
    After a stop at an already-seen post, the resume cursor over the store plus
    the posts just added; otherwise the id of the page's last element.
    """
    newest = reliable_checkpoint(newest_valid_responses(responses))
    # One page per symbol: small, and read twice below, so it is materialised once.
    walked = reliable_checkpoint(poll_step(responses, store, newest))
    summary = walked.groupBy("symbol").agg(
        F.max(F.col("stop_pos").isNotNull()).alias("stopped"),
        F.max_by("id", "pos").alias("last_id"))

    stopped = summary.where(F.col("stopped")).select("symbol")
    history = (store.select("symbol", "id", "created_at").join(stopped, "symbol", "left_semi")
               .unionByName(walked.where(F.col("added")).select("symbol", "id", "created_at")))
    resumed = resume_cursor(history).withColumnRenamed("cursor", "resume")

    cursor = (F.when(F.col("n_posts").isNull() | (F.col("n_posts") == 0), F.lit(None))
              .when(F.col("stopped"), F.col("resume"))
              .otherwise(F.col("last_id")))
    return (responses.select("symbol").distinct()
            .join(newest.select("symbol", "n_posts"), "symbol", "left")
            .join(summary, "symbol", "left")
            .join(resumed, "symbol", "left")
            .select("symbol", cursor.cast("long").alias("cursor")))


def replay_until_seen(responses: DataFrame, store: DataFrame) -> DataFrame:
    """Replay every landed response per symbol in fetch order, ``until_seen``.

    Step s's walk depends on what steps before it added.  Instead of a
    sequential loop per symbol, the stop position of every page is solved as a
    fixed point over all symbols at once: each round recomputes all stops from
    the posts the previous round's stops would add.  After round r the first r
    steps of every symbol are exact, and a round that changes none of a symbol's
    stops has reached its unique solution.  Only symbols that changed go on to
    the next round.

    Returns one row per post added: ``symbol, id, step, pos``.
    """
    valid = response_sizes(responses).where(F.col("valid"))
    steps = ordered_neighbours(valid.select("symbol", "fetched_at", "response_id"),
                               "symbol", ["fetched_at", "response_id"])
    steps = steps.select("response_id", F.col("position").cast("int").alias("step"))

    flat = flatten_responses(responses).join(steps, "response_id", "inner")
    flagged = _flag_repeats(_flag_stored(flat, store))
    elements = flagged.where(F.col("id").isNotNull()).select(
        "symbol", "step", "pos", "id",
        is_tagged("sentiment_class").alias("tagged"),
        (is_tagged("sentiment_class") & (F.col("in_store") | F.col("repeat"))).alias("blocked"),
    )
    elements = reliable_checkpoint(elements)

    def adds(elements: DataFrame, stops: DataFrame) -> DataFrame:
        joined = elements.join(stops, ["symbol", "step"], "left")
        return joined.where(F.col("tagged") & (F.col("stop").isNull() | (F.col("pos") < F.col("stop"))))

    active = elements
    stops = elements.groupBy("symbol", "step").agg(
        F.min(F.when(F.col("blocked"), F.col("pos"))).alias("stop"))
    settled = stops.limit(0)
    while True:
        first_add = adds(active, stops).groupBy("symbol", "id").agg(F.min("step").alias("first_step"))
        known = active.join(first_add, ["symbol", "id"], "left")
        hit = F.col("tagged") & (F.col("blocked") | (F.col("first_step") < F.col("step")))
        new_stops = reliable_checkpoint(
            known.groupBy("symbol", "step").agg(F.min(F.when(hit, F.col("pos"))).alias("stop")))
        changed = reliable_checkpoint(
            new_stops.alias("n").join(stops.alias("o"), ["symbol", "step"])
            .where(~F.col("n.stop").eqNullSafe(F.col("o.stop"))).select("symbol").distinct())
        settled = settled.unionByName(new_stops.join(changed, "symbol", "left_anti"))
        if not changed.limit(1).count():
            break
        stops = new_stops.join(changed, "symbol", "left_semi")
        active = elements.join(changed, "symbol", "left_semi")

    final = adds(elements, settled).groupBy("symbol", "id").agg(
        F.min(F.struct("step", "pos")).alias("_first"))
    return final.select("symbol", "id", F.col("_first.step").alias("step"),
                        F.col("_first.pos").alias("pos"))
