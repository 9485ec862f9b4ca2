"""Ordered neighbours and positions within a group, without one task per group.

A plain ``Window.partitionBy(group).orderBy(...)`` sends all rows of a group to
one task.  The id-ordered walks over a symbol's posts and the global activity
rankings would then put a hot symbol (or all users) in a single task.

Here rows are range-partitioned on ``(group, order...)``: Spark samples the keys
and splits a large group across several balanced partitions, each a contiguous
run of the ordering.  Each partition id becomes a *chunk*; neighbours and row
numbers are computed within ``(group, chunk)`` and then stitched across chunk
edges with a small per-chunk summary (one row per chunk and group).  The
chunked rows are checkpointed (eagerly), so calling this runs one job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.session import reliable_checkpoint

_CHUNK = "_chunk"


def ordered_neighbours(df: DataFrame, group: str, order: Sequence[str],
                       carry: Sequence[str] = ()) -> DataFrame:
    """Add the previous row's values and the row's position within its group.

    ``order`` must be unique within a group.  For each row this adds
    ``prev_<c>`` for every ``c`` in ``order`` and ``carry`` (the row just
    before it in ascending order; NULL for the group's first row), ``position``
    (1-based ascending rank) and ``group_size``.
    """
    order = list(order)
    carried = list(order) + [c for c in carry if c not in order]
    # Chunk ids come from the partition a row lands in, and the chunked rows are
    # read twice below (rows and per-chunk edges).  They are checkpointed once so
    # both reads see the same ids whether or not Spark reuses the exchange (the
    # range sampler is seeded per plan), and so a lost executor cannot renumber
    # them.
    ranged = reliable_checkpoint(
        df.repartitionByRange(group, *order).withColumn(_CHUNK, F.spark_partition_id()))

    within = Window.partitionBy(group, _CHUNK).orderBy(*order)
    local = ranged.select(
        "*",
        F.row_number().over(within).alias("_rn"),
        *[F.lag(c).over(within).alias(f"_lag_{c}") for c in carried],
    )

    last_key = F.struct(*order)
    edges = local.groupBy(group, _CHUNK).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.max_by(F.col(c), last_key).alias(f"_last_{c}") for c in carried],
    )
    across = Window.partitionBy(group).orderBy(_CHUNK)
    edges = edges.select(
        group,
        _CHUNK,
        F.coalesce(F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy(group)).alias("group_size"),
        *[F.lag(f"_last_{c}").over(across).alias(f"_edge_{c}") for c in carried],
    )

    joined = local.join(edges, [group, _CHUNK], "inner")
    first_in_chunk = F.col("_rn") == 1
    prev_cols = [
        F.when(first_in_chunk, F.col(f"_edge_{c}")).otherwise(F.col(f"_lag_{c}")).alias(f"prev_{c}")
        for c in carried
    ]
    return joined.select(
        *df.columns,
        *prev_cols,
        (F.col("_offset") + F.col("_rn")).alias("position"),
        "group_size",
    )
