"""Exact nearest vectors by inner product, with a vector-approximation file.

Every vector is held twice: exactly, and as the cells of a grid, one byte per
dimension, which take an eighth of the space.  A query first scans the cells.
Each cell bounds the score that a vector in it can have, so only vectors whose
highest possible score reaches the k-th best sure score remain.  Those are read
exactly, best bound first, until no bound can beat the k-th result.

Vectors that occur many times are scanned once and expanded to their smallest
ids at the end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerpulse.session import reliable_checkpoint, work_dir

SCALE = 1024
NEAREST = 10
CELL_BITS = 8
QUERY_BATCH = 20_000  # vectors that are sent to all tasks at once


def integer_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and the components of ``embedding`` times ``scale``, rounded down.

    Vectors that are null, empty or hold a null or non-finite component are left out.
    """
    value = F.col("embedding")
    whole = (F.size(value) > 0) & ~F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return embeddings.where(F.col("vec_id").isNotNull() & value.isNotNull() & F.coalesce(whole, F.lit(False))).select(
        "vec_id", F.transform(value, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def distinct_vectors(vectors: DataFrame, most: int) -> DataFrame:
    """Each distinct vector once, with the ``most`` smallest ids that have it.

    A batch hands on one row per vector, so a vector that many rows share
    reaches its group as a few short lists.
    """
    def merge(batches):
        for batch in batches:
            rows: dict[bytes, list[int]] = {}
            values = batch.column("vector")
            flat = np.asarray(values.flatten(), dtype="<i8")
            bounds = np.append(0, np.cumsum(np.asarray(values.value_lengths()))) if len(values) else [0]
            for i, vec_id in enumerate(batch.column("vec_id").to_pylist()):
                rows.setdefault(flat[bounds[i]:bounds[i + 1]].tobytes(), []).append(vec_id)
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.binary()), pa.array([sorted(x)[:most] for x in rows.values()], pa.list_(pa.int64()))],
                ["vector", "ids"])

    return (vectors.mapInArrow(merge, "vector binary, ids array<long>").groupBy("vector")
            .agg(F.slice(F.sort_array(F.flatten(F.collect_list("ids"))), 1, most).alias("ids")))


def add_cells(vectors: DataFrame, shift: int) -> DataFrame:
    """Add ``cells``, the approximation: one byte for each component."""
    def quantise(batches):
        for batch in batches:
            cells = [(np.frombuffer(v, "<i8") >> shift).astype("i1").tobytes() for v in batch.column("vector").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.binary())],
                                             [*batch.schema.names, "cells"])

    return vectors.mapInArrow(quantise, "vector binary, ids array<long>, cells binary")


class CellScan:
    """Finds the ``most`` best vectors of each query among batches of vectors.

    A component's cell is its value without the last ``shift`` bits.  ``floor``
    holds a score per query that its result is sure to reach.
    """

    def __init__(self, queries: np.ndarray, floor: np.ndarray, most: int, shift: int):
        self.queries, self.floor, self.most = queries, floor.copy(), most
        self.half = ((1 << shift) - 1) / 2
        self.slack = np.abs(queries).sum(axis=1) * self.half + 1e-3
        self.shift = shift

    def best(self, cells: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, row and score of all results in one batch; ``exact`` is read for candidates only."""
        middles = cells.astype(np.float64) * (1 << self.shift) + self.half
        guess = self.queries.astype(np.float64) @ middles.T
        if guess.shape[1] >= self.most:
            sure = np.partition(guess, -self.most, axis=1)[:, -self.most] - self.slack
            self.floor = np.maximum(self.floor, np.floor(sure))
        query, row = np.nonzero(guess + self.slack[:, None] >= self.floor[:, None])
        bound = guess[query, row] + self.slack[query]
        order = np.lexsort((-bound, query))
        query, row, bound = query[order], row[order], bound[order]
        turn = (np.arange(len(query)) - np.searchsorted(query, query)) // self.most
        found = []
        for step in range(int(turn.max()) + 1 if len(turn) else 0):
            now = (turn == step) & (bound >= self.floor[query])
            if not now.any():
                break  # later candidates of every query have lower bounds still
            q, r = query[now], row[now]
            score = np.einsum("ij,ij->i", self.queries[q], exact[r])
            found.append((q, r, score))
            self._raise_floor(q, score)
        if not found:
            return query[:0], row[:0], np.empty(0, np.int64)
        query, row, score = (np.concatenate(x) for x in zip(*found))
        keep = score >= self.floor[query]
        return query[keep], row[keep], score[keep]

    def _raise_floor(self, query: np.ndarray, score: np.ndarray) -> None:
        """The ``most``-th best score of a query among exact ones is sure to be reached."""
        order = np.lexsort((-score, query))
        query, score = query[order], score[order]
        last = np.arange(len(query)) - np.searchsorted(query, query) == self.most - 1
        self.floor[query[last]] = np.maximum(self.floor[query[last]], score[last])


def _matrix(column: pa.Array, kind: str, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, width)


def nearest(embeddings: DataFrame, queries: DataFrame, k: int = NEAREST, scale: int = SCALE,
            query_batch: int = QUERY_BATCH) -> DataFrame:
    """The ``k`` vectors of ``embeddings`` with the highest scores for each query.

    Both frames have ``vec_id`` and ``embedding``.  A score is the inner product
    of the components times ``scale``, rounded down.  A query's own id takes no
    part, equal scores go to smaller ids, and queries with fewer than ``k``
    others get all of them.  Only vectors of the same length are compared.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    Queries are sent to all tasks ``query_batch`` at a time; each batch scans
    all vectors once.
    """
    spark = embeddings.sparkSession
    most = k + 1  # a query's own vector may count for nothing
    vectors = integer_vectors(embeddings, scale)
    asked = reliable_checkpoint(integer_vectors(queries, scale))
    path = work_dir(spark, "vectors")
    widest = vectors.agg(F.max(F.array_max(F.transform("vector", F.abs)))).first()[0] or 0
    shift = max(0, int(widest).bit_length() - CELL_BITS + 1)
    add_cells(distinct_vectors(vectors, most), shift).write.parquet(path)
    stored = spark.read.parquet(path)

    batches = -(-asked.count() // query_batch)
    widths = [r[0] for r in asked.select(F.size("vector")).distinct().collect()]
    results = spark.createDataFrame([], "query_id long, ids array<long>, score long")
    for width in widths:
        same = stored.where(F.octet_length("vector") == 8 * width)
        sample = _matrix(same.orderBy(F.xxhash64("vector")).limit(4000).select("vector").toArrow()["vector"], "<i8", width)
        for number in range(batches):
            chosen = asked.where((F.size("vector") == width)
                                 & (F.pmod(F.xxhash64("vec_id"), F.lit(batches)) == number)).toArrow()
            if chosen.num_rows:
                results = results.unionByName(_scan(same, sample, chosen, most, shift, width))
    ranked = (results.select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id != query_id")
              .withColumn("rank", F.row_number().over(
                  Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _scan(stored: DataFrame, sample: np.ndarray, chosen: pa.Table, most: int, shift: int, width: int) -> DataFrame:
    """Best vectors of each stretch of ``stored`` for one batch of queries."""
    ids = chosen["vec_id"].to_numpy()
    queries = np.array(chosen["vector"].to_pylist(), np.int64).reshape(-1, width)
    floor = np.full(len(queries), -np.inf)
    if len(sample) >= most:  # its results are among all results, so they bound them from below
        for i in range(0, len(queries), 500):
            scores = queries[i:i + 500].astype(np.float64) @ sample.T
            floor[i:i + 500] = np.partition(scores, -most, axis=1)[:, -most]
    shared = stored.sparkSession.sparkContext.broadcast((ids, queries, floor))
    step = max(16, 4_000_000 // len(queries))

    def scan(batches):
        names, asked, sure = shared.value
        scanner = CellScan(asked, sure, most, shift)
        for batch in batches:
            for first in range(0, batch.num_rows, step):
                rows = batch.slice(first, step)
                cells = _matrix(rows.column("cells"), "i1", width)
                query, row, score = scanner.best(cells, _matrix(rows.column("vector"), "<i8", width))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names[query]), rows.column("ids").take(pa.array(row)), pa.array(score, pa.int64())],
                    ["query_id", "ids", "score"])

    return stored.mapInArrow(scan, "query_id long, ids array<long>, score long")


def nearest_embeddings(spark: SparkSession, root: str, every: int = 100) -> DataFrame:
    """Ten nearest vectors of each one whose id is divisible by ``every``, among all vectors."""
    embeddings = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding")
    return nearest(embeddings, embeddings.where(F.col("vec_id") % every == 0))
