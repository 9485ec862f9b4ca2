"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

A document's signature has 24 values, each the smallest of its shingles' hashes
cut to 32 bits.  Two signatures are close if at most 17 values differ; a pair
with a Jaccard similarity of 0.75 is farther apart with a chance of 4 in ten
million.  The join splits signatures into six chunks of four values.  With at
most 17 differences, some chunk has at most two (pigeonhole), so each chunk is
indexed under every choice of two values that may be wrong, and close pairs
always meet under one of the 36 keys.

Links are confirmed on full shingle sets.  Texts with equal sets are one node.
Under each key all members are first compared with a few of them, which covers
every pair of a small key.  Where a larger key still has members in different
components, all pairs between components are compared on full sets, in blocks
of bounded size.  A block returns only links that join two components, so their
number never exceeds that of its members.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerpulse.llm.components import smallest_reachable
from tickerpulse.llm.texts import LOWER, find_words, hash_runs, hash_words, mix, text_blocks
from tickerpulse.session import reliable_checkpoint, work_dir

SHINGLE = 5
SIMILARITY_PERCENT = 75
VALUES = 24
CHUNK = 4
WRONG = 2  # values that may differ in the chunk that pigeonhole promises
DISTANCE = VALUES // CHUNK * (WRONG + 1) - 1
CENTRES = 3  # members of a key that all others are compared with at first
BLOCK = 1 << 19  # shingles of a key's members compared in one task; two blocks meet at a time

_SEEDS = mix(np.arange(1, 2 * VALUES + 1, dtype=np.uint64)).reshape(-1, 2).T | np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, n: int = SHINGLE) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct ``n``-word shingles, A-Z lower-cased.

    A text with fewer words has one shingle, the whole; one without words has none.
    """
    data = LOWER[data]
    starts, _, rows = find_words(data, offsets)
    words = hash_words(data, starts)
    runs = hash_runs(words, n)
    bounds = np.searchsorted(rows, np.arange(len(offsets)))
    sets = []
    for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if last - first >= n:
            sets.append(np.unique(runs[first:last - n + 1]))
        elif last > first:
            sets.append(hash_runs(words[first:last], last - first) ^ np.uint64(last - first))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash values of non-empty sets, one row each."""
    out = np.empty((len(sets), VALUES), np.uint32)
    if sets:
        values, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
        for k in range(VALUES):
            out[:, k] = np.minimum.reduceat((values ^ _SEEDS[0, k]) * _SEEDS[1, k] >> np.uint64(32), starts)
    return out


def index_keys(signature: np.ndarray) -> np.ndarray:
    """All keys of each signature: for each chunk, every choice of values that agree."""
    keys = []
    for chunk in range(0, VALUES, CHUNK):
        for kept in combinations(range(chunk, chunk + CHUNK), CHUNK - WRONG):
            key = np.full(len(signature), len(keys) + 1, np.uint64)
            for k in kept:
                key = mix(key ^ signature[:, k])
            keys.append(key)
    return np.stack(keys, axis=1).view(np.int64)


def describe(documents: DataFrame) -> DataFrame:
    """Per document: number of shingles, a fingerprint of their set, and the signature."""
    def sign(batches):
        for rows, data, offsets in text_blocks(batches):
            sets = shingle_sets(data, offsets)
            full = [s for s in sets if len(s)]
            signed = iter(signatures(full))
            prints = [mix(s).sum().tobytes() + mix(s + np.uint64(1)).sum().tobytes() if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(prints, pa.binary()),
                 pa.array([next(signed).tobytes() if len(s) else None for s in sets], pa.binary())],
                ["doc_id", "n_shingles", "fingerprint", "signature"])

    return documents.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, n_shingles long, fingerprint binary, signature binary")


def keyed(nodes: DataFrame) -> DataFrame:
    """One row per key of each node: ``key``, ``node``, ``n_shingles``."""
    def emit(batches):
        for batch in batches:
            if batch.num_rows:
                signed = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint32).reshape(-1, VALUES)
                keys = index_keys(signed)
                node, size = (np.repeat(batch.column(c).to_numpy(), keys.shape[1]) for c in ("node", "n_shingles"))
                yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), pa.array(node), pa.array(size)],
                                                 ["key", "node", "n_shingles"])

    return (nodes.select("node", "n_shingles", "signature")
            .mapInArrow(emit, "key long, node long, n_shingles long"))


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets are similar enough."""
    def compare(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("set_a").to_pylist(), batch.column("set_b").to_pylist()):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b")), "b")
            .select("a", "b", "set_a", "set_b").mapInArrow(compare, "a long, b long"))


def joining_links(nodes: np.ndarray, components: np.ndarray, sets: list[np.ndarray],
                  percent: int = SIMILARITY_PERCENT) -> list[tuple[int, int]]:
    """Links between similar sets that together join all components which any link joins.

    Every pair of different components has a member outside the largest one, so
    only these are compared with others.  Similar sets share one of their rarest
    shingles (the first quarter of a set, at 75 %), so sets that have only common
    text in common never meet.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    shingles = np.unique(np.concatenate(sets), return_inverse=True)[1]
    labels = np.unique(components, return_inverse=True)[1]

    owner = np.repeat(np.arange(len(sizes)), sizes)
    rarest_first = np.lexsort((shingles, np.bincount(shingles)[shingles], owner))
    few = sizes + percent * sizes // -100 + 1
    telling = rarest_first[np.arange(len(shingles)) - starts[owner] < few[owner]]
    ends = np.cumsum(few)
    holders = owner[telling][np.argsort(shingles[telling], kind="stable")]
    number = np.bincount(shingles[telling], minlength=shingles.max() + 1)
    places = np.cumsum(number) - number

    inside = np.zeros(len(number), np.int32)
    links = []
    for x in np.flatnonzero(labels != np.bincount(labels).argmax()):
        rare = shingles[telling[ends[x] - few[x]:ends[x]]]
        rare = rare[number[rare] > 1]
        if not len(rare):
            continue
        shares = np.zeros(len(sizes), bool)
        for first, last in zip(places[rare].tolist(), (places[rare] + number[rare]).tolist()):
            shares[holders[first:last]] = True
        met = np.flatnonzero(shares & (labels != labels[x]))
        if not len(met):
            continue
        own = shingles[starts[x]:starts[x] + sizes[x]]
        inside[own] = 1
        before = np.cumsum(sizes[met]) - sizes[met]
        theirs = shingles[np.arange(sizes[met].sum()) + np.repeat(starts[met] - before, sizes[met])]
        shared = np.add.reduceat(inside[theirs], before)
        inside[own] = 0
        similar = met[100 * shared >= percent * (sizes[x] + sizes[met] - shared)]
        joined, first = np.unique(labels[similar], return_index=True)
        links += [(int(nodes[x]), int(nodes[y])) for y in similar[first]]
        labels[np.isin(labels, joined)] = labels[x]
    return links


def unsettled_links(members: DataFrame, components: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between members of a common key that are in different components so far.

    A key's members are cut into blocks, and every two blocks meet in one group,
    so no group holds more than about two blocks however common the key is.
    """
    placed = (members.join(components, "node", "left")
              .select("key", "node", "n_shingles", F.coalesce("component", "node").alias("component")))
    split = (placed.groupBy("key")
             .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("size"),
                  F.ceil(F.sum("n_shingles") / BLOCK).cast("int").alias("blocks"))
             .where((F.col("low") < F.col("high")) & (F.col("size") > CENTRES + 1)).select("key", "blocks"))
    dealt = (placed.join(split, "key").join(sets, "node")
             .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .where("blocks = 1 or own != other")  # a block's own pairs are compared wherever it meets another
             .select("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                     "node", "component", "shingles"))

    def compare(group):
        links = joining_links(group["node"].to_numpy(), group["component"].to_numpy(),
                              [np.frombuffer(s.as_buffer(), np.uint64) for s in group["shingles"]])
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([y for _, y in links], pa.int64())})

    return dealt.groupBy("key", "i", "j").applyInArrow(compare, "a long, b long")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Groups of documents that links of similar texts connect.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` of the group) and ``kept`` (whether it is that document).  A
    document without words, or with a null text, is a group of its own.  Rows
    that repeat a ``doc_id`` are returned as often; for a null one,
    ``component_id`` and ``kept`` are null.
    """
    spark = documents.sparkSession
    path = work_dir(spark, "signatures")
    describe(documents).write.parquet(path)
    described = spark.read.parquet(path)
    nodes = (described.where("signature is not null and doc_id is not null").groupBy("fingerprint")
             .agg(F.min("doc_id").alias("node"), F.first("signature").alias("signature"),
                  F.first("n_shingles").alias("n_shingles")))
    nodes = reliable_checkpoint(nodes)

    keys = keyed(nodes)
    members = reliable_checkpoint(keys.join(keys.groupBy("key").count().where("count > 1").select("key"), "key"))

    wanted = members.select(F.col("node").alias("doc_id")).distinct()
    sets = _write_sets(documents.select("doc_id", "text").join(wanted, "doc_id"), work_dir(spark, "shingles"))
    place = F.row_number().over(Window.partitionBy("key").orderBy(F.xxhash64("node"), "node"))
    centres = (members.withColumn("place", place).where(F.col("place") <= CENTRES)
               .select("key", F.col("node").alias("centre")))
    stars = (members.join(centres, "key").where("node != centre")
             .select(F.least("centre", "node").alias("a"), F.greatest("centre", "node").alias("b")).distinct())
    links = reliable_checkpoint(confirmed(stars, sets))
    components = smallest_reachable(links)
    rest = reliable_checkpoint(unsettled_links(members, components, sets))
    if rest.limit(1).count():
        components = smallest_reachable(rest.unionByName(components.select(
            F.col("component").alias("a"), F.col("node").alias("b"))))

    grouped = nodes.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component"))
    return described.join(grouped, "fingerprint", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
        (F.coalesce("component", "doc_id") == F.col("doc_id")).alias("kept"))


def _write_sets(documents: DataFrame, path: str) -> DataFrame:
    """Write the full shingle sets of some documents, as sorted 64-bit hashes."""
    def collect(batches):
        for rows, data, offsets in text_blocks(batches):
            sets = shingle_sets(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "shingles"])

    documents.mapInArrow(collect, "node long, shingles binary").dropDuplicates(["node"]).write.parquet(path)
    return documents.sparkSession.read.parquet(path)


def document_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents; one document of each group is kept."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
