"""Merkle manifest of a data set: one digest that vouches for every row.

Rows of one source are the leaves of a tree, in the order of their ids; each
inner node is the digest of up to ``BRANCHES`` nodes below it.  The roots of all
sources are the leaves of one more tree.  A row is proved by its siblings on
the way to the root.

Trees are cut into blocks: aligned subtrees of a few levels, whose roots are
the leaves of the next blocks.  A block keeps its nodes in van Emde Boas order:
the upper half of its levels first, then each subtree below, each laid out in
the same way.  Nodes near each other in the tree thus lie near each other in the
file, at addresses that follow from depth and place, for pages of any size.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpulse.operators.sequence import ordered_neighbours
from tickerpulse.session import reliable_checkpoint

BRANCHES = 16
LEVELS = 3
DIGEST = 32
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def tree_size(levels: int) -> int:
    """Number of nodes of a full tree with so many levels of nodes."""
    return (BRANCHES ** levels - 1) // (BRANCHES - 1)


def address(depth: int, place: np.ndarray, levels: int) -> np.ndarray:
    """Where the nodes at ``depth`` (0 for the root) lie in a full tree of ``levels`` levels of nodes."""
    start = np.zeros_like(place)
    while levels > 1:
        upper = levels // 2
        if depth < upper:
            levels = upper
            continue
        depth, levels = depth - upper, levels - upper
        below = BRANCHES ** depth
        start = start + tree_size(upper) + place // below * tree_size(levels)
        place = place % below
    return start


def block_levels(leaves: int, most: int) -> int:
    """Levels between the leaves and the root of a block, in a tree of so many leaves."""
    return next((n for n in range(most) if BRANCHES ** n >= leaves), most)


def build_block(leaves: np.ndarray, levels: int) -> np.ndarray:
    """All nodes above ``leaves`` (one digest a row) in van Emde Boas order; missing nodes are 0."""
    nodes = np.zeros((tree_size(levels + 1), DIGEST), np.uint8)
    row = leaves
    for depth in range(levels, -1, -1):
        nodes[address(depth, np.arange(len(row)), levels + 1)] = row
        if depth:
            text, run = row.tobytes().hex().encode(), 2 * DIGEST * BRANCHES
            digests = b"".join(sha256(text[i:i + run]).digest() for i in range(0, len(text), run))
            row = np.frombuffer(digests, np.uint8).reshape(-1, DIGEST)
    return nodes


def block_siblings(nodes: np.ndarray, leaves: int, levels: int) -> list[list[str]]:
    """For each leaf of a block, the siblings on its way to the block's root, as hex text.

    Each level gives two texts: the siblings before the node, and those after it.
    """
    siblings: list[list[str]] = [[] for _ in range(leaves)]
    count, below, size = leaves, 1, 2 * DIGEST
    for depth in range(levels, 0, -1):
        text = nodes[address(depth, np.arange(count), levels + 1)].tobytes().hex()
        for place in range(count):
            first = place // BRANCHES * BRANCHES
            both = text[first * size:place * size], text[(place + 1) * size:(first + BRANCHES) * size]
            for leaf in siblings[place * below:(place + 1) * below]:
                leaf += both
        count, below = -(-count // BRANCHES), below * BRANCHES
    return siblings


def fold(digest: str, siblings: list[str]) -> str:
    """The root that follows from a leaf's digest and its siblings."""
    for before, after in zip(siblings[::2], siblings[1::2]):
        digest = sha256(f"{before}{digest}{after}".encode()).hexdigest()
    return digest


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 of a row: each value as its number of UTF-8 bytes, a colon and its text, null as a hyphen."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _grow(nodes: DataFrame, largest: int, levels: int) -> list[DataFrame]:
    """Blocks of all trees, lowest first.

    ``nodes`` holds the leaves: ``tree``, ``place`` (from 0), ``size`` (leaves of
    the tree), ``digest`` and ``member``, a value that stays with the leaf.
    ``largest`` is the largest size.  A block with room for the whole ``size``
    holds the root of its tree.
    """
    room = BRANCHES ** levels

    def build(batches):
        for batch in batches:
            built = []
            for size, digests in zip(batch.column("size").to_pylist(), batch.column("digests").to_pylist()):
                leaves = np.frombuffer(b"".join(digests), np.uint8).reshape(-1, DIGEST)
                built.append(build_block(leaves, block_levels(size, levels)))
            yield (batch.drop_columns(["digests"])
                   .append_column("nodes", pa.array([b.tobytes() for b in built], pa.binary()))
                   .append_column("root", pa.array([b[0].tobytes() for b in built], pa.binary())))

    member = nodes.schema["member"].dataType.simpleString()
    columns = f"tree string, block long, size long, members array<{member}>, nodes binary, root binary"
    stages = []
    while True:
        blocks = nodes.groupBy("tree", F.floor(F.col("place") / room).alias("block")).agg(
            F.first("size").alias("size"), F.sort_array(F.collect_list(F.struct("place", "digest", "member"))).alias("rows"))
        stages.append(reliable_checkpoint(
            blocks.select("tree", "block", "size", F.col("rows.member").alias("members"), F.col("rows.digest").alias("digests"))
            .mapInArrow(build, columns)))
        if largest <= room:
            return stages
        largest = -(-largest // room)
        nodes = stages[-1].where(F.col("size") > room).select(
            "tree", F.col("block").alias("place"), F.ceil(F.col("size") / room).alias("size"),
            F.col("root").alias("digest"), F.lit(None).cast(member).alias("member"))


def _roots(stages: list[DataFrame], levels: int) -> DataFrame:
    """The root of each tree, as ``tree`` and ``root``."""
    tops = [blocks.where(F.col("size") <= BRANCHES ** levels).select("tree", "root") for blocks in stages]
    return reduce(DataFrame.unionByName, tops)


def _descend(blocks: DataFrame, levels: int) -> DataFrame:
    """For each leaf of ``blocks``, its ``tree``, ``place`` and the siblings on its way to the top.

    ``blocks`` have in ``above`` the siblings on the way up from their own roots.
    """
    def siblings(batches):
        for batch in batches:
            trees, places, above = [], [], []
            for tree, block, size, leaves, nodes, rest in zip(*(c.to_pylist() for c in batch.columns)):
                nodes = np.frombuffer(nodes, np.uint8).reshape(-1, DIGEST)
                trees += [tree] * leaves
                places += range(block * BRANCHES ** levels, block * BRANCHES ** levels + leaves)
                above += [own + rest for own in block_siblings(nodes, leaves, block_levels(size, levels))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(trees, pa.string()), pa.array(places, pa.int64()), pa.array(above, pa.list_(pa.string()))],
                ["tree", "place", "above"])

    return (blocks.select("tree", "block", "size", F.size("members").alias("leaves"), "nodes", "above")
            .mapInArrow(siblings, "tree string, place long, above array<string>"))


def _lowest_blocks(stages: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """The lowest blocks with the siblings ``above`` them, given those above each ``tree``."""
    located, room = None, BRANCHES ** levels
    for blocks in reversed(stages):
        tops = blocks.where(F.col("size") <= room).join(above, "tree")
        if located is not None:
            inner = _descend(located, levels).withColumnRenamed("place", "block")
            tops = tops.unionByName(blocks.where(F.col("size") > room).join(inner, ["tree", "block"]).select(tops.columns))
        located = tops
    return located


def prove_rows(documents: DataFrame, received: str | None = None, levels: int = LEVELS) -> DataFrame:
    """Build the manifest of ``documents`` and check each row, or a received copy of it, against the root.

    ``received`` names a column with the copies' texts; a block has ``levels``
    levels of edges and up to ``BRANCHES ** levels`` leaves.  Returns ``doc_id``,
    ``leaf``, ``subroot`` (the root of its source), ``root``, ``proof`` (the
    siblings, lowest first, joined) and ``folded_root``, which equals ``root`` if
    the copy is unchanged.

    Null values count as such, and rows without a source form a source of their
    own.  Rows without an id come first in their source; rows with equal ids
    follow by digest.  Long texts are only hashed.  An empty table gives no rows.
    """
    digest = row_digest(*FIELDS)
    copy = F.lit(None) if received is None else F.when(
        ~F.col(received).eqNullSafe(F.col("text")), row_digest(*FIELDS[:-1], received))
    leaves = documents.select(
        F.coalesce(F.concat(F.lit("1"), F.col("source").cast("string")), F.lit("0")).alias("tree"),
        "doc_id", F.unhex(digest).alias("digest"), F.unhex(copy).alias("copy"))
    placed = reliable_checkpoint(_placed(leaves, "tree", ["doc_id", "digest"]).select(
        "tree", "place", "size", "digest", F.struct("doc_id", "copy").alias("member")))
    sources = _grow(placed, placed.agg(F.max("size")).first()[0] or 0, levels)

    # One more tree, whose leaves are the roots of the sources.
    subroots = reliable_checkpoint(_placed(_roots(sources, levels).withColumn("all", F.lit("")), "all", ["tree"]))
    top = _grow(subroots.select(F.col("all").alias("tree"), "place", "size", F.col("root").alias("digest"),
                                F.lit(None).cast("boolean").alias("member")), subroots.count(), levels)
    root = _roots(top, levels)
    above = _descend(_lowest_blocks(top, root.select("tree", F.array().cast("array<string>").alias("above")), levels), levels)
    above = reliable_checkpoint(
        above.withColumnRenamed("tree", "all").join(subroots.select("tree", "place", F.col("root").alias("subroot")), "place")
        .join(root.select(F.col("tree").alias("all"), "root"), "all").select("tree", "subroot", "root", "above"))
    blocks = _lowest_blocks(sources, above.select("tree", "above"), levels).drop("root").join(above.drop("above"), "tree")

    names = ["doc_id", "leaf", "subroot", "root", "proof", "folded_root"]

    def prove(batches):
        for batch in batches:
            for size, members, nodes, above, subroot, root in zip(*(c.to_pylist() for c in batch.columns)):
                nodes = np.frombuffer(nodes, np.uint8).reshape(-1, DIGEST)
                depth, subroot, root = block_levels(size, levels), subroot.hex(), root.hex()
                digests = nodes[address(depth, np.arange(len(members)), depth + 1)]
                rows = []
                for member, own, siblings in zip(members, digests, block_siblings(nodes, len(members), depth)):
                    siblings, leaf = siblings + above, own.tobytes().hex()
                    claimed = leaf if member["copy"] is None else member["copy"].hex()
                    rows.append((member["doc_id"], leaf, subroot, root, "".join(siblings), fold(claimed, siblings)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), [pa.int64()] + [pa.string()] * 5)], names)

    return blocks.select("size", "members", "nodes", "above", "subroot", "root").mapInArrow(
        prove, ", ".join(f"{n} {'long' if n == 'doc_id' else 'string'}" for n in names))


def _placed(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with their ``place`` in their group, from 0, and its ``size``."""
    numbered = ordered_neighbours(rows, group, order)
    return numbered.select(*rows.columns, (F.col("position") - 1).alias("place"), F.col("group_size").alias("size"))


def proof_digests(documents: DataFrame, received: str | None = None) -> DataFrame:
    """:func:`prove_rows` with a digest of each proof, and whether the row was ``verified``."""
    return prove_rows(documents, received).select(
        "doc_id", "leaf", "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))
