"""Long passages that occur more than once in a collection of texts.

Equal windows (runs of a fixed number of units, bytes or words) must meet in
one task to be compared, without sending every window.  Each window has an
anchor: the run of a few units in it with the smallest hash.  Neighbouring
windows mostly share their anchor, so a text falls into passages of windows
with one anchor, and equal windows lie in passages with equal anchors.

Only passages whose anchor occurs twice are kept, as places and hashes.  A
passage that is the only different one with its anchor is decided by its number
of occurrences; text is read only for the others, and only from the first
document that has it.  An anchor inside a very common text can still have any
number of different surroundings; such passages are cut into shorter ranges of
windows, each told apart by what all windows of the range have in common, and
the pieces are judged in the same way.  Pieces that are still too many are cut
into single windows, which need no text: equal ones have equal hashes.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.llm.texts import find_words, hash_words, mix, powers, text_blocks
from tickerpulse.session import reliable_checkpoint, work_dir

PLACE_BITS = np.uint64(28)
FILTER_WORDS_LOG2 = 21  # 16 MB, sent to all tasks
SOURCE_SHIFT = np.uint64(58 - FILTER_WORDS_LOG2)  # moves a document's number to the bits that the filter looks at
MOST_DIFFERENT = 1000
SCAN_BYTES = 1 << 17  # text hashed at once; the arrays made from it fit into a processor's cache
BLOCK_BYTES = 1 << 18  # passages judged together; more if one key has more
_STEP = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_STEP), -1, 1 << 64))

PLACES = "doc_id long, key long, print long, first long, windows long, back long"
RANGES = "array<struct<start:long,end:long>>"


@dataclass(frozen=True)
class WindowKind:
    """What counts as a window: ``length`` units, with anchors of ``gram`` units (a power of two)."""

    length: int
    gram: int
    words: bool

    @property
    def dtype(self) -> str:
        return "<u4" if self.words else "u1"

    def units(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash of each unit, its stored form, and the offsets of texts in units."""
        if not self.words:
            return mix(np.arange(1, 257, dtype=np.uint64) * _STEP)[data], data, offsets
        starts, _, rows = find_words(data, offsets)
        hashes = hash_words(data, starts)
        return hashes, (hashes >> np.uint64(32)).astype("<u4"), np.searchsorted(rows, np.arange(len(offsets)))


def _run_hashes(values: np.ndarray, n: int) -> np.ndarray:
    """Hash of every ``n`` (a power of two) consecutive values, by doubling."""
    step = 1
    while step < n:
        values = values[:-step] * _STEP + (values[step:] ^ values[step:] >> np.uint64(29))
        step *= 2
    return mix(values)


def _prefix_sums(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Polynomial prefix hashes, and the inverse powers that move a part of them to the start."""
    sums = np.cumsum(values * powers(len(values), _STEP)[:len(values)], dtype=np.uint64)
    return np.append(np.uint64(0), sums), powers(len(values) + 1, _INVERSE)


def _content_hash(sums: np.ndarray, factors: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hash of the values from ``first`` to ``last`` (exclusive), wherever they stand."""
    return mix((sums[last] - sums[first]) * factors[first] + (last - first).astype(np.uint64))


def find_passages(kind: WindowKind, hashes: np.ndarray, offsets: np.ndarray):
    """Rows, first windows, numbers of windows, anchors and keys of all passages."""
    grams = kind.length - kind.gram + 1
    none = np.empty(0, np.int64)
    if len(hashes) < kind.length:
        return none, none, none, none, none.astype(np.uint64)
    keys = _run_hashes(hashes, kind.gram)
    low = (np.uint64(1) << PLACE_BITS) - np.uint64(1)
    least = (keys & ~low) | np.arange(len(keys), dtype=np.uint64) & low
    span = 1
    while span * 2 <= grams:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if grams > span:
        least = np.minimum(least[:span - grams], least[grams - span:])
    ends = np.maximum(offsets[1:] - kind.length + 1, offsets[:-1])
    marks = np.zeros(len(hashes) + 1, np.int32)
    np.add.at(marks, offsets[:-1], 1)
    np.add.at(marks, ends, -1)
    starts = np.flatnonzero(np.cumsum(marks[:len(least)]) > 0)
    if not len(starts):
        return none, none, none, none, none.astype(np.uint64)
    anchors = (least[starts] & low).astype(np.int64)
    new = np.flatnonzero(np.append(True, (np.diff(anchors) != 0) | (np.diff(starts) != 1)))
    first, anchor = starts[new], anchors[new]
    return (np.searchsorted(offsets, first, "right") - 1, first, np.diff(np.append(new, len(starts))), anchor, keys[anchor])


def _key_filter(keys: DataFrame) -> np.ndarray:
    """A bit filter of distinct keys.

    Its size is fixed.  With more keys than it can tell apart it lets others
    pass too, which costs work but changes no result.
    """
    bits = (keys.select(F.shiftrightunsigned("key", 64 - FILTER_WORDS_LOG2).alias("word"),
                        F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {58 - FILTER_WORDS_LOG2}) & 63 as int))").alias("bit"))
            .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    out = np.zeros(1 << FILTER_WORDS_LOG2, np.uint64)
    out[bits["word"].to_numpy()] = bits["bits"].to_numpy().view(np.uint64)
    return out


def _repeated(keys: DataFrame) -> DataFrame:
    return keys.groupBy("key").count().where("count > 1").select("key")


def _all_keys(documents: DataFrame, kind: WindowKind) -> DataFrame:
    def emit(batches):
        for _, data, offsets in text_blocks(batches, size=SCAN_BYTES):
            hashes, _, places = kind.units(data, offsets)
            yield pa.RecordBatch.from_arrays([pa.array(find_passages(kind, hashes, places)[4].view(np.int64))], ["key"])

    return documents.select("text").mapInArrow(emit, "key long")


def _passes(found: np.ndarray, keys: np.ndarray) -> np.ndarray:
    words = found[(keys >> np.uint64(64 - FILTER_WORDS_LOG2)).astype(np.int64)]
    return words >> (keys >> np.uint64(58 - FILTER_WORDS_LOG2) & np.uint64(63)) & np.uint64(1) != 0


def add_text_key(documents: DataFrame) -> DataFrame:
    """``documents`` with a hash of ``text``, which tells apart texts that share a ``doc_id``."""
    return documents.withColumn("text_key", F.xxhash64("text"))


def _known_passages(documents: DataFrame, kind: WindowKind, keys: DataFrame) -> DataFrame:
    """``PLACES`` and ``text_key`` of the passages whose anchors are among ``keys``.

    ``first`` is the passage's first unit in its text, ``windows`` the number of
    windows that start there and after, ``back`` the anchor's place behind
    ``first``, and ``print`` a hash of the whole passage and ``back``.
    """
    known = documents.sparkSession.sparkContext.broadcast(_key_filter(keys))

    def emit(batches):
        for batch, data, offsets in text_blocks(batches, size=SCAN_BYTES):
            hashes, _, places = kind.units(data, offsets)
            passages = find_passages(kind, hashes, places)
            keep = _passes(known.value, passages[4])
            rows, first, windows, anchor, keys = (x[keep] for x in passages)
            found = _places(batch.column("doc_id").to_numpy(zero_copy_only=False)[rows], keys, hashes, first, windows,
                            anchor - first, places[rows], kind)
            yield found.append_column("text_key", batch.column("text_key").take(pa.array(rows)))

    return add_text_key(documents.select("doc_id", "text")).mapInArrow(emit, f"{PLACES}, text_key long")


def _contents(documents: DataFrame, kind: WindowKind, different: DataFrame) -> DataFrame:
    """The ``content`` of each ``key`` and ``print`` in ``different``, read from the document that stands there."""
    sources = different.select(F.col("print").bitwiseXOR(F.shiftleft("doc_id", int(SOURCE_SHIFT))).alias("key"))
    known = documents.sparkSession.sparkContext.broadcast(_key_filter(sources))

    def emit(batches):
        for batch, data, offsets in text_blocks(batches, size=SCAN_BYTES):
            hashes, stored, places = kind.units(data, offsets)
            rows, first, windows, anchor, keys = find_passages(kind, hashes, places)
            doc_ids = batch.column("doc_id").to_numpy(zero_copy_only=False)[rows]
            found = _places(doc_ids, keys, hashes, first, windows, anchor - first, places[rows], kind)
            prints = found.column("print").to_numpy().view(np.uint64)
            once = np.flatnonzero(_passes(known.value, prints ^ doc_ids.astype(np.int64).view(np.uint64) << SOURCE_SHIFT))
            once = once[np.unique(prints[once], return_index=True)[1]]
            yield _add_content(found.take(pa.array(once)), stored, first[once], kind).select(["key", "print", "content"])

    return (documents.select("doc_id", "text").mapInArrow(emit, "key long, print long, content binary")
            .groupBy("key", "print").agg(F.first("content").alias("content")))


def _places(doc_ids, keys, hashes, first, windows, back, base, kind) -> pa.RecordBatch:
    sums, factors = _prefix_sums(hashes)
    prints = _content_hash(sums, factors, first, first + windows + kind.length - 1) ^ mix(back.astype(np.uint64) + np.uint64(7))
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_ids, pa.int64()), pa.array(keys.view(np.int64)), pa.array(prints.view(np.int64)),
         pa.array(first - base, pa.int64()), pa.array(windows, pa.int64()), pa.array(back, pa.int64())],
        [c.split()[0] for c in PLACES.split(", ")])


def _add_content(places: pa.RecordBatch, stored: np.ndarray, first: np.ndarray, kind: WindowKind) -> pa.RecordBatch:
    raw, size = stored.tobytes(), stored.itemsize
    last = first + places.column("windows").to_numpy() + kind.length - 1
    return places.append_column("content", pa.array(
        [raw[a * size:b * size] for a, b in zip(first.tolist(), last.tolist())], pa.binary()))


def _cut_passages(passages: DataFrame, kind: WindowKind, reach: int) -> DataFrame:
    """Pieces of passages: windows whose anchors lie in the same stretch of ``reach`` places of the window.

    All windows of a piece share the text from the last one's start to the first
    one's end, whatever part of the stretch a text has; its hash is the new key.
    ``whole_key`` and ``whole_print`` name the passage, ``first`` is the piece's place in it.
    Pieces of one window have no ``content``.
    """
    def emit(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            contents = batch.column("content").to_pylist()
            stored = np.frombuffer(b"".join(contents), kind.dtype)
            base = np.cumsum([0, *(len(c) // stored.itemsize for c in contents[:-1])])
            windows, back = (batch.column(c).to_numpy() for c in ("windows", "back"))
            low = (back - windows + 1) // reach  # stretches of anchor places from the last window's to the first's
            count = back // reach - low + 1
            row = np.repeat(np.arange(len(back)), count)
            stretch = low[row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            anchor = base[row] + back[row]
            start = np.maximum(anchor - (stretch + 1) * reach + 1, base[row])
            end = np.minimum(anchor - stretch * reach, base[row] + windows[row] - 1)
            hashes = mix(stored.astype(np.uint64) + _STEP)
            sums, factors = _prefix_sums(hashes)
            keys = _content_hash(sums, factors, anchor - stretch * reach,
                                 anchor - (stretch + 1) * reach + 1 + kind.length) ^ mix(stretch.astype(np.uint64) + _STEP)
            pieces = _places(batch.column("doc_id").to_numpy()[row], keys, hashes, start, end - start + 1,
                             anchor - start, base[row], kind)
            pieces = (_add_content(pieces, stored, start, kind) if reach > 1
                      else pieces.append_column("content", pa.nulls(len(row), pa.binary())))
            for name, column in (("n", "n"), ("whole_key", "key"), ("whole_print", "print")):
                pieces = pieces.append_column(name, batch.column(column).take(pa.array(row)))
            yield pieces

    return passages.mapInArrow(emit, f"{PLACES}, content binary, n long, whole_key long, whole_print long")


def _different(passages: DataFrame, times: Column, *more: Column) -> DataFrame:
    """One row for each different passage, with its number of occurrences and smallest ``doc_id``.

    ``others`` is the number of different passages with the same key besides it.
    """
    return passages.groupBy("key", "print").agg(
        F.sum(times).alias("n"), F.min("doc_id").alias("doc_id"), F.min("windows").alias("windows"),
        F.min("back").alias("back"), *more).withColumn("others", F.count("*").over(Window.partitionBy("key")) - 1)


def _whole(kind: WindowKind) -> Column:
    return F.array(F.struct(F.lit(0).cast("long").alias("start"), (F.col("windows") + kind.length - 1).alias("end")))


def _repeats(passages: DataFrame, verdicts: DataFrame, kind: WindowKind) -> DataFrame:
    """``passages`` with the repeated ``ranges`` of each, counted from where its ``first`` counts."""
    found = F.when(F.col("doc_id") > F.col("earliest"), _whole(kind)).otherwise(F.col("ranges"))
    return passages.join(verdicts, ["key", "print"]).withColumn("ranges", F.transform(found, lambda r: F.struct(
        (F.col("first") + r["start"]).alias("start"), (F.col("first") + r["end"]).alias("end"))))


def _count_alone(different: DataFrame, kind: WindowKind, within: bool) -> DataFrame:
    """Verdicts on passages without others under their key."""
    return different.where("others = 0").select(
        "key", "print", F.col("doc_id").alias("earliest"),
        F.when(F.lit(within) & (F.col("n") > 1), _whole(kind)).otherwise(F.array().cast(RANGES)).alias("ranges"))


def _judge_all(different: DataFrame, kind: WindowKind, judge: Callable, within: bool, reach: int) -> DataFrame:
    """Verdicts on different passages: ``key``, ``print``, ``earliest`` document, and ``ranges`` that repeat in it.

    Those of a key are judged together, unless it has too many; these are cut
    into pieces of at most ``reach`` windows, then of one, and the verdicts on
    their pieces are put together.
    """
    def decide(group: pa.Table) -> pa.Table:
        rows = group.sort_by([("key", "ascending"), ("doc_id", "ascending")]).to_pylist()
        return pa.Table.from_batches([_judged(rows, judge, kind)])

    few = different.where((F.col("others") > 0) & (F.col("others") < MOST_DIFFERENT))
    many = different.where(F.col("others") >= MOST_DIFFERENT)
    size = few.agg(F.sum(F.length("content"))).first()[0] or 0
    verdicts = _count_alone(different, kind, within).union(
        few.select("key", "print", "content", "n", "doc_id")
        .groupBy(F.pmod("key", F.lit(1 + size // BLOCK_BYTES)))
        .applyInArrow(decide, f"key long, print long, earliest long, ranges {RANGES}"))
    if many.isEmpty():
        return verdicts
    pieces = reliable_checkpoint(_cut_passages(many, kind, reach))
    found = reliable_checkpoint(_different(pieces, F.col("n"), F.first("content").alias("content")))
    wholes = (_repeats(pieces, _judge_all(found, kind, judge, within, 1), kind).groupBy("whole_key", "whole_print")
              .agg(F.min("doc_id").alias("earliest"), F.flatten(F.collect_list("ranges")).alias("ranges")))
    return verdicts.union(wholes)


def repeated_ranges(documents: DataFrame, kind: WindowKind, judge: Callable, within: bool) -> DataFrame:
    """Ranges of units that repeated windows cover, as an array for each document that has any.

    Documents go by ``doc_id`` and ``text_key`` (see ``add_text_key``), since several may share an id.

    Passages with equal contents are judged once.  ``judge`` gets lists of
    contents, numbers of occurrences, smallest ``doc_id`` and keys of different
    passages, with all those of a key together, and returns one boolean array of
    windows for each: whether its first occurrence repeats.  All later
    occurrences repeat as a whole.  ``within`` tells whether the first occurrence
    of a passage that comes again repeats too.
    """
    spark = documents.sparkSession
    documents = documents.where("doc_id is not null")
    path = work_dir(spark, "passages")
    _known_passages(documents, kind, _repeated(_all_keys(documents, kind))).write.parquet(path)
    passages = spark.read.parquet(path)

    different = reliable_checkpoint(_different(passages, F.lit(1)))
    compared = different.where("others > 0")
    compared = reliable_checkpoint(compared.join(_contents(documents, kind, compared), ["key", "print"]))
    reach = math.isqrt(kind.length - kind.gram) + 1
    verdicts = _count_alone(different, kind, within).union(_judge_all(compared, kind, judge, within, reach))
    return (_repeats(passages, verdicts, kind).where(F.size("ranges") > 0)
            .groupBy("doc_id", "text_key").agg(F.flatten(F.collect_list("ranges")).alias("ranges")))


def _judged(rows: list[dict], judge: Callable, kind: WindowKind) -> pa.RecordBatch:
    contents = [np.frombuffer(r["content"], kind.dtype) for r in rows]
    flags = judge(contents, [r["n"] for r in rows], [r["doc_id"] for r in rows], [r["key"] for r in rows])
    ranges = []
    for flag in flags:
        edges = np.flatnonzero(np.diff(np.concatenate(([0], flag.astype(np.int8), [0]))))
        ranges.append([{"start": int(a), "end": int(b) + kind.length - 1} for a, b in zip(edges[::2], edges[1::2])])
    return pa.RecordBatch.from_arrays(
        [pa.array([r["key"] for r in rows]), pa.array([r["print"] for r in rows]), pa.array([r["doc_id"] for r in rows]),
         pa.array(ranges, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
        ["key", "print", "earliest", "ranges"])


def merge_ranges(ranges: list[dict] | None) -> list[tuple[int, int]]:
    """Sorted ranges without overlaps; ranges that touch become one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((r["start"], r["end"]) for r in ranges or []):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out
