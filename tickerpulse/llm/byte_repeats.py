"""Removal of long byte strings that a collection holds more than once.

Passages that may repeat (see ``passages``) are sorted by their suffixes in a
Burrows-Wheeler transform of many strings at once.  It grows column by column:
every round puts one more byte in front of a suffix of each string, and the
transform of the last round tells where the new suffixes belong (Bauer, Cox and
Rosone, 2013).  Neighbouring suffixes with a long enough common prefix are the
repeated strings.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.llm.passages import WindowKind, _content_hash, _prefix_sums, add_text_key, merge_ranges, repeated_ranges
from tickerpulse.llm.texts import mix

LENGTH = 200


def suffix_ranks(strings: list[np.ndarray]) -> list[np.ndarray]:
    """The rank of every suffix of every string (UTF-8 bytes) among all of them, by start.

    Equal suffixes of different strings rank in the order of the strings.
    """
    count = len(strings)
    lengths = np.array([len(s) for s in strings], np.int64)
    rounds = int(lengths.max(initial=0))
    # Column j holds the byte before the suffix of length j; 0 marks a string's start.
    columns = np.zeros((rounds + 1, count), np.uint8)
    for i, string in enumerate(strings):
        columns[:len(string), i] = string[::-1] + np.uint8(1)
    transform = columns[0].copy()
    waiting = np.ones(count, bool) & (lengths > 0)  # rows whose byte has no suffix yet
    owners = np.flatnonzero(waiting)  # their strings, in the order of the rows
    for length in range(1, rounds + 1):
        order = np.argsort(transform, kind="stable")
        ends = len(transform) - np.count_nonzero(transform)
        found = np.flatnonzero(waiting[order])
        rows = order[found]
        strings_now = owners[np.searchsorted(np.flatnonzero(waiting), rows)]
        places = found - ends + count
        new = np.zeros(len(transform) + len(places), bool)
        new[places] = True
        grown = np.empty(len(new), np.uint8)
        grown[places] = columns[length][strings_now]
        grown[~new] = transform
        transform = grown
        more = lengths[strings_now] > length
        waiting = np.zeros(len(new), bool)
        waiting[places[more]] = True
        owners = strings_now[more]
    order = np.argsort(transform, kind="stable")
    step = np.empty(len(order), np.int64)
    step[order] = np.arange(len(order)) - (len(transform) - np.count_nonzero(transform)) + count
    ranks = np.zeros((rounds + 1, count), np.int64)
    place = np.arange(count)
    for length in range(1, rounds + 1):
        active = lengths >= length
        place[active] = step[place[active]]
        ranks[length] = place
    return [ranks[len(s):0:-1, i] for i, s in enumerate(strings)]


def _window_hashes(strings: list[np.ndarray], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of the strings, one string after another, and each string's number of windows."""
    windows = np.array([max(len(s) - length + 1, 0) for s in strings])
    base = np.repeat(np.cumsum([0, *map(len, strings[:-1])]), windows)
    start = np.arange(len(base)) - np.repeat(np.cumsum(windows) - windows, windows) + base
    sums, factors = _prefix_sums(mix(np.arange(1, 257, dtype=np.uint64))[np.concatenate(strings)])
    return _content_hash(sums, factors, start, start + length), windows


def repeated_windows(strings: list[np.ndarray], times: list[int], length: int) -> list[np.ndarray]:
    """For each string, the starts of ``length`` bytes that occur at least twice in all strings.

    ``times`` says how often each string itself occurs.
    """
    prefix, windows = _window_hashes(strings, length)
    ranks = np.concatenate([r[:n] for r, n in zip(suffix_ranks(strings), windows)])
    order = np.argsort(ranks)
    group = np.append(0, np.cumsum(np.diff(prefix[order].view(np.int64)) != 0)) if len(order) else order
    total = np.bincount(group, weights=np.repeat(np.array(times, float), windows)[order])
    repeated = np.empty(len(ranks), bool)
    repeated[order] = total[group] >= 2
    return np.split(repeated, np.cumsum(windows)[:-1])


def repeated_passage_windows(contents: list[np.ndarray], times: list[int], length: int) -> list[np.ndarray]:
    """``repeated_windows`` of passages, of which only the parts that may be in another are sorted.

    A part reaches from the first to the last window whose hash comes again; the
    windows outside it repeat if the passage itself does.  Equal parts are sorted once.
    """
    flags = [np.full(max(len(c) - length + 1, 0), n > 1) for c, n in zip(contents, times)]
    hashes, windows = _window_hashes(contents, length)
    _, number, count = np.unique(hashes, return_inverse=True, return_counts=True)
    parts: dict[bytes, list[tuple[int, int]]] = {}
    for i, shared in enumerate(np.split(count[number] > 1, np.cumsum(windows)[:-1])):
        places = np.flatnonzero(shared)
        if len(places):
            parts.setdefault(contents[i][places[0]:places[-1] + length].tobytes(), []).append((i, int(places[0])))
    if parts:
        found = repeated_windows([np.frombuffer(p, np.uint8) for p in parts],
                                 [sum(times[i] for i, _ in where) for where in parts.values()], length)
        for flag, where in zip(found, parts.values()):
            for i, first in where:
                flags[i][first:first + len(flag)] = flag
    return flags


def remove_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``documents`` (``doc_id``, ``text``) as bytes without strings of ``length`` that also start elsewhere.

    Every copy is removed, the first one too, and copies within one text count.
    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs)
    and ``kept`` (the remaining bytes).  A null text counts as empty.  Rows with a
    null ``doc_id`` are searched like all others and keep their null.
    """
    kind = WindowKind(length, gram=64, words=False)
    judge = lambda contents, times, doc_ids, keys: repeated_passage_windows(contents, times, length)
    # Rows without an id go by their text: equal texts lose the same bytes.
    documents = documents.select("doc_id", "text", F.coalesce(
        "doc_id", F.when(F.col("text").isNotNull(), F.xxhash64("text"))).alias("place"))
    searched = documents.select(F.col("place").alias("doc_id"), "text")
    ranges = repeated_ranges(searched, kind, judge, within=True).withColumnRenamed("doc_id", "place")

    def remove(batches):
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "ranges"))):
                raw, at, kept = (text or "").encode(), 0, []
                spans = merge_ranges(found)
                for start, end in spans:
                    kept.append(raw[at:start])
                    at = end
                kept.append(raw[at:])
                rows.append((doc_id, len(raw), sum(b - a for a, b in spans), len(spans), b"".join(kept)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], k) for i, k in enumerate([pa.int64()] * 4 + [pa.binary()])],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (add_text_key(documents).join(ranges, ["place", "text_key"], "left")
            .mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def document_byte_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of each document that repeat in strings of 200, and a digest of the rest."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return remove_repeats(documents).selectExpr("doc_id", "n_bytes", "n_removed", "n_spans", "sha2(kept, 256) kept_sha256")
