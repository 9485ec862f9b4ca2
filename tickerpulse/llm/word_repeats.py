"""Removal of long word sequences that an earlier document already has.

Reference texts are held in suffix automata, one for each shard of passages
with a common anchor (see ``passages``).  A passage streams through the
automaton of all earlier documents' passages, which tells for each word the
longest sequence ending there that one of them holds (matching statistics);
stretches of at least the window's length are removed.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickerpulse.llm.passages import WindowKind, add_text_key, merge_ranges, repeated_ranges

LENGTH = 50


class SuffixAutomaton:
    """Recognises every part of the sequences added to it."""

    def __init__(self):
        self.moves: list[dict[int, int]] = [{}]
        self.links, self.lengths = [-1], [0]

    def _state(self, moves: dict[int, int], link: int, length: int) -> int:
        self.moves.append(moves)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.moves) - 1

    def _split(self, state: int, symbol: int, target: int) -> int:
        """A copy of ``target`` for the shorter sequences that reach it from ``state``."""
        copy = self._state(dict(self.moves[target]), self.links[target], self.lengths[state] + 1)
        while state >= 0 and self.moves[state].get(symbol) == target:
            self.moves[state][symbol] = copy
            state = self.links[state]
        self.links[target] = copy
        return copy

    def add(self, sequence: list[int]) -> None:
        last = 0
        for symbol in sequence:
            state, target = last, self.moves[last].get(symbol)
            if target is not None:
                same = self.lengths[target] == self.lengths[last] + 1
                last = target if same else self._split(last, symbol, target)
                continue
            last = self._state({}, 0, self.lengths[last] + 1)
            while state >= 0 and symbol not in self.moves[state]:
                self.moves[state][symbol] = last
                state = self.links[state]
            if state >= 0:
                target = self.moves[state][symbol]
                same = self.lengths[target] == self.lengths[state] + 1
                self.links[last] = target if same else self._split(state, symbol, target)

    def matches(self, sequence: list[int]) -> list[int]:
        """For each place, the length of the longest known sequence that ends there."""
        out, state, length = [], 0, 0
        for symbol in sequence:
            while state and symbol not in self.moves[state]:
                state = self.links[state]
                length = self.lengths[state]
            if symbol in self.moves[state]:
                state, length = self.moves[state][symbol], length + 1
            out.append(length)
        return out


def earlier_windows(contents: list[np.ndarray], doc_ids: list[int], keys: list[int], length: int) -> list[np.ndarray]:
    """For each passage, the starts of ``length`` words that a passage of a smaller ``doc_id`` holds.

    Passages come by key and ``doc_id``; each key has an automaton of its own.
    """
    flags = [np.zeros(max(len(c) - length + 1, 0), bool) for c in contents]
    for _, shard in groupby(range(len(keys)), keys.__getitem__):
        shard = list(shard)
        if len(shard) == 1:
            continue  # no other text to compare with
        known = SuffixAutomaton()
        for number, (_, same) in enumerate(groupby(shard, doc_ids.__getitem__)):
            same = [(i, contents[i].tolist()) for i in same]
            for i, words in same if number else ():
                flags[i] = np.array(known.matches(words)[length - 1:]) >= length
            for _, words in same:
                known.add(words)
    return flags


def remove_earlier_text(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``documents`` without words of ``length``-word windows that also start in a document with a smaller id.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the remaining
    words joined by single spaces.  The smallest document keeps its copy; a
    window that repeats within one document only stays.  A null text has no words.  A row with a null ``doc_id`` has no
    place in the order: it keeps all its words and removes none from others.  Rows
    that share a ``doc_id`` are judged by their own texts and remove nothing from each other.
    """
    kind = WindowKind(length, gram=16, words=True)
    judge = lambda contents, times, doc_ids, keys: earlier_windows(contents, doc_ids, keys, length)
    ranges = repeated_ranges(documents, kind, judge, within=False)

    def remove(batches):
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "ranges"))):
                words = (text or "").encode().split()
                spans = merge_ranges(found)
                kept = list(words)
                for start, end in reversed(spans):
                    del kept[start:end]
                rows.append((doc_id, len(words), len(words) - len(kept), b" ".join(kept).decode()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], k) for i, k in enumerate([pa.int64()] * 3 + [pa.string()])],
                ["doc_id", "n_words", "n_removed", "kept"])

    return (add_text_key(documents.select("doc_id", "text")).join(ranges, ["doc_id", "text_key"], "left")
            .mapInArrow(remove, "doc_id long, n_words long, n_removed long, kept string"))


def document_word_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that repeat an earlier one in runs of 50, and a digest of the rest."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return remove_earlier_text(documents).selectExpr("doc_id", "n_words", "n_removed", "sha2(kept, 256) kept_sha256")
