"""Detection and removal of text that repeats itself again and again.

A run is a stretch of consecutive words with a period: words that far apart are
identical.  Words are appended one by one to a suffix automaton.  Its suffix
links form a tree, whose path from the newest prefix to the root holds all
strings that end there.  A link-cut tree keeps that path in segments of strings
with one last occurrence.  If the longest string of a segment is at least as
long as the distance to its last occurrence, the two copies touch: the text
ends in a square, and the string reaches back to where its run began.

Only stretches in which enough word sequences soon come again are appended; no
other stretch can hold a run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.llm.texts import find_words, hash_runs, hash_words, mix, text_blocks
from tickerpulse.llm.word_repeats import SuffixAutomaton

SHORTEST = 6
REPEATS = 4
LONG_PERIOD = 8  # from here on sequences of GRAM words are compared, below it single words
GRAM = 4

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class LastOccurrences:
    """The paths of a suffix-link tree, in segments whose strings last ended at one place.

    Each segment is a splay tree ordered by string length; its root knows the place.
    """

    def __init__(self, links: list[int], lengths: list[int]):
        self.lengths = lengths
        self.up = list(links)
        self.shorter = [-1] * len(links)
        self.longer = [-1] * len(links)
        self.place = [-1] * len(links)

    def _is_root(self, x: int) -> bool:
        p = self.up[x]
        return p < 0 or (self.shorter[p] != x and self.longer[p] != x)

    def _rotate(self, x: int) -> None:
        """Put ``x`` above its parent."""
        up, shorter, longer = self.up, self.shorter, self.longer
        p = up[x]
        g = up[p]
        if shorter[p] == x:
            moved = shorter[p] = longer[x]
            longer[x] = p
        else:
            moved = longer[p] = shorter[x]
            shorter[x] = p
        if moved >= 0:
            up[moved] = p
        up[p], up[x] = x, g
        if g >= 0 and shorter[g] == p:
            shorter[g] = x
        elif g >= 0 and longer[g] == p:
            longer[g] = x
        else:
            self.place[x] = self.place[p]

    def _splay(self, x: int) -> None:
        """Make ``x`` the root of its segment."""
        while not self._is_root(x):
            p = self.up[x]
            if not self._is_root(p):
                g = self.up[p]
                self._rotate(p if (self.shorter[g] == p) == (self.shorter[p] == x) else x)
            self._rotate(x)

    def append(self, state: int, end: int) -> list[tuple[int, int]]:
        """Recolour the path from ``state`` to the root: all its strings now end at ``end``.

        Returns the last occurrence of each segment met before, and the length of
        the longest string of the path that had it.
        """
        found, below = [], -1
        while state >= 0:
            self._splay(state)
            place = self.place[state]
            if place >= 0:
                found.append((place, self.lengths[state]))
            if self.longer[state] >= 0:
                self.place[self.longer[state]] = place
            self.longer[state] = below
            below, state = state, self.up[state]
        self.place[below] = end
        return found


def squares_to_runs(words: list[int]) -> dict[tuple[int, int], int]:
    """Every run of ``words`` that holds its period twice: its start and smallest period, and its end."""
    automaton = SuffixAutomaton()
    automaton.add(words)
    paths = LastOccurrences(automaton.links, automaton.lengths)
    runs: dict[tuple[int, int], int] = {}
    state = 0
    for end, word in enumerate(words, 1):
        state = automaton.moves[state][word]
        for last, length in paths.append(state, end):
            period = end - last
            if length >= period:
                runs[last - length, period] = end
    return runs


def recurring_stretches(words: np.ndarray, repeats: int) -> list[tuple[int, int]]:
    """Stretches of hashed ``words`` outside which no run has its period ``repeats`` times.

    In a run, all but the last words come again one period later, so many
    neighbouring places have a next occurrence within reach.  Periods are
    searched by size, doubling the reach each time.
    """
    edges = []
    for gram, reaches in ((1, [1, 2, LONG_PERIOD // 2]),
                          (GRAM, [LONG_PERIOD << k for k in range(max(len(words), 1).bit_length())])):
        grams = hash_runs(words, gram)
        order = np.argsort(grams, kind="stable")
        same = np.flatnonzero(grams[order[1:]] == grams[order[:-1]])
        places = order[same]
        distances = order[same + 1] - places
        for reach in reaches:
            near = np.sort(places[distances <= reach])
            if not len(near):
                continue
            breaks = np.flatnonzero(np.diff(near) != 1)
            first, last = near[np.append(0, breaks + 1)], near[np.append(breaks, len(near) - 1)]
            enough = last - first + 1 >= (repeats - 1) * (reach // 2 + 1) - gram + 1
            edges += zip(first[enough].tolist(), (last[enough] + gram + reach).tolist())
    stretches: list[tuple[int, int]] = []
    for start, end in sorted(edges):
        if stretches and start < stretches[-1][1]:
            stretches[-1] = stretches[-1][0], max(stretches[-1][1], end)
        else:
            stretches.append((start, end))
    return stretches


def collapse_runs(documents: DataFrame, shortest: int = SHORTEST, repeats: int = REPEATS) -> DataFrame:
    """Find the runs of each text of ``documents`` (``doc_id``, ``text``) and keep each run's first period only.

    A run has at least ``shortest`` words and its smallest period at least
    ``repeats`` (2 or more) times, and no neighbouring word continues it.  Returns
    ``doc_id``, ``runs`` (word number of the start, length and period, by start
    and period) and ``collapsed``: the words that no run holds after its first
    period, joined by single spaces.  A null or blank text has no words, no runs
    and an empty ``collapsed``.  Repeated rows and rows with a null ``doc_id`` are
    treated like all others, and other columns are left out.  Memory grows with
    the longest repetitive stretch of one text, about 1 KB a word.
    """
    if repeats < 2:
        raise ValueError("a run repeats at least twice")

    def search(batches):
        for rows, data, offsets in text_blocks(batches):
            starts, ends, owners = find_words(data, offsets)
            # Words of different texts never match.
            words = hash_words(data, starts) ^ mix(owners.astype(np.uint64) + np.uint64(1))
            bounds = np.searchsorted(owners, np.arange(len(offsets)))
            found: list[list[dict]] = [[] for _ in range(rows.num_rows)]
            dropped = np.zeros(len(words) + 1, np.int64)
            for first, last in recurring_stretches(words, repeats):
                for (start, period), end in squares_to_runs(words[first:last].tolist()).items():
                    length = end - start
                    if length >= max(shortest, repeats * period):
                        start += first
                        owner = owners[start]
                        found[owner].append({"start": start - bounds[owner], "length": length, "period": period})
                        dropped[start + period] += 1
                        dropped[start + length] -= 1
            kept = np.cumsum(dropped[:-1]) == 0
            raw = data.tobytes()
            texts = []
            for i, runs in enumerate(found):
                runs.sort(key=lambda r: (r["start"], r["period"]))
                own = raw[offsets[i]:offsets[i + 1]].split()
                if runs:
                    own = [w for w, keep in zip(own, kept[bounds[i]:bounds[i + 1]].tolist()) if keep]
                texts.append(b" ".join(own).decode())
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").cast(pa.int64()), pa.array(found, pa.list_(RUN)), pa.array(texts, pa.string())],
                ["doc_id", "runs", "collapsed"])

    return documents.select("doc_id", "text").mapInArrow(
        search, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_digests(documents: DataFrame) -> DataFrame:
    """Per document, its number of runs, the run that repeats most, and digests of all runs and of the collapsed text.

    Of runs that repeat equally often, the one with the smallest start counts,
    then the one with the smallest period; without runs its columns are null.
    """
    top = F.expr("""array_sort(runs, (a, b) -> CASE
        WHEN a.length * b.period != b.length * a.period THEN int(sign(b.length * a.period - a.length * b.period))
        WHEN a.start != b.start THEN int(sign(a.start - b.start))
        ELSE int(sign(a.period - b.period)) END)[0]""")
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r.start, r.length, r.period))
    return (collapse_runs(documents)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"),
                    F.when(F.size("runs") > 0, top).alias("top"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256"))
            .select("doc_id", "n_runs", "top.start", "top.length", "top.period",
                    F.expr("1000 * top.length div top.period").alias("exponent_milli"),
                    "runs_sha256", "collapsed_sha256"))
