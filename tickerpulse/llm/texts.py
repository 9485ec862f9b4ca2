"""Word and byte arrays over Arrow text columns.

Tasks receive texts as Arrow batches.  The functions here view a batch as one
UTF-8 byte array with document offsets, find its words and hash them in numpy,
so no Python loop runs over words.  A word is a run of characters other than
the ASCII white space ``\\x20\\x09-\\x0D``; on UTF-8 bytes the rule is the same.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_SPACES = [9, 10, 11, 12, 13, 32]
_IS_WORD = ~np.isin(np.arange(256), _SPACES)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on all input bits."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_BYTE_VALUE[_SPACES] = 0


def powers(n: int, base: np.uint64 = _BASE) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    out = np.full(max(n, 1), base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
                size: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut Arrow batches into runs of rows with about ``size`` bytes of text.

    Yields the rows, their texts as one byte array, and the offsets of each
    text in it.  A null text counts as empty; a longer text stands alone.
    """
    for batch in batches:
        if batch.num_rows == 0:
            continue
        texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
            yield (batch.slice(first, last - first), data[offsets[first]:offsets[last]],
                   offsets[first:last + 1] - offsets[first])
            first = last


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the row of the text that holds it."""
    inside = _IS_WORD[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(offsets, starts, "right") - 1


def hash_words(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word that begins at ``starts`` (as ``find_words`` gives them)."""
    if not len(starts):
        return np.empty(0, np.uint64)
    first = starts[0]
    spans = np.diff(np.append(starts, len(data)))
    place = np.arange(len(data) - first) - np.repeat(starts - first, spans)
    values = _BYTE_VALUE[data[first:]]
    values *= powers(int(spans.max()))[place]
    return mix(np.add.reduceat(values, starts - first))


def hash_runs(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` consecutive values; run i starts at value i."""
    count = max(len(words) - n + 1, 0)
    out = np.zeros(count, np.uint64)
    for k in range(n):
        out *= _BASE
        out += words[k:k + count]
    return mix(out)
