"""Packing documents into training sequences along a space-filling curve.

Each document's token ids are hashed into a vector and projected to a few
dimensions; the place of that point on a Hilbert curve is its key.  Documents
close on the curve use similar tokens.  A range sort by key lays all documents
in that order, and each task cuts its stretch of tokens into full sequences, so
a sequence holds neighbours.  What remains at the end of a stretch goes to
sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tickerpulse.llm.texts import mix, text_blocks
from tickerpulse.llm.tokens import byte_tokenizer
from tickerpulse.session import work_dir

SEQUENCE = 2048
END_OF_TEXT = 1
DIMENSIONS = 4
BITS = 10
VOCABULARY_FILE = "byte_bpe_50k.json"


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place of each point on the Hilbert curve (Skilling, 2004).

    ``points`` has one row per point and one column per dimension, each from 0
    to 2**bits - 1; all places of the curve are visited once, each next to the last.
    """
    x = points.astype(np.int64).T.copy()
    n = len(x)
    q = 1 << (bits - 1)
    while q > 1:
        for i in range(n):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(high, q - 1, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        turn ^= np.where(x[-1] & q, q - 1, 0)
        q >>= 1
    x ^= turn
    key = np.zeros(x.shape[1], np.int64)
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[i] >> b) & 1
    return key


def _directions() -> np.ndarray:
    """For each possible id, a fixed value in each dimension, spread evenly from -1 to 1."""
    values = mix(np.arange(1, DIMENSIONS * (1 << 16) + 1, dtype=np.uint64))
    return (values >> np.uint64(11)).reshape(-1, DIMENSIONS) / float(1 << 52) - 1


def curve_keys(ids: list[np.ndarray]) -> np.ndarray:
    """Hilbert keys of documents' token ids.

    The sum of the ids' directions has a length of about the square root of
    their number; divided by it, points of short and long texts spread alike.
    """
    if not ids:
        return np.empty(0, np.int64)
    directions = _DIRECTIONS
    points = np.array([directions[x].sum(axis=0) / np.sqrt(len(x)) for x in ids])
    cells = ((np.tanh(points / 4) + 1) / 2 * (1 << BITS)).astype(np.int64)
    return hilbert_keys(np.clip(cells, 0, (1 << BITS) - 1))


_DIRECTIONS = _directions()


def tokenize(documents: DataFrame, vocabulary: str, path: str) -> DataFrame:
    """Write each document's curve key and token ids, closed by the end id, under ``path``.

    Columns: ``doc_id``, ``curve``, ``ids`` (compressed) and ``tokens``.  The ids
    are written once, since the range sort reads its input twice.
    """
    def encode(batches):
        tokenizer = byte_tokenizer(vocabulary)
        end = np.array([END_OF_TEXT], "<u2").tobytes()
        codec = pa.Codec("zstd", 1)
        for rows, data, offsets in text_blocks(batches, size=1 << 20):
            raw = data.tobytes()
            texts = [raw[a:b].decode() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            ids = [x + end for x in tokenizer.encode(texts)]
            keys = curve_keys([np.frombuffer(x, "<u2") for x in ids])
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").cast(pa.int64()), pa.array(keys), pa.array([len(x) // 2 for x in ids], pa.int64()),
                 pa.array([codec.compress(x, asbytes=True) for x in ids], pa.binary())],
                ["doc_id", "curve", "tokens", "ids"])

    (documents.select("doc_id", "text")
     .mapInArrow(encode, "doc_id long, curve long, tokens long, ids binary").write.parquet(path))
    return documents.sparkSession.read.parquet(path)


def cut_lengths(tokens: int, sequence: int = SEQUENCE) -> list[int]:
    """Lengths of the last sequences for fewer than ``sequence`` tokens: powers of two, largest first."""
    return [1 << b for b in range(sequence.bit_length() - 1, -1, -1) if tokens >> b & 1]


def pack(tokenized: DataFrame, sequence: int = SEQUENCE) -> DataFrame:
    """Cut documents in curve order into sequences; one row per piece of a document.

    Columns: ``doc_id``, ``start`` (ids of the document before the piece),
    ``length``, ``ids`` (little-endian unsigned 16-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (the piece's place in its sequence).
    Sequences are full but for those at the end of a task's stretch, whose
    lengths are powers of two.  Documents with equal keys follow by id, and
    very common keys are divided among tasks by id.
    """
    def cut(batches):
        number = TaskContext.get().partitionId() << 32
        codec = pa.Codec("zstd")
        fields = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        make = lambda pieces: pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(zip(*pieces), kinds)], fields)
        # Pieces of the sequence being filled wait until it is full or the stretch ends.
        filling, filled = [], 0
        for batch in batches:
            out = []
            for doc_id, tokens, packed in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "tokens", "ids"))):
                ids, start = codec.decompress(packed, decompressed_size=2 * tokens, asbytes=True), 0
                while start < tokens:
                    length = min(tokens - start, sequence - filled)
                    filling.append((doc_id, start, length, ids[2 * start:2 * (start + length)], tokens, number, filled))
                    start, filled = start + length, filled + length
                    if filled == sequence:
                        out += filling
                        filling, filled, number = [], 0, number + 1
            if out:
                yield make(out)
        out = []
        for room in cut_lengths(filled, sequence):
            used = 0
            while used < room:
                doc_id, start, length, ids, tokens, _, _ = filling.pop(0)
                take = min(length, room - used)
                out.append((doc_id, start, take, ids[:2 * take], tokens, number, used))
                if take < length:
                    filling.insert(0, (doc_id, start + take, length - take, ids[2 * take:], tokens, 0, 0))
                used += take
            number += 1
        if out:
            yield make(out)

    spark = tokenized.sparkSession
    stretches = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (tokenized.repartitionByRange(stretches, "curve", "doc_id").sortWithinPartitions("curve", "doc_id")
            .mapInArrow(cut, "doc_id long, start long, length long, ids binary, doc_tokens long, "
                             "sequence_id long, offset long"))


def pack_documents(documents: DataFrame, vocabulary: str | None = None, sequence: int = SEQUENCE) -> DataFrame:
    """Tokenize and pack ``documents`` (``doc_id``, ``text``); see :func:`pack`.

    A null text counts as empty and gives the end id alone.  Repeated rows are
    packed as often as they occur.  ``vocabulary`` is a tokenizer file that all
    executors can read; by default it is looked up in ``TOKENIZER_DIR``.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return pack(tokenize(documents, vocabulary, work_dir(documents.sparkSession, "tokens")), sequence)


def piece_checksums(pieces: DataFrame) -> DataFrame:
    """Packed pieces with the CRC-32 of their ids, as unsigned 32-bit numbers, in place of the ids."""
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def digest(batches):
        for batch in batches:
            sums = [zlib.crc32(np.frombuffer(x, "<u2").astype("<u4").tobytes()) for x in batch.column("ids").to_pylist()]
            columns = {**dict(zip(batch.schema.names, batch.columns)), "ids_crc32": pa.array(sums, pa.int64())}
            yield pa.RecordBatch.from_arrays([columns[n] for n in names], names)

    return pieces.mapInArrow(digest, ", ".join(f"{n} long" for n in names))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pieces of all documents in training sequences of at most 2048 tokens."""
    return piece_checksums(pack_documents(spark.read.parquet(f"{root}/documents.parquet")))
