"""SentencePiece ids of whole texts, for vocabularies that were built by merging.

A text starts as single characters.  An agenda holds all pairs of neighbouring
symbols that are a piece of the vocabulary; the pair with the best score is
merged first, the leftmost one among equals, and the new symbol brings new
pairs, until no pair is left.  Characters without a piece become bytes.

No piece reaches from one word into the next or from letters into other
characters, so these are merged on their own and the ids of recurring ones are kept.  Each new word's ids are checked against
the sentencepiece library, all words of a batch in one call.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from tickerpulse.llm.texts import text_blocks

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "\u2581"
KEPT_CHARACTERS = 4_000_000
# A superscript two counts as other, since vocabularies join it with punctuation.
WORDS = re.compile(f"{SPACE}*(?:[^\\W\\d_\u00b2]+|(?:(?![{SPACE}\n])[\\W\\d_\u00b2])+)|{SPACE}+|\n")


class PieceVocabulary:
    """Encodes texts to little-endian unsigned 32-bit ids, as bytes, and decodes them."""

    def __init__(self, path: str):
        self.library = SentencePieceProcessor(model_file=path)
        ids = range(self.library.get_piece_size())
        special = {i for i in ids if self.library.is_control(i) or self.library.is_unknown(i)}
        bytes_of = {i: int(self.library.id_to_piece(i)[3:5], 16) for i in ids if self.library.is_byte(i)}
        self.byte_ids = {b: i for i, b in bytes_of.items()}
        self.ids = {self.library.id_to_piece(i): i for i in ids if i not in special and i not in bytes_of}
        merged = [piece for piece in self.ids if len(piece) > 1]
        if any(WORDS.match(piece).end() < len(piece) for piece in merged):
            raise ValueError("the vocabulary has pieces that span words")
        # One number orders the agenda: rank of the score, place (added later) and size of the pair.
        ranks = {score: i for i, score in enumerate(sorted({-self.library.get_score(self.ids[p]) for p in merged}))}
        self.order = {p: ranks[-self.library.get_score(self.ids[p])] << 64 | len(p) for p in merged}
        self.surfaces = [b"" if self.library.is_control(i) else b" \xe2\x81\x87 " if i in special
                         else bytes([bytes_of[i]]) if i in bytes_of
                         else self.library.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        self.begin, self.end = (np.array([i], "<u4").tobytes() for i in (self.library.bos_id(), self.library.eos_id()))
        self.line_break = {"\n": np.array([self.byte_ids[10]], "<u4").tobytes()}
        self.words = dict(self.line_break)
        self.kept = 0

    def merge(self, word: str) -> list[int]:
        """The ids of one word, merged pair by pair."""
        count, order = len(word), self.order.get
        sizes = [1] * count  # of the symbol that starts here; 0 if none does
        before = list(range(-1, count - 1))
        agenda = [rank | i << 32 for i in range(count - 1) if (rank := order(word[i:i + 2]))]
        heapify(agenda)
        while agenda:
            top = heappop(agenda)
            i, size = top >> 32 & 0xFFFFFFFF, top & 0xFFFFFFFF
            right = i + sizes[i]
            if not sizes[i] or right >= count or sizes[i] + sizes[right] != size:
                continue  # one of the two was merged with another symbol
            sizes[i], sizes[right] = size, 0
            after, left = i + size, before[i]
            if after < count:
                before[after] = i
                if rank := order(word[i:after + sizes[after]]):
                    heappush(agenda, rank | i << 32)
            if left >= 0 and (rank := order(word[left:after])):
                heappush(agenda, rank | left << 32)
        out, i = [], 0
        while i < count:
            symbol = word[i:i + sizes[i]]
            known = self.ids.get(symbol)
            out += [known] if known is not None else [self.byte_ids[b] for b in symbol.encode()]
            i += sizes[i]
        return out

    def _learn(self, words: list[str]) -> None:
        """Merge new words and check their ids against the library's."""
        ids = [self.merge(word) for word in words]
        line = [self.byte_ids[10]]
        expected = self.library.encode("\n" + "\n".join(words).replace(SPACE, " "), num_threads=1)
        if expected != [self.ids[SPACE], *(i for own in ids for i in line + own)]:
            raise ValueError("the sentencepiece library gives other ids; is this a merge-type vocabulary?")
        self.words.update((word, np.array(own, "<u4").tobytes()) for word, own in zip(words, ids))

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """The ids of every text between the begin and the end id."""
        split = [WORDS.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if self.kept > KEPT_CHARACTERS:
            self.words, self.kept = dict(self.line_break), 0
        new = list({w for words in split for w in words}.difference(self.words))
        self.kept += sum(map(len, new))
        if new:
            self._learn(new)
        get = self.words.__getitem__
        return [b"".join([self.begin, *map(get, words), self.end]) for words in split]

    def decode(self, ids: bytes) -> str:
        """The text of ids that :meth:`encode` gave; the space before its first word goes."""
        raw = b"".join(map(self.surfaces.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return raw.removeprefix(b" ").decode("utf-8", "replace")


@lru_cache(maxsize=1)
def piece_vocabulary(path: str) -> PieceVocabulary:
    """The vocabulary of a model file, loaded once per Python worker."""
    return PieceVocabulary(path)


def encode_documents(documents: DataFrame, model: str) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit, as binary) of each text of ``documents``.

    A null text counts as empty and gives the begin and the end id alone.  Null
    ids and repeated rows are kept; other columns are left out.  ``model`` is a
    file that all executors can read.
    """
    def encode(batches):
        vocabulary = piece_vocabulary(model)
        for rows, data, offsets in text_blocks(batches, size=1 << 20):
            raw = data.tobytes()
            texts = [raw[a:b].decode() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").cast(pa.int64()), pa.array(vocabulary.encode(texts), pa.binary())], ["doc_id", "ids"])

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, model: str) -> DataFrame:
    """The rows of :func:`encode_documents` with the ``text`` that their ids stand for."""
    def decode(batches):
        vocabulary = piece_vocabulary(model)
        for batch in batches:
            texts = [vocabulary.decode(ids) for ids in batch.column("ids").to_pylist()]
            yield batch.append_column("text", pa.array(texts, pa.string()))

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, text string")


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Number of ids of each document, and digests of its ids and of the text decoded from them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    encoded = encode_documents(spark.read.parquet(f"{root}/documents.parquet"), model)
    return decode_documents(encoded, model).selectExpr(
        "doc_id", "length(ids) div 4 n_tokens", "sha2(ids, 256) ids_sha256", "sha2(text, 256) decoded_sha256")
