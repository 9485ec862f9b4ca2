"""Quality rules: counts over whole texts, and character n-gram perplexity bands.

The language model is an interpolated modified Kneser-Ney model of order four
over characters as they are: letters keep their case, and each digit, mark and
letter of any script is one of its own.  Spark counts the texts that have each
n-gram, so that junk can't make itself likely by repetition; the smoothed probabilities are kept in arrays sorted by n-gram code, which grow
with the number of different n-grams.  A character is a UTF-16 unit, so that
four of them fill a 64-bit code; the few characters beyond 16 bits count as two.

Text that reads unlike its language has a high perplexity, and text that
repeats itself a low one.  Each language has its own band, which holds nearly
all of its documents labelled good, and documents outside are rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.llm.texts import find_words, hash_runs, hash_words, mix, text_blocks
from tickerpulse.llm.toxicity import held_out
from tickerpulse.session import work_dir

ORDER = 4
CHARACTER_BITS = np.uint64(16)
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
GOOD_LOST = 0.01  # share of good documents beyond either end of a band
LEAST_LABELS = 100  # good documents that set a language's band
BAND_WIDTH = 2.0  # with fewer of them: quartile distances beyond the quartiles

_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_WORD_START = np.array([b not in b" \t\n\r\x0b\x0c" and b & 0xC0 != 0x80 for b in range(256)])


def characters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The characters of UTF-8 texts, and the offsets of the texts in them."""
    raw = data.tobytes()
    texts = [raw[first:last].decode(errors="surrogateescape").encode("utf-16-le", "surrogatepass")
             for first, last in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
    return np.frombuffer(b"".join(texts), "<u2"), np.cumsum([0, *(len(t) // 2 for t in texts)])


def ngram_codes(units: np.ndarray) -> np.ndarray:
    """The code of the n-gram that starts at each character."""
    count = max(len(units) - ORDER + 1, 0)
    codes = np.zeros(count, np.uint64)
    for k in range(ORDER):
        codes <<= CHARACTER_BITS
        codes |= units[k:k + count]
    return codes


def _text_ranges(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last n-gram (exclusive) of each text; n-grams across texts belong to none."""
    return offsets[:-1], np.maximum(offsets[1:] - ORDER + 1, offsets[:-1])


def count_ngrams(documents: DataFrame) -> DataFrame:
    """All n-grams in ``text`` and the number of texts that have each: ``code``, ``n``."""
    def count(batches):
        for _, data, offsets in text_blocks(batches):
            units, offsets = characters(data, offsets)
            codes = ngram_codes(units)
            texts = [np.unique(codes[first:last]) for first, last in zip(*_text_ranges(offsets))]
            found, n = np.unique(np.concatenate(texts), return_counts=True)
            for k in range(0, len(found), 100_000):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[k:k + 100_000].view(np.int64)), pa.array(n[k:k + 100_000], pa.int64())], ["code", "n"])

    return (documents.select("text").mapInArrow(count, "code long, n long")
            .groupBy("code").agg(F.sum("n").alias("n")))


def _find(known: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``codes`` stand in the sorted array ``known``, and whether they do."""
    place = np.zeros(len(codes), np.int32)
    if len(codes) > len(known):  # a hash table finds most of them faster
        bits = len(known).bit_length() + 2
        slot = lambda x: (x * _SPREAD >> np.uint64(64 - bits)).view(np.int64)
        table = np.zeros(1 << bits, np.int32)
        table[slot(known)] = np.arange(len(known))
        place = table[slot(codes)]
    rest = np.flatnonzero(known[place] != codes)
    place[rest] = np.minimum(np.searchsorted(known, codes[rest]), len(known) - 1)
    return place, known[place] == codes


def _ending(order: int) -> np.uint64:
    """Mask of the last ``order`` characters of a code."""
    return np.uint64((1 << order * int(CHARACTER_BITS)) - 1)


@dataclass
class Level:
    """Log-probabilities of the seen n-grams of one order, and what each context leaves to all others."""

    codes: np.ndarray
    seen: np.ndarray
    contexts: np.ndarray
    back_off: np.ndarray


@dataclass
class NgramModel:
    """Levels from single characters up to the longest n-grams; codes and contexts are sorted."""

    levels: list[Level]

    def log_probabilities(self, codes: np.ndarray) -> np.ndarray:
        """Of the last character of each n-gram after those before it."""
        out = np.zeros(len(codes))
        rest = np.arange(len(codes))
        for order in range(len(self.levels), 0, -1):
            level = self.levels[order - 1]
            if not len(level.codes) or not len(rest):
                break
            place, found = _find(level.codes, codes)
            out[rest[found]] += level.seen[place[found]]
            rest, codes = rest[~found], codes[~found]
            place, found = _find(level.contexts, codes >> CHARACTER_BITS)
            out[rest[found]] += level.back_off[place[found]]
            codes = codes & _ending(order - 1)
        out[rest] -= np.log(2.0) * int(CHARACTER_BITS)  # any character at all
        return out


def _discounts(counts: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts of 0, 1, 2, and 3 or more."""
    n1, n2, n3, n4 = (max(int((counts == k).sum()), 1) for k in (1, 2, 3, 4))
    share = n1 / (n1 + 2 * n2)
    found = [1 - 2 * share * n2 / n1, 2 - 3 * share * n3 / n2, 3 - 4 * share * n4 / n3]
    return np.array([0.0, *(min(max(d, 0.05), k) for d, k in zip(found, (0.95, 1.9, 2.8)))])


def smooth(codes: np.ndarray, counts: np.ndarray) -> NgramModel:
    """Interpolated modified Kneser-Ney probabilities from sorted n-gram counts."""
    counted = [(codes, counts)]
    for order in range(ORDER - 1, 0, -1):  # shorter n-grams count the different characters before them
        counted.append(np.unique(counted[-1][0] & _ending(order), return_counts=True))
    shorter, lower = np.zeros(1, np.uint64), np.array([0.5 ** int(CHARACTER_BITS)])
    levels = []
    for order, (keys, n) in enumerate(reversed(counted), 1):
        cut = _discounts(n)[np.minimum(n, 3)]
        contexts, context = np.unique(keys >> CHARACTER_BITS, return_inverse=True)
        total = np.bincount(context, weights=n)
        left = np.bincount(context, weights=cut) / total
        lower = (n - cut) / total[context] + left[context] * lower[np.searchsorted(shorter, keys & _ending(order - 1))]
        shorter = keys
        levels.append(Level(keys, np.log(lower).astype(np.float32), contexts, np.log(left).astype(np.float32)))
    return NgramModel(levels)


def train(documents: DataFrame) -> NgramModel:
    """A model of all texts of ``documents``."""
    counts = count_ngrams(documents).toArrow()
    codes, n = counts["code"].to_numpy().view(np.uint64), counts["n"].to_numpy()
    order = np.argsort(codes)
    return smooth(codes[order], n[order])


def text_counts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Words, their characters, symbols, repeated lines and words in repeated runs of each text."""
    per_text = lambda flags: np.diff(np.append(0, np.cumsum(flags))[offsets])
    starts, _, rows = find_words(data, offsets)
    texts = len(offsets) - 1
    runs = hash_runs(hash_words(data, starts), 3)
    whole = rows[:len(runs)] == rows[2:] if len(runs) else np.empty(0, bool)
    place = np.flatnonzero(whole)
    _, group, size = np.unique(runs[place] ^ mix(rows[place].astype(np.uint64) + np.uint64(1)),
                               return_inverse=True, return_counts=True)
    repeated = np.zeros(len(starts), bool)
    for k in range(3):
        repeated[place[size[group] > 1] + k] = True
    lines = np.zeros(texts, np.int64)
    raw = data.tobytes()
    for i, (first, last) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        found = [x for x in raw[first:last].split(b"\n") if x.strip()]
        lines[i] = len(found) - len(set(found))
    return {"n_words": np.bincount(rows, minlength=texts), "word_chars": per_text(_WORD_START[data]),
            "n_symbols": per_text(_SYMBOL[data]), "n_dup_lines": lines,
            "n_repeat_words": np.bincount(rows[repeated], minlength=texts)}


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measure(documents: DataFrame, model: NgramModel) -> DataFrame:
    """``doc_id`` and ``lang`` with the text's counts and ``log_perplexity`` (null below one n-gram)."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for rows, data, offsets in text_blocks(batches):
            counts = text_counts(data, offsets)
            units, offsets = characters(data, offsets)
            first, last = _text_ranges(offsets)
            sums = np.append(0.0, np.cumsum(shared.value.log_probabilities(ngram_codes(units))))
            last = np.minimum(last, len(sums) - 1)
            first = np.minimum(first, last)
            grams = last - first
            value = (sums[first] - sums[last]) / np.maximum(grams, 1)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("lang"), *[pa.array(counts[c], pa.int64()) for c in COUNTS],
                 pa.array(value, pa.float64(), mask=grams == 0)],
                ["doc_id", "lang", *COUNTS, "log_perplexity"])

    return documents.select("doc_id", "lang", "text").mapInArrow(
        score, "doc_id long, lang string, " + "".join(f"{c} long, " for c in COUNTS) + "log_perplexity double")


def perplexity_bands(measured: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Lowest and highest accepted ``log_perplexity`` of each language (``band_lang``).

    A band leaves out the share ``GOOD_LOST`` of the documents that ``labels``
    (``doc_id``, ``quality``) calls good at either end, so junk can't widen it.
    A language with few labels gets one from the quartiles of all its documents.
    Documents that fail the base rules don't shape the bands.
    """
    passed = measured.where(~F.col("base_failed"))
    if labels is None:
        passed = passed.withColumn("good", F.lit(False))
    else:
        passed = passed.join(labels.groupBy("doc_id").agg((F.min("quality") == 1).alias("good")), "doc_id", "left")
    spread = passed.groupBy(F.col("lang").alias("band_lang")).agg(
        F.percentile_approx("log_perplexity", [0.25, 0.75], 1000).alias("_all"),
        F.percentile_approx(F.when(F.col("good"), F.col("log_perplexity")), [GOOD_LOST, 1 - GOOD_LOST], 10000).alias("_good"),
        F.count_if("good").alias("_labels"))
    reach = (F.col("_all")[1] - F.col("_all")[0]) * BAND_WIDTH
    end = lambda i, other: F.when(F.col("_labels") >= LEAST_LABELS, F.col("_good")[i]).otherwise(other)
    return spread.select("band_lang", end(0, F.col("_all")[0] - reach).alias("lowest"),
                         end(1, F.col("_all")[1] + reach).alias("highest"))


def judge_quality(documents: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Counts, base rules and perplexity verdict of each document.

    ``base_failed``: fewer than 50 words, or over half of them in three-word
    runs that the text repeats.  ``kept`` is false for those and for documents
    outside their language's band, which ``labels`` help to set.  A null text counts as empty, a null
    language as one of its own.  Repeated rows are judged alike.
    """
    spark = documents.sparkSession
    path = work_dir(spark, "quality")
    failed = ((F.col("n_words") < LEAST_WORDS)
              | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))
    measure(documents, train(documents)).withColumn("base_failed", failed).write.parquet(path)
    measured = spark.read.parquet(path)
    inside = F.coalesce(F.col("log_perplexity").between(F.col("lowest"), F.col("highest")), F.lit(True))
    return (measured.join(perplexity_bands(measured, labels), F.col("lang").eqNullSafe(F.col("band_lang")), "left")
            .select("doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & inside).alias("kept"),
                    F.exp("log_perplexity").alias("perplexity")))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict of every document; a third of the labels is kept apart to check them."""
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "quality").where(~held_out(F.col("doc_id")))
    return judge_quality(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang", "text"), labels)
