"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios.

A text's features are the distinct character n-grams of its lower-cased UTF-8
bytes, hashed to a fixed number of slots.  Each feature counts as the logarithm
of how much more often it occurs in toxic than in clean training texts, and a
logistic regression learns weights for these values.  All labelled texts are
counted; the regression sees a sample.  The model is a vector of fixed size, so every task gets a copy; texts are scored whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.llm.texts import LOWER, text_blocks
from tickerpulse.session import reliable_checkpoint

SLOTS_LOG2 = 20
ORDERS = (4, 5, 7, 9)
TRAINING_TEXTS = 3000  # of each label, for the regression
FIT_TEXTS = 500  # texts whose features are added up at once
THRESHOLD = 0.7
SENT_LABELS = 1 << 20  # up to this many labels (16 MB) go to all tasks


def text_features(data: np.ndarray, offsets: np.ndarray):
    """The distinct n-gram slots of each text, in order of the texts."""
    codes = LOWER[data].astype(np.uint32) + np.uint32(1)
    hashed = []
    for n in ORDERS:
        value = np.full(max(len(codes) - n + 1, 0), n, np.uint32)
        for k in range(n):
            value *= np.uint32(0x01000193)
            value ^= codes[k:k + len(value)]
        value *= np.uint32(0x9E3779B1)
        hashed.append(value >> np.uint32(32 - SLOTS_LOG2))
    seen = np.zeros(1 << SLOTS_LOG2, bool)
    for first, last in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        for n, slots in zip(ORDERS, hashed):
            seen[slots[first:max(last - n + 1, first)]] = True
        found = np.flatnonzero(seen)
        seen[found] = False
        yield found


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def score(self, slots: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[slots].sum(), -30, 30))))


def log_count_ratios(bad: np.ndarray, good: np.ndarray, n_bad: int, n_good: int, smoothing: float = 1.0,
                     least_evidence: float = 3.0) -> np.ndarray:
    """How much more often each feature occurs in toxic than in clean texts, as a logarithm.

    ``bad`` and ``good`` count the texts with each feature.  A ratio within
    ``least_evidence`` standard errors of 0 may be chance and is set to 0.
    """
    ratio = np.log((bad + smoothing) / (n_bad + 2 * smoothing)) - np.log((good + smoothing) / (n_good + 2 * smoothing))
    error = np.sqrt(1 / (bad + smoothing) + 1 / (good + smoothing))
    return np.where(np.abs(ratio) >= least_evidence * error, ratio, 0)


def fit(features: list[np.ndarray], toxic: np.ndarray, ratio: np.ndarray, penalty: float = 1.0,
        steps: int = 120) -> ToxicityModel:
    """Learn weights from the telling features of texts of both labels, each scaled by its ratio.

    Features that none of the texts has get the mean weight of the others.
    """
    size, toxic = len(ratio), np.asarray(toxic, dtype=float)
    blocks = [slice(k, k + FIT_TEXTS) for k in range(0, len(features), FIT_TEXTS)]
    # Adam on the logistic loss; the whole sample is one batch, summed up in blocks to save memory.
    weights, bias = np.zeros(size), 0.0
    first, second = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        scaled, slope = weights * ratio, np.zeros(size + 1)
        for block in blocks:
            slots, lengths = np.concatenate(features[block]), [len(f) for f in features[block]]
            margin = bias + np.bincount(np.repeat(np.arange(len(lengths)), lengths), weights=scaled[slots], minlength=len(lengths))
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic[block]) / len(toxic)
            slope[:-1] += np.bincount(slots, weights=np.repeat(error, lengths), minlength=size)
            slope[-1] += error.sum()
        slope[:-1] = slope[:-1] * ratio + penalty / len(toxic) * weights
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope ** 2
        move = 0.05 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        weights -= move[:-1]
        bias -= move[-1]
    seen = np.zeros(size, bool)
    for found in features:
        seen[found] = True
    if seen.any():
        weights[~seen] = weights[seen].mean()
    return ToxicityModel((weights * ratio).astype(np.float32), float(bias))


def labelled_sample(texts: DataFrame, per_label: int = TRAINING_TEXTS) -> DataFrame:
    """At most ``per_label`` rows of each label, chosen by a hash of their ids."""
    order = F.xxhash64("doc_id", F.lit(5))
    return (texts.where("toxic = 1").orderBy(order).limit(per_label)
            .unionByName(texts.where("toxic = 0").orderBy(order).limit(per_label)))


def count_features(labelled: DataFrame) -> DataFrame:
    """Toxic and clean texts with each feature: ``slot``, ``bad``, ``good``.  Each task sums its own first.

    The slot after the last one counts all texts.
    """
    def count(batches):
        total = np.zeros((2, (1 << SLOTS_LOG2) + 1), np.int64)
        for rows, data, offsets in text_blocks(batches):
            for toxic, found in zip(rows.column("toxic").to_pylist(), text_features(data, offsets)):
                total[toxic, found] += 1
                total[toxic, -1] += 1
        slots = np.flatnonzero(total.any(axis=0))
        for k in range(0, len(slots), 100_000):
            some = slots[k:k + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(total[1, some]), pa.array(total[0, some])],
                                             ["slot", "bad", "good"])

    return (labelled.where(F.col("toxic").isin(0, 1)).select("text", F.col("toxic").cast("int").alias("toxic"))
            .mapInArrow(count, "slot int, bad long, good long")
            .groupBy("slot").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")))


def train(labelled: DataFrame, per_label: int = TRAINING_TEXTS, texts: DataFrame | None = None) -> ToxicityModel:
    """Fit a model on ``labelled`` (``doc_id``, ``text``, ``toxic``).

    Spark counts the features of all texts; the driver receives at most one row
    a slot.  One task then gets the features that tell the labels apart of a
    bounded sample, for the regression, and returns the model; ``texts`` is a table to read the sample from, if
    ``labelled`` is costly to compute again.  Rows with another label than 0 or 1 are left
    out.  Without texts of both labels there is nothing to learn, and every text
    gets the share of toxic ones (0 without any texts).
    """
    counts = count_features(labelled).toArrow()
    bad, good = np.zeros((1 << SLOTS_LOG2) + 1), np.zeros((1 << SLOTS_LOG2) + 1)
    bad[counts["slot"]], good[counts["slot"]] = counts["bad"], counts["good"]
    if not (bad[-1] and good[-1]):
        return ToxicityModel(np.zeros(1 << SLOTS_LOG2, np.float32), 30.0 if bad[-1] else -30.0)
    ratio = log_count_ratios(bad[:-1], good[:-1], bad[-1], good[-1])
    shared = labelled.sparkSession.sparkContext.broadcast(ratio)

    def telling_features(batches):
        for rows, data, offsets in text_blocks(batches):
            found = [f[shared.value[f] != 0].astype(np.int32).tobytes() for f in text_features(data, offsets)]
            yield pa.RecordBatch.from_arrays([rows.column("toxic").cast(pa.int32()), pa.array(found, pa.binary())],
                                             ["toxic", "slots"])

    ids = labelled_sample(labelled.select("doc_id", "toxic"), per_label)
    telling = ((labelled if texts is None else texts).select("doc_id", "text").join(F.broadcast(ids), "doc_id")
               .mapInArrow(telling_features, "toxic int, slots binary"))

    def learn(batches):
        sample = pa.Table.from_batches(batches)
        model = fit([np.frombuffer(s.as_buffer(), np.int32) for s in sample["slots"]], sample["toxic"].to_numpy(), shared.value)
        yield pa.RecordBatch.from_arrays([pa.array([model.weights.tobytes()]), pa.array([model.bias])], ["weights", "bias"])

    learned = telling.repartition(1).mapInArrow(learn, "weights binary, bias double").first()
    return ToxicityModel(np.frombuffer(learned.weights, np.float32), learned.bias)


def add_scores(documents: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """``documents`` with ``column``, the chance from 0 to 1 that a text is toxic.

    A null text scores like an empty one.  Rows, ties and repeats stay as they
    are; an existing column of that name is replaced.
    """
    kept = documents.drop(column)
    shared = documents.sparkSession.sparkContext.broadcast((model.weights, model.bias))

    def score(batches):
        known = ToxicityModel(*shared.value)
        for rows, data, offsets in text_blocks(batches):
            scores = [known.score(f) for f in text_features(data, offsets)]
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(scores, pa.float64())],
                                             [*rows.schema.names, column])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(score, f"{schema}, `{column}` double")


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training: a third of all ids."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def train_on_labels(spark: SparkSession, root: str) -> ToxicityModel:
    """A model from the labelled documents of a data folder that aren't held out."""
    labels = (spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic")
              .where(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1)).dropDuplicates(["doc_id"]))
    texts = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = reliable_checkpoint(labels)
    few = labels.count() <= SENT_LABELS
    return train(texts.join(F.broadcast(labels) if few else labels, "doc_id"), texts=texts)


def document_toxicity(spark: SparkSession, root: str, threshold: float = THRESHOLD) -> DataFrame:
    """Toxicity of every document, with the label it predicts."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    # Only ids and scores leave the scoring tasks.
    scored = add_scores(documents, train_on_labels(spark, root)).select("doc_id", "toxicity")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= threshold).cast("int").alias("predicted"))
