"""From raw documents to packed training sequences, one stage after another.

Each stage is a function of ``(spark, docs, sf_dir)``.  ``run`` applies them to
the ``documents`` of a data folder and writes what each returns as Parquet, so
a stage that fails can start again from its predecessor's files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.llm import mixing, near_duplicates, packing, secrets, toxicity
from tickerpulse.session import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on the folder's labels doesn't take for toxic."""
    model = toxicity.train_on_labels(spark, sf_dir)
    return (toxicity.add_scores(docs, model, "_toxicity").where(F.col("_toxicity") < toxicity.THRESHOLD)
            .select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates; of equal rows, one stays."""
    groups = near_duplicates.near_duplicates(docs)
    kept = docs.join(groups.where(~F.col("kept")).select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
    repeats = docs.groupBy("doc_id").count().where("count > 1").limit(1).count()
    return kept.distinct() if repeats else kept


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret; ``n_chars`` follows the text."""
    ratios = secrets.train(secrets.labelled_strings(docs))
    found = secrets.add_secrets(docs, ratios, column="_secrets")
    text = secrets.redact(F.col("text"), F.col("_secrets"))
    changed = {"text": text} | ({"n_chars": F.when(F.size("_secrets") > 0, F.length(text).cast("long"))
                                 .otherwise(F.col("n_chars"))} if "n_chars" in docs.columns else {})
    return found.withColumns(changed).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights."""
    return mixing.apply_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents, cut into pieces that fill training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
