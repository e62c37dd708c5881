"""From raw documents to training tokens, in stages.

Each stage reads what the one before it stored: toxic documents go, one document
of each near-duplicate group stays, documents that hold benchmark items go,
personal data is masked, and the texts are turned into tokens.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm import benchmark_leaks, byte_bpe, disclosure, queries, simhash_groups, toxic_spans
from sitelens.sources.checkpoints import ensure_checkpoint_dir


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the documents that score as clean."""
    return toxic_spans.without_toxic(docs, queries.toxicity_model(spark, sf_dir, docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group."""
    return simhash_groups.without_near_duplicates(docs, shingle=3, distance=3)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the documents that hold no benchmark item."""
    return benchmark_leaks.without_leaks(docs, queries.read(spark, sf_dir, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks identifiers and the terms that reveal them."""
    masked = disclosure.masked_texts(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encodes the texts and checks that they decode to themselves."""
    return byte_bpe.with_tokens(docs)


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal_data", personal_data),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``.

    Results between stages are stored in the session's checkpoint folder.
    """
    docs, folder = queries.read(spark, sf_dir, "documents"), f"{ensure_checkpoint_dir(spark)}/corpus-{uuid4().hex}"
    for name, stage in STAGES[:-1]:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
