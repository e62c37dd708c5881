"""The operators of this subpackage over the stored tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm import (
    benchmark_leaks as leaks,
    byte_bpe as bpe,
    disclosure,
    main_text as pages_text,
    perspectives as dialogues,
    phrase_fingerprints as phrases,
    piece_bpe as pieces,
    repeated_passages as passages,
    simhash_groups,
    target_sampling as sampling,
    toxic_spans,
    url_aliases,
)

#: Hosts and paths that the URL filter blocks or allows.
URL_RULES = [
    url_aliases.Rule("block", "net"),
    url_aliases.Rule("allow", "example.net", "/en/"),
    url_aliases.Rule("block", "example.com", "/de/"),
    url_aliases.Rule("allow", "org", "/fr/"),
]


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def toxicity_model(spark: SparkSession, root: str, documents: DataFrame) -> toxic_spans.Model:
    """Fitted on the labelled documents outside the held-out fold."""
    labels = read(spark, root, "labels").where(~toxic_spans.held_out(F.col("doc_id")))
    return toxic_spans.fit(documents, labels)


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Identifiers and revealing terms of every document, by position."""
    found = disclosure.sanitise(read(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans")


def toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and offending offsets of every document."""
    documents = read(spark, root, "documents").select("doc_id", "text")
    scored = toxic_spans.with_toxicity(documents, toxicity_model(spark, root, documents))
    held_out = F.coalesce(toxic_spans.held_out(F.col("doc_id")), F.lit(False))
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"), "toxic_spans")


def byte_bpe(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every document, with digests of its tokens and of what they decode to."""
    return bpe.round_trip(read(spark, root, "documents").select("doc_id", "text"))


def phrase_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and their likeness."""
    found = phrases.compare_neighbours(read(spark, root, "documents"))
    digests = {c: F.lower(F.hex(c)) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")}
    return found.withColumns(digests)


def main_text(spark: SparkSession, root: str) -> DataFrame:
    """The article of every page."""
    return pages_text.with_main_text(read(spark, root, "pages").select("page_id", "url", "html"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages that earlier ones hold."""
    found = passages.without_repeats(read(spark, root, "documents"))
    return found.select("doc_id", "n_words", "n_removed", "kept_sha256")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The rule and the verdict for every page's URL."""
    return url_aliases.judge(read(spark, root, "pages"), URL_RULES)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document and benchmark item it contains."""
    return leaks.leaks(read(spark, root, "documents"), read(spark, root, "benchmark"))


def simhash_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash_groups.near_duplicate_groups(read(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def perspectives(spark: SparkSession, root: str) -> DataFrame:
    """Every dialogue from the side of each of its speakers."""
    return dialogues.rotate(read(spark, root, "conversations"))


def target_sampling(spark: SparkSession, root: str) -> DataFrame:
    """How much every document resembles the benchmark, and the rank of those drawn by it."""
    documents = read(spark, root, "documents").select("doc_id", "text")
    ranked = sampling.with_ranks(sampling.with_scores(documents, read(spark, root, "benchmark")))
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def piece_bpe(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every document by a vocabulary of merges, with digests of its tokens and of what they decode to."""
    return pieces.round_trip(read(spark, root, "documents").select("doc_id", "text"))
