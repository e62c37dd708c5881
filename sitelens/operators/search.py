"""Full-text search: an index of words and the texts that say most about them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# How soon more occurrences stop to count, and how much long texts are held back.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def words(text: str | Column) -> Column:
    """The longest runs of letters and digits of any script, in lower case."""
    text = F.col(text) if isinstance(text, str) else text
    return F.transform(F.regexp_extract_all(text, F.lit(r"([\p{L}\p{Nd}]+)"), F.lit(1)), F.lower)


@dataclass(frozen=True)
class Index:
    """``postings`` tells how often each word occurs in each text; the rest describes all texts."""

    postings: DataFrame
    texts: int
    mean_words: float


def build_index(texts: DataFrame, id: str, text: str, only: DataFrame | None = None) -> Index:
    """Index the column ``text`` of ``texts``, one row for each ``id``.

    If ``only`` is given, postings are kept for the words in its column ``word``.
    A null text has no words.
    """
    split = texts.select(id, F.coalesce(words(text), F.array().cast("array<string>")).alias("said"))
    sized = split.withColumn("n_words", F.size("said"))
    n, mean = sized.agg(F.count(F.lit(1)), F.avg("n_words")).first()
    said = sized.select(id, "n_words", F.explode("said").alias("word"))
    if only is not None:
        said = said.join(only.select("word").distinct(), "word", "left_semi")
    return Index(said.groupBy(id, "n_words", "word").agg(F.count(F.lit(1)).alias("occurrences")), n, mean or 0.0)


def weighted(index: Index) -> DataFrame:
    """The postings of ``index`` with the BM25 ``weight`` of each word in each text.

    Rare words weigh more, and so do words that a short text repeats.
    """
    holding = index.postings.groupBy("word").agg(F.count(F.lit(1)).alias("holding"))
    rarity = F.log(1 + (index.texts - F.col("holding") + 0.5) / (F.col("holding") + 0.5))
    length = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("n_words") / F.lit(index.mean_words or 1.0)
    said = F.col("occurrences")
    weight = rarity * (SATURATION + 1) * said / (said + SATURATION * length)
    return index.postings.join(holding, "word").withColumn("weight", weight).drop("holding")
