"""Words grouped with the spelling they most likely vary.

Two words are near if one inserted, deleted or replaced character makes one of the
other. Cut the shorter word in two chunks: one edit leaves one of them whole, where
it was if the edit comes after it, else moved by the difference in length. The same
holds for the two halves of the chunk that is hit. So every word is joined by a whole
chunk and the whole half of the other one with the grams that stand in those places
in words as long or one longer, and the pairs found that way are verified. Words that
share a common beginning or ending only are never compared.

A word's ``form`` is its most frequent near word if that one is much more frequent,
and its ``root`` the end of the chain of forms. Every step of the chain multiplies
the frequency, so chains are short.

Words are runs of letters; only A-Z become lower case. Null and empty texts have
none. Repeated rows count each time.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.llm.texts import parts
from sitelens.sources.checkpoints import materialize

LETTERS = "A-Za-zÀ-ÿ"
#: Distinct words that a task counts before it hands them on.
_COUNTED_AT_ONCE = 500_000


def word_counts(texts: DataFrame, least_length: int = 7, least_count: int = 2) -> DataFrame:
    """(word, n) of the words in ``texts`` with at least so many characters and occurrences."""
    runs = re.compile(f"[{LETTERS}]{{{least_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def counted() -> pa.RecordBatch:
            columns = [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())]
            counts.clear()
            return pa.RecordBatch.from_arrays(columns, ["word", "n"])

        for batch in batches:
            for part in parts(batch, "text"):
                # Only A-Z become lower case in bytes.
                found = (runs.findall(t.encode().lower().decode()) for t in part.column(0).to_pylist() if t)
                counts.update(chain.from_iterable(found))
                if len(counts) > _COUNTED_AT_ONCE:
                    yield counted()
        yield counted()

    found = texts.select("text").mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def near_pairs(words: DataFrame) -> DataFrame:
    """(a, a_n, b, b_n) of all near words in ``words``, each pair once."""

    def cuts(length: Column) -> list[Column]:
        """Where the halves of both chunks of a word of ``length`` begin, and its end."""
        half = F.shiftright(length, 1)
        return [F.lit(0), F.shiftright(half, 1), half, half + F.shiftright(length - half, 1), length]

    def grams(length: Column, moved: int) -> Column:
        """What is left of a word of ``length`` if one of the four is hit, read off ``word``, longer by ``moved``."""
        at = cuts(length)
        left = (F.concat(F.substring("word", F.lit(1), a), F.substring("word", b + 1 + moved, length)) for a, b in zip(at, at[1:]))
        return F.array(*(F.struct(length.alias("length"), F.lit(hit).alias("hit"), gram.alias("gram")) for hit, gram in enumerate(left)))

    size = F.length("word")
    short = words.select(F.col("word").alias("a"), F.col("n").alias("a_n"), F.explode(grams(size, 0)).alias("key"))
    long = words.select(
        F.col("word").alias("b"), F.col("n").alias("b_n"), F.explode(F.concat(grams(size, 0), grams(size - 1, 1))).alias("key")
    )
    # A pair may meet several times; it counts where the first difference lies.
    end = F.array(*cuts(F.length("a")))[F.col("key.hit") + 1]
    once = (F.col("key.hit") == 3) | (F.substring("a", F.lit(1), end) != F.substring("b", F.lit(1), end))
    ordered = (F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))
    near = F.levenshtein("a", "b", 1) == 1
    return short.join(long, "key").where(once & ordered & near).select("a", "a_n", "b", "b_n")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the chain of forms ends for each word that has one."""
    reached = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        # Each round doubles how far every word has come.
        joined = reached.join(onward, "root", "left")
        moved = materialize(joined.select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("more")))
        reached = moved.drop("more")
        if moved.where("more").isEmpty():
            return reached


def variants(words: DataFrame, times: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each of ``words``, distinct words with counts ``n``.

    The form is the near word with the greatest count, of several the first, if that
    is at least ``times`` the word's own.
    """
    words = materialize(words.select("word", "n"))

    def seen_from(word: str, near: str) -> Column:
        other = F.struct((-F.col(f"{near}_n")).alias("less"), F.col(near).alias("near"))
        return F.struct(F.col(word).alias("word"), F.col(f"{word}_n").alias("n"), other.alias("other"))

    pairs = near_pairs(words).select(F.inline(F.array(seen_from("a", "b"), seen_from("b", "a"))))
    alone = words.withColumn("other", F.lit(None).cast("struct<less:long,near:string>"))
    # The least of these pairs has the greatest count and then the first word.
    best = alone.unionByName(pairs).groupBy("word").agg(
        F.max("n").alias("n"), F.count("other").alias("n_near"), F.min("other").alias("best")
    )
    form_n = -F.col("best.less")
    is_form = form_n >= times * F.col("n")
    found = materialize(
        best.select("word", F.when(is_form, F.col("best.near")).alias("form"), "n", "n_near", F.when(is_form, form_n).alias("form_n"))
    )
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
