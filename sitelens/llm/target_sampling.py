"""Documents drawn by how much they resemble a target corpus.

Features are runs of one to three words, counted in buckets of their hashes. Where
the target holds more of a bucket than the documents do, its features raise a
document's weight, else they lower it. Noise whose law makes the highest scores a
sample without replacement, in proportion to the exponential of the weight, is
added, and the highest scores are drawn.

The score that just makes it is found without sorting: keys picked at random cut the
documents into ranges, whose sizes are counted exactly, and the search goes on in
the range that holds it. Only the winners are then sorted, range by range.

Null texts count as empty; they have no features and the weight 0. A row without a
document id has no score and is never drawn. Equal scores are ordered by document id.
Each repeated row of a document competes by itself, with the same score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitelens.llm.texts import parts, with_text_columns
from sitelens.sources.checkpoints import materialize

BUCKETS = 10_000
LONGEST_RUN = 3
#: A weight of 1 is this many units, so that sums don't depend on their order.
UNITS = 1000
#: Random keys that cut the documents in each step of the search.
PIVOTS = 60
#: Winners sorted in one range, about.
RANGE_ROWS = 1_000_000

# Letters and digits of ASCII, and everything beyond it.
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Longest word, in bytes, whose part in a run's hash is found by table.
_TABLED = 64
_KEPT_WORDS = 500_000


def _shift_tables() -> np.ndarray:
    """For each number of bytes, what appending so many does to each byte of a CRC-32.

    The checksum is linear: that of ``a + b`` is that of ``b`` and the one of ``a``
    moved on by the length of ``b``.
    """
    zeros = lambda state, n: crc32(bytes(n), state) ^ crc32(bytes(n))
    one = [[zeros(value << 8 * byte, 1) for value in range(256)] for byte in range(4)]
    tables = np.empty((_TABLED + 1, 4, 256), np.uint32)
    tables[0] = [[value << 8 * byte for value in range(256)] for byte in range(4)]
    step = np.array(one, np.uint32)
    for n in range(1, _TABLED + 1):
        tables[n] = _moved(step[None], np.zeros(1024, np.int64), tables[n - 1].ravel()).reshape(4, 256)
    return tables


def _moved(tables: np.ndarray, lengths: np.ndarray, sums: np.ndarray) -> np.ndarray:
    out = tables[lengths, 0, sums & 255]
    for byte in (1, 2, 3):
        out = out ^ tables[lengths, byte, sums >> np.uint32(8 * byte) & 255]
    return out


class Features:
    """The buckets of a text's runs of words."""

    def __init__(self, buckets: int = BUCKETS, longest: int = LONGEST_RUN):
        self.buckets, self.longest, self.tables = buckets, longest, _shift_tables()
        self.known, self.rows = {}, np.empty((0, 3), np.int64)

    def _learn(self, words: set[str]) -> None:
        """Keeps the hash of each new word, alone and after a space, and its length with the space."""
        if len(self.known) + len(words) > len(self.rows):
            self.known.clear()
            self.rows = np.empty((max(_KEPT_WORDS, len(words)), 3), np.int64)
        for word in words.difference(self.known):
            data = word.encode()
            self.rows[len(self.known)] = crc32(data), crc32(b" " + data), len(data) + 1
            self.known[word] = len(self.known)

    def __call__(self, text: str) -> tuple[int, np.ndarray]:
        """(number of words, bucket of every run, repeats included)."""
        # Only A-Z become lower case in bytes.
        words = _WORD.findall(text.encode().lower().decode())
        if not words:
            return 0, np.zeros(0, np.int64)
        self._learn(set(words))
        at = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        alone, spaced, lengths = self.rows[at].T
        spaced, runs = spaced.astype(np.uint32), alone.astype(np.uint32)
        long = np.flatnonzero(lengths > _TABLED)
        found = [runs]
        for more in range(1, min(self.longest, len(words))):
            runs = _moved(self.tables, np.minimum(lengths[more:], _TABLED), runs[:-1]) ^ spaced[more:]
            # A run that goes on with a very long word is hashed as it stands.
            for last in long[long >= more].tolist():
                runs[last - more] = crc32(" ".join(words[last - more : last + 1]).encode())
            found.append(runs)
        return len(words), np.concatenate(found).astype(np.int64) % self.buckets


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, longest: int = LONGEST_RUN) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, counts = Features(buckets, longest), np.zeros(buckets, np.int64)
        for batch in batches:
            for part in parts(batch, "text"):
                for text in part.column(0).to_pylist():
                    if text:
                        counts += np.bincount(features(text)[1], minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(counts)], ["bucket", "n"])

    found = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    counts = np.zeros(buckets, np.int64)
    for bucket, n in found.collect():
        counts[bucket] = n
    return counts


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature of each bucket adds to a weight, in whole units, from counts."""
    more, less = (target + 1.0) * (documents.sum() + len(documents)), (documents + 1.0) * (target.sum() + len(target))
    return np.floor(UNITS * np.log(more / less)).astype(np.int64)


def noise(doc_id: Column, seed: int = 42) -> Column:
    """A draw from the Gumbel distribution for each document, in whole units."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-UNITS * F.log(-F.log(uniform))).cast("long")


def with_scores(docs: DataFrame, target: DataFrame, seed: int = 42) -> DataFrame:
    """``docs`` without its texts, but with ``n_words``, ``n_features``, ``weight`` and ``score``.

    Columns of ``docs`` with one of these names are replaced.
    """
    worth = gains(bucket_counts(docs), bucket_counts(target))

    def start():
        features = Features()

        def work(texts: list[str]):
            rows = [(n, len(found), int(worth[found].sum())) for n, found in map(features, texts)]
            return list(zip(*rows)) if rows else [()] * 3

        return work

    weighted = with_text_columns(docs, start, "n_words long, n_features long, weight long", keep=False)
    return weighted.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))


# -- the highest keys -------------------------------------------------------
def _literal(keys: list[tuple[int, int]]) -> Column:
    return F.array(*(F.struct(F.lit(a).cast("long").alias("a"), F.lit(b).cast("long").alias("b")) for a, b in keys))


def _range_of(key: Column, pivots: list[tuple[int, int]]) -> Column:
    """How many of ``pivots`` are less than ``key``."""
    return F.size(F.filter(_literal(pivots), lambda p: p < key)) if pivots else F.lit(0)


def _pick(rows: DataFrame, n: int, seed: int) -> list[tuple[int, int]]:
    """The keys of up to ``n`` random ``rows``, in order."""
    shuffled = rows.select("__key.*").orderBy(F.xxhash64("a", "b", F.lit(seed)), "a", "b")
    return sorted(set(map(tuple, shuffled.limit(n).collect())))


def least_key(rows: DataFrame, k: int, pivots: int = PIVOTS) -> tuple[int, int]:
    """The ``k``-th least ``__key`` of ``rows``, a struct of two integers; ``rows`` has as many.

    Each step counts the rows below, at and between random keys, and goes on between
    the two that enclose the wanted one.
    """
    step = 0
    while True:
        chosen = _pick(rows, pivots, step)
        at = F.array_contains(_literal(chosen), F.col("__key"))
        sizes = rows.groupBy(_range_of(F.col("__key"), chosen).alias("__range"), at.alias("at")).count().collect()
        # The rows between two keys come before those at the upper one.
        for i, is_key, n in sorted(sizes):
            if k <= n:
                break
            k -= n
        if is_key:
            return chosen[i]
        bounds = [F.col("__key") > _literal(chosen)[i - 1]] if i else []
        bounds += [F.col("__key") < _literal(chosen)[i]] if i < len(chosen) else []
        for bound in bounds:
            rows = rows.where(bound)
        step += 1


def with_ranks(scored: DataFrame, share: float = 0.05, least_words: int = 20) -> DataFrame:
    """``scored`` with ``rank``: 1, 2, ... for the drawn documents, null for the others.

    Drawn are the highest scores, a ``share`` of the documents with at least
    ``least_words`` words, rounded down. A column ``rank`` that was there is replaced.
    """
    scored = scored.drop("rank")
    key = F.struct((-F.col("score")).alias("a"), F.col("doc_id").cast("long").alias("b"))
    competes = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    rows = materialize(scored.withColumn("__key", F.when(competes, key)))
    running = rows.where("__key is not null")
    drawn = int(running.count() * round(share * 1_000_000) // 1_000_000)
    unranked = F.lit(None).cast("long").alias("rank")
    if not drawn:
        return rows.select(*scored.columns, unranked)
    last = _literal([least_key(running, drawn)])[0]
    winners = running.where(F.col("__key") <= last)
    cuts = _pick(winners, drawn // RANGE_ROWS, -1) if drawn > RANGE_ROWS else []
    winners = winners.withColumn("__range", _range_of(F.col("__key"), cuts))
    before, sizes = 0, dict(map(tuple, winners.groupBy("__range").count().collect()))
    offsets = []
    for i in range(len(cuts) + 1):
        offsets.append(F.lit(before).cast("long"))
        before += sizes.get(i, 0)
    in_range = F.row_number().over(Window.partitionBy("__range").orderBy("__key"))
    rank = F.array(*offsets)[F.col("__range")] + in_range
    # Repeated rows of the last document may be more than there is room for.
    ranked = winners.select(*scored.columns, rank.alias("rank")).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    others = rows.where(F.col("__key").isNull() | (F.col("__key") > last)).select(*scored.columns, unranked)
    return ranked.unionByName(others)
