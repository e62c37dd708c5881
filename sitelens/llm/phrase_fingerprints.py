"""Document fingerprints by locally consistent parsing.

A text is cut into phrases, the row of phrases is cut into longer phrases, and
so on (Sahinalp and Vishkin, 1996). Where to cut is decided by deterministic
coin tossing: each name is compared with the one before it, and the place and
value of the lowest bit in which they differ become its label; after a few
rounds only six labels are left, neighbours still differ, and phrases start at
the highest labels. A cut depends on a few neighbouring names only, so equal
stretches of two texts are cut and named alike inside, wherever they stand.

The fingerprint keeps, for each of ``SLOTS`` classes of phrase names, 16 bits of
the smallest; the share of equal slots estimates how many phrases two texts
have in common. Equal texts have equal fingerprints.

Null texts count as empty. An empty text has no phrases; it is fully like
another empty text and unlike any other. Rows with the same ``doc_id`` follow
one another in the order of their texts, rows with a null id come last.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitelens.llm.texts import parts
from sitelens.sources.checkpoints import materialize

SLOTS = 64
#: Levels of phrases that count, from about 9 characters up to some thousand.
LOWEST, HIGHEST = 2, 7
#: Characters parsed together.
TOGETHER = 1 << 16

_A, _B = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_FACTOR = 0x9E3779B97F4A7C15
_POWERS = np.cumprod(np.array([1] + [_FACTOR] * 63, np.uint64), dtype=np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _A
    x = (x ^ (x >> np.uint64(27))) * _B
    return x ^ (x >> np.uint64(31))


def _labels(names: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One round of coin tossing; the first name of a text is compared with its own opposite."""
    before = np.empty_like(names)
    before[1:] = names[:-1]
    before[first] = ~names[first]
    lowest = names ^ before
    lowest &= ~lowest + lowest.dtype.type(1)
    place = np.bitwise_count(lowest - lowest.dtype.type(1))
    return (2 * place + ((names & lowest) != 0)).astype(np.uint8)


def _phrases(names: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where phrases start, for names that differ from their neighbours."""
    labels = names
    for _ in range(4):
        labels = _labels(labels, first)
    higher = np.empty(len(labels), bool)
    higher[0], higher[1:] = True, labels[1:] > labels[:-1]
    higher[first] = True
    # A peak is higher than the name before it and not lower than the one after;
    # the last name of a text has the start of the next one after it.
    peak = higher.copy()
    peak[:-1] &= ~higher[1:]
    ends = first[1:] - 1
    peak[ends] = higher[ends]
    peak[first] = True
    return np.flatnonzero(peak)


def _named(names: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Names of the phrases that begin at ``starts``."""
    lengths = np.diff(starts, append=len(names))
    place = np.arange(len(names)) - np.repeat(starts, lengths)
    return _mixed(np.add.reduceat(names * _POWERS[place & 63], starts) + lengths.astype(np.uint64))


def _without_runs(names: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Equal names in a row become one name that tells how many they were."""
    new = np.empty(len(names), bool)
    new[0], new[1:] = True, names[1:] != names[:-1]
    new[first] = True
    starts = np.flatnonzero(new)
    lengths = np.diff(starts, append=len(names)).astype(np.uint64)
    found = names[starts]
    return np.where(lengths > 1, _mixed(found + lengths * _B), found), np.searchsorted(starts, first)


def fingerprints(texts: list[str]) -> np.ndarray:
    """A row of ``SLOTS`` 16-bit numbers for each text; 0 where no phrase falls."""
    least = np.full(len(texts) * SLOTS, np.iinfo(np.uint64).max, np.uint64)
    lengths = np.array([len(t) for t in texts], np.int64)
    filled = np.flatnonzero(lengths)
    if len(filled):
        names = _mixed(np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + _A)
        first = np.concatenate([[0], np.cumsum(lengths[filled])[:-1]])
        for level in range(1, HIGHEST + 1):
            names, first = _without_runs(names, first)
            starts = _phrases(names, first)
            names = _named(names, starts)
            first = np.searchsorted(starts, first)
            if level >= LOWEST:
                owner = np.repeat(filled, np.diff(first, append=len(names)))
                np.minimum.at(least, owner * SLOTS + (names % np.uint64(SLOTS)).astype(np.int64), names)
    kept = (least >> np.uint64(8)) % np.uint64(65_535) + np.uint64(1)
    return np.where(least == np.iinfo(np.uint64).max, 0, kept).astype(np.uint16).reshape(-1, SLOTS)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal slots among those filled in either fingerprint, row by row."""
    filled = ((a > 0) | (b > 0)).sum(1)
    return np.where(filled, ((a == b) & (a > 0)).sum(1) / np.maximum(filled, 1), 1.0)


def edited(text: str, other: str) -> str:
    """``text`` with its last third replaced by the beginning of ``other``."""
    third = len(text) // 3
    return text[: len(text) - third] + other[:third]


_RESULT = "doc_id long, n_chars long, edited_sha256 binary, fingerprint binary, edited_fingerprint binary, near_edited double, near_next double"
_BORDER = "place int, last string, head string"
_NAMES = [field.split()[0] for field in f"{_RESULT}, {_BORDER}".split(", ")]
_TYPES = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.float64(), pa.float64(), pa.int32(), pa.string(), pa.string()]


def _compared(ids: list, texts: list[str], follow: list[str]) -> Iterator[pa.RecordBatch]:
    """Results for each text and the one that follows it."""
    start = held = 0
    for i in range(len(texts)):
        held += len(texts[i])
        if held < TOGETHER and i + 1 < len(texts):
            continue
        own, after = texts[start : i + 1], follow[start : i + 1]
        changed = list(map(edited, own, after))
        # Each text is mostly the one that followed the text before it.
        apart = [n for n in range(len(own)) if n + 1 == len(own) or after[n] is not own[n + 1]]
        prints = fingerprints([*own, *(after[n] for n in apart)])
        mine, beyond = prints[: len(own)], np.roll(prints[: len(own)], -1, 0)
        beyond[apart] = prints[len(own) :]
        theirs = fingerprints(changed)
        columns = [
            ids[start : i + 1],
            [len(t) for t in own],
            [hashlib.sha256(t.encode()).digest() for t in changed],
            [p.tobytes() for p in mine.astype(">u2")],
            [p.tobytes() for p in theirs.astype(">u2")],
            likeness(mine, theirs),
            likeness(mine, beyond),
            *[[None] * len(own)] * 3,
        ]
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns, _TYPES)], _NAMES)
        start, held = i + 1, 0


def _in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares neighbours; the last row waits for the next partition's first."""
    head = last = None
    for batch in batches:
        for part in parts(batch, "text"):
            ids, texts = part.column("doc_id").to_pylist(), [t or "" for t in part.column("text").to_pylist()]
            if not ids:
                continue
            if last:
                ids, texts = [last[0], *ids], [last[1], *texts]
            else:
                head = texts[0]
            last = ids[-1], texts[-1]
            yield from _compared(ids[:-1], texts[:-1], texts[1:])
    if last:
        values = last[0], *[None] * 6, TaskContext.get().partitionId(), last[1], head
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, _TYPES)], _NAMES)


def _borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _compared(*(batch.column(c).to_pylist() for c in ("doc_id", "last", "next")))


def compare_neighbours(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text, of its edited text, and their likeness.

    Documents stand in the descending order of ``doc_id``, the first after the
    last. The edited text ends in the beginning of the next document. The table
    is range-partitioned once and read in order; only one row of each partition
    is matched up with another partition.
    """
    order = F.col("doc_id").desc_nulls_last(), F.col("text")
    ranged = docs.select("doc_id", "text").repartitionByRange(order[0]).sortWithinPartitions(*order)
    found = materialize(ranged.mapInArrow(_in_order, f"{_RESULT}, {_BORDER}"))
    ends = found.where("place is not null").select("doc_id", "place", "last", "head")
    # A row for each partition: numbers only go through the one window.
    places = ends.select("place", F.lead("place").over(Window.orderBy("place")).alias("after"))
    first = ends.agg(F.min("place")).first()[0]
    places = places.withColumn("after", F.coalesce("after", F.lit(first)))
    heads = ends.select(F.col("place").alias("after"), F.col("head").alias("next"))
    closed = ends.join(places, "place").join(heads, "after").select("doc_id", "last", "next")
    rest = closed.mapInArrow(_borders, f"{_RESULT}, {_BORDER}")
    return found.where("place is null").unionByName(rest).drop("place", "last", "head")
