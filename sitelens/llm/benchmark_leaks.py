"""Benchmark items that stand inside documents.

An item leaks into a document that holds at least ``containment`` of the
item's distinct word shingles. Documents can be far longer than items, so the
similarity of whole MinHash signatures says little here. As in containment
search by size partitions (LSH Ensemble, Zhu et al., 2016), items are
partitioned by their number of shingles, and each partition gets the signature
length that its sizes need: the ``k`` shingles with the smallest hashes, where
``k`` is one more than an item may lack. A document that contains enough of an
item then holds at least one shingle of its signature, so the lookup misses
none; documents too short for a partition skip it. Candidates are verified by
the exact share of shingles.

Words are compared in lower case and without punctuation. A text of fewer words
than a shingle has is one shingle by itself, so a very short item is found only
where it is the whole document. Null and empty texts have no shingles and
never match. The items are broadcast in blocks of bounded size; each block is
one pass over the documents. Repeated items and documents are treated alike,
and an empty table on either side gives no leaks.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.llm.rolling import run_hashes, running_sums
from sitelens.llm.texts import where_text, with_text_columns
from sitelens.sources.checkpoints import materialize

_WORD = re.compile(r"\w+")
#: Characters of item texts in one broadcast block.
BLOCK_CHARS = 32 << 20
_FILTER_BITS = 22


def _words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def shingle_set(words: list[str], size: int) -> set[str]:
    if not words:
        return set()
    return {" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))}


def _hashes(words: list[str], size: int) -> np.ndarray:
    if not words:
        return np.zeros(0, np.uint64)
    return run_hashes(running_sums(list(map(str.encode, words))), min(size, len(words)))


class _Partition:
    """Signatures of the items that have between ``least`` and twice as many shingles."""

    def __init__(self, least: int, items: list[tuple[int, np.ndarray]], containment: float):
        self.needed = containment * least
        self.owners: dict[int, list[int]] = defaultdict(list)
        for item, hashes in items:
            lacking = int(len(hashes) * (1 - containment) + 1e-9)
            for h in np.sort(hashes)[: lacking + 1].tolist():
                self.owners[h].append(item)


class ItemIndex:
    """Looks up which of ``items``, pairs of id and text, a text contains."""

    def __init__(self, items: list[tuple[int, str]], size: int, containment: float):
        self.size, self.containment = size, containment
        self.ids = [i for i, _ in items]
        self.shingles = [shingle_set(_words(t), size) for _, t in items]
        by_size = defaultdict(list)
        for n, (_, text) in enumerate(items):
            if len(hashes := np.unique(_hashes(_words(text), size))):
                by_size[1 << (len(hashes).bit_length() - 1)].append((n, hashes))
        self.partitions = [_Partition(least, own, containment) for least, own in sorted(by_size.items())]
        # Most shingles are in no signature; one bit of a small table tells.
        self.known = np.zeros(1 << _FILTER_BITS, bool)
        for p in self.partitions:
            self.known[np.fromiter(p.owners, np.uint64) >> np.uint64(64 - _FILTER_BITS)] = True

    def leaks(self, text: str) -> list[tuple[int, float]]:
        words = _words(text)
        hashes = _hashes(words, self.size)
        likely = hashes[self.known[hashes >> np.uint64(64 - _FILTER_BITS)]].tolist()
        found = {
            item
            for p in self.partitions
            if len(hashes) >= p.needed
            for h in likely
            for item in p.owners.get(h, ())
        }
        if not found:
            return []
        held = shingle_set(words, self.size)
        shares = ((n, len(self.shingles[n] & held) / len(self.shingles[n])) for n in sorted(found))
        return [(self.ids[n], share) for n, share in shares if share >= self.containment - 1e-9]


def _blocks(items: DataFrame, chars: int):
    items = items.select("item_id", "text").where("text is not null").distinct()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-total // chars)
    for i in range(blocks):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i).collect()]


def with_leaks(
    docs: DataFrame, items: DataFrame, shingle: int = 5, containment: float = 0.8, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """``docs`` with ``leaks``: an array of (item_id, share) for the items each text contains."""
    kind = "array<struct<item_id:long,share:double>>"
    docs = docs.withColumn("leaks", F.array().cast(kind))
    for n, block in enumerate(_blocks(items, block_chars)):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def start(shared=shared):
            index = ItemIndex(shared.value, shingle, containment)
            return lambda texts: [[index.leaks(t) for t in texts]]

        before = docs.withColumnRenamed("leaks", "earlier_leaks")
        found = with_text_columns(materialize(before) if n else before, start, f"leaks {kind}")
        docs = found.withColumn("leaks", F.concat("earlier_leaks", "leaks")).drop("earlier_leaks")
    return docs


def leaks(docs: DataFrame, items: DataFrame, shingle: int = 5, containment: float = 0.8) -> DataFrame:
    """(doc_id, item_id, share): every document and item it contains."""
    found = with_leaks(docs.select("doc_id", "text"), items, shingle, containment)
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.item_id", "leak.share")


def without_leaks(docs: DataFrame, items: DataFrame, shingle: int = 5, containment: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that contain no item, with the same columns."""
    for block in _blocks(items, BLOCK_CHARS):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def start(shared=shared):
            index = ItemIndex(shared.value, shingle, containment)
            return lambda texts: [not index.leaks(t) for t in texts]

        docs = where_text(docs, start)
    return docs
