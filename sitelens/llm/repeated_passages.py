"""Passages that several documents share, removed from all but the first.

A window is ``size`` consecutive words. It is filed under its anchor: of the
short word runs inside it, the one with the smallest hash. Equal windows have
equal anchors, and neighbouring windows mostly share theirs, so there are some
twenty times fewer anchors than windows.

First, each task counts the anchors of its documents in a sparse count-min
sketch (Cormode and Muthukrishnan, 2005), and the sketches are added up. A
sketch never counts too little: a window whose anchor is estimated to occur
once occurs once. The cells with more are broadcast as a bitmap of fixed size;
a fuller bitmap lets more windows through to the second step and loses none.

Second, the windows let through are grouped exactly, by 128 bits of hashes of
their words. Under each anchor the documents pass by in the order of their
ids, and a window that an earlier one had is marked. Anchors that very many
documents share are not gathered: their windows are aggregated to the smallest
id and joined back, which Spark splits over tasks.

A word goes if a marked window covers it. Null texts count as empty;
documents shorter than a window stay whole. Rows with the same ``doc_id`` are
one document and don't remove each other's words; rows with a null id neither
lose words nor make others lose theirs. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.llm.rolling import run_hashes, running_sums
from sitelens.llm.texts import parts
from sitelens.sources.checkpoints import materialize

#: Words of an anchor.
ANCHOR = 8
#: Width of the sketch, and bits of the broadcast bitmap (32 MB).
CELLS, BITMAP = 1 << 40, 1 << 28
#: Bits of the bitmap that are put together by one task at a time.
BLOCK = 1 << 16
#: Occurrences of an anchor up to which one task takes them all.
GATHERED = 100_000


def window_hashes(text: str, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(windows, anchors): two hashes for each window of the text, by its first word."""
    words = text.encode().split()
    if len(words) < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    sums = running_sums(words)
    windows, least, span = run_hashes(sums, size), run_hashes(sums, min(ANCHOR, size)), 1
    while len(least) > len(windows):
        step = min(span, len(least) - len(windows))
        least, span = np.minimum(least[:-step], least[step:]), span + step
    return windows, least


def _repeated_cells(docs: DataFrame, size: int) -> np.ndarray:
    """Bitmap of the sketch cells that count more than one document."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for text in batch.column("text").to_pylist():
                held.append(np.unique(window_hashes(text or "", size)[1]))
                n += len(held[-1])
                if n > 2_000_000:
                    yield _cells(held)
                    held, n = [], 0
        if n:
            yield _cells(held)

    def put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[int, np.ndarray] = {}
        for batch in batches:
            bits = batch.column("bit").to_numpy()
            for block in np.unique(bits // BLOCK).tolist():
                own = blocks.setdefault(block, np.zeros(BLOCK, bool))
                own[bits[bits // BLOCK == block] % BLOCK] = True
        if blocks:
            packed = [np.packbits(b, bitorder="little").tobytes() for b in blocks.values()]
            yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.int64()), pa.array(packed)], ["block", "bits"])

    sketch = docs.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    bits = sketch.where("n > 1").select((F.col("cell") % BITMAP).alias("bit"))
    spread = bits.repartition((F.col("bit") / BLOCK).cast("long")).sortWithinPartitions("bit")
    bitmap = np.zeros(BITMAP // 8, np.uint8)
    for row in spread.mapInArrow(put_together, "block long, bits binary").toLocalIterator():
        bitmap[row.block * BLOCK // 8 :][: BLOCK // 8] = np.frombuffer(row.bits, np.uint8)
    return bitmap


def _cells(held: list[np.ndarray]) -> pa.RecordBatch:
    cells, n = np.unique(np.concatenate(held) % np.uint64(CELLS), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(cells.astype(np.int64)), pa.array(n)], ["cell", "n"])


_ENTRY = "anchor long, doc_id long, text_key long, start long, windows binary"


def _entries(docs: DataFrame, size: int) -> DataFrame:
    """The windows that may be repeated: a row for each stretch of them with one anchor."""
    shared = docs.sparkSession.sparkContext.broadcast(_repeated_cells(docs, size).tobytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = np.frombuffer(shared.value, np.uint8)
        for batch in batches:
            for part in parts(batch, "text"):
                columns: list[list] = [[], [], [], [], []]
                for doc_id, key, text in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text_key", "text"))):
                    windows, anchors = window_hashes(text or "", size)
                    if not len(windows):
                        continue
                    starts = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
                    bits = anchors[starts] % np.uint64(CELLS) % np.uint64(BITMAP)
                    found = bitmap[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8) & 1
                    ends = np.append(starts[1:], len(windows))
                    for s, e in zip(starts[found > 0].tolist(), ends[found > 0].tolist()):
                        row = int(anchors[s].view(np.int64)), doc_id, key, s, windows[s:e].tobytes()
                        for column, value in zip(columns, row):
                            column.append(value)
                if columns[0]:
                    types = [pa.int64()] * 4 + [pa.binary()]
                    yield pa.RecordBatch.from_arrays([*map(pa.array, columns, types)], _names(_ENTRY))

    return docs.where("doc_id is not null").mapInArrow(run, _ENTRY)


def _names(ddl: str) -> list[str]:
    return [field.split()[0] for field in ddl.split(", ")]


_STRETCH = "doc_id long, text_key long, first long, end long"


def _gathered(entries: DataFrame, size: int) -> DataFrame:
    """Marked stretches of words, with the documents of each anchor in one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor = doc = None
        seen: set[int] = set()
        own: list[int] = []
        for batch in batches:
            marked = []
            for a, d, key, start, data in zip(*(c.to_pylist() for c in batch.columns)):
                if a != anchor:
                    anchor, doc, seen, own = a, d, set(), []
                elif d != doc:
                    seen.update(own)
                    doc, own = d, []
                windows = np.frombuffer(data, np.int64).tolist()
                own += windows
                if seen and not seen.isdisjoint(windows):
                    hit = np.array([False, *map(seen.__contains__, windows), False])
                    edges = np.flatnonzero(hit[1:] != hit[:-1]).tolist()
                    marked += [(d, key, start + s, start + e - 1 + size) for s, e in zip(edges[::2], edges[1::2])]
            if marked:
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*marked))], _names(_STRETCH))

    together = entries.repartition("anchor").sortWithinPartitions("anchor", "doc_id")
    return together.mapInArrow(run, _STRETCH)


def _aggregated(entries: DataFrame, size: int) -> DataFrame:
    """Marked stretches of words, by the smallest id of each window."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stretches = batch.column("windows").to_pylist()
            lengths = np.array([len(s) // 8 for s in stretches], np.int64)
            windows = np.frombuffer(b"".join(stretches), np.int64)
            anchor, doc, key, start = (np.repeat(batch.column(c).to_numpy(), lengths) for c in _names(_ENTRY)[:4])
            within = np.arange(len(windows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            columns = [anchor, doc, key, start + within, windows]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], [*_names(_ENTRY)[:4], "window"])

    single = entries.mapInArrow(run, "anchor long, doc_id long, text_key long, start long, window long")
    least = materialize(single.groupBy("anchor", "window").agg(F.min("doc_id").alias("least")))
    later = single.join(least, ["anchor", "window"]).where("least < doc_id")
    return later.select("doc_id", "text_key", F.col("start").alias("first"), (F.col("start") + size).alias("end"))


def repeated_stretches(docs: DataFrame, size: int = 50, gathered: int = GATHERED) -> DataFrame:
    """(doc_id, text_key, first, end): stretches of words to remove; they may overlap."""
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    entries = materialize(_entries(keyed, size))
    busy = entries.groupBy("anchor").count().where(F.col("count") > gathered).select("anchor")
    busy = materialize(busy)
    if busy.isEmpty():
        return _gathered(entries, size)
    rest = _gathered(entries.join(busy, "anchor", "left_anti"), size)
    return rest.unionByName(_aggregated(entries.join(busy, "anchor", "left_semi"), size))


def without_repeats(docs: DataFrame, size: int = 50, gathered: int = GATHERED) -> DataFrame:
    """(doc_id, n_words, n_removed, kept, kept_sha256) of each row of ``docs``.

    ``kept`` holds the words left, with one space between them.
    """
    stretches = repeated_stretches(docs, size, gathered)
    cuts = stretches.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("first", "end")).alias("cuts"))
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    joined = keyed.join(cuts, ["doc_id", "text_key"], "left").select("doc_id", "text", "cuts")
    schema = "doc_id long, n_words long, n_removed long, kept string, kept_sha256 string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, "text"):
                rows = []
                for doc_id, text, cuts in zip(*(c.to_pylist() for c in part.columns)):
                    words = (text or "").encode().split()
                    kept, at = [], 0
                    for first, end in sorted((c["first"], c["end"]) for c in cuts or ()):
                        kept += words[at:first]
                        at = max(at, end)
                    kept += words[at:]
                    data = b" ".join(kept)
                    digest = hashlib.sha256(data).hexdigest()
                    rows.append((doc_id, len(words), len(words) - len(kept), data.decode(), digest))
                types = [pa.int64()] * 3 + [pa.string()] * 2
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows), types)], _names(schema))

    return joined.mapInArrow(run, schema)
