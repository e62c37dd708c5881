"""Near-duplicate documents by SimHash.

Each text gets one 64-bit fingerprint (Charikar, 2002) from the XXH64 hashes
of its word shingles; texts whose fingerprints differ in few bits are linked,
and linked texts form groups.

Links are searched among different fingerprints only, so copies of one text
cost one entry however many there are. Two fingerprints that differ in at most
``k`` bits agree on at least ``m - k`` of any ``m`` pieces, so each is entered
under every choice of ``m - k`` pieces and meets all its partners there. Every
fingerprint carries a table of its Hamming distances to reference
fingerprints (pivots): by the triangle inequality, a pair whose distances to
any pivot differ by more than ``k`` cannot be linked and is discarded. Pairs
left are verified bit by bit. Nothing is capped, so no link is lost.

Null texts count as empty. An empty text has fingerprint zero and is grouped
like any other. Rows with a null ``doc_id`` are kept and take part; an empty
table gives an empty result.
"""

from __future__ import annotations

import random
from functools import reduce
from itertools import accumulate, combinations, repeat
from math import log2
from operator import and_

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.llm.texts import with_text_columns
from sitelens.operators.graph import connected_components
from sitelens.sources.checkpoints import materialize

BITS = 64
SEED = 42
#: Reference fingerprints, spread at random; packed eight distances to a long.
PIVOTS = [random.Random(seed).getrandbits(BITS) for seed in range(16)]


def simhash(text: str, shingle: int) -> int:
    """Bit i is set if more than half of the shingles' hashes have it set."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), len(words) - shingle + 1
    if n <= 1:
        digests = xxhash.xxh64_digest(joined, SEED)
    else:
        starts = [0, *accumulate(len(w) + 1 for w in words)]
        slices = map(slice, starts[:n], [s - 1 for s in starts[shingle:]])
        digests = b"".join(map(xxhash.xxh64_digest, map(joined.__getitem__, slices), repeat(SEED)))
    bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, BITS)
    return int.from_bytes(np.packbits(2 * bits.sum(0, dtype=np.int64) > len(bits)).tobytes(), "big", signed=True)


def with_simhash(docs: DataFrame, shingle: int) -> DataFrame:
    """``docs`` with ``simhash``, a signed 64-bit integer, in the place of ``text``."""

    def start():
        return lambda texts: [[simhash(t, shingle) for t in texts]]

    return with_text_columns(docs, start, "simhash long", keep=False)


def _distance(a: Column, b: Column | int) -> Column:
    return F.bit_count(a.bitwiseXOR(b if isinstance(b, Column) else F.lit(b - (1 << BITS) if b >> (BITS - 1) else b)))


def _pieces(count: int) -> list[int]:
    """Masks that share out the bits evenly, as signed 64-bit integers."""
    cuts = [i * BITS // count for i in range(count + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]


def _piece_count(fingerprints: int, distance: int) -> int:
    """The fewest pieces whose keys are long enough to tell that many fingerprints apart."""
    need = log2(max(fingerprints, 2))
    return next((m for m in range(distance + 2, 2 * distance + 6) if BITS * (m - distance) / m >= need), 2 * distance + 6)


def links(fingerprints: DataFrame, distance: int, pieces: int | None = None) -> DataFrame:
    """(a, b), a < b: all pairs of the distinct ``simhash`` values within ``distance`` bits."""
    pieces = pieces or _piece_count(fingerprints.count(), distance)
    signed = lambda x: x - (1 << BITS) if x >> (BITS - 1) else x
    masks = [signed(sum(chosen)) for chosen in combinations(_pieces(pieces), pieces - distance)]
    value = F.col("simhash")
    keyed = fingerprints.select(
        value,
        F.array(*(_distance(value, p).cast("byte") for p in PIVOTS)).alias("pivots"),
        F.explode(F.array(*(F.struct(F.lit(i).alias("choice"), value.bitwiseAND(F.lit(m)).alias("part")) for i, m in enumerate(masks)))).alias("key"),
    ).select("simhash", "pivots", "key.choice", "key.part")
    a, b = keyed.alias("a"), keyed.alias("b")
    near = reduce(and_, (F.abs(F.col("a.pivots")[i] - F.col("b.pivots")[i]) <= distance for i in range(len(PIVOTS))))
    same = (F.col("a.choice") == F.col("b.choice")) & (F.col("a.part") == F.col("b.part"))
    ordered = F.col("a.simhash") < F.col("b.simhash")
    close = _distance(F.col("a.simhash"), F.col("b.simhash")) <= distance
    return a.join(b, same & ordered & near & close).select(F.col("a.simhash").alias("a"), F.col("b.simhash").alias("b")).distinct()


def groups(prints: DataFrame, distance: int) -> DataFrame:
    """(simhash, component): each distinct fingerprint and the least one linked to it."""
    distinct = materialize(prints.select("simhash").distinct())
    linked = connected_components(links(distinct, distance))
    return distinct.join(linked, distinct["simhash"] == linked["node"], "left").select(
        "simhash", F.coalesce("component", "simhash").alias("component")
    )


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """(doc_id, simhash, component_id) of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` of the group; null only if no
    row of the group has one.
    """
    prints = materialize(with_simhash(docs.select("doc_id", "text"), shingle))
    smallest = prints.groupBy("simhash").agg(F.min("doc_id").alias("least"))
    component = materialize(groups(prints, distance).join(smallest, "simhash"))
    ids = component.groupBy("component").agg(F.min("least").alias("component_id"))
    labels = materialize(component.join(ids, "component").select("simhash", "component_id"))
    return prints.join(labels, "simhash").select("doc_id", "simhash", "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """One row of ``docs`` for each group, with all its columns: the one with the smallest ``doc_id``.

    Among rows with that id, the text decides and then any one row stays; a
    null id comes last.
    """
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_key"))
    prints = with_simhash(docs.select(row.alias("row"), "text"), shingle).groupBy("simhash", "row").agg(F.count(F.lit(1)).alias("rows"))
    prints = materialize(prints)
    least = prints.groupBy("simhash").agg(F.min(F.struct("row", "rows")).alias("least"))
    first = groups(prints, distance).join(least, "simhash").groupBy("component").agg(F.min("least").alias("least"))
    first = materialize(first.select("least.row.id", "least.row.text_key", "least.rows"))
    same = F.col("d.doc_id").eqNullSafe(F.col("f.id")) & (F.xxhash64(F.col("d.text")) == F.col("f.text_key"))
    kept = docs.alias("d").join(first.where("rows = 1").alias("f"), same, "left_semi")
    repeated = first.where("rows > 1")
    if repeated.isEmpty():
        return kept
    once = docs.alias("d").join(repeated.alias("f"), same, "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.unionByName(once)
