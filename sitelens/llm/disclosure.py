"""Personal data: identifiers, and the words that give them away.

Identifiers (e-mail and IP addresses, card and phone numbers) are found by
their form. Other words can reveal them too: a name or a street that stands
in the corpus almost only in texts with one phone number. How strongly a term
reveals an identifier is measured as in information-theoretic sanitisation
(Sánchez and Batet, "C-sanitized", 2016): the pointwise mutual information
PMI(identifier; term) against the identifier's own information content. The
difference, ``-log2 P(identifier | term)``, is the number of bits that still
hide the identifier from a reader who sees the term. Terms that leave fewer
bits than a threshold are removed, those just above it are generalised.

Counts cover all documents, and a term and an identifier may stand anywhere in
them: a name in the greeting of a letter can reveal the number in its signature.
A term counts as evidence only when at least ``min_texts`` different texts show
the two together, so copies of one text prove nothing.
Terms are looked up in blocks of bounded size, each broadcast on its own.

Null texts count as empty; an empty text or table has no spans. Repeated rows
are treated alike.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from sitelens.llm.texts import parts
from sitelens.sources.checkpoints import materialize

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
Span = tuple[int, int, str]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_WORD = re.compile(r"\w+")

#: Terms in one broadcast block, some 100 bytes each.
BLOCK_TERMS = 200_000


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from each @ so that long words cost no rescans."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _digits(value: str) -> str:
    return "".join(_DIGIT.findall(value))


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def identifiers(text: str) -> list[Span]:
    """(start, end, kind) of every identifier, by start and then kind."""
    found = [(s, e, 0) for s, e in _emails(text)] if "@" in text else []
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(p := x.lstrip("0")) <= 3 and int(p or 0) <= 255 for x in m[0].split(".")):
                found.append((*m.span(), 1))
        for m in _CARD.finditer(text):
            if 12 <= len(d := _digits(m[0])) <= 19 and _luhn(d):
                found.append((*m.span(), 2))
        if "+" in text:
            found += [(*m.span(), 3) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    found.sort(key=lambda x: (x[0], x[2]))
    return [(s, e, KINDS[k]) for s, e, k in found]


def _outside(words: list[re.Match], spans: list[Span]) -> list[re.Match]:
    """The words that overlap none of the spans."""
    free, spans, i, covered = [], sorted(spans), 0, 0
    for w in words:
        while i < len(spans) and spans[i][0] < w.end():
            covered, i = max(covered, spans[i][1]), i + 1
        if w.start() >= covered:
            free.append(w)
    return free


def _described(docs: DataFrame) -> DataFrame:
    """(text_key, copies, entities, terms): each different text with identifiers, and its number of rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.string())]
        for batch in batches:
            for part in parts(batch, "text"):
                copies: Counter = Counter()
                found = {}
                for text in part.column("text").to_pylist():
                    spans = identifiers(text or "")
                    if not spans:
                        continue
                    key = xxhash.xxh64_intdigest(text.encode()) - (1 << 63)
                    copies[key] += 1
                    if key not in found:
                        values = ((k, text[s:e].lower() if k == "email" else _digits(text[s:e])) for s, e, k in spans)
                        terms = {w[0].lower() for w in _outside(list(_WORD.finditer(text)), spans)}
                        found[key] = list({f"{kind}:{value}" for kind, value in values}), list(terms)
                if found:
                    columns = [found, copies.values(), *zip(*found.values())]
                    yield pa.RecordBatch.from_arrays([*map(pa.array, columns, types)], ["text_key", "copies", "entities", "terms"])

    schema = "text_key long, copies long, entities array<string>, terms array<string>"
    first = (F.first(c).alias(c) for c in ("entities", "terms"))
    return docs.select("text").mapInArrow(run, schema).groupBy("text_key").agg(F.sum("copies").alias("copies"), *first)


def _together(docs: DataFrame, min_texts: int) -> DataFrame:
    """(term, together): the most rows that a term shares with one identifier, in ``min_texts`` texts or more."""
    texts = materialize(_described(docs))
    standing = texts.select("text_key", F.explode("entities").alias("entity"))
    # Identifiers that stand in the same texts share the same terms, so one of them is enough.
    where = {"texts": F.count(F.lit(1)), "keys": F.bit_xor("text_key"), "mixed": F.bit_xor(F.xxhash64("text_key"))}
    repeated = standing.groupBy("entity").agg(*(c.alias(n) for n, c in where.items())).where(F.col("texts") >= min_texts)
    chosen = repeated.groupBy(*where).agg(F.min("entity").alias("entity")).select("entity")
    return (
        standing.join(chosen, "entity")
        .join(texts, "text_key")
        .select("entity", "copies", F.explode("terms").alias("term"))
        .groupBy("entity", "term")
        .agg(F.sum("copies").alias("together"), F.count(F.lit(1)).alias("texts"))
        .where(F.col("texts") >= min_texts)
        .groupBy("term")
        .agg(F.max("together").alias("together"))
    )


def _blocks(terms: DataFrame, size: int) -> Iterator[list]:
    """The rows of ``terms`` in blocks of about ``size``, each small enough to broadcast."""
    blocks = -(-terms.count() // size)
    for i in range(blocks):
        yield terms.where(F.pmod(F.xxhash64("term"), F.lit(blocks)) == i).collect()


def _documents_with(docs: DataFrame, terms: list[str]) -> DataFrame:
    """(term, documents): in how many rows of ``docs`` each of ``terms`` stands."""
    known = docs.sparkSession.sparkContext.broadcast(frozenset(terms))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for part in parts(batch, "text"):
                for text in part.column("text").to_pylist():
                    seen.update(known.value.intersection(_WORD.findall((text or "").lower())))
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(seen.values())], ["term", "documents"])

    found = docs.select("text").mapInArrow(run, "term string, documents long")
    return found.groupBy("term").agg(F.sum("documents").alias("documents"))


def revealing_terms(
    docs: DataFrame, min_texts: int = 3, most_bits: float = 2.0, block_terms: int = BLOCK_TERMS
) -> DataFrame:
    """(term, bits): terms that leave at most ``most_bits`` bits hiding some identifier."""
    near = materialize(_together(docs, min_texts))
    found = near.select("term", F.lit(0.0).alias("bits")).limit(0)
    for block in _blocks(near, block_terms):
        counted = _documents_with(docs, [r["term"] for r in block])
        bits = F.greatest(F.lit(0.0), F.log2(F.col("documents") / F.col("together")))
        found = found.unionByName(near.join(counted, "term").select("term", bits.alias("bits")))
    return materialize(found.where(F.col("bits") <= most_bits))


def _term_marks(text: str, spans: list[Span], terms: dict[str, str]) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, replacement) of each of ``terms``, save inside identifiers."""
    if not terms or terms.keys().isdisjoint(_WORD.findall(text.lower())):
        return []
    words = _outside([w for w in _WORD.finditer(text) if w[0].lower() in terms], spans)
    return [(*w.span(), TERM, terms[w[0].lower()]) for w in words]


def _rewritten(text: str, marks: list[tuple[int, int, str, str]]) -> str:
    out, at = [], 0
    for start, end, _, instead in marks:
        if start >= at:
            out += [text[at:start], instead]
        at = max(at, end)
    return "".join([*out, text[at:]])


def joined(spans: list[Span]) -> str:
    """kind:start:end of each span, in code points with exclusive ends, by commas."""
    return ",".join(f"{kind}:{s}:{e}" for s, e, kind, *_ in spans)


def sanitise(
    docs: DataFrame,
    min_texts: int = 3,
    remove_bits: float = 1.0,
    generalise_bits: float = 2.0,
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """``docs`` with identifiers masked and revealing terms generalised or removed.

    Adds ``sanitised`` (the rewritten text), ``spans`` (all spans of the text
    as it came in), ``base_sha256`` (digest of the identifier spans) and the
    counts ``n_email``, ``n_ip``, ``n_card`` and ``n_phone``. A term that
    leaves at most ``remove_bits`` bits is removed, one that leaves at most
    ``generalise_bits`` becomes ``[TERM]``.
    """
    terms = revealing_terms(docs, min_texts, max(remove_bits, generalise_bits), block_terms)
    blocks = [{}] if terms.isEmpty() else _blocks(terms, block_terms)
    ahead: dict[str, str] | None = None
    for block in blocks:
        if ahead is not None:
            docs = materialize(_masked(docs, ahead, last=False))
        ahead = {r["term"]: "" if r["bits"] <= remove_bits else "[TERM]" for r in block}
    return _masked(docs, ahead or {}, last=True)


def masked_texts(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with sanitised texts and the same columns, whatever their names."""
    names = {c: f"column_{i}" for i, c in enumerate(docs.columns) if c != "text"}
    found = sanitise(docs.withColumnsRenamed(names), **options)
    return found.select(*(F.col("sanitised").alias(c) if c == "text" else F.col(names[c]).alias(c) for c in docs.columns))


_MARKS = "revealing_term_marks"
_MARKS_DDL = f"{_MARKS} array<struct<start:long,end:long,kind:string,instead:string>>"
_ADDED = "sanitised string, spans string, base_sha256 string, n_email long, n_ip long, n_card long, n_phone long"
_ORDER = {kind: i for i, kind in enumerate((*KINDS, TERM))}


def _results(text: str, spans: list[Span], marks: list[tuple[int, int, str, str]]) -> tuple:
    marks = sorted([*((s, e, k, f"[{k.upper()}]") for s, e, k in spans), *marks], key=lambda m: (m[0], _ORDER[m[2]]))
    kinds = [kind for _, _, kind in spans]
    digest = hashlib.sha256(joined(spans).encode()).hexdigest()
    return (_rewritten(text, marks), joined(marks), digest, *map(kinds.count, KINDS))


def _masked(docs: DataFrame, terms: dict[str, str], last: bool) -> DataFrame:
    """Marks one block of terms; the last one turns all marks into the result columns."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)
    new = _parse_datatype_string(_ADDED if last else _MARKS_DDL)
    fields = [f for f in docs.schema.fields if f.name not in {*new.names, _MARKS}]
    names, types = [f.name for f in fields], [f.type for f in to_arrow_schema(new)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, "text"):
                earlier = part.column(_MARKS).to_pylist() if _MARKS in part.schema.names else repeat(None)
                rows = []
                for text, before in zip(part.column("text").to_pylist(), earlier):
                    spans = identifiers(text := text or "")
                    marks = [tuple(m.values()) for m in before or ()] + _term_marks(text, spans, shared.value)
                    rows.append(_results(text, spans, marks) if last else (marks,))
                values = map(pa.array, zip(*rows), types)
                yield pa.RecordBatch.from_arrays([*map(part.column, names), *values], [*names, *new.names])

    return docs.mapInArrow(run, StructType([*fields, *new.fields]))
