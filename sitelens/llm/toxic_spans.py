"""Toxic spans by a linear-chain conditional random field.

A token is described by several features: the whole word, its beginnings (3 to 8
letters of a longer word, since insults are inflected) and the word before it, since
some words insult only after others. Features are taken if they give enough evidence
of toxic documents, where each pair of neighbours that a word has counts once: an
insult stands among many words, a harmless word of a copied text always among the
same. Toxic documents without such a feature are then covered greedily by rarer ones.

The field (Lafferty et al., 2001) has two states, a weight for each feature, one for
the length of the text and two for the transitions. Only whole documents carry labels.
They label all tokens of a clean document as clean, and say of a toxic one that some of
its tokens are toxic, but not which; the weights make these partial labels likeliest.
So a word that also stands in clean documents counts for little by itself, but for
much where more of its kind surround it.

The score of a document is the probability that any of its tokens is toxic. In
documents that score one half or more, forward and backward passes give each token's
own probability, and the offending offsets are the stretches of tokens at least half as
probable as the likeliest one. Tokens without a feature are clean.

The model is fitted on a bounded sample: at most ``per_class`` labelled documents of
each class, those with the smallest hash of their id, and of each of them at most
``STEPS`` steps through tokens with features. Scores come from the whole text alone.

Null texts count as empty; they have no tokens and score 0. If no document is
labelled toxic, all scores are 0. Of several labels for one id the highest
counts; labels with a null id or value are left out. Repeated rows score alike.
Columns of ``docs`` may have any names; those that the result adds replace them.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.llm.texts import where_text, with_text_columns
from sitelens.sources.checkpoints import materialize

PER_CLASS = 10_000
#: Steps through one document of the sample: tokens with features, and gaps between them.
STEPS = 64
#: Evidence (in nats) that hardly one of a million features reaches by chance. One with less
#: has to explain some toxic documents that no other does, and many for each clean one.
SUPPORT, RATIO, EVIDENCE = 3, 20, 15.0
_KEPT_TOKENS = 500_000
_WORD = re.compile(r"\w+")


def _tokens(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def _features(token: str) -> list[str]:
    """The whole token, which ends in a full stop, and its beginnings."""
    return [token + ".", *(token[:n] for n in range(3, min(9, len(token))))]


class Finder(dict):
    """Finds the tokens with known features; keeps the numbers of each token's own ones."""

    def __init__(self, features: Iterable[str]):
        super().__init__()
        self.number = {f: i for i, f in enumerate(features)}
        self.second = {f.split(" ")[1] for f in self.number if " " in f}

    def __missing__(self, token: str) -> tuple[int, ...]:
        if len(self) >= _KEPT_TOKENS:
            self.clear()
        self[token] = found = tuple(self.number[f] for f in _features(token) if f in self.number)
        return found

    def find(self, tokens: list[str]) -> dict[int, tuple[int, ...]]:
        """Feature numbers by place, in order, for the tokens that have any."""
        found = {i: numbers for i, numbers in enumerate(map(self.__getitem__, tokens)) if numbers}
        if self.second.isdisjoint(tokens):
            return found
        for i, pair in enumerate(zip(tokens, tokens[1:]), 1):
            if pair[1] in self.second and (number := self.number.get(" ".join(pair))) is not None:
                found[i] = (*found.get(i, ()), number)
        return dict(sorted(found.items()))


def _steps(places: Iterable[int]) -> list[int | None]:
    """``places`` in order, with None wherever clean tokens lie between two."""
    steps: list[int | None] = []
    for i in places:
        if steps and steps[-1] != i - 1:
            steps.append(None)
        steps.append(i)
    return steps


@dataclass(frozen=True)
class Model:
    """weights: of the toxic state, by feature; length: for each e-fold of a text's tokens.

    stay and enter: of the transitions toxic to toxic and clean to toxic;
    a step into the clean state weighs nothing.
    """

    weights: dict[str, float]
    length: float = 0.0
    stay: float = 0.0
    enter: float = 0.0

    def _forward(self, emissions: list[float]) -> list[float]:
        """Odds of the toxic state at each token, given those before it."""
        stay, enter = math.exp(self.stay), math.exp(self.enter)
        odds, forward = 0.0, []
        for e in emissions:
            odds = e * (enter + odds * stay) / (1.0 + odds)
            forward.append(odds)
        return forward

    def any_toxic(self, emissions: list[float]) -> float:
        """Probability that the toxic state occurs at all."""
        return -math.expm1(-sum(map(math.log1p, self._forward(emissions))))

    def marginals(self, emissions: list[float]) -> list[float]:
        """Probability of the toxic state at each token, by forward and backward odds."""
        stay, enter = math.exp(self.stay), math.exp(self.enter)
        ahead, forward = 1.0, self._forward(emissions)
        out = [0.0] * len(emissions)
        for i in range(len(emissions) - 1, -1, -1):
            both = forward[i] * ahead
            out[i] = both / (1.0 + both)
            e = emissions[i] * ahead
            ahead = (1.0 + stay * e) / (1.0 + enter * e)
        return out


class Tagger:
    """Scores texts and finds their toxic spans."""

    def __init__(self, model: Model):
        self.model, self.finder, self.weights = model, Finder(model.weights), [*model.weights.values()]

    def tag(self, text: str) -> tuple[float, list[tuple[int, int]]]:
        """(score, spans), spans as code points with exclusive ends."""
        tokens = _tokens(text) if self.weights else []
        if not (found := self.finder.find(tokens)):
            return 0.0, []
        base, steps = self.model.length * math.log(len(tokens)), _steps(found)
        emissions = [0.0 if i is None else math.exp(base + sum(self.weights[f] for f in found[i])) for i in steps]
        if (score := self.model.any_toxic(emissions)) < 0.5:
            return score, []
        marginals = self.model.marginals(emissions)
        least = max(marginals) / 2
        toxic = {i for i, p in zip(steps, marginals) if i is not None and p >= least}
        spans: list[tuple[int, int]] = []
        for i, m in enumerate(_WORD.finditer(text)):
            if i in toxic:
                spans.append((spans.pop()[0] if i - 1 in toxic else m.start(), m.end()))
        return score, spans


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """True for one in ``folds`` ids, by the CRC-32 of the id as text; null for a null id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == 0


def _sample(docs: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """(toxic, text) of a bounded sample of labelled documents."""
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    mixed = F.xxhash64("doc_id")
    chosen = [known.where(F.col("toxic") == t).orderBy(mixed, "doc_id").limit(per_class) for t in (0, 1)]
    ids = materialize(chosen[0].unionByName(chosen[1]))
    return materialize(docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("toxic", "text"))


def _counted(sample: DataFrame) -> DataFrame:
    """(feature, toxic, clean): documents of the sample with each feature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter(), Counter()
            for toxic, text in zip(*(c.to_pylist() for c in batch.columns)):
                tokens = _tokens(text)
                found = {f for t in set(tokens) for f in _features(t)}
                counts[toxic > 0].update(found.union(map(" ".join, zip(tokens, tokens[1:]))))
            features = counts[0].keys() | counts[1].keys()
            rows = [(f, counts[1][f], counts[0][f]) for f in features]
            yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows))] if rows else [pa.array([], t) for t in (pa.string(), pa.int64(), pa.int64())], ["feature", "toxic", "clean"])

    found = sample.mapInArrow(run, "feature string, toxic long, clean long")
    return found.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _evidence(toxic, clean, share: float, log=math.log):
    """How much likelier the labels of the documents with a feature are by their own share of toxic ones.

    share: that of the whole sample. Zero where the feature speaks for clean documents.
    """
    both = toxic + clean
    return toxic * log(toxic / (both * share)) + clean * log((clean + 1e-9) / (both * (1 - share)))


def explaining_features(sample: DataFrame) -> list[str]:
    """Features that between them mark the toxic documents of the sample."""
    share = sample.agg(F.avg((F.col("toxic") > 0).cast("double"))).first()[0]
    if not share or share == 1:
        return []
    toxic, clean = F.col("toxic"), F.col("clean")
    telling = (toxic > (toxic + clean) * share) & (_evidence(toxic, clean, share, F.log) >= EVIDENCE)
    rows = _counted(sample).where((toxic >= SUPPORT) & ((toxic >= RATIO * clean) | telling)).collect()
    names, seldom = [r.feature for r in rows], [r.clean for r in rows]
    sure = [r.toxic >= RATIO * r.clean for r in rows]

    def start():
        finder = Finder(names)

        def look(text: str) -> tuple[list[int], list[int]]:
            tokens, first = ["", *_tokens(text), ""], {}
            for i, numbers in finder.find(tokens).items():
                for f in numbers:
                    first.setdefault(f, i)
            return list(first), [crc32(f"{tokens[i - 1]} {tokens[i + 1]}".encode()) for i in first.values()]

        return lambda texts: list(zip(*map(look, texts))) or [[], []]

    held = with_text_columns(sample.where("toxic > 0"), start, "found array<int>, around array<long>", keep=False)
    having: list[list[int]] = [[] for _ in names]
    around: list[set[int]] = [set() for _ in names]
    for d, row in enumerate(held.select("found", "around").collect()):
        for f, context in zip(row.found, row.around):
            having[f].append(d)
            around[f].add(context)

    def gain(f: int, toxic: int) -> float:
        return _evidence(toxic, seldom[f], share) if toxic > (toxic + seldom[f]) * share else 0.0

    def order(f: int, toxic: int) -> tuple:
        return -gain(f, toxic), " " in names[f], -len(names[f]), names[f]

    explained, taken = set(), []
    telling = (f for f in range(len(names)) if gain(f, len(around[f])) >= EVIDENCE)
    for f in sorted(telling, key=lambda f: order(f, len(around[f]))):
        parts = {part for word in names[f].split(" ") for part in _features(word.rstrip("."))}
        if parts.isdisjoint(taken) and not any(t.startswith(names[f]) for t in taken):
            taken.append(names[f])
            explained.update(having[f])

    # Greedy cover of the rest; an entry of the heap may be outdated and is then put back.
    left = [len(h) for h in having]
    heap = [(order(f, left[f]), f) for f in range(len(names))]
    heapq.heapify(heap)
    while heap:
        was, f = heapq.heappop(heap)
        left[f] = sum(d not in explained for d in having[f])
        if left[f] < SUPPORT or not (sure[f] or gain(f, left[f]) >= EVIDENCE):
            continue
        if (now := order(f, left[f])) > was:
            heapq.heappush(heap, (now, f))
            continue
        taken.append(names[f])
        explained.update(having[f])
    return taken


def _walks(sample: DataFrame, features: list[str]) -> list:
    """(toxic, words, steps) of the documents with features; a step without numbers is a gap."""

    def start():
        finder = Finder(features)

        def walk(text: str) -> tuple[int, list[list[int]]]:
            found = finder.find(tokens := _tokens(text))
            return len(tokens), [list(found.get(i, ())) for i in _steps(found)[:STEPS]]

        return lambda texts: list(zip(*map(walk, texts))) or [[], []]

    found = with_text_columns(sample, start, "words long, steps array<array<int>>", keep=False)
    return found.where(F.size("steps") > 0).select("toxic", "words", "steps").collect()


def fit_field(walks: list, features: int, rounds: int = 300, rate: float = 0.1) -> np.ndarray:
    """Weights [*features, length, stay, enter] by gradient ascent on the likelihood of the labels.

    A clean document has no toxic token, a toxic one at least one. Each gradient is what
    the field expects of a feature or transition given the label, less what it expects
    without it; a small penalty keeps the weights finite.
    """
    kinds: dict[tuple[int, ...], int] = {(): 0}
    n, width = len(walks), max(len(w[2]) for w in walks)
    at = np.zeros((n, width), int)
    for row, (_, _, steps) in zip(at, walks):
        row[: len(steps)] = [kinds.setdefault(tuple(s), len(kinds)) for s in steps]
    has = np.zeros((len(kinds), features))
    for numbers, kind in kinds.items():
        has[kind, list(numbers)] = 1.0
    toxic = np.array([w[0] > 0 for w in walks])
    length = np.log([w[1] for w in walks])
    weights = np.zeros(features + 3)
    weights[-1] = -1.0
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, rounds + 1):
        stay, enter = np.exp(weights[-2:])
        emit = np.where(at > 0, np.exp((has @ weights[:features])[at] + weights[features] * length[:, None]), 0.0)
        odds, ahead = np.zeros((n, width)), np.ones((n, width))
        odds[:, 0] = emit[:, 0] * enter
        for i in range(1, width):
            odds[:, i] = emit[:, i] * (enter + odds[:, i - 1] * stay) / (1 + odds[:, i - 1])
        for i in range(width - 2, -1, -1):
            e = emit[:, i + 1] * ahead[:, i + 1]
            ahead[:, i] = (1 + stay * e) / (1 + enter * e)
        p = odds * ahead / (1 + odds * ahead)
        both = p[:, 1:] * odds[:, :-1] * stay / (enter + odds[:, :-1] * stay)
        # Given that some token is toxic, each expectation grows by 1 / P(any toxic).
        total = np.log1p(odds).sum(axis=1)
        more = np.where(toxic, 1 / np.expm1(np.clip(total, 1e-9, 500)), -1.0)
        seen = np.bincount(at.ravel(), (p * more[:, None]).ravel(), len(kinds)) @ has
        stays, all_toxic = (both.sum(axis=1) * more).sum(), p.sum(axis=1) * more
        gradient = np.array([*seen, (all_toxic * length).sum(), stays, all_toxic.sum() - stays]) - 0.5 * weights
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        weights += rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
    return weights


def fit(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> Model:
    """The model learnt from ``labels`` (doc_id, toxic) of ``docs``."""
    sample = _sample(docs, labels, per_class)
    features = explaining_features(sample)
    if not features:
        return Model({})
    *weights, length, stay, enter = fit_field(_walks(sample, features), len(features)).tolist()
    return Model(dict(zip(features, weights)), length, stay, enter)


def with_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` without its texts, but with ``score`` and the offending offsets in ``toxic_spans``."""

    def start():
        tagger = Tagger(model)
        return lambda texts: list(zip(*map(tagger.tag, texts))) or [[], []]

    return with_text_columns(docs, start, "score double, toxic_spans array<struct<start:long,end:long>>", keep=False)


def without_toxic(docs: DataFrame, model: Model, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``least``, with the same columns."""

    def start():
        tagger = Tagger(model)
        return lambda texts: [tagger.tag(t)[0] < least for t in texts]

    return where_text(docs, start)
