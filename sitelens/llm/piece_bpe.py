"""SentencePiece encoding and decoding for vocabularies of merges.

A text starts as its characters. An agenda holds all neighbours that form a piece,
ordered by the piece's score and then by position; the first pair is merged and its
new neighbours join the agenda, until none is left. The agenda is a heap; for a few
characters it is a list of scores by position, whose least one is found faster.
Characters outside the vocabulary become their UTF-8 bytes.

No piece goes on from a letter into the white space behind it, so what stands
between such places is encoded alike everywhere. Each task encodes every such
stretch once and keeps its tokens for the next texts; the store is emptied when it
is full. In each Arrow batch the ``sentencepiece`` library encodes the new stretches
too, and ``agrees`` tells whether it found the same tokens for all of a text.

Null texts count as empty; an empty text has no tokens. Repeated rows stay, each
with its tokens.
"""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from sitelens.llm.texts import with_text_columns

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
#: Stretches whose tokens a task keeps, some 300 bytes each.
KEPT_STRETCHES = 600_000
#: Characters up to which the agenda is a list.
SHORT = 60
#: Characters of a text that are encoded at once.
BLOCK = 1 << 20

_STRETCH = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_CUT = re.compile(f"(?<!{SPACE}){SPACE}")


class PieceBpe:
    """Encodes texts and decodes ids by one model file."""

    def __init__(self, path: str, kept: int = KEPT_STRETCHES):
        self.library = SentencePieceProcessor(model_file=path)
        model, ids = self.library, range(self.library.get_piece_size())
        if model.normalize(" a  ﬁ ") != " a  ﬁ ".replace(" ", SPACE).join([SPACE, ""]):
            raise ValueError(f"{path}: texts are changed before they are encoded")
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.ids = {model.id_to_piece(i): i for i in plain}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError(f"{path}: a piece goes on after white space")
        self.order = {piece: -model.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.kept, self.known, self.numbers, self.disputed = kept, {}, {}, set()

    def merge_short(self, text: str) -> list[str]:
        """What ``merge`` gives, in time that grows with the square of the length."""
        parts, score = list(text), self.order.get
        agenda = [score(pair, math.inf) for pair in map("".join, zip(parts, parts[1:]))]
        while agenda and (first := min(agenda)) < math.inf:
            at = agenda.index(first)
            parts[at] += parts.pop(at + 1)
            del agenda[at]
            if at < len(agenda):
                agenda[at] = score(parts[at] + parts[at + 1], math.inf)
            if at:
                agenda[at - 1] = score(parts[at - 1] + parts[at], math.inf)
        return parts

    def merge(self, text: str) -> list[str]:
        """The pieces of ``text``, characters at first, after all merges."""
        parts, order = list(text), self.order
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        pairs = map("".join, zip(parts, parts[1:]))
        agenda = [(order[pair], at, pair) for at, pair in enumerate(pairs) if pair in order]
        heapify(agenda)
        while agenda:
            _, at, pair = heappop(agenda)
            gone = after[at]
            # Pairs stay on the agenda when one of their parts has been merged away.
            if not parts[at] or gone == len(parts) or parts[at] + parts[gone] != pair:
                continue
            parts[at], parts[gone] = pair, ""
            following = after[at] = after[gone]
            if following < len(parts):
                before[following] = at
                if (new := pair + parts[following]) in order:
                    heappush(agenda, (order[new], at, new))
            if (ahead := before[at]) >= 0 and (new := parts[ahead] + pair) in order:
                heappush(agenda, (order[new], ahead, new))
        return [part for part in parts if part]

    def _ids(self, stretch: str) -> list[int]:
        merged = self.merge_short(stretch) if len(stretch) <= SHORT else self.merge(stretch)
        try:
            return [*map(self.ids.__getitem__, merged)]
        except KeyError:
            spelled = ((self.ids[p],) if p in self.ids else map(self.bytes.__getitem__, p.encode()) for p in merged)
            return [i for ids in spelled for i in ids]

    def _learn(self, stretches: set[str]) -> None:
        """Encodes new stretches and compares them with the library's."""
        if len(self.known) > self.kept:
            self.known.clear()
            self.numbers.clear()
        new = list(stretches.difference(self.known))
        # The library puts the space before a text itself, but not before an empty one.
        checks = self.library.encode([s.replace(SPACE, " ")[1:] for s in new], num_threads=1)
        for stretch, expected in zip(new, checks):
            ids = self._ids(stretch)
            if ids != expected and stretch != SPACE:
                self.disputed.add(stretch)
            self.known[stretch] = np.array(ids, np.int32).tobytes()
            self.numbers[stretch] = str(ids)[1:-1].replace(" ", "")

    def _blocks(self, text: str) -> Iterator[list[str]]:
        """The stretches of ``text``, a block of it at a time."""
        text, at = SPACE + text.replace(" ", SPACE) if text else "", 0
        while at < len(text):
            cut = _CUT.search(text, at + BLOCK) if len(text) > at + BLOCK else None
            end = cut.start() if cut else len(text)
            yield _STRETCH.findall(text, at, end)
            at = end

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, str, bool]]:
        """Of each text the ids, the same as decimal numbers with commas between them,
        and whether the library agrees."""
        for first in range(0, len(texts), 200):
            group = texts[first : first + 200]
            split = [[*self._blocks(t)] if len(t) <= BLOCK else None for t in group]
            self._learn({s for blocks in split if blocks for s in blocks[0]})
            for text, blocks in zip(group, split):
                ids, numbers, agrees = [], [], True
                for stretches in blocks if blocks is not None else self._blocks(text):
                    if blocks is None:
                        self._learn(set(stretches))
                    ids.append(b"".join(map(self.known.__getitem__, stretches)))
                    numbers.append(",".join(map(self.numbers.__getitem__, stretches)))
                    agrees = agrees and (not self.disputed or self.disputed.isdisjoint(stretches))
                yield np.frombuffer(b"".join(ids), np.int32), ",".join(numbers), agrees

    def decode(self, ids: np.ndarray) -> str:
        return self.library.decode(ids.tolist())


@lru_cache(1)
def _loaded(path: str) -> PieceBpe:
    return PieceBpe(path)


def model_path(folder: str | None = None) -> str:
    """The model file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL)


def with_pieces(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """``docs`` with the tokens ``ids`` in the place of ``text``, their number ``n_tokens``,
    ``restored``, whether they decode to the text exactly, and ``agrees``.

    Columns of ``docs`` with one of these names are replaced.
    """

    def start():
        bpe = _loaded(model_path(folder))

        def work(texts: list[str]):
            ids, _, agrees = zip(*bpe.encode(texts)) if texts else ((), (), ())
            return ids, list(map(len, ids)), [bpe.decode(i) == t for i, t in zip(ids, texts)], agrees

        return work

    return with_text_columns(docs, start, "ids array<int>, n_tokens long, restored boolean, agrees boolean", keep=False)


def round_trip(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """``docs`` without its texts, but with ``n_tokens``, ``ids_sha256`` (of the decimal
    ids, joined by commas), ``decoded_sha256`` (of the text decoded from them, in
    UTF-8) and ``agrees``.

    Columns of ``docs`` with one of these names are replaced.
    """

    def start():
        bpe = _loaded(model_path(folder))
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()

        def work(texts: list[str]):
            rows = [(len(ids), digest(numbers), digest(bpe.decode(ids)), agrees) for ids, numbers, agrees in bpe.encode(texts)]
            return list(zip(*rows)) if rows else [()] * 4

        return work

    added = "n_tokens long, ids_sha256 string, decoded_sha256 string, agrees boolean"
    return with_text_columns(docs, start, added, keep=False)
