"""Byte-level BPE encoding and decoding with the ``tokenizers`` library.

The ranks file gives the vocabulary and, in rank order, the merges. Byte-level
models spell every byte as one printable character; the table for that is
built here and reversed for decoding, which joins the bytes of all tokens
before reading them as UTF-8, so characters split over tokens come back whole.

A word with the space before it is encoded alike wherever it stands, so long
as no two white-space characters meet. Each task encodes every such piece once,
many in one string, finds the tokens of each by their byte offsets, and keeps
them for the next texts; the store is emptied when it is full. Texts with
white space in a row are encoded whole.

Null texts count as empty; an empty text has no tokens.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from functools import lru_cache
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from tokenizers import Regex, Tokenizer, decoders, models, pre_tokenizers

from sitelens.llm.texts import with_text_columns

RANKS = "byte_bpe_50k.tiktoken"
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Pieces whose tokens a task keeps, some 200 bytes each.
KEPT_PIECES = 600_000

_GAP = re.compile(r"\s\s")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def _parts(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The two tokens whose merge gives ``token``: what lower ranks leave of it."""
    pieces = [token[i : i + 1] for i in range(len(token))]
    while len(pieces) > 2:
        best = min(range(len(pieces) - 1), key=lambda i: ranks.get(pieces[i] + pieces[i + 1], len(ranks)))
        pieces[best : best + 2] = [pieces[best] + pieces[best + 1]]
    return pieces[0], pieces[1]


class ByteBpe:
    """Encodes texts and decodes ids by one ranks file."""

    def __init__(self, path: str, kept: int = KEPT_PIECES):
        ranks = read_ranks(path)
        to_char = byte_characters()
        spelled = lambda token: "".join(map(to_char.__getitem__, token))
        merges = [tuple(map(spelled, _parts(t, ranks))) for t in sorted(ranks, key=ranks.get) if len(t) > 1]
        self.tokenizer = Tokenizer(models.BPE({spelled(t): i for t, i in ranks.items()}, merges))
        self.tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.Split(Regex(SPLIT), "isolated"),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        self.tokenizer.decoder = decoders.ByteLevel()
        from_char = {c: b for b, c in enumerate(to_char)}
        self.bytes_of = {i: bytes(map(from_char.__getitem__, c)) for c, i in self.tokenizer.get_vocab().items()}
        self.lengths = np.zeros(max(self.bytes_of) + 1, np.int64)
        for i, token in self.bytes_of.items():
            self.lengths[i] = len(token)
        self.kept, self.pieces = kept, {}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _learn(self, pieces: set[str]) -> None:
        """Encodes new pieces, each a space and what follows it, in one string."""
        if len(self.pieces) > self.kept:
            self.pieces.clear()
        new = list(pieces.difference(self.pieces))
        for i in range(0, len(new), 20_000):
            part = new[i : i + 20_000]
            ids = self._ids(" " + " ".join(part))
            ends = np.cumsum([1 + len(p.encode()) for p in part])
            cuts = np.searchsorted(np.cumsum(self.lengths[ids]), ends) + 1
            data, at = ids.tobytes(), 0
            for p, cut in zip(part, (4 * cuts).tolist()):
                self.pieces[p], at = data[at:cut], cut

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        split = [None if not t or _GAP.search(t) else t.split(" ") for t in texts]
        out = []
        for i in range(0, len(texts), 500):
            self._learn(set().union(*filter(None, split[i : i + 500])) - {""})
            known = self.pieces.__getitem__
            for text, words in zip(texts[i : i + 500], split[i : i + 500]):
                if not words:
                    out.append(self._ids(text) if text else np.zeros(0, np.uint32))
                    continue
                last = "" if words[-1] or len(words) == 1 else " "
                ids = [self._ids(words[0]).tobytes() if words[0] else b"", *map(known, words[1 : len(words) - len(last)])]
                out.append(np.frombuffer(b"".join(ids) + (self._ids(last).tobytes() if last else b""), np.uint32))
        return out

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of a text; unknown ids raise KeyError."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist()))

    def offsets(self, text: str, ids: np.ndarray) -> np.ndarray:
        """(start, end) of each token in characters of ``text``.

        A character split over tokens belongs to each of them.
        """
        data = np.frombuffer(text.encode(), np.uint8)
        char = np.cumsum((data & 0xC0) != 0x80) - 1
        ends = np.cumsum(self.lengths[ids])
        return np.stack([char[ends - self.lengths[ids]], char[ends - 1] + 1], 1) if len(ids) else np.zeros((0, 2), np.int64)


@lru_cache(1)
def _loaded(path: str) -> ByteBpe:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return ByteBpe(path)


def ranks_path(folder: str | None = None) -> str:
    """The ranks file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS)


def with_tokens(docs: DataFrame, folder: str | None = None, offsets: bool = False) -> DataFrame:
    """``docs`` with the tokens ``ids`` in the place of ``text``, their number
    ``n_tokens`` and ``restored``, whether they decode to the text exactly.

    If ``offsets`` is set, the column ``offsets`` gives where each token stands in
    the text, in code points with exclusive ends; it is twice as large as ``ids``.
    """
    added = "ids array<int>, n_tokens long, restored boolean"
    if offsets:
        added += ", offsets array<struct<start:int,end:int>>"

    def start():
        bpe = _loaded(ranks_path(folder))

        def work(texts: list[str]):
            encoded = bpe.encode(texts)
            restored = [bpe.decode(ids) == t.encode() for ids, t in zip(encoded, texts)]
            columns = [[ids.astype(np.int32) for ids in encoded], list(map(len, encoded)), restored]
            if offsets:
                columns.append([[*map(tuple, bpe.offsets(t, ids).tolist())] for ids, t in zip(encoded, texts)])
            return columns

        return work

    return with_text_columns(docs, start, added, keep=False)


def round_trip(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """``docs`` without its texts, but with ``n_tokens``, ``ids_sha256`` (of the ids
    as little-endian 32-bit integers) and ``decoded_sha256`` (of the bytes decoded
    from them)."""

    def start():
        bpe = _loaded(ranks_path(folder))

        def work(texts: list[str]):
            digest = lambda data: hashlib.sha256(data).hexdigest()
            encoded = bpe.encode(texts)
            return (
                [len(ids) for ids in encoded],
                [digest(ids.astype("<u4").tobytes()) for ids in encoded],
                [digest(bpe.decode(ids)) for ids in encoded],
            )

        return work

    return with_text_columns(docs, start, "n_tokens long, ids_sha256 string, decoded_sha256 string", keep=False)
