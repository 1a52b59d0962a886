"""Fast exact tokenization: texts are cut where no token can cross, and each distinct piece is encoded once."""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Iterable
from itertools import chain, repeat

import numpy as np

from .common import slices

#: Unicode white space, without the four separators that only Python counts as such.
SPACE = r" \t-\r\x85\xa0  -     　"

#: White space with a run of letters and digits, or with other signs and the letters that follow them.
#: No token of a split-then-merge tokenizer reaches over the end of such a piece.
PIECE = re.compile(rf"[{SPACE}]*[^\W_]+|[{SPACE}]*(?:[^\w{SPACE}]|_)+[^\W_]*|[{SPACE}]+")

#: The same without white space, for vocabularies that drop it.
BARE_PIECE = re.compile(rf"[^\W_]+|(?:[^\w{SPACE}]|_)+[^\W_]*")

#: A space that does not stand alone between two other signs. In a text without any, each space begins a new piece.
LOOSE_SPACE = re.compile(r" (?:(?!\S)|(?<!\S ))")

#: Pieces that a task remembers. Further ones are encoded again whenever they occur.
REMEMBERED = 300_000

#: Characters of text that are cut into pieces at a time.
CHUNK_CHARS = 1 << 20


#: A sign that stands between pieces which are encoded together, and how many of them are.
MARK = "\x01"
TOGETHER = 200


class PieceEncoder:
    """Token ids of whole texts by a ``tokenizers`` vocabulary file.

    Equal to ``encode(text, add_special_tokens=False).ids`` with special
    strings read as ordinary text.
    """

    def __init__(self, path: str, remembered: int = REMEMBERED):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.composes = "NFC" in str(self.tokenizer.normalizer)
        mark, apart, around = (self._ids([x])[0] for x in (MARK, "a", f"a {MARK} a"))
        self.mark = mark[0] if around == [*apart, mark[0], *apart] else None
        self.find = (PIECE if self.mark is None else BARE_PIECE).findall
        self.lowers = self._ids(["A"]) == self._ids(["a"])
        self.opens = self._opening_tokens() if self.mark is None else None
        self.remembered = remembered
        self.index: dict[str, int] = {}
        self.starts = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _opening_tokens(self) -> np.ndarray | None:
        """Whether each token of a byte-level vocabulary begins with a space; None for other vocabularies."""
        vocabulary = self.tokenizer.get_vocab()
        if "ByteLevel" not in str(self.tokenizer.pre_tokenizer) or self._ids(["a b"])[0] != [*self._ids(["a"])[0], *self._ids([" b"])[0]]:
            return None
        opens = np.zeros(max(vocabulary.values()) + 1, bool)
        opens[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True
        return opens

    def _cut(self, text: str) -> list[str]:
        """Keys of a text's pieces: a space and the piece, or what follows the space that the piece begins with."""
        if self.opens is None:
            return self.find(text)
        if LOOSE_SPACE.search(text):
            return [" " + piece for piece in self.find(text)]
        first, *others = text.split(" ")
        return [" " + first, *others] if first else others

    def _encoded_keys(self, keys: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As :meth:`_encoded`, for the keys of :meth:`_cut`; pieces that begin with their only space are encoded together."""
        if self.opens is None:
            return self._encoded(keys)
        apart = np.fromiter((key[0] == " " for key in keys), bool, len(keys))
        alone = [key[1:] for key in keys if key[0] == " "]
        spaced = [key for key in keys if key[0] != " "]
        found = self._ids([" " + " ".join(spaced[i : i + TOGETHER]) for i in range(0, len(spaced), TOGETHER)])
        ids = np.fromiter(chain.from_iterable(found), np.uint32, sum(map(len, found)))
        begins = np.append(np.flatnonzero(self.opens[ids]), len(ids))
        if not alone:
            return ids, np.diff(begins)
        others, counts = self._encoded(alone)
        sizes = np.zeros(len(keys), np.int64)
        sizes[apart], sizes[~apart] = counts, np.diff(begins)
        own = np.repeat(apart, sizes)
        merged = np.empty(len(own), np.uint32)
        merged[own], merged[~own] = others, ids
        return merged, sizes

    def _encoded(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in one array, and the number of ids of each.

        Where the vocabulary drops white space, pieces are encoded many at a
        time with a mark after each, which costs less than a call for each.
        """
        if self.mark is None or any(MARK in piece for piece in pieces):
            found = self._ids(pieces)
            return np.fromiter(chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64, len(found))
        after = f" {MARK} "
        found = self._ids([after.join(pieces[i : i + TOGETHER]) + after for i in range(0, len(pieces), TOGETHER)])
        ids = np.fromiter(chain.from_iterable(found), np.uint32)
        marks = ids == self.mark
        return ids[~marks], np.diff(np.flatnonzero(marks), prepend=-1) - 1

    def encode(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """All token ids in one array, and the number of ids of each text."""
        pieces: list[str] = []
        ends = [0]
        for text in texts:
            if text.isascii():
                text = text.lower() if self.lowers else text
            elif self.composes:
                text = unicodedata.normalize("NFC", text)
            pieces += self._cut(text)
            ends.append(len(pieces))
        rows = np.fromiter(map(self.index.get, pieces, repeat(-1)), np.int64, len(pieces))
        starts, ids = self.starts, self.ids
        missing = np.flatnonzero(rows < 0)
        if missing.size:
            lost = [pieces[i] for i in missing.tolist()]
            new = {piece: i for i, piece in enumerate(dict.fromkeys(lost), len(starts) - 1)}
            found, sizes = self._encoded_keys(list(new))
            ids = np.concatenate([ids, found])
            starts = np.concatenate([starts, starts[-1] + np.cumsum(sizes)])
            rows[missing] = list(map(new.__getitem__, lost))
            if len(self.index) < self.remembered:
                self.index.update(new)
                self.starts, self.ids = starts, ids
        sizes = starts[rows + 1] - starts[rows]
        before = np.concatenate([[0], np.cumsum(sizes)])
        taken = np.repeat(starts[rows] - before[:-1], sizes) + np.arange(before[-1])
        return ids[taken], np.diff(before[ends])


_encoders: dict[str, PieceEncoder] = {}


def encoder(path: str) -> PieceEncoder:
    """The encoder of this Python worker, kept over its tasks."""
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]


def encode_documents(texts: list[str], path: str, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, each followed by ``end_id``, and where each text's ids begin (with the total last)."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    parts = [encoder(path).encode(texts[i:j]) for i, j in slices(sizes, CHUNK_CHARS)]
    ids, counts = map(np.concatenate, zip(*parts))
    ends = np.cumsum(counts)
    return np.insert(ids, ends, np.uint32(end_id)), np.concatenate([[0], ends + np.arange(1, len(texts) + 1)])
