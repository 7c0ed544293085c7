"""Sampled segmentations of text into SentencePiece pieces.

A text is a chain of words, each with the blanks before it, and a word's lattice
has an edge for every piece it contains.  Forward filtering sums the weight of all
ways to reach each character; backward sampling then walks from the end of the
word to its start, choosing each piece with its share of that sum.  So every
segmentation is drawn with the probability that a unigram model gives it.  Each
choice depends only on the text's key and the place, and decoding restores every
text exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from reelgraph.llm.words import mix

_BLANK = "▁"
_WORD = re.compile(f"{_BLANK}+[^{_BLANK}]*")
# Words that are sampled together, lattices kept, and those made together.
BATCH = 400_000
LATTICES = 400_000
FRESH = 20_000
_BASE = 0x9E3779B97F4A7C15
# Gives the hashes of short pieces high bits of their own.
_SPREAD = 0xBF58476D1CE4E5B9
# Stands for a blank sign in the text itself, which is spelled in bytes; no text
# has a lone surrogate.
_SIGN = "\udfff"
# Weight of a character that has no piece and is spelled in bytes.
_RARE = 1e-12
# No piece ends here.
_NONE = np.iinfo(np.int32).min


class Pieces:
    """The pieces of a SentencePiece model with byte fallback.

    Pieces weigh as one over the rank of their score, since a vocabulary built by
    merging has ranks, not probabilities; ``power`` sharpens (above 1) or flattens
    the choice."""

    def __init__(self, path: str, power: float = 1.0):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        own = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        own.sort(key=lambda i: (-model.get_score(i), i))
        names = [model.id_to_piece(i) for i in own]
        self.longest = max(map(len, names))
        begun = [self._hashes(n) for n in names]
        hashes = np.array([own[-1] for own in begun], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], np.array(own, np.int32)[order]
        self.weight = ((np.arange(len(own)) + 10.0) ** -power)[order]
        # By the first 20 bits of a hash: the first piece with these or higher bits.
        self.near = np.searchsorted(self.hashes, np.arange(1 << 20, dtype=np.uint64) << np.uint64(44))
        # By 24 bits: whether a piece may begin with a text of that hash.
        self.begun = np.zeros(1 << 24, bool)
        self.begun[np.concatenate(begun) >> np.uint64(40)] = True
        self.byte = {int(model.id_to_piece(i)[1:-1], 16): i for i in range(len(model)) if model.is_byte(i)}
        self.raw = [b""] * len(model)
        for i, name in zip(own, names):
            self.raw[i] = name.replace(_BLANK, " ").encode()
        for value, i in self.byte.items():
            self.raw[i] = bytes([value])
        # For a character without a piece: the id of its only byte, or less than 0.
        self.plain = -np.arange(0x110000, dtype=np.int32)
        self.plain[:128] = [self.byte[x] for x in range(128)]
        self._forget()

    @staticmethod
    def _hashes(piece: str) -> np.ndarray:
        """Hashes of all beginnings of a piece, the whole one last."""
        total, found = 0, []
        for char in piece:
            total = (total * _BASE + ord(char) + 1) % 2**64
            found.append(total)
        return np.array(found, np.uint64) * np.uint64(_SPREAD)

    def _forget(self) -> None:
        """Known words by their first node, each node's first edge, and all edges."""
        self.known: dict[str, int] = {}
        self.begin = np.zeros(0, np.int32)
        self.share, self.size, self.piece = np.zeros(0, np.float32), np.zeros(0, np.int8), np.zeros(0, np.int32)

    def _filter(self, words: list[str]) -> None:
        """Adds the words' lattices.  Each character is a node, whose edges are the
        pieces that end with it, each with its running share of all ways there."""
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        size = np.array([len(w) for w in words])
        start = np.cumsum(size) - size
        weight, piece = np.zeros((len(codes), self.longest)), np.zeros((len(codes), self.longest), np.int32)
        # From every character on, as far as some piece begins like the text.
        at, end, run = np.arange(len(codes)), np.repeat(start + size, size), np.zeros(len(codes), np.uint64)
        spelled = codes.astype(np.uint64) + np.uint64(1)
        bare, crossed = np.ones(len(codes), bool), np.zeros(len(codes) + 1, np.int64)
        for n in range(self.longest):
            run = run * np.uint64(_BASE) + spelled[at + n]
            key = run * np.uint64(_SPREAD)
            found = np.minimum(self.near[key >> np.uint64(44)], len(self.hashes) - 1)
            apart = np.flatnonzero(self.hashes[found] < key)
            while len(apart):
                found[apart] = np.minimum(found[apart] + 1, len(self.hashes) - 1)
                apart = apart[(self.hashes[found[apart]] < key[apart]) & (found[apart] < len(self.hashes) - 1)]
            right = np.flatnonzero(self.hashes[found] == key)
            first, last = at[right], at[right] + n
            weight[last, n], piece[last, n], bare[last] = self.weight[found[right]], self.ids[found[right]], False
            crossed[first + 1] += 1
            crossed[last + 1] -= 1
            on = np.flatnonzero(self.begun[key >> np.uint64(40)] & (at + n + 1 < end))
            at, end, run = at[on], end[on], run[on]
        weight[bare, 0], piece[bare, 0] = _RARE, self.plain[codes[bare]]
        # Where no piece reaches from one character to the next, all ways meet, and what
        # comes behind has sums of its own.  So a long text without blanks is many parts.
        open_ = np.cumsum(crossed)[: len(codes)] == 0
        open_[start] = True
        parts = np.flatnonzero(open_)
        length = np.diff(np.append(parts, len(codes)))
        # The sums over the ways to the last characters, scaled to the latest.
        reach = np.zeros((len(parts), self.longest))
        reach[:, 0] = 1
        rows = np.argsort(-length, kind="stable")
        parts, counts = parts[rows], np.searchsorted(-length[rows], -np.arange(1, length.max() + 1), side="right")
        for step, many in enumerate(counts):
            # No piece is longer than the way so far.
            wide = min(step + 1, self.longest)
            node, sums = parts[:many] + step, reach[:many, :wide]
            here = weight[node, :wide]
            ways = np.cumsum(here * sums, axis=1)
            # A character that no piece in use ends with is spelled in bytes.
            lost = ways[:, -1] <= 0
            if lost.any():
                here[lost, 0], piece[node[lost], 0] = _RARE, self.plain[codes[node[lost]]]
                ways[lost] = (here[lost] * sums[lost]).cumsum(axis=1)
            total = ways[:, -1:]
            weight[node, :wide] = np.where(here > 0, ways / total, 0)
            further = min(wide + 1, self.longest)
            reach[:many, 1:further] = reach[:many, : further - 1] / total
            reach[:many, 0] = 1
        node, n = np.nonzero(weight)
        self.known.update(zip(words, (len(self.begin) + start).tolist()))
        self.begin = np.append(self.begin, (len(self.share) + np.searchsorted(node, np.arange(len(codes)))).astype(np.int32))
        self.share = np.append(self.share, weight[node, n].astype(np.float32))
        self.size = np.append(self.size, (n + 1).astype(np.int8))
        self.piece = np.append(self.piece, piece[node, n])

    def encode(self, texts: list[str], keys: np.ndarray) -> list[np.ndarray]:
        """The sampled ids of each text."""
        words = [_WORD.findall(_BLANK + t.replace(_BLANK, _SIGN).replace(" ", _BLANK)) for t in texts]
        if len(self.known) > LATTICES:
            self._forget()
        every = list(chain.from_iterable(words))
        fresh = list(set(every).difference(self.known))
        for low in range(0, len(fresh), FRESH):
            self._filter(fresh[low : low + FRESH])
        many = np.array([len(w) for w in words])
        first = np.fromiter(map(self.known.__getitem__, every), np.int64, len(every))
        left = np.fromiter(map(len, every), np.int64, len(every))
        size, behind = left.copy(), np.cumsum(left)
        owner = np.repeat(np.arange(len(texts)), many)
        place = np.arange(len(first)) - np.repeat(np.cumsum(many) - many, many)
        seed = mix(mix(keys.astype(np.int64).view(np.uint64))[owner] + place.astype(np.uint64))
        at, found = np.arange(len(first)), []
        while len(at):
            end = left[at]
            drawn = (mix(seed[at] + end.astype(np.uint64)) >> np.uint64(34)) * 2.0**-30
            edge = self.begin[first[at] + end - 1]
            later = np.flatnonzero(self.share[edge] <= drawn)
            while len(later):
                edge[later] += 1
                later = later[self.share[edge[later]] <= drawn[later]]
            found.append((at, end, self.piece[edge]))
            left[at] = end - self.size[edge]
            at = at[left[at] > 0]
        # Each piece has the place of its last character, which puts them in order.
        placed = np.full(behind[-1] + 1 if len(behind) else 0, _NONE, np.int32)
        for word, end, ids in found:
            placed[behind[word] - size[word] + end] = ids
        text_ends = np.append(0, behind)[np.cumsum(many)]
        parts = [x[x != _NONE] for x in np.split(placed, text_ends[:-1] + 1)]
        return [self._spell(x) if (x < 0).any() else x for x in parts]

    def _spell(self, ids: np.ndarray) -> np.ndarray:
        out: list[int] = []
        for i in ids.tolist():
            out.extend([i] if i > 0 else [self.byte[b] for b in (_BLANK if chr(-i) == _SIGN else chr(-i)).encode()])
        return np.array(out)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.raw.__getitem__, ids.tolist()))[1:].decode("utf-8", "surrogatepass")


def sample_pieces(docs: DataFrame, model_path: str, power: float = 1.0) -> DataFrame:
    """(doc_id, ids, n_pieces, restored) for every row of ``docs``.

    Equal texts with different ids are segmented differently, and the same row
    always alike.  ``restored`` says that decoding the ids gave the text again.
    A null text has null ids, no pieces and null for ``restored``.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = Pieces(model_path, power)
        for frame in frames:
            size = frame["text"].str.len().fillna(0).cumsum() // (6 * BATCH)
            for _, part in frame.groupby(size):
                ids = pieces.encode([t or "" for t in part["text"]], part["doc_id"].fillna(0).to_numpy())
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].to_numpy(),
                    "ids": [None if t is None else x.astype(np.int32) for t, x in zip(part["text"], ids)],
                    "n_pieces": [0 if t is None else len(x) for t, x in zip(part["text"], ids)],
                    "restored": [None if t is None else pieces.decode(x) == t for t, x in zip(part["text"], ids)],
                })

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, ids array<int>, n_pieces long, restored boolean")
