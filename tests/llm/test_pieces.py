"""Sampled segmentations against all segmentations of short words.  Texts are made up."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest

from reelgraph.llm.pieces import Pieces

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def pieces():
    return Pieces(MODEL)


def _segmentations(word, weight):
    """Every way to cut a word into known pieces, with the product of their weights."""
    if not word:
        return {(): 1.0}
    found = {}
    for end in range(1, len(word) + 1):
        if word[:end] in weight:
            for rest, share in _segmentations(word[end:], weight).items():
                found[(word[:end], *rest)] = weight[word[:end]] * share
    return found


@pytest.mark.parametrize("word", ["there", "anders", "aaaa"])
def test_shares_of_all_segmentations(pieces, word):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=MODEL)
    weight = {model.id_to_piece(int(i)): w for i, w in zip(pieces.ids, pieces.weight)}
    ways = _segmentations("▁" + word, weight)
    total, draws = sum(ways.values()), 20_000
    drawn = Counter(tuple(model.id_to_piece(int(i)) for i in ids) for ids in pieces.encode([word] * draws, np.arange(draws)))
    assert set(drawn) <= set(ways)
    for way, share in ways.items():
        expected = draws * share / total
        assert abs(drawn[way] - expected) <= 5 * (expected + 1) ** 0.5 + 1


def test_long_text_without_blanks(pieces):
    # Made up of signs with and without pieces of their own.
    text = "漢字かな混じり文abc🙂ß" * 20_000
    (ids,) = pieces.encode([text], np.array([3]))
    assert pieces.decode(ids) == text


def test_odd_texts(pieces):
    texts = ["", " ", "  a  b ", "▁▁x", "\n\t", "a" * 300, "\x00é"]
    for text, ids in zip(texts, pieces.encode(texts, np.arange(len(texts)))):
        assert pieces.decode(ids) == text
