"""Spelling variants against a comparison of all pairs of words.  All words are made up."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from reelgraph.llm.spelling import letter_runs, spelling_forms


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def _expected(counts):
    known = {w: n for w, n in counts.items() if w and len(w) >= 5 and n >= 3}
    near = {w: [o for o in known if _near(w, o)] for w in known}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-known[o], o), default=None)
        form[w] = best if best is not None and known[best] >= 2 * known[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n, len(near[w]), known.get(form[w])) for w, n in known.items()}


@pytest.mark.parametrize("block", [4, 256])
def test_forms_against_all_pairs(spark, monkeypatch, block):
    # Small blocks make groups that span several of them.
    monkeypatch.setattr("reelgraph.llm.spelling.BLOCK", block)
    drawn = random.Random(6)
    counts = Counter()
    for _ in range(60):
        word = "".join(drawn.choices("abcé", k=drawn.randrange(4, 9)))
        n = drawn.choice([1, 3, 10, 50])
        while n:
            counts[word] += n
            at, n = drawn.randrange(len(word)), n // drawn.choice([2, 3])
            word = word[:at] + drawn.choice(["", "b", "ab", "é"]) + word[at + 1 :]
    counts |= {"ab" * 3000: 3, "ab" * 3000 + "a": 9, "日本語の文": 4, "日本語の本": 8, None: 3}
    rows = [(w, 1.0, "x") for w, n in counts.items() for _ in range(n)]
    found = spelling_forms(spark.createDataFrame(rows, "word string, n double, other string").repartition(3))
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found.collect()} == _expected(counts)


def test_letter_runs(spark):
    docs = spark.createDataFrame([(1, "Über-ALLES x2y ÀÉ"), (2, None), (3, ""), (4, "12")], "doc_id long, text string")
    assert [tuple(r) for r in letter_runs(docs).collect()] == [(1, "Über"), (1, "alles"), (1, "x"), (1, "y"), (1, "ÀÉ")]


def test_no_words(spark):
    assert spelling_forms(spark.createDataFrame([], "word string")).count() == 0
