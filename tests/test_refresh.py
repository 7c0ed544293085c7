"""Stored models, the nightly lists and what explains them."""

from __future__ import annotations

import random
import tempfile
from collections import defaultdict

import pytest

from reelgraph.functions.ranking import first_unseen
from reelgraph.operators.moods import recommend_by_mood
from reelgraph.sources import models
from reelgraph.sources.models import ModelStore


def _rows(spark, rows):
    return spark.createDataFrame(rows, "user_key string, built_from long, value string")


def test_store_keeps_what_is_current(spark, scratch, monkeypatch):
    monkeypatch.setattr(models, "SNAPSHOT_EVERY", 3)
    store = ModelStore(spark, tempfile.mkdtemp(dir=scratch) + "/store", "user_key")
    wanted = _rows(spark, [("a", 1, ""), ("b", 2, "")])
    assert store.current(wanted) is None
    held = {}
    for k in range(8):
        changed = {("a", "b", "c", "d")[k % 4]: (k, f"v{k}"), "e": (k, f"e{k}")}
        store.save(_rows(spark, [(u, *v) for u, v in changed.items()]))
        held |= changed
        found = store.current(_rows(spark, [(u, v[0], "") for u, v in held.items()] + [("x", 1, "")]))
        assert {r.user_key: (r.built_from, r.value) for r in found.collect()} == held
    assert store.versions() == list(range(8))
    outdated = _rows(spark, [("a", 99, ""), ("b", held["b"][0], "")])
    assert [r.user_key for r in store.current(outdated).collect()] == ["b"]


def test_first_unseen_against_full_lists(spark):
    drawn = random.Random(9)
    scores = [(name, m, drawn.random()) for name in "xyz" for m in range(drawn.choice([3, 60, 200]))]
    users_ = [(f"u{k}", drawn.choice("xyzw")) for k in range(40)]
    seen = [(f"u{k}", m) for k in range(40) for m in drawn.sample(range(200), drawn.choice([0, 1, 30, 190]))]
    got = defaultdict(list)
    found = first_unseen(
        spark.createDataFrame(users_, "user_key string, name string"), "name",
        spark.createDataFrame(scores, "name string, movie_id long, score double"),
        spark.createDataFrame(seen + seen[:5], "user_key string, movie_id long"), 5)
    for r in sorted(found.collect(), key=lambda r: r["rank"]):
        got[r.user_key].append(r.movie_id)
    for user, name in users_:
        ranked = sorted((-s, m) for n, m, s in scores if n == name and (user, m) not in seen)
        assert got.get(user, []) == [m for _, m in ranked[:5]]


def test_moods_against_shares_by_hand(spark):
    drawn = random.Random(2)
    names = [f"u{k}" for k in range(30)]
    moods = [(u, m, drawn.choice([True, True, False, None])) for u in names for m in ("calm", "dark")] + [("x", "calm", True)]
    likes = {(u, m) for u in names for m in range(12) if drawn.random() < 0.3}
    got = defaultdict(dict)
    liked = spark.createDataFrame(list(likes), "user_key string, movie_id long")
    for r in recommend_by_mood(spark.createDataFrame(moods, "user_key string, mood string, enjoyed boolean"), liked, liked, 4).collect():
        got[r.user_key][r["rank"]] = (r.movie_id, pytest.approx(r.score))

    def share(mood, movie, value):
        group = [u for u, m, e in moods if m == mood and e is value]
        return sum((u, movie) in likes for u in group) / len(group) if group else 0

    for user in [*names, "x"]:
        own = [m for u, m, e in moods if u == user and e]
        scores = {i: sum(share(m, i, True) - share(m, i, False) for m in own) / len(own) for i in range(12) if (user, i) not in likes} if own else {}
        ranked = sorted(((-round(s, 9), i) for i, s in scores.items() if round(s, 9) > 0))[:4]
        assert got.get(user, {}) == {k + 1: (i, -s) for k, (s, i) in enumerate(ranked)}
