"""What became of listed titles, and every rating that was saved, against a simulation that
applies the actions one by one.  All actions are made up for the test."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from collections import defaultdict

import pytest

from reelgraph.operators import state
from reelgraph.sources import user_files as uf
from reelgraph.sources.tables import USER_ACTIONS_SCHEMA

START = dt.datetime(2026, 3, 1)
TITLES = ["A", "B", "C's", "Hit", "Hit", "Hit", None]


def _actions(seed: int, count: int = 600):
    rng = random.Random(seed)
    kinds = ["add_watchlist"] * 4 + ["mark_watched"] * 3 + ["remove_watchlist", "rate", "onboard_rate", "clear_history", " Mark_Watched "]
    rows = []
    for k in range(count):
        ts = START + dt.timedelta(minutes=rng.randrange(40_000), microseconds=rng.choice([0, 5]))
        rating = rng.choice([None, 1.0, 4.5])
        rows.append((k, ts, rng.choice(["ann", "Bo B", "Bo_B", "guest", "guest"]), rng.choice(kinds), rng.choice(TITLES), rating, None))
    rows += rows[:20]
    rng.shuffle(rows)
    return rows


STORED = [("ann", "to_watch", 1, "A"), ("ann", "to_watch", 2, "A"), ("Bo_B", "to_watch", 1, "Hit"), ("zoe", "to_watch", 1, "Old"),
          ("guest", "watched", 1, "Hit"), ("zoe", "to_watch", 2, None)]


def _simulate(actions):
    waiting, stays, saved = {}, defaultdict(list), defaultdict(list)
    for user, which, _, title in STORED:
        if which == "to_watch" and title is not None:
            waiting.setdefault((user, title), None)
    for action_id, ts, name, action, title, rating, _ in sorted(set(actions), key=lambda a: (a[1], a[0])):
        user, kind = name.replace(" ", "_"), action.strip().lower()
        place = (user, title)
        if title is None:
            continue
        if kind == "add_watchlist":
            waiting.setdefault(place, ts)
        elif kind in ("mark_watched", "remove_watchlist") and place in waiting:
            begun = waiting.pop(place)
            hours = (ts - begun).total_seconds() / 3600 if begun and kind == "mark_watched" else None
            stays[title].append((kind, hours))
            if kind == "mark_watched":
                saved[place].append((action_id, ts, kind, 3.0 if rating is None else rating))
        elif kind in ("rate", "onboard_rate") and rating is not None:
            saved[place].append((action_id, ts, kind, rating))
    for _, title in waiting:
        stays[title].append((None, None))
    return stays, saved


@pytest.fixture(scope="module", params=[1, 2])
def case(spark, request):
    actions = _actions(request.param)
    table = state.normalize_actions(spark.createDataFrame(actions, USER_ACTIONS_SCHEMA).repartition(3)).checkpoint()
    lists = spark.createDataFrame(STORED, "user_key string, list string, pos int, title string")
    return table, lists, _simulate(actions)


def test_outcomes(case):
    actions, lists, (stays, _) = case
    found = {r.title: r for r in state.watchlist_outcomes(state.watchlist_stays(actions, lists)).collect()}
    assert set(found) == set(stays)
    for title, ended in stays.items():
        r, kinds = found[title], [kind for kind, _ in ended]
        assert (r.n_stays, r.n_watched, r.n_removed, r.n_open) == (
            len(kinds), kinds.count("mark_watched"), kinds.count("remove_watchlist"), kinds.count(None))
        assert r.watched_share == pytest.approx(r.n_watched / r.n_stays)
        hours = [h for _, h in ended if h is not None]
        assert r.median_hours == (pytest.approx(statistics.median(hours)) if hours else None)


def test_rating_history(case):
    actions, lists, (_, saved) = case
    expected = set()
    for (user, title), rows in saved.items():
        for k, (action_id, ts, kind, rating) in enumerate(rows):
            expected.add((user, title, k + 1, action_id, ts, kind, rating, rows[k - 1][3] if k else None))
    history = state.rating_history(actions, lists).checkpoint()
    assert set(map(tuple, history.collect())) == expected
    latest = {(r.user_key, r.title): (r.rating, r.last_ts) for r in state.rating_upserts(actions, lists).collect()}
    assert latest == {place: (rows[-1][3], rows[-1][1]) for place, rows in saved.items()}


def test_exported_feedback_is_final(spark, sf001):
    """Reading the written documents and applying the same log again changes nothing."""
    from reelgraph.plans import users
    from reelgraph.sources.tables import read_table

    files, actions = read_table(spark, sf001, "user_files"), users.actions(spark, sf001).checkpoint()
    lists = uf.watchlist_entries(files).checkpoint()
    once = state.current_feedback(uf.rating_entries(files), uf.feedback_entries(files), uf.reviews(files), actions, lists).checkpoint()
    written = state.feedback_documents(once).selectExpr("path", "body", "timestamp_ntz '2026-01-01 00:00:00' as modified").checkpoint()
    again = state.current_feedback(uf.rating_entries(written), uf.feedback_entries(written), uf.reviews(written), actions, lists)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, once.collect()))
    signals = {(r.user_key, r.title): r.signal for r in state.item_feedback_state(actions).collect()}
    listed = defaultdict(set)
    for r in once.where("section in ('liked', 'disliked')").collect():
        listed[r.user_key, r.title].add(r.section)
    assert signals and all(listed[place] == {signal + "d"} for place, signal in signals.items())
