"""Watchlist, rating and feedback state from the action log, checked
against a direct sequential simulation of the app's rules, in batch and as
a stream fed out of order."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from reelgraph.operators import state
from reelgraph.sources.tables import USER_ACTIONS_SCHEMA
from reelgraph.streaming.actions import ActionStateStream

KINDS = ["add_watchlist", "remove_watchlist", "mark_watched", "clear_history", "rate", "onboard_rate", "like", "dislike"]


def simulate(stored, actions):
    """Apply actions one by one, in (ts, action_id) order after the stored lists."""
    lists = {}
    for user, lst, pos, title in sorted(stored, key=lambda r: (r[0], r[1], r[2])):
        w = lists.setdefault(user, {"to_watch": [], "watched": []})
        if lst == "to_watch":
            if title not in w["to_watch"]:
                w["to_watch"].append(title)
        else:
            if title not in w["watched"]:
                w["watched"].append(title)
    ratings, feedback = {}, {}
    seen = set()
    ordered = sorted(actions, key=lambda a: (a["ts"], a["action_id"]))
    for a in ordered:
        if a["action_id"] in seen:
            continue
        seen.add(a["action_id"])
        kind = a["action"].strip().lower()
        user = a["user"]
        title = a["title"]
        w = lists.setdefault(user, {"to_watch": [], "watched": []})
        if kind == "add_watchlist" and title is not None:
            if title not in w["to_watch"]:
                w["to_watch"].append(title)
        elif kind == "remove_watchlist" and title is not None:
            if title in w["to_watch"]:
                w["to_watch"].remove(title)
        elif kind == "mark_watched" and title is not None:
            if title in w["to_watch"]:
                w["to_watch"].remove(title)
                if title not in w["watched"]:
                    w["watched"].append(title)
                r = a["rating"] if a["rating"] is not None else 3.0
                prev = ratings.get((user, title))
                ratings[(user, title)] = (r, a["ts"], True or (prev and prev[2]))
        elif kind == "clear_history":
            w["watched"] = []
        elif kind in ("rate", "onboard_rate") and title is not None and a["rating"] is not None:
            prev = ratings.get((user, title))
            watched = kind == "onboard_rate" or bool(prev and prev[2])
            ratings[(user, title)] = (a["rating"], a["ts"], watched)
        elif kind in ("like", "dislike") and title is not None:
            feedback[(user, title)] = (kind, a["ts"])
    final = set()
    for user, w in lists.items():
        for lst in ("to_watch", "watched"):
            for i, t in enumerate(w[lst]):
                final.add((user, lst, t, i + 1))
    return final, ratings, feedback


def random_log(seed: int, n: int = 400):
    rng = random.Random(seed)
    users = ["ann", "Bo B", "Bo_B", "cé"]
    titles = ["A", "B", "C", "D", None]
    base = dt.datetime(2026, 1, 1)
    rows = []
    for i in range(1, n + 1):
        kind = rng.choice(KINDS + ["share", " Add_Watchlist "])
        title = None if kind == "clear_history" else rng.choice(titles)
        rating = rng.choice([None, 1.0, 3.5, 5.0]) if kind in ("rate", "onboard_rate", "mark_watched") else None
        # Arrival order differs from time order: some rows arrive late.
        ts = base + dt.timedelta(minutes=i * 10 - (rng.random() < 0.2) * rng.randint(0, 300))
        rows.append((i, ts, rng.choice(users), kind, title, rating, None))
        if rng.random() < 0.05:
            rows.append(rows[-1])  # an exact repeat of the row
    return rows


def as_dicts(rows):
    out = []
    for action_id, ts, name, kind, title, rating, _review in rows:
        user = "".join(c if (c.isalnum() or c == "_") else "_" for c in name)
        out.append({"action_id": action_id, "ts": ts, "user": user, "action": kind, "title": title, "rating": rating})
    return out


STORED = [("ann", "to_watch", 1, "A"), ("ann", "watched", 1, "B"), ("Bo_B", "to_watch", 1, "C"), ("Bo_B", "to_watch", 2, "D")]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_batch_state_matches_simulation(spark, seed):
    rows = random_log(seed)
    expected_lists, expected_ratings, expected_feedback = simulate(STORED, as_dicts(rows))
    acts = state.normalize_actions(spark.createDataFrame(rows, USER_ACTIONS_SCHEMA))
    stored = spark.createDataFrame(STORED, "user_key string, list string, pos int, title string")
    got = {tuple(r) for r in state.apply_user_actions(acts, stored).select("user_key", "list", "title", "pos").collect()}
    assert got == expected_lists
    rates = {(r.user_key, r.title): (r.rating, r.last_ts, r.watched) for r in state.rating_upserts(acts, stored).collect()}
    assert {k: v[0] for k, v in rates.items()} == {k: v[0] for k, v in expected_ratings.items()}
    assert {k: v[1] for k, v in rates.items()} == {k: v[1] for k, v in expected_ratings.items()}
    fb = {(r.user_key, r.title): (r.signal, r.last_ts) for r in state.item_feedback_state(acts).collect()}
    assert fb == expected_feedback


def test_stream_fed_out_of_order_equals_batch(spark, scratch):
    rows = random_log(11)
    src = os.path.join(scratch, "stream-src")
    # A user-file table holding the stored watchlists (made-up documents).
    data_dir = os.path.join(scratch, "stream-data")
    files = [
        ("watchlists/ann_watchlist.json", '{"to_watch": ["A"], "watched": ["B"]}', dt.datetime(2026, 1, 1)),
        ("watchlists/Bo_B_watchlist.json", '["C", "D"]', dt.datetime(2026, 1, 1)),
    ]
    spark.createDataFrame(files, "path string, body string, modified timestamp_ntz").write.mode("overwrite").parquet(
        os.path.join(data_dir, "user_files.parquet")
    )
    stream = ActionStateStream(spark, data_dir, os.path.join(scratch, "stream-state"))
    # Files arrive one after another, the later rows first; the stream runs
    # after each arrival.
    chunks = [rows[i : i + 90] for i in range(0, len(rows), 90)]
    for chunk in reversed(chunks):
        spark.createDataFrame(chunk, USER_ACTIONS_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        stream.run(src)
    expected_lists, expected_ratings, _ = simulate(STORED, as_dicts(rows))
    got = {tuple(r) for r in stream.table("watchlists").select("user_key", "list", "title", "pos").collect()}
    assert got == expected_lists
    # Running again without new files changes nothing, and a fresh stream
    # that takes every file in one batch ends in the same state.
    stream.run(src)
    again = {tuple(r) for r in stream.table("watchlists").select("user_key", "list", "title", "pos").collect()}
    assert again == expected_lists
    whole = ActionStateStream(spark, data_dir, os.path.join(scratch, "stream-state-2"))
    whole.run(src, files_per_trigger=100)
    once = {tuple(r) for r in whole.table("watchlists").select("user_key", "list", "title", "pos").collect()}
    assert once == expected_lists
    stats = {r.user_key: (r.n_watched, r.n_to_watch) for r in stream.table("users").collect()}
    for user in {u for u, *_ in expected_lists}:
        n_w = sum(1 for u, lst, *_ in expected_lists if u == user and lst == "watched")
        n_t = sum(1 for u, lst, *_ in expected_lists if u == user and lst == "to_watch")
        assert stats[user] == (n_w, n_t)


def test_mark_needs_to_watch_and_clear_keeps_ratings(spark):
    t = dt.datetime(2026, 3, 1)
    rows = [
        (1, t, "u", "mark_watched", "X", 4.0, None),  # not in to_watch: ignored
        (2, t + dt.timedelta(hours=1), "u", "add_watchlist", "X", None, None),
        (3, t + dt.timedelta(hours=2), "u", "mark_watched", "X", None, "great"),
        (4, t + dt.timedelta(hours=3), "u", "clear_history", None, None, None),
        (5, t + dt.timedelta(hours=4), "u", "add_watchlist", "X", None, None),
    ]
    acts = state.normalize_actions(spark.createDataFrame(rows, USER_ACTIONS_SCHEMA))
    final = {tuple(r) for r in state.apply_user_actions(acts).select("user_key", "list", "title", "pos").collect()}
    assert final == {("u", "to_watch", "X", 1)}
    r = state.rating_upserts(acts).collect()
    assert [(x.title, x.rating, x.watched) for x in r] == [("X", 3.0, True)]
    marks = state.watched_ratings(acts).collect()
    assert [(m.rating, m.review) for m in marks] == [(3.0, "great")]


@pytest.mark.parametrize("seed", [4, 5])
def test_lists_need_one_shuffle_and_no_removal_of_copies(spark, seed):
    rows = random_log(seed)
    expected, _, _ = simulate(STORED, as_dicts(rows))
    stored = spark.createDataFrame(STORED, "user_key string, list string, pos int, title string")
    log = state.known_actions(spark.createDataFrame(rows, USER_ACTIONS_SCHEMA))
    final = state.apply_user_actions(log, stored).select("user_key", "list", "title", "pos")
    assert {tuple(r) for r in final.collect()} == expected
    titles = state.title_states(state.watchlist_events(log, stored))
    plan = titles._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
