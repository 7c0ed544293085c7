"""Composite jobs on the sf0.01 tables: the streams against the batch
operators, taste profiles against plain Python, the blends against their
input lists, and the append-only survey table."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reelgraph.functions.text import ENGLISH_STOP_WORDS
from reelgraph.operators import state, text
from reelgraph.plans import catalog as catalog_jobs
from reelgraph.plans import content as content_jobs, users
from reelgraph.sources import user_files as uf
from reelgraph.sources.tables import read_table
from reelgraph.streaming import actions as streams
from tests import bruteforce as bf


def rows(df, cols):
    return {tuple(r[c] for c in cols) for r in df.collect()}


def test_streams_equal_batch(spark, sf01):
    acts = users.actions(spark, sf01)
    stored = uf.watchlist_entries(read_table(spark, sf01, "user_files"))
    cols = ["user_key", "list", "title", "pos"]
    assert rows(streams.stream_watchlist_state(spark, sf01), cols) == rows(state.apply_user_actions(acts, stored), cols)
    cols = ["user_key", "title", "rating", "last_ts", "watched"]
    assert rows(streams.stream_rating_upserts(spark, sf01), cols) == rows(state.rating_upserts(acts, stored), cols)
    cols = ["user_key", "title", "signal", "last_ts"]
    assert rows(streams.stream_item_feedback(spark, sf01), cols) == rows(state.item_feedback_state(acts), cols)
    final = state.apply_user_actions(acts, stored)
    everyone = acts.select("user_key").unionByName(stored.select("user_key"))
    batch = state.user_counters(final, state.rating_upserts(acts, stored), everyone)
    got = {r.user_key: (r.n_watched, r.n_to_watch, r.mean_rating) for r in streams.stream_user_stats(spark, sf01).collect()}
    exp = {r.user_key: (r.n_watched, r.n_to_watch, r.mean_rating) for r in batch.collect()}
    assert set(got) == set(exp)
    for k, v in exp.items():
        assert got[k][:2] == v[:2]
        assert (got[k][2] is None and v[2] is None) or got[k][2] == pytest.approx(v[2])


def test_taste_profiles_match_bruteforce(spark, sf01):
    cat = catalog_jobs.clean_catalog(spark, sf01).checkpoint()
    texts = {r.movie_id: r.text for r in text.content_text(cat, "enhanced").collect()}
    vectors = bf.tfidf(texts, set(ENGLISH_STOP_WORDS), 1, content_jobs.MAX_TERMS)
    ratings = defaultdict(dict)
    for r in users.user_ratings(spark, sf01).collect():
        ratings[r.user_key][r.movie_id] = r.rating
    dislikes = defaultdict(set)
    for r in users.item_feedback(spark, sf01).collect():
        if r.signal == "dislike":
            dislikes[r.user_key].add(r.movie_id)
    exp = {}
    for user, rated in ratings.items():
        k, total = len(rated), sum(rated.values())
        prof = Counter()
        for m, r in rated.items():
            for t, w in vectors[m].items():
                prof[t] += (r / total) / k * w
        bad = dislikes.get(user, set())
        for m in bad:
            for t, w in vectors[m].items():
                prof[t] -= 0.3 * w / len(bad)
        for t, w in prof.items():
            if w != 0:
                exp[(user, t)] = w
    got = {(r.user_key, r.term): r.weight for r in content_jobs.train_taste_profiles(spark, sf01).collect()}
    assert set(got) == set(exp)
    for key, v in exp.items():
        assert got[key] == pytest.approx(v, rel=1e-9, abs=1e-15)


def test_watch_history_and_details(spark, sf01):
    final = users.final_watchlists(spark, sf01).collect()
    logged = {(r.user_key, r.title): r.rating for r in users.current_ratings(spark, sf01).collect()}
    filed = {}
    for r in uf.rating_entries(read_table(spark, sf01, "user_files")).collect():
        filed[(r.user_key, r.title)] = max(filed.get((r.user_key, r.title), -1), r.rating)
    exp = defaultdict(list)
    for r in final:
        if r.list == "watched":
            key = (r.user_key, r.title)
            exp[r.user_key].append((r.title, logged.get(key, filed.get(key))))
    got = defaultdict(list)
    for r in sorted(users.watch_history(spark, sf01).collect(), key=lambda r: (r.user_key, r.rank)):
        got[r.user_key].append((r.title, r.rating))
    for user, items in exp.items():
        order = sorted(items, key=lambda t: (t[1] is None, -(t[1] or 0), t[0]))
        assert got[user] == order, user
    details = users.watchlist_details(spark, sf01).collect()
    assert len(details) == len(final)
    assert all(r.found == (r.movie_id is not None) for r in details)


def test_app_feedback_rerun_appends_nothing(spark, sf01, scratch):
    out = f"{scratch}/survey-table"
    first = users.ingest_app_feedback(spark, sf01, out).count()
    second = users.ingest_app_feedback(spark, sf01, out).count()
    assert first == second > 0
    assert users.ingest_app_feedback(spark, sf01, out).select("user_key", "rec_pos").distinct().count() == first
