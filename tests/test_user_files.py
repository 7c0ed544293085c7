"""Readers of the per-user JSON documents on malformed input, and the
laws of the clean catalog on the odd tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from reelgraph.operators import catalog as cat
from reelgraph.operators import state
from reelgraph.plans import catalog as catalog_jobs
from reelgraph.sources import user_files as uf
from reelgraph.sources.tables import SCHEMAS, read_table

T0 = dt.datetime(2026, 5, 1)

# All documents below are made up for the test, including the broken ones.
DOCS = [
    ("feedback/ann_ratings.json", '{"Alpha": 4.5, "Beta": 3, "Gamma": "x", "Delta": null}'),
    ("feedback/bo_b_ratings.json", ""),
    ("feedback/cy_ratings.json", '{"Alpha": 2'),
    ("feedback/dee_ratings.json", '["Alpha", 5]'),
    ("feedback/ann_feedback.json", '{"Alpha": 1, "Omega": 5}'),
    ("feedback/ann_movie_feedback.json", '{"liked": ["Alpha", null, "Beta"], "disliked": ["Alpha"]}'),
    ("feedback/bo_b_movie_feedback.json", '{"liked": ["Beta"]}'),
    ("watchlists/ann_watchlist.json", '{"to_watch": ["Beta", null, "Zeta"], "watched": ["Alpha"]}'),
    ("watchlists/bo_b_watchlist.json", '["Gamma", "Alpha"]'),
    ("watchlists/cy_watchlist.json", "null"),
    ("profiles/ann.json", '{"liked_movies": ["Alpha"], "favorite_genres": ["Drama"], "onboarding_complete": true}'),
    ("profiles/bo_b_preferences.json", '{"attribute_preferences": {"Story": 7}, "mood_preferences": {"Happy": true}, "timestamp": "2026-04-01 10:00:00"}'),
    ("profiles/cy.json", "{broken"),
    ("feedback/ann_reviews.json", '{"Alpha": {"text": "ok", "rating": 4, "date": "2026-02-30"}, "Beta": "bad"}'),
    ("feedback/system/ann_feedback.json", '[{"username": "ann", "feedback_text": "nice", "timestamp": "2026-01-02 03:04:05", "overall_score": 4}, {"score": 2, "feedback": "meh", "timestamp": "2026-01-03 00:00:00"}]'),
    ("feedback/system/bo_b_feedback.json", '{"username": "bo", "overall_score": 5, "app_usability": 3}'),
]


def files(spark):
    return spark.createDataFrame([(p, b, T0) for p, b in DOCS], "path string, body string, modified timestamp_ntz")


def test_ratings_entries(spark):
    got = {(r.user_key, r.title, r.rating) for r in uf.rating_entries(files(spark)).collect()}
    assert got == {("ann", "Alpha", 4.5), ("ann", "Beta", 3.0)}
    legacy = {(r.user_key, r.title, r.rating) for r in uf.legacy_rating_entries(files(spark)).collect()}
    assert legacy == {("ann", "Alpha", 1.0), ("ann", "Omega", 5.0)}
    health = {r.state: r.n_files for r in uf.rating_file_health(files(spark)).collect()}
    assert health == {"ok": 1, "empty": 1, "corrupt": 1, "not_object": 1}


def test_feedback_and_watchlists(spark):
    fb = {(r.user_key, r.title, r.signal) for r in uf.feedback_entries(files(spark)).collect()}
    assert fb == {("ann", "Alpha", "like"), ("ann", "Beta", "like"), ("ann", "Alpha", "dislike"), ("bo_b", "Beta", "like")}
    wl = {tuple(r) for r in uf.watchlist_entries(files(spark)).collect()}
    assert wl == {
        ("ann", "to_watch", 1, "Beta"), ("ann", "to_watch", 2, "Zeta"), ("ann", "watched", 1, "Alpha"),
        ("bo_b", "to_watch", 1, "Gamma"), ("bo_b", "to_watch", 2, "Alpha"),
    }


def test_profiles_defaults(spark):
    got = {r.user_key: r for r in uf.profiles(files(spark)).collect()}
    assert set(got) == {"ann", "bo_b", "cy"}
    assert got["ann"].liked_movies == ["Alpha"] and got["ann"].onboarding_complete is True
    assert got["bo_b"].liked_movies == [] and got["bo_b"].attribute_preferences == {"Story": 7}
    assert got["bo_b"].pref_timestamp == dt.datetime(2026, 4, 1, 10, 0)
    assert got["cy"].favorite_genres == [] and got["cy"].onboarding_complete is False
    assert got["cy"].mood_preferences == {}


def test_reviews_and_surveys(spark):
    rv = [tuple(r) for r in uf.reviews(files(spark)).collect()]
    assert rv == [("ann", "Alpha", "ok", 4.0, None)]
    sv = {(r.user_key, r.rec_pos): r for r in uf.survey_records(files(spark)).collect()}
    assert set(sv) == {("ann", 1), ("ann", 2), ("bo_b", 1)}
    assert sv[("ann", 2)].overall_score == 2.0 and sv[("ann", 2)].feedback_text == "meh"
    assert sv[("ann", 1)].ts == dt.datetime(2026, 1, 2, 3, 4, 5)
    assert sv[("bo_b", 1)].app_usability == 3.0 and sv[("bo_b", 1)].username == "bo"


def test_clean_catalog_laws_on_odd_tables(spark, odd_dir):
    c = catalog_jobs.clean_catalog(spark, odd_dir)
    rows = c.collect()
    ids = [r.movie_id for r in rows]
    assert len(ids) == len(set(ids))
    for r in rows:
        for name in c.columns:
            if name != "year":
                assert r[name] is not None, name
    raw = read_table(spark, odd_dir, "movies").count()
    assert len(rows) <= raw


def test_json_names_rules(spark):
    # Made-up JSON columns: single quotes, junk, an apostrophe, a null name.
    df = spark.createDataFrame(
        [
            ("[{'id': 1, 'name': 'Drama'}, {'id': 2, 'name': \"Director's Cut\"}]",),
            ('[{"id": 1, "name": null}, {"id": 2, "name": "Comedy"}]',),
            ("n/a",), ("{}",), ("[]",), (None,), ('[{"id": 1, "name": "Trunc',),
        ],
        "genres string",
    )
    from reelgraph.functions.json import json_names

    got = [r[0] for r in df.select(json_names(F.col("genres"))).collect()]
    assert got == [["Drama", "Director's Cut"], ["Comedy"], [], [], [], [], []]


def test_resolve_titles_lowest_id(spark):
    c = spark.createDataFrame([(5, "A"), (3, "A"), (9, "B")], "movie_id long, title string")
    rows = spark.createDataFrame([("u", "A"), ("u", "C")], "user_key string, title string")
    assert [tuple(r) for r in cat.resolve_titles(rows, c).select("user_key", "movie_id").collect()] == [("u", 3)]


def test_latest_profiles_take_the_newest_save_of_each_field(spark):
    early, late = T0 - dt.timedelta(days=1), T0 + dt.timedelta(seconds=5.5)
    # Made up for the test, with repeats, nulls and a late arrival.
    edits = [
        (4, late, "ann", None, [], None, [("Plot", 1), ("Story", 2), ("Plot", 3), (None, 4), ("Cast", None)], None),
        (5, early, "ann", ["Old"], ["Old"], False, [("Old", 1)], [("Calm", False)]),
        (2, T0, "bo b", ["Low"], None, None, None, [("Sad", True)]),
        (3, T0, "bo b", ["High", None, "Beta"], None, None, None, None),
    ]
    saves = uf.profile_saves(files(spark))
    schema = SCHEMAS["profile_edits"]
    found = state.latest_profiles(spark.createDataFrame(edits, schema), saves).collect()
    assert {r.user_key: tuple(r)[1:] for r in found} == {
        "ann": (["Alpha"], [], True, {"Story": 2, "Plot": 3}, {"Calm": False}, late.replace(microsecond=0)),
        "bo_b": (["High", "Beta"], [], False, {"Story": 7}, {"Sad": True}, dt.datetime(2026, 4, 1, 10)),
        "cy": ([], [], False, {}, {}, None),
    }
    again = state.latest_profiles(spark.createDataFrame(edits[::-1] + edits, schema), saves).collect()
    assert sorted(again, key=lambda r: r.user_key) == sorted(found, key=lambda r: r.user_key)
