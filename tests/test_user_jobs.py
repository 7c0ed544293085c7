"""User-document jobs on the sf0.01 tables against a plain-Python reading
of the same documents with the json module."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict

import pytest

from reelgraph.plans import catalog as catalog_jobs
from reelgraph.plans import users

KINDS = {
    "ratings": re.compile(r"^feedback/([^/]+)_ratings\.json$"),
    "movie_feedback": re.compile(r"^feedback/([^/]+)_movie_feedback\.json$"),
    "watchlist": re.compile(r"^watchlists/([^/]+)_watchlist\.json$"),
    "profile": re.compile(r"^profiles/([^/]+)\.json$"),
}


def parse(body):
    try:
        return json.loads(body)
    except (TypeError, ValueError):
        return None


@pytest.fixture(scope="module")
def docs(spark, sf01):
    rows = spark.read.parquet(f"{sf01}/user_files.parquet").collect()
    out = defaultdict(dict)
    for r in rows:
        for kind, pat in KINDS.items():
            m = pat.match(r.path)
            if m and not (kind == "profile" and r.path.endswith("_preferences.json")):
                out[kind][m.group(1)] = parse(r.body)
    return out


@pytest.fixture(scope="module")
def title_index(spark, sf01):
    idx = {}
    for r in catalog_jobs.clean_catalog(spark, sf01).select("movie_id", "title").collect():
        idx[r.title] = min(idx.get(r.title, r.movie_id), r.movie_id)
    return idx


def number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def test_ingest_user_ratings(spark, sf01, docs, title_index):
    exp = {}
    for user, doc in docs["ratings"].items():
        if isinstance(doc, dict):
            for title, v in doc.items():
                if number(v) and title in title_index:
                    key = (user, title_index[title])
                    exp[key] = max(exp.get(key, float("-inf")), float(v))
    got = {(r.user_key, r.movie_id): r.rating for r in users.user_ratings(spark, sf01).collect()}
    assert got == exp


def test_ingest_watchlists(spark, sf01, docs):
    exp = set()
    for user, doc in docs["watchlist"].items():
        if isinstance(doc, list):
            lists = {"to_watch": doc, "watched": []}
        elif isinstance(doc, dict):
            lists = {k: doc.get(k) if isinstance(doc.get(k), list) else [] for k in ("to_watch", "watched")}
        else:
            continue
        for name, titles in lists.items():
            kept = [t for t in titles if t is not None]
            for i, t in enumerate(kept):
                exp.add((user, name, i + 1, t))
    got = {tuple(r) for r in users.ingest_watchlists(spark, sf01).collect()}
    assert got == exp


def test_feedback_stats(spark, sf01, docs):
    entries = {u: [v for v in d.values() if number(v)] for u, d in docs["ratings"].items() if isinstance(d, dict)}
    n_users = sum(1 for v in entries.values() if v)
    n_ratings = sum(len(v) for v in entries.values())
    n_signals = 0
    for d in docs["movie_feedback"].values():
        if isinstance(d, dict):
            for k in ("liked", "disliked"):
                if isinstance(d.get(k), list):
                    n_signals += sum(1 for t in d[k] if t is not None)
    row = users.feedback_stats(spark, sf01).first()
    assert (row.n_users, row.n_ratings, row.n_signals) == (n_users, n_ratings, n_signals)
    assert row.score == pytest.approx(min(5, max(1, 2 + 0.5 * n_ratings / 100 + 0.5 * n_signals / 50)))


def test_rating_distribution(spark, sf01, docs):
    exp = Counter()
    for u, d in docs["ratings"].items():
        if isinstance(d, dict):
            for v in d.values():
                if number(v):
                    exp[(u, float(v))] += 1
    got = {(r.user_key, r.rating): r.n for r in users.user_rating_distribution(spark, sf01).collect()}
    assert got == dict(exp)


def test_word_frequencies(spark, sf01, docs, title_index):
    overview = {r.movie_id: r.overview for r in catalog_jobs.clean_catalog(spark, sf01).collect()}
    stop = {"a", "an", "the", "and", "of", "in", "to", "is", "for", "on"}
    got = defaultdict(list)
    for r in users.word_frequencies(spark, sf01).collect():
        got[r.user_key].append((r.word, r.n))
    checked = 0
    for user, doc in sorted(docs["profile"].items()):
        if not isinstance(doc, dict) or not isinstance(doc.get("liked_movies"), list):
            continue
        movies = {title_index[t] for t in doc["liked_movies"] if t in title_index}
        counts = Counter()
        for m in movies:
            text = re.sub(r"[^\w\s]", "", overview[m].lower())
            counts.update(w for w in text.split() if w not in stop)
        exp = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:50]
        assert sorted(got.get(user, []), key=lambda kv: (-kv[1], kv[0])) == exp, user
        checked += 1
    assert checked > 10


def test_export_round_trip(spark, sf01):
    state = users.final_watchlists(spark, sf01).collect()
    lists = defaultdict(lambda: {"to_watch": [], "watched": []})
    for r in sorted(state, key=lambda r: (r.user_key, r.list, r.pos)):
        lists[r.user_key][r.list].append(r.title)
    got = {r.path: json.loads(r.body) for r in users.export_user_state(spark, sf01).collect()}
    assert got == {f"watchlists/{u}_watchlist.json": v for u, v in lists.items()}
