"""Analytics over the list columns of the clean catalog against plain
Python on the sf0.01 tables."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from reelgraph.operators import analytics
from reelgraph.plans import catalog as catalog_jobs
from reelgraph.plans import users


@pytest.fixture(scope="module")
def cat(spark, sf01):
    c = catalog_jobs.clean_catalog(spark, sf01).checkpoint()
    return c, c.collect()


def same(got, exp):
    assert len(got) == len(exp)
    for g, e in zip(sorted(got), sorted(exp)):
        assert g[0] == e[0] and g[2:] == e[2:]
        assert g[1] == pytest.approx(e[1], rel=1e-12)


def top(counter, n, key=None):
    return sorted(counter.items(), key=key or (lambda kv: (-kv[1], kv[0])))[:n]


def test_genre_and_keyword_counts(cat):
    df, rows = cat
    genres = Counter(g for r in rows for g in set(r.genres_list))
    got = [(r.genre, r.n_movies) for r in analytics.genre_counts(df).orderBy("rank").collect()]
    assert got == top(genres, 15)
    keywords = Counter(k for r in rows for k in set(r.keywords_list))
    got = sorted((r.keyword, r.n_movies) for r in analytics.keyword_counts(df).collect())
    assert got == sorted(top(keywords, 15))


def test_genre_cooccurrence(cat):
    df, rows = cat
    names = [g for g, _ in top(Counter(g for r in rows for g in set(r.genres_list)), 10)]
    got = {(r.genre_a, r.genre_b): r.n_movies for r in analytics.genre_cooccurrence(df).collect()}
    assert len(got) == len(names) ** 2
    for a in names:
        for b in names:
            assert got[(a, b)] == sum(1 for r in rows if a in r.genres_list and b in r.genres_list)


def test_genre_avg_rating_and_directors(cat):
    df, rows = cat
    per = defaultdict(list)
    for r in rows:
        for g in set(r.genres_list):
            per[g].append(r.vote_average)
    exp = sorted(((g, sum(v) / len(v), len(v)) for g, v in per.items() if len(v) >= 10), key=lambda t: (-t[1], t[0]))[:15]
    got = [(r.genre, r.avg_rating, r.n_movies) for r in analytics.genre_avg_rating(df).collect()]
    same(got, exp)
    d = defaultdict(list)
    for r in rows:
        if r.director:
            d[r.director].append(r)
    exp = sorted(
        ((k, sum(x.vote_average for x in v) / len(v), len(v), sum(x.vote_count for x in v)) for k, v in d.items() if len(v) >= 3),
        key=lambda t: (-t[1], t[0]),
    )[:10]
    got = [(r.director, r.avg_rating, r.n_movies, r.total_votes) for r in analytics.top_directors(df).collect()]
    same(got, exp)


def test_actors(cat):
    df, rows = cat
    counts = Counter(a for r in rows for a in set(r.cast_list[:5]))
    got = [(r.actor, r.n_movies) for r in analytics.top_actors(df).orderBy("rank").collect()]
    assert got == top(counts, 20)
    per = defaultdict(list)
    for r in rows:
        for a in set(r.cast_list[:3]):
            per[a].append(r.vote_average)
    exp = sorted(((a, sum(v) / len(v), len(v)) for a, v in per.items()), key=lambda t: (-t[1], -t[2], t[0]))[:10]
    got = [(r.actor, r.avg_rating, r.n_movies) for r in analytics.actor_avg_rating(df).collect()]
    same(got, exp)


def test_facets_and_overview(cat):
    df, rows = cat
    got = defaultdict(dict)
    for r in analytics.facet_values(df).collect():
        got[r.facet][r.pos] = r.value
    for facet, values in (
        ("genre", {g for r in rows for g in r.genres_list}),
        ("language", {r.original_language for r in rows}),
        ("actor", {a for r in rows for a in r.cast_list}),
    ):
        assert [got[facet][i] for i in range(1, len(values) + 1)] == sorted(values)
    years = [r.year for r in rows if r.year is not None]
    runtimes = [r.runtime for r in rows]
    assert got["year_min"][1] == str(min(years)) and got["year_max"][1] == str(max(years))
    assert got["runtime_min"][1] == str(int(math.floor(min(max(min(runtimes), 1), 300))))
    assert got["runtime_max"][1] == str(int(math.floor(min(max(max(runtimes), 1), 300))))
    o = analytics.catalog_overview(df).first()
    assert (o.n_movies, o.min_year, o.max_year, o.n_genres) == (len(rows), min(years), max(years), len(got["genre"]))


def test_user_genre_profile_and_favourites(spark, sf01, cat):
    _df, rows = cat
    genres = {r.movie_id: set(r.genres_list) for r in rows}
    seeds = users.seeds(spark, sf01).collect()
    exp = Counter((s.user_key, g) for s in seeds for g in genres[s.movie_id])
    got = {(r.user_key, r.genre): r.n_movies for r in users.user_genre_profile(spark, sf01).collect()}
    assert got == dict(exp)
    ratings = users.user_ratings(spark, sf01).collect()
    liked = Counter((r.user_key, g) for r in ratings if r.rating >= 4 for g in genres[r.movie_id])
    got = {(r.user_key, r.genre): r.n_movies for r in users.infer_favorite_genres(spark, sf01).collect()}
    assert got == {k: v for k, v in liked.items() if v >= 2}
