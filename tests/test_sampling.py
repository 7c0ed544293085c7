"""Random picks: laws of each draw on the sf0.01 catalog."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest

from reelgraph.operators import sampling
from reelgraph.plans import catalog as catalog_jobs


@pytest.fixture(scope="module")
def cat(spark, sf01):
    c = catalog_jobs.clean_catalog(spark, sf01).checkpoint()
    return c, {r.movie_id: r for r in c.collect()}


def test_random_sample_is_exact_size_and_repeatable(cat):
    c, movies = cat
    a = [r.movie_id for r in sampling.random_sample(c, 50, seed=7).collect()]
    b = [r.movie_id for r in sampling.random_sample(c, 50, seed=7).collect()]
    other = {r.movie_id for r in sampling.random_sample(c, 50, seed=8).collect()}
    assert len(a) == len(set(a)) == 50 and set(a) == set(b) and set(a) <= set(movies)
    assert set(a) != other
    assert len(sampling.random_sample(c, 10_000).collect()) == len(movies)


def test_daily_pick_seed_and_pool(cat):
    c, movies = cat
    date = "2026-06-01"
    row = sampling.daily_pick(c, date).collect()
    assert len(row) == 1
    assert row[0].seed == int(hashlib.md5(date.encode()).hexdigest(), 16) % 10000
    m = movies[row[0].movie_id]
    assert m.vote_average >= 7.5 and m.vote_count >= 100
    assert sampling.daily_pick(c, date).first().movie_id == row[0].movie_id


def test_daily_pick_follows_popularity(spark):
    # Two made-up movies, one ten times as popular: over many dates the
    # popular one wins about ten times in eleven.
    rows = [(1, 8.0, 1000, 10.0), (2, 8.0, 1000, 1.0)]
    c = spark.createDataFrame(rows, "movie_id long, vote_average double, vote_count long, popularity double")
    wins = Counter(sampling.daily_pick(c, f"2026-01-{d:02d}").first().movie_id for d in range(1, 29))
    wins.update(sampling.daily_pick(c, f"2026-02-{d:02d}").first().movie_id for d in range(1, 29))
    assert wins[1] > wins[2]


def test_hidden_gem_in_pool(cat):
    c, movies = cat
    cut = np.percentile([m.popularity for m in movies.values()], 90)
    row = sampling.hidden_gem_pick(c, seed=3).collect()
    assert len(row) == 1
    m = movies[row[0].movie_id]
    assert m.vote_average > 7 and m.popularity < cut


def test_onboarding_slate_laws(cat):
    c, movies = cat
    slate = sampling.onboarding_slate(c, seed=5).collect()
    ids = [r.movie_id for r in slate]
    assert len(ids) == len(set(ids)) <= 25
    quotas = {"blockbuster": 10, "acclaimed": 5, "international": 3, "classic_60s_70s": 2,
              "classic_80s_90s": 2, "hidden_gem": 3, "top_up": 25}
    per = Counter(r.stratum for r in slate)
    assert all(per[k] <= v for k, v in quotas.items())
    for r in slate:
        m = movies[r.movie_id]
        ok = {
            "blockbuster": m.vote_average >= 7.0 and m.vote_count >= 2500 and m.popularity >= 80,
            "acclaimed": m.vote_average >= 8.0 and 500 <= m.vote_count <= 2500,
            "international": m.vote_average >= 7.5 and m.vote_count >= 300 and m.original_language != "en",
            "classic_60s_70s": m.vote_average >= 7.5 and m.vote_count >= 500 and m.year is not None and 1960 <= m.year <= 1979,
            "classic_80s_90s": m.vote_average >= 7.5 and m.vote_count >= 500 and m.year is not None and 1980 <= m.year <= 1999,
            "hidden_gem": m.vote_average >= 7.5 and 100 <= m.vote_count <= 300,
            "top_up": m.vote_average >= 6.5 and m.vote_count >= 500,
        }[r.stratum]
        assert ok, r
    # A stratum is short only when it ran out of eligible movies.
    eligible_blockbusters = sum(1 for m in movies.values() if m.vote_average >= 7.0 and m.vote_count >= 2500 and m.popularity >= 80)
    assert per["blockbuster"] == min(10, eligible_blockbusters)
