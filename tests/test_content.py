"""TF-IDF vectors and content recommendations against plain Python."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reelgraph.functions.text import ENGLISH_STOP_WORDS
from reelgraph.operators import text
from reelgraph.plans import catalog as catalog_jobs
from reelgraph.plans import content as content_jobs
from reelgraph.plans import users
from tests import bruteforce as bf


def test_tfidf_on_odd_texts(spark):
    texts = [
        (1, "The café's crème brûlée — crème again! x y"),
        (2, "Ünïcode wörds and numbers 42 42 a1 _under_score"),
        (3, None),
        (4, "the and of"),  # only stop words
        (5, "Café CAFÉ café"),
    ]
    df = spark.createDataFrame(texts, "movie_id long, text string")
    for ngrams, cap in ((1, None), (2, None), (2, 4)):
        got = {(r.movie_id, r.term): r.weight for r in text.item_terms(df, ngrams=ngrams, max_terms=cap).collect()}
        exp = bf.tfidf(dict(texts), set(ENGLISH_STOP_WORDS), ngrams, cap)
        flat = {(k, t): v for k, vec in exp.items() for t, v in vec.items()}
        assert set(got) == set(flat)
        for key, v in flat.items():
            assert got[key] == pytest.approx(v, rel=1e-9)


def test_bigrams_split_a_long_text_once(spark, capsys):
    words = [f"w{i % 700}" for i in range(5000)]
    texts = spark.createDataFrame([(1, " ".join(words)), (2, "alone"), (3, None)], "movie_id long, text string")
    counts = text.term_counts(texts, ngrams=2)
    counts.explain()
    assert capsys.readouterr().out.count("regexp_extract_all") == 1
    expected = Counter(words) + Counter(f"{a} {b}" for a, b in zip(words, words[1:]))
    assert {r.term: r.tf for r in counts.where("movie_id = 1").collect()} == expected
    assert [tuple(r) for r in counts.where("movie_id > 1").collect()] == [(2, "alone", 1)]


@pytest.fixture(scope="module")
def real_inputs(spark, sf01):
    cat = catalog_jobs.clean_catalog(spark, sf01).checkpoint()
    seeds = users.seeds(spark, sf01).checkpoint()
    texts = {r.movie_id: r.overview for r in cat.select("movie_id", "overview").collect()}
    by_user = defaultdict(set)
    for r in seeds.collect():
        by_user[r.user_key].add(r.movie_id)
    return cat, seeds, texts, dict(by_user)


def test_batch_content_recommendations_match_bruteforce(spark, sf01, real_inputs):
    _cat, _seeds, texts, by_user = real_inputs
    vectors = bf.tfidf(texts, set(ENGLISH_STOP_WORDS))
    exp = bf.content_recs(by_user, vectors, 10)
    got = content_jobs.batch_content_recommendations(spark, sf01).collect()
    actual = defaultdict(list)
    for r in sorted(got, key=lambda r: (r.user_key, r.rank)):
        actual[r.user_key].append((r.movie_id, r.score))
    assert set(actual) == {u for u, recs in exp.items() if recs}
    for user, recs in exp.items():
        assert [m for m, _ in actual[user]] == [m for m, _ in recs], user
        assert [s for _, s in actual[user]] == pytest.approx([s for _, s in recs], rel=1e-9)
    # Laws: seeds never recommended; ranks run 1..k.
    for user, recs in actual.items():
        assert not {m for m, _ in recs} & by_user[user]
    ranks = defaultdict(list)
    for r in got:
        ranks[r.user_key].append(r.rank)
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in ranks.values())


def test_similar_items_match_bruteforce(spark, sf01, real_inputs):
    cat, _seeds, _texts, _by_user = real_inputs
    meta = {r.movie_id: r.text for r in text.content_text(cat, "metadata").collect()}
    vectors = bf.tfidf(meta, set(ENGLISH_STOP_WORDS))
    got = content_jobs.similar_items(spark, sf01).collect()
    actual = defaultdict(list)
    for r in sorted(got, key=lambda r: (r.movie_id, r.rank)):
        actual[r.movie_id].append(r.similar_id)
    sample = sorted(vectors)[:60]
    for m in sample:
        scores = {o: bf.dot(vectors[m], v) for o, v in vectors.items() if o != m}
        exp = [o for o, s in bf.top({o: s for o, s in scores.items() if s > 0}, 10)]
        assert actual.get(m, []) == exp, m


def _favourites(spark, sf01):
    from reelgraph.sources import user_files as uf
    from reelgraph.sources.tables import read_table

    return {
        r.user_key: sorted(set(g for g in r.favorite_genres if g is not None))
        for r in uf.profiles(read_table(spark, sf01, "user_files")).collect()
    }


def _reranked(recs, genres, rating, favs, n, digits=None):
    out = {}
    for user, cands in recs.items():
        fav = favs.get(user, [])
        scored = {}
        for m, s in cands:
            share = len(set(fav) & set(genres[m])) / len(fav) if fav else 0.0
            v = 0.5 * s + 0.3 * share + 0.2 * rating[m] / 10
            # Half-up rounding, as Spark's round.
            scored[m] = v if digits is None else math.floor(v * 10**digits + 0.5) / 10**digits
        out[user] = [m for m, _ in bf.top(scored, n)]
    return out


def test_reranked_and_classic_match_bruteforce(spark, sf01, real_inputs):
    cat, _seeds, texts, by_user = real_inputs
    rows = cat.select("movie_id", "genres_list", "vote_average").collect()
    genres = {r.movie_id: r.genres_list for r in rows}
    rating = {r.movie_id: r.vote_average for r in rows}
    favs = _favourites(spark, sf01)
    vectors = bf.tfidf(texts, set(ENGLISH_STOP_WORDS))
    exp = _reranked(bf.content_recs(by_user, vectors, 50), genres, rating, favs, 10)
    got = defaultdict(list)
    for r in sorted(content_jobs.recommend_content_reranked(spark, sf01).collect(), key=lambda r: (r.user_key, r.rank)):
        got[r.user_key].append(r.movie_id)
    for user, items in exp.items():
        assert got.get(user, []) == items, user
    classic_texts = {r.movie_id: r.text for r in text.classic_content_text(cat).collect()}
    cvec = bf.tfidf(classic_texts, set(ENGLISH_STOP_WORDS), 2, content_jobs.MAX_TERMS)
    exp = _reranked(bf.content_recs(by_user, cvec, 30), genres, rating, favs, 10, digits=3)
    got = defaultdict(list)
    for r in sorted(content_jobs.recommend_classic_content(spark, sf01).collect(), key=lambda r: (r.user_key, r.rank)):
        got[r.user_key].append(r.movie_id)
    for user, items in exp.items():
        assert got.get(user, []) == items, user


def test_recommend_taste_matches_bruteforce(spark, sf01, real_inputs):
    _cat, _seeds, _texts, by_user = real_inputs
    prof = defaultdict(dict)
    for r in content_jobs.train_taste_profiles(spark, sf01).collect():
        prof[r.user_key][r.term] = r.weight
    cat = catalog_jobs.clean_catalog(spark, sf01)
    texts = {r.movie_id: r.text for r in text.content_text(cat, "enhanced").collect()}
    vectors = bf.tfidf(texts, set(ENGLISH_STOP_WORDS), 1, content_jobs.MAX_TERMS)
    got = defaultdict(list)
    for r in sorted(content_jobs.recommend_taste(spark, sf01).collect(), key=lambda r: (r.user_key, r.rank)):
        got[r.user_key].append(r.movie_id)
    users = set(prof) | set(by_user)
    for user in sorted(users):
        if user in prof:
            p = prof[user]
        else:
            p = defaultdict(float)
            for m in by_user[user]:
                for t, w in vectors[m].items():
                    p[t] += w
        norm = math.sqrt(sum(v * v for v in p.values()))
        seen = by_user.get(user, set())
        scores = {}
        for m, vec in vectors.items():
            if m in seen or not norm:
                continue
            s = bf.dot(p, vec) / norm
            if s > 0:
                scores[m] = s
        assert got.get(user, []) == [m for m, _ in bf.top(scores, 10)], user
