"""Content-based recommendation jobs.

Seeds are each user's final watched titles (after the action log)
resolved to catalog movies.  Item vectors are TF-IDF over a text preset
of the clean catalog; see ``operators.text`` and ``operators.content``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.functions.keys import first_names
from reelgraph.functions.ranking import recs_order, top_n_per_group
from reelgraph.functions.text import ENGLISH_STOP_WORDS
from reelgraph.operators import content, text
from reelgraph.operators.explain import explain
from reelgraph.operators.similarity import blocked_top_k
from reelgraph.plans.catalog import clean_catalog, shared_catalog
from reelgraph.plans.users import item_feedback, seeds, user_ratings
from reelgraph.session import source_path, stored, work_path
from reelgraph.sources import user_files as uf
from reelgraph.sources.models import ModelStore, content_hash
from reelgraph.sources.tables import read_table
from reelgraph.sources.writers import write_table

# Vocabulary cap of the capped TF-IDF variants (taste profiles, classic ranker).
MAX_TERMS = 5000


def overview_terms(catalog: DataFrame, stop_words=ENGLISH_STOP_WORDS) -> DataFrame:
    return stored(text.item_terms(text.content_text(catalog, "overview"), stop_words))


def enhanced_terms(catalog: DataFrame, max_terms: int | None = None) -> DataFrame:
    return stored(text.item_terms(text.content_text(catalog, "enhanced"), max_terms=max_terms))


def classic_terms(catalog: DataFrame) -> DataFrame:
    return text.item_terms(text.classic_content_text(catalog), ngrams=2, max_terms=MAX_TERMS)


def favourites(spark: SparkSession, data_dir: str) -> DataFrame:
    return uf.profiles(read_table(spark, data_dir, "user_files")).select("user_key", "favorite_genres")


def shortened(overview: Column, length: int) -> Column:
    """A description for lists: at most ``length`` characters, then '...' if there are more."""
    return F.when(F.length(overview) > length, F.concat(F.left(overview, F.lit(length)), F.lit("..."))).otherwise(overview)


def with_display_fields(recs: DataFrame, catalog: DataFrame) -> DataFrame:
    info = catalog.select(
        "movie_id", "title", first_names(F.col("genres_list")).alias("genres"), "year", "vote_average"
    )
    return recs.join(info, "movie_id").select(
        "user_key", "rank", "movie_id", "score", "title", "genres", "year", "vote_average"
    )


def batch_content_recommendations(
    spark: SparkSession,
    data_dir: str,
    out_path: str | None = None,
    n: int = 10,
    stop_words=ENGLISH_STOP_WORDS,
) -> DataFrame:
    """For every user, the ``n`` unseen movies whose overview is most like
    the movies they watched, with display fields; written as a table."""
    catalog = shared_catalog(spark, data_dir)
    recs = content.recommend_content(seeds(spark, data_dir, catalog), overview_terms(catalog, stop_words), n)
    out = out_path or work_path(spark, "tables", "content_recommendations")
    return write_table(with_display_fields(recs, catalog), out)


def recommend_content_enhanced(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    catalog = shared_catalog(spark, data_dir)
    return content.recommend_content(seeds(spark, data_dir, catalog), enhanced_terms(catalog), n)


def explain_recommendations(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Each user's enhanced content list with the watched movie behind every entry."""
    catalog = shared_catalog(spark, data_dir)
    watched, terms = seeds(spark, data_dir, catalog), enhanced_terms(catalog)
    recs = content.recommend_content(watched, terms, n)
    titles = catalog.select(F.col("movie_id").alias("seed_id"), F.col("title").alias("seed_title"))
    return explain(recs, watched, terms).join(titles, "seed_id").select(
        "user_key", "rank", "movie_id", "seed_id", "seed_title", "similarity", "share", "terms")


def recommend_content_reranked(spark: SparkSession, data_dir: str, n: int = 10, pool: int = 50) -> DataFrame:
    """The best ``pool`` content candidates re-ranked by similarity,
    favourite-genre share and rating."""
    catalog = shared_catalog(spark, data_dir)
    cands = content.recommend_content(seeds(spark, data_dir, catalog), overview_terms(catalog), pool)
    return content.rerank(cands.select("user_key", "movie_id", "score"), catalog, favourites(spark, data_dir), n)


def tfidf_capped_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    return classic_terms(clean_catalog(spark, data_dir))


def weighted_content_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.weighted_content_text(clean_catalog(spark, data_dir))


def recommend_classic_content(spark: SparkSession, data_dir: str, n: int = 10, pool: int = 30) -> DataFrame:
    """Capped bigram TF-IDF content scores, top ``pool`` re-ranked with genre
    share and rating on the score rounded to three decimals."""
    catalog = shared_catalog(spark, data_dir)
    cands = content.recommend_content(seeds(spark, data_dir, catalog), stored(classic_terms(catalog)), pool)
    return content.rerank(
        cands.select("user_key", "movie_id", "score"), catalog, favourites(spark, data_dir), n, round_digits=3
    )


def similar_items(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For each movie the ``n`` others with the most similar metadata text."""
    catalog = clean_catalog(spark, data_dir)
    vectors = text.as_vectors(text.item_terms(text.content_text(catalog, "metadata")))
    best = blocked_top_k(vectors, vectors, n, metric="dot", exclude_self=True, min_score=0.0, symmetric=True)
    ranked = top_n_per_group(
        best.select(F.col("lkey").alias("movie_id"), F.col("rkey").alias("similar_id"), "score"),
        ["movie_id"], recs_order(item="similar_id"), n,
    )
    return ranked.select("movie_id", F.col("rank").cast("int"), "similar_id", "score")


# ---- taste profiles ----------------------------------------------------------


def taste_profiles(ratings: DataFrame, dislikes: DataFrame, terms: DataFrame, dislike_weight: float = 0.3) -> DataFrame:
    """``(user_key, term, weight)``: for a user with k rated items,
    ``(1/k) * sum_i (r_i / sum r) x_i`` less ``dislike_weight`` times the
    mean of the user's disliked item vectors; zero weights dropped."""
    stats = ratings.groupBy("user_key").agg(F.count(F.lit(1)).alias("k"), F.sum("rating").alias("sr"))
    liked = ratings.join(stats, "user_key").select(
        "user_key", "movie_id", F.try_divide(F.col("rating"), F.col("sr") * F.col("k")).alias("c")
    )
    bad = dislikes.join(stats.select("user_key"), "user_key", "left_semi")
    bad_n = bad.groupBy("user_key").agg(F.count(F.lit(1)).alias("nd"))
    disliked = bad.join(bad_n, "user_key").select(
        "user_key", "movie_id", (F.lit(-dislike_weight) / F.col("nd")).alias("c")
    )
    parts = liked.unionByName(disliked).join(terms, "movie_id")
    prof = parts.groupBy("user_key", "term").agg(F.sum(F.col("c") * F.col("weight")).alias("weight"))
    return prof.where(F.col("weight") != 0)


def refresh_taste_profiles(
    store: ModelStore, ratings: DataFrame, dislikes: DataFrame, catalog: DataFrame, terms: DataFrame
) -> DataFrame:
    """The taste profiles of all users of ``ratings``, from the store.  Only profiles whose
    ratings, dislikes or catalog texts have changed are trained, and then stored."""
    texts = text.content_text(catalog, "enhanced")
    corpus = texts.agg(content_hash(*texts.columns)).first()[0]
    dislikes = dislikes.join(ratings, "user_key", "left_semi")
    evidence = ratings.select("user_key", "movie_id", "rating").unionByName(dislikes, allowMissingColumns=True)
    hashed = evidence.groupBy("user_key").agg(content_hash("movie_id", F.coalesce("rating", F.lit(-1.0))).alias("own"))
    wanted = hashed.select("user_key", F.xxhash64("own", F.lit(corpus), F.lit(MAX_TERMS)).alias("built_from")).checkpoint()
    held = store.current(wanted)
    stale = wanted if held is None else wanted.join(held, "user_key", "left_anti").checkpoint()
    if not stale.isEmpty():
        of_stale = [rows.join(stale, "user_key", "left_semi") for rows in (ratings, dislikes)]
        trained = taste_profiles(*of_stale, terms).groupBy("user_key").agg(
            F.collect_list(F.struct("term", "weight")).alias("terms"))
        # A user without any known term has a row too, so that they aren't trained again.
        store.save(stale.join(trained, "user_key", "left"))
        held = store.current(wanted)
    if held is None:
        return store.spark.createDataFrame([], "user_key string, term string, weight double")
    return held.select("user_key", F.inline("terms"))


def train_taste_profiles(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The taste profiles of all users with stored ratings, trained anew where they are
    out of date; stored profiles of other users stay."""
    catalog = shared_catalog(spark, data_dir)
    terms = enhanced_terms(catalog, max_terms=MAX_TERMS)
    return stored_taste_profiles(spark, data_dir, catalog, terms, out_path)


def stored_taste_profiles(
    spark: SparkSession, data_dir: str, catalog: DataFrame, terms: DataFrame, out_path: str | None = None
) -> DataFrame:
    dislikes = item_feedback(spark, data_dir, catalog).where(F.col("signal") == "dislike").select("user_key", "movie_id")
    store = ModelStore(spark, out_path or source_path(spark, data_dir, "models", "taste"), "user_key")
    return refresh_taste_profiles(store, user_ratings(spark, data_dir, catalog=catalog), dislikes, catalog, terms)


def taste_lists(profiles: DataFrame, seeds: DataFrame, terms: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best items by cosine to each user's profile; users of ``seeds`` without a
    profile use the mean of their seed vectors.  Seeds are excluded."""
    stored = profiles.select(F.col("user_key").alias("key"), F.col("term").alias("feature"), F.col("weight").alias("value"))
    fallback = content.seed_profiles(seeds.join(profiles, "user_key", "left_anti"), terms)
    return content.score_profiles(stored.unionByName(fallback), terms, n, exclude=seeds, metric="cosine")


def recommend_taste(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Recommendations by the stored taste profiles, which are refreshed where needed."""
    catalog = shared_catalog(spark, data_dir)
    terms = enhanced_terms(catalog, max_terms=MAX_TERMS)
    return taste_lists(stored_taste_profiles(spark, data_dir, catalog, terms), seeds(spark, data_dir, catalog), terms, n)
