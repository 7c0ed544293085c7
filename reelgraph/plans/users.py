"""User-data jobs: ingest the app's per-user documents, apply the action
log, and the per-user reports built on them.

Documents arrive as the ``user_files`` table ``(path, body, modified)``
and actions as the ``user_actions`` log.  Users are keyed by
``user_key`` (the sanitised user name); catalog titles are resolved once,
to the lowest movie id carrying the exact title.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.functions.ranking import top_n_per_group
from reelgraph.functions.text import WORD_CLOUD_STOP_WORDS
from reelgraph.operators import catalog as cat
from reelgraph.operators import state
from reelgraph.plans.catalog import clean_catalog
from reelgraph.session import source_path, stored, work_path
from reelgraph.sources import user_files as uf
from reelgraph.sources.tables import read_table
from reelgraph.sources.writers import write_table


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_files")


def _table_exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(jvm_path))


# ---- ingestion -------------------------------------------------------------


def user_ratings(
    spark: SparkSession, data_dir: str, with_legacy: bool = False, catalog: DataFrame | None = None
) -> DataFrame:
    """Ratings files as ``(user_key, movie_id, rating)``: titles resolved,
    the larger rating kept when two titles of a user meet in one movie.
    With ``with_legacy`` the legacy ``_feedback.json`` files are read too;
    the ratings file wins where both rate a movie."""
    files = _files(spark, data_dir)
    catalog = catalog if catalog is not None else clean_catalog(spark, data_dir)
    main = cat.resolve_titles(uf.rating_entries(files), catalog).groupBy("user_key", "movie_id").agg(
        F.max("rating").alias("rating")
    )
    if not with_legacy:
        return main
    legacy = cat.resolve_titles(uf.legacy_rating_entries(files), catalog).groupBy("user_key", "movie_id").agg(
        F.max("rating").alias("rating")
    )
    return main.unionByName(legacy.join(main, ["user_key", "movie_id"], "left_anti"))


def ingest_user_ratings(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the user ratings table, and beside it the count of ratings
    files by state (ok, empty, corrupt, not_object)."""
    out = out_path or work_path(spark, "tables", "user_ratings")
    write_table(uf.rating_file_health(_files(spark, data_dir)), out + "_file_health")
    return write_table(user_ratings(spark, data_dir), out)


def item_feedback(spark: SparkSession, data_dir: str, catalog: DataFrame | None = None) -> DataFrame:
    entries = uf.feedback_entries(_files(spark, data_dir))
    catalog = catalog if catalog is not None else clean_catalog(spark, data_dir)
    return cat.resolve_titles(entries, catalog).select(
        "user_key", "movie_id", "signal"
    ).distinct()


def ingest_item_feedback(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    out = out_path or work_path(spark, "tables", "item_feedback")
    return write_table(item_feedback(spark, data_dir), out)


def ingest_watchlists(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    out = out_path or work_path(spark, "tables", "stored_watchlists")
    return write_table(uf.watchlist_entries(_files(spark, data_dir)), out)


def ingest_user_profiles(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    out = out_path or work_path(spark, "tables", "profiles")
    return write_table(uf.profiles(_files(spark, data_dir)), out)


def upsert_profiles(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Merge the log of profile edits into the stored profiles and write the result."""
    out = out_path or work_path(spark, "tables", "merged_profiles")
    edits = read_table(spark, data_dir, "profile_edits")
    return write_table(state.latest_profiles(edits, uf.profile_saves(_files(spark, data_dir))), out)


def ingest_reviews(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    out = out_path or work_path(spark, "tables", "reviews")
    return write_table(uf.reviews(_files(spark, data_dir)), out)


def ingest_app_feedback(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Append the survey records to the survey table.  Records already in
    the table (same user and position) are not appended again, so a rerun
    adds nothing."""
    out = out_path or work_path(spark, "tables", "app_feedback")
    records = uf.survey_records(_files(spark, data_dir))
    if _table_exists(spark, out):
        present = spark.read.parquet(out).select("user_key", "rec_pos")
        records = records.join(present, ["user_key", "rec_pos"], "left_anti")
    records.write.mode("append").parquet(out)
    return spark.read.parquet(out)


# ---- the action log --------------------------------------------------------


def actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return state.normalize_actions(read_table(spark, data_dir, "user_actions"))


def final_watchlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's watchlists after the whole log: ``(user_key, list, title, pos)``."""
    log = state.known_actions(read_table(spark, data_dir, "user_actions"))
    stored = uf.watchlist_entries(_files(spark, data_dir))
    return state.apply_user_actions(log, stored).select("user_key", "list", "title", "pos")


def apply_user_actions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the log to the stored watchlists and write a new state snapshot,
    with the ratings and reviews carried by successful marks beside it.

    The snapshot is recomputed from the stored lists and the whole log
    (repeated action ids dropped), so rerunning after a stop yields the
    same state and never applies an action twice."""
    out = out_dir or work_path(spark, "tables", "watchlist_state")
    stored = uf.watchlist_entries(_files(spark, data_dir))
    acts = actions(spark, data_dir)
    marks = state.watched_ratings(acts, stored)
    write_table(marks.select("user_key", "title", "rating", "ts", "action_id"), out + "_mark_ratings")
    write_table(
        marks.where(F.col("review").isNotNull()).select("user_key", "title", "review", "rating", "ts"),
        out + "_mark_reviews",
    )
    snapshot = state.apply_user_actions(acts, stored).select("user_key", "list", "title", "pos")
    return write_table(snapshot, out)


def seeds(
    spark: SparkSession, data_dir: str, catalog: DataFrame | None = None, watchlists: DataFrame | None = None
) -> DataFrame:
    """Per user, the final watched titles resolved to catalog movies, stored once."""
    lists = watchlists if watchlists is not None else final_watchlists(spark, data_dir)
    catalog = catalog if catalog is not None else clean_catalog(spark, data_dir)
    watched = lists.where(F.col("list") == "watched")
    return stored(cat.resolve_titles(watched, catalog).select("user_key", "movie_id").distinct())


def current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest rating per (user, title) from the log (rate, onboard_rate and
    successful marks)."""
    stored = uf.watchlist_entries(_files(spark, data_dir))
    return state.rating_upserts(actions(spark, data_dir), stored)


def export_user_state(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Each user's final watchlists as the app's JSON document, one row per file path."""
    out = out_path or work_path(spark, "tables", "exported_watchlists")
    lists = final_watchlists(spark, data_dir)

    def titles(which: str):
        entries = F.collect_list(F.when(F.col("list") == which, F.struct("pos", "title")))
        return F.transform(F.array_sort(entries), lambda e: e["title"])

    docs = lists.groupBy("user_key").agg(titles("to_watch").alias("to_watch"), titles("watched").alias("watched"))
    result = docs.select(
        F.concat(F.lit("watchlists/"), F.col("user_key"), F.lit("_watchlist.json")).alias("path"),
        F.to_json(F.struct("to_watch", "watched")).alias("body"),
    )
    return write_table(result, out)


def feedback_after_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's ratings, likes, dislikes and reviews after the whole log."""
    files = _files(spark, data_dir)
    return state.current_feedback(
        uf.rating_entries(files), uf.feedback_entries(files), uf.reviews(files), actions(spark, data_dir), uf.watchlist_entries(files))


def export_user_feedback(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write every user's ratings, likes, dislikes and reviews, brought up to date from the
    log, as the app's JSON documents.  Returns their entries."""
    entries = feedback_after_actions(spark, data_dir).checkpoint()
    write_table(state.feedback_documents(entries), out_path or source_path(spark, data_dir, "tables", "exported_feedback"))
    return entries.withColumn("kind", state.feedback_kind()).select(
        state.feedback_path().alias("path"), "section", "title", "rating", "text", "review_date")


def rating_upsert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating that the log saved, in order, to audit the table of current ratings."""
    return state.rating_history(actions(spark, data_dir), uf.watchlist_entries(_files(spark, data_dir)))


def watchlist_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title, whether users who listed it watched it, removed it or still wait, and how
    long watching took."""
    return state.watchlist_outcomes(state.watchlist_stays(actions(spark, data_dir), uf.watchlist_entries(_files(spark, data_dir))))


# ---- per-user reports ------------------------------------------------------


def watch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watched titles with their current rating (the log first, else the
    user's ratings file), best first."""
    watched = final_watchlists(spark, data_dir).where(F.col("list") == "watched").select("user_key", "title")
    logged = current_ratings(spark, data_dir).select("user_key", "title", F.col("rating").alias("r_log"))
    filed = (
        uf.rating_entries(_files(spark, data_dir))
        .groupBy("user_key", "title")
        .agg(F.max("rating").alias("r_file"))
    )
    rated = (
        watched.join(logged, ["user_key", "title"], "left")
        .join(filed, ["user_key", "title"], "left")
        .select("user_key", "title", F.coalesce("r_log", "r_file").alias("rating"))
    )
    order = [F.col("rating").desc_nulls_last(), F.col("title").asc()]
    return top_n_per_group(rated, ["user_key"], order, None).select(
        "user_key", "title", "rating", F.col("rank").cast("int")
    )


def watchlist_details(spark: SparkSession, data_dir: str) -> DataFrame:
    lists = final_watchlists(spark, data_dir).select("user_key", "list", "title")
    catalog = clean_catalog(spark, data_dir)
    resolved = cat.resolve_titles(lists, catalog, how="left")
    info = catalog.select("movie_id", "year", "vote_average")
    return resolved.join(info, "movie_id", "left").select(
        "user_key", "list", "title", "movie_id", "year", "vote_average",
        F.col("movie_id").isNotNull().alias("found"),
    )


def user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watched and to-watch counts of the stored watchlists and the mean of
    the ratings-file entries (before title resolution)."""
    files = _files(spark, data_dir)
    lists = uf.watchlist_entries(files)
    ratings = uf.rating_entries(files)
    users = uf.files_of_kind(files, uf.WATCHLIST_FILE).select("user_key").unionByName(
        uf.files_of_kind(files, uf.RATINGS_FILE).select("user_key")
    )
    return state.user_counters(lists, ratings, users)


def user_genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = clean_catalog(spark, data_dir)
    genres = catalog.select("movie_id", F.explode(F.array_distinct("genres_list")).alias("genre"))
    return (
        seeds(spark, data_dir)
        .join(genres, "movie_id")
        .groupBy("user_key", "genre")
        .agg(F.count(F.lit(1)).alias("n_movies"))
    )


def user_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        uf.rating_entries(_files(spark, data_dir))
        .groupBy("user_key", "rating")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def infer_favorite_genres(spark: SparkSession, data_dir: str, min_rating: float = 4.0, min_movies: int = 2) -> DataFrame:
    catalog = clean_catalog(spark, data_dir)
    liked = user_ratings(spark, data_dir).where(F.col("rating") >= min_rating)
    genres = catalog.select("movie_id", F.explode(F.array_distinct("genres_list")).alias("genre"))
    counts = liked.join(genres, "movie_id").groupBy("user_key", "genre").agg(F.count(F.lit(1)).alias("n_movies"))
    return counts.where(F.col("n_movies") >= min_movies)


def feedback_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global feedback volume and its 1-5 score."""
    files = _files(spark, data_dir)
    ratings = uf.rating_entries(files).agg(
        F.count_distinct("user_key").alias("n_users"), F.count(F.lit(1)).alias("n_ratings")
    )
    signals = uf.feedback_entries(files).agg(F.count(F.lit(1)).alias("n_signals"))
    n_users, n_ratings = ratings.select("n_users").scalar(), ratings.select("n_ratings").scalar()
    n_signals = signals.scalar()
    score = F.least(
        F.lit(5.0),
        F.greatest(F.lit(1.0), F.lit(2.0) + 0.5 * n_ratings / 100 + 0.5 * n_signals / 50),
    )
    return spark.range(1).select(
        n_users.cast("bigint").alias("n_users"),
        n_ratings.cast("bigint").alias("n_ratings"),
        n_signals.cast("bigint").alias("n_signals"),
        score.cast("double").alias("score"),
    )


def build_interactions(
    spark: SparkSession, data_dir: str, min_rating: float = 3.0, catalog: DataFrame | None = None
) -> DataFrame:
    """Binary interactions: profile likes plus items rated ``min_rating`` or
    more in the ratings or legacy ratings files."""
    files = _files(spark, data_dir)
    catalog = catalog if catalog is not None else clean_catalog(spark, data_dir)
    likes = uf.profiles(files).select("user_key", F.explode("liked_movies").alias("title"))
    rated = uf.rating_entries(files).unionByName(uf.legacy_rating_entries(files))
    good = rated.where(F.col("rating") >= min_rating).select("user_key", "title")
    both = cat.resolve_titles(likes.unionByName(good), catalog)
    return both.select("user_key", "movie_id").distinct().withColumn("weight", F.lit(1.0))


def word_frequencies(spark: SparkSession, data_dir: str, top: int = 50) -> DataFrame:
    """The most frequent overview words of each user's liked movies."""
    files = _files(spark, data_dir)
    catalog = clean_catalog(spark, data_dir)
    likes = uf.profiles(files).select("user_key", F.explode("liked_movies").alias("title"))
    liked = cat.resolve_titles(likes, catalog).select("user_key", "movie_id").distinct()
    text = F.regexp_replace(F.lower("overview"), r"[^\p{L}\p{N}_\s]", "")
    stop = F.array(*[F.lit(w) for w in WORD_CLOUD_STOP_WORDS])
    words = catalog.select(
        "movie_id",
        F.filter(F.split(F.trim(text), r"\s+"), lambda w: (w != "") & ~F.array_contains(stop, w)).alias("ws"),
    )
    counts = (
        liked.join(words, "movie_id")
        .select("user_key", F.explode("ws").alias("word"))
        .groupBy("user_key", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    order = [F.col("n").desc(), F.col("word").asc()]
    return top_n_per_group(counts, ["user_key"], order, top).select("user_key", "word", "n")
