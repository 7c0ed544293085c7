"""Readers for the app's per-user JSON documents.

The documents arrive as a table ``(path, body, modified)``: one row per
stored file.  Each reader selects its file kind by path, takes the user
key from the file name, parses the body once into a VARIANT (corrupt or
empty bodies parse to null and are skipped) and explodes it into a long
table.  Nothing is collected: all parsing is JVM-side per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgraph.functions.json import is_json_array, is_json_number, is_json_object

# File kinds: the regular expression picks the user key out of the path.
RATINGS_FILE = r"(?:^|/)feedback/([^/]+)_ratings\.json$"
LEGACY_RATINGS_FILE = r"(?:^|/)feedback/([^/]+)_feedback\.json$"
MOVIE_FEEDBACK_FILE = r"(?:^|/)feedback/([^/]+)_movie_feedback\.json$"
REVIEWS_FILE = r"(?:^|/)feedback/([^/]+)_reviews\.json$"
SURVEY_FILE = r"(?:^|/)feedback/system/([^/]+)_feedback\.json$"
PROFILE_FILE = r"(?:^|/)profiles/([^/]+)\.json$"
PREFERENCES_FILE = r"(?:^|/)profiles/([^/]+)_preferences\.json$"
WATCHLIST_FILE = r"(?:^|/)watchlists/([^/]+)_watchlist\.json$"


def files_of_kind(user_files: DataFrame, pattern: str, exclude: str | None = None) -> DataFrame:
    """Rows of one file kind with ``user_key`` from the file name and the parsed body ``doc``."""
    cond = F.col("path").rlike(pattern)
    if exclude is not None:
        cond = cond & ~F.col("path").rlike(exclude)
    # A key that a document repeats counts with its last value; by default such a
    # document would not be parsed at all.
    user_files.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return user_files.where(cond).select(
        F.regexp_extract("path", pattern, 1).alias("user_key"),
        "path",
        F.try_parse_json("body").alias("doc"),
        "modified",
    )


def known_users(user_files: DataFrame) -> DataFrame:
    """Every user key named by a stored document path, whatever its kind."""
    keys = F.coalesce(*[
        F.when(F.col("path").rlike(p), F.regexp_extract("path", p, 1))
        for p in (SURVEY_FILE, MOVIE_FEEDBACK_FILE, RATINGS_FILE, REVIEWS_FILE, PREFERENCES_FILE,
                  WATCHLIST_FILE, LEGACY_RATINGS_FILE, PROFILE_FILE)
    ])
    return user_files.select(keys.alias("user_key")).where(F.col("user_key").isNotNull()).distinct()


def _entries(files: DataFrame) -> DataFrame:
    """Explode a JSON object body into (user_key, key, value) rows; non-objects give nothing."""
    objects = files.where(is_json_object(F.col("doc")))
    return objects.select(
        "user_key",
        F.explode(F.from_json(F.to_json("doc"), "map<string,variant>")).alias("key", "value"),
    )


def rating_entries(user_files: DataFrame, pattern: str = RATINGS_FILE, exclude: str | None = None) -> DataFrame:
    """Title -> rating entries of ratings files, before title resolution.

    Non-numeric values are skipped; ratings keep the stored value.
    """
    e = _entries(files_of_kind(user_files, pattern, exclude))
    return e.where(is_json_number(F.col("value"))).select(
        "user_key", F.col("key").alias("title"), F.variant_get("value", "$", "double").alias("rating")
    )


def legacy_rating_entries(user_files: DataFrame) -> DataFrame:
    """Entries of the legacy ``<u>_feedback.json`` ratings files."""
    return rating_entries(
        user_files,
        LEGACY_RATINGS_FILE,
        exclude=r"(?:_movie_feedback\.json$|(?:^|/)feedback/system/)",
    )


def rating_file_health(user_files: DataFrame, pattern: str = RATINGS_FILE) -> DataFrame:
    """Counts of ratings files by state: ok, empty, corrupt, not_object."""
    f = user_files.where(F.col("path").rlike(pattern)).select(
        "body", F.try_parse_json("body").alias("doc")
    )
    state = (
        F.when(F.trim(F.coalesce("body", F.lit(""))) == "", "empty")
        .when(F.col("doc").isNull(), "corrupt")
        .when(~is_json_object(F.col("doc")), "not_object")
        .otherwise("ok")
    )
    return f.groupBy(state.alias("state")).agg(F.count(F.lit(1)).alias("n_files"))


def _string_array(doc: Column, path: str) -> Column:
    arr = F.try_variant_get(doc, path, "array<string>")
    return F.coalesce(F.filter(arr, lambda t: t.isNotNull()), F.array().cast("array<string>"))


def watchlist_entries(user_files: DataFrame) -> DataFrame:
    """Stored watchlists as (user_key, list, pos, title).

    A legacy bare array means ``to_watch``; null elements are skipped
    without consuming a position; titles are kept as stored.
    """
    f = files_of_kind(user_files, WATCHLIST_FILE)
    doc = F.col("doc")
    lists = f.select(
        "user_key",
        F.explode(
            F.array(
                F.struct(
                    F.lit("to_watch").alias("list"),
                    F.when(is_json_object(doc), _string_array(doc, "$.to_watch"))
                    .when(is_json_array(doc), _string_array(doc, "$"))
                    .alias("titles"),
                ),
                F.struct(
                    F.lit("watched").alias("list"),
                    F.when(is_json_object(doc), _string_array(doc, "$.watched")).alias("titles"),
                ),
            )
        ).alias("l"),
    ).where(F.col("l.titles").isNotNull())
    return lists.select(
        "user_key", F.col("l.list").alias("list"), F.posexplode("l.titles").alias("p", "title")
    ).select("user_key", "list", (F.col("p") + 1).cast("int").alias("pos"), "title")


def feedback_entries(user_files: DataFrame) -> DataFrame:
    """Like / dislike entries of ``<u>_movie_feedback.json`` as (user_key, title, signal)."""
    f = files_of_kind(user_files, MOVIE_FEEDBACK_FILE).where(is_json_object(F.col("doc")))
    doc = F.col("doc")
    return f.select(
        "user_key",
        F.explode(
            F.array(
                F.struct(F.lit("like").alias("signal"), _string_array(doc, "$.liked").alias("titles")),
                F.struct(F.lit("dislike").alias("signal"), _string_array(doc, "$.disliked").alias("titles")),
            )
        ).alias("s"),
    ).select("user_key", F.explode("s.titles").alias("title"), F.col("s.signal").alias("signal"))


def profiles(user_files: DataFrame) -> DataFrame:
    """One row per user with a profile or preferences file; missing, empty or
    corrupt files give the defaults."""
    prof = files_of_kind(user_files, PROFILE_FILE, exclude=r"_preferences\.json$")
    pref = files_of_kind(user_files, PREFERENCES_FILE)
    pdoc, qdoc = F.col("p.doc"), F.col("q.doc")
    p_ok = is_json_object(pdoc)
    q_ok = is_json_object(qdoc)
    joined = prof.alias("p").join(pref.alias("q"), F.col("p.user_key") == F.col("q.user_key"), "full")
    empty_strings = F.array().cast("array<string>")
    return joined.select(
        F.coalesce(F.col("p.user_key"), F.col("q.user_key")).alias("user_key"),
        F.when(p_ok, _string_array(pdoc, "$.liked_movies")).otherwise(empty_strings).alias("liked_movies"),
        F.when(p_ok, _string_array(pdoc, "$.favorite_genres")).otherwise(empty_strings).alias("favorite_genres"),
        F.coalesce(
            F.when(p_ok, F.try_variant_get(pdoc, "$.onboarding_complete", "boolean")), F.lit(False)
        ).alias("onboarding_complete"),
        F.coalesce(
            F.when(q_ok, F.try_variant_get(qdoc, "$.attribute_preferences", "map<string,int>")),
            F.create_map().cast("map<string,int>"),
        ).alias("attribute_preferences"),
        F.coalesce(
            F.when(q_ok, F.try_variant_get(qdoc, "$.mood_preferences", "map<string,boolean>")),
            F.create_map().cast("map<string,boolean>"),
        ).alias("mood_preferences"),
        F.try_to_timestamp(
            F.when(q_ok, F.try_variant_get(qdoc, "$.timestamp", "string")), F.lit("yyyy-MM-dd HH:mm:ss")
        ).cast("timestamp_ntz").alias("pref_timestamp"),
    )


def profile_saves(user_files: DataFrame) -> DataFrame:
    """Profile and preferences files as saves, one row per file: user_key, the
    time it was modified, and its fields.  Fields that a file lacks are null, and
    so are all fields of an empty or corrupt file."""
    prof = files_of_kind(user_files, PROFILE_FILE, exclude=r"_preferences\.json$").withColumn("kind", F.lit("profile"))
    files = prof.union(files_of_kind(user_files, PREFERENCES_FILE).withColumn("kind", F.lit("preferences")))

    def field(kind: str, name: str, type_: str) -> Column:
        of_kind = (F.col("kind") == kind) & is_json_object(F.col("doc"))
        return F.when(of_kind, F.try_variant_get("doc", f"$.{name}", type_))

    return files.select(
        "user_key",
        F.col("modified").alias("ts"),
        F.filter(field("profile", "liked_movies", "array<string>"), lambda t: t.isNotNull()).alias("liked_movies"),
        F.filter(field("profile", "favorite_genres", "array<string>"), lambda t: t.isNotNull()).alias("favorite_genres"),
        field("profile", "onboarding_complete", "boolean").alias("onboarding_complete"),
        field("preferences", "attribute_preferences", "map<string,bigint>").alias("attribute_preferences"),
        field("preferences", "mood_preferences", "map<string,boolean>").alias("mood_preferences"),
        F.try_to_timestamp(field("preferences", "timestamp", "string"), F.lit("yyyy-MM-dd HH:mm:ss"))
        .cast("timestamp_ntz")
        .alias("pref_timestamp"),
    )


def reviews(user_files: DataFrame) -> DataFrame:
    """Review entries as (user_key, title, text, rating, review_date); entries
    that are not objects are skipped."""
    e = _entries(files_of_kind(user_files, REVIEWS_FILE)).where(is_json_object(F.col("value")))
    v = F.col("value")
    return e.select(
        "user_key",
        F.col("key").alias("title"),
        F.try_variant_get(v, "$.text", "string").alias("text"),
        F.try_variant_get(v, "$.rating", "double").alias("rating"),
        F.try_to_date(F.try_variant_get(v, "$.date", "string"), "yyyy-MM-dd").alias("review_date"),
    )


def survey_records(user_files: DataFrame) -> DataFrame:
    """App survey records of the system feedback files, one row per record.

    A single object counts as a list of one.  Legacy records carry
    ``score`` and ``feedback`` instead of ``overall_score`` and
    ``feedback_text``.
    """
    f = files_of_kind(user_files, SURVEY_FILE)
    doc = F.col("doc")
    records = F.when(is_json_array(doc), F.try_variant_get(doc, "$", "array<variant>")).when(
        is_json_object(doc), F.array(doc)
    )
    rows = f.select("user_key", F.posexplode(records).alias("p", "r")).where(is_json_object(F.col("r")))
    r = F.col("r")

    def num(field: str) -> Column:
        return F.try_variant_get(r, f"$.{field}", "double")

    return rows.select(
        "user_key",
        (F.col("p") + 1).cast("int").alias("rec_pos"),
        F.try_variant_get(r, "$.username", "string").alias("username"),
        F.try_to_timestamp(F.try_variant_get(r, "$.timestamp", "string"), F.lit("yyyy-MM-dd HH:mm:ss"))
        .cast("timestamp_ntz")
        .alias("ts"),
        F.coalesce(
            F.try_variant_get(r, "$.feedback_text", "string"), F.try_variant_get(r, "$.feedback", "string")
        ).alias("feedback_text"),
        F.coalesce(num("overall_score"), num("score")).alias("overall_score"),
        num("recommendation_quality").alias("recommendation_quality"),
        num("app_usability").alias("app_usability"),
        num("search_functionality").alias("search_functionality"),
        num("movie_database").alias("movie_database"),
    )
