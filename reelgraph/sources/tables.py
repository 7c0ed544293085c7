"""The five raw tables with explicit schemas.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``.  The
catalog exports may also arrive as CSV, read by ``read_catalog_csv``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MOVIES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("overview", T.StringType()),
        T.StructField("homepage", T.StringType()),
        T.StructField("tagline", T.StringType()),
        T.StructField("genres", T.StringType()),
        T.StructField("keywords", T.StringType()),
        T.StructField("production_companies", T.StringType()),
        T.StructField("production_countries", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("original_language", T.StringType()),
        T.StructField("budget", T.LongType()),
        T.StructField("revenue", T.LongType()),
        T.StructField("vote_count", T.LongType()),
        T.StructField("runtime", T.DoubleType()),
        T.StructField("popularity", T.DoubleType()),
        T.StructField("vote_average", T.DoubleType()),
    ]
)

CREDITS_SCHEMA = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("cast", T.StringType()),
        T.StructField("crew", T.StringType()),
    ]
)

RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("userId", T.LongType()),
        T.StructField("movieId", T.LongType()),
        T.StructField("rating", T.DoubleType()),
    ]
)

USER_FILES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("modified", T.TimestampNTZType()),
    ]
)

USER_ACTIONS_SCHEMA = T.StructType(
    [
        T.StructField("action_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("review", T.StringType()),
    ]
)

PROFILE_EDITS_SCHEMA = T.StructType(
    [
        T.StructField("edit_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("liked_movies", T.ArrayType(T.StringType())),
        T.StructField("favorite_genres", T.ArrayType(T.StringType())),
        T.StructField("onboarding_complete", T.BooleanType()),
        T.StructField("attribute_preferences", T.ArrayType(T.StructType(
            [T.StructField("name", T.StringType()), T.StructField("score", T.LongType())]))),
        T.StructField("mood_preferences", T.ArrayType(T.StructType(
            [T.StructField("name", T.StringType()), T.StructField("chosen", T.BooleanType())]))),
    ]
)

SCHEMAS = {
    "movies": MOVIES_SCHEMA,
    "credits": CREDITS_SCHEMA,
    "ratings": RATINGS_SCHEMA,
    "user_files": USER_FILES_SCHEMA,
    "user_actions": USER_ACTIONS_SCHEMA,
    "profile_edits": PROFILE_EDITS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema (column pruning and
    predicate pushdown reach the Parquet scan)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def _read_csv(spark: SparkSession, path: str, schema: T.StructType, options: dict[str, str]) -> DataFrame:
    """The columns of ``schema`` by their names in the header, in any order and
    among others; a value that doesn't fit its type is null."""
    rows = spark.read.options(**options).csv(path)
    return rows.select(*[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in schema.fields])


def read_catalog_csv(spark: SparkSession, movies_csv: str, credits_csv: str) -> tuple[DataFrame, DataFrame]:
    """Read the catalog exports from CSV.

    Quoted fields hold JSON with embedded quotes and newlines, so the reader
    needs ``multiLine`` and ``"`` as its escape character; spaces around a
    value are data (padded titles) and are kept; types are declared, never
    inferred.
    """
    opts = {
        "header": "true", "multiLine": "true", "escape": '"', "mode": "PERMISSIVE",
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    }
    return _read_csv(spark, movies_csv, MOVIES_SCHEMA, opts), _read_csv(spark, credits_csv, CREDITS_SCHEMA, opts)


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    return _read_csv(spark, path, RATINGS_SCHEMA, {"header": "true"})
