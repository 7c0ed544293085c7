"""The clean catalog and the lookups built on it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgraph.functions.json import first_director, json_names
from reelgraph.functions.keys import first_names

# Raw columns that must be present for a movie to stay in the catalog
# (overview, homepage and tagline are filled instead).
REQUIRED_MOVIE_COLUMNS = (
    "id", "title", "genres", "keywords", "production_companies", "production_countries",
    "release_date", "original_language", "budget", "revenue", "vote_count", "runtime",
    "popularity", "vote_average",
)
REQUIRED_CREDIT_COLUMNS = ("movie_id", "title", "cast", "crew")

CATALOG_COLUMNS = (
    "movie_id", "title", "overview", "homepage", "tagline", "original_language", "release_date",
    "year", "runtime", "popularity", "vote_average", "vote_count", "budget", "revenue",
    "genres_list", "keywords_list", "cast_list", "director",
)


def clean_catalog(movies: DataFrame, credits: DataFrame) -> DataFrame:
    """Join the two exports on id, fill the free-text gaps, drop incomplete
    rows and derive list, director and year columns.

    Credits are parsed before the join, which then moves names instead of whole
    credits.  Catalyst drops the parse of any list column a query never reads.
    """
    m = movies.alias("m")
    whole = F.lit(True)
    for name in REQUIRED_CREDIT_COLUMNS:
        whole = whole & F.col(name).isNotNull()
    c = credits.where(whole).select(
        "movie_id", json_names(F.col("cast")).alias("cast_list"), first_director(F.col("crew")).alias("director")
    )
    joined = m.join(c, F.col("m.id") == F.col("movie_id"), "inner")
    complete = F.lit(True)
    for name in REQUIRED_MOVIE_COLUMNS:
        complete = complete & F.col(f"m.{name}").isNotNull()
    kept = joined.where(complete)
    return kept.select(
        F.col("m.id").alias("movie_id"),
        F.col("m.title").alias("title"),
        F.coalesce(F.col("m.overview"), F.lit("unknown")).alias("overview"),
        F.coalesce(F.col("m.homepage"), F.lit("none")).alias("homepage"),
        F.coalesce(F.col("m.tagline"), F.lit("none")).alias("tagline"),
        F.col("m.original_language").alias("original_language"),
        F.col("m.release_date").alias("release_date"),
        F.year(F.try_to_date(F.col("m.release_date"), "yyyy-MM-dd")).alias("year"),
        F.col("m.runtime").alias("runtime"),
        F.col("m.popularity").alias("popularity"),
        F.col("m.vote_average").alias("vote_average"),
        F.col("m.vote_count").alias("vote_count"),
        F.col("m.budget").alias("budget"),
        F.col("m.revenue").alias("revenue"),
        json_names(F.col("m.genres")).alias("genres_list"),
        json_names(F.col("m.keywords")).alias("keywords_list"),
        "cast_list",
        "director",
    )


def title_index(catalog: DataFrame) -> DataFrame:
    """One row per exact title: the lowest movie_id carrying it and how many share it."""
    return catalog.groupBy("title").agg(
        F.min("movie_id").alias("movie_id"), F.count(F.lit(1)).alias("n_movies")
    )


def resolve_titles(df: DataFrame, catalog: DataFrame, title_col: str = "title", how: str = "inner") -> DataFrame:
    """Attach ``movie_id`` to rows naming a title; unknown titles are dropped
    (or kept with a null id when ``how='left'``).

    The index holds one row per distinct title; adaptive execution
    broadcasts it when its measured size is small and shuffles both sides
    on the title otherwise.
    """
    index = title_index(catalog).select(F.col("title").alias("_t"), "movie_id")
    joined = df.join(index, F.col(title_col) == F.col("_t"), how)
    return joined.drop("_t")


def genres_text(catalog: DataFrame) -> DataFrame:
    return catalog.withColumn("genres", first_names(F.col("genres_list")))


def filter_catalog(
    catalog: DataFrame,
    year_from: int = 2000,
    year_to: int = 2026,
    runtime_from: float = 60,
    runtime_to: float = 180,
    languages: Sequence[str] = ("en",),
) -> DataFrame:
    """Movies within inclusive year and runtime ranges whose language is listed.
    A null year fails (a WHERE drops null conditions); an empty language
    list matches nothing.  The plain predicates reach the Parquet scan."""
    langs = list(languages)
    if not langs:
        return catalog.where(F.lit(False))
    cond = (
        F.col("year").between(year_from, year_to)
        & F.col("runtime").between(runtime_from, runtime_to)
        & F.col("original_language").isin(langs)
    )
    return catalog.where(cond)


def filter_by_cast(catalog: DataFrame, actors: Sequence[str]) -> DataFrame:
    """Movies whose full cast shares a name with ``actors``; no actors means no filter."""
    names = list(actors)
    if not names:
        return catalog
    chosen = F.array(*[F.lit(a) for a in names])
    return catalog.where(F.arrays_overlap(F.col("cast_list"), chosen))


SEARCH_FIELDS = ("title", "director", "cast", "overview")


def search_catalog(catalog: DataFrame, pattern: str, field: str = "title") -> DataFrame:
    """Movies whose field contains a match of a regular expression, ignoring
    case for all Unicode letters.  Null never matches."""
    if field not in SEARCH_FIELDS:
        raise ValueError(f"field must be one of {SEARCH_FIELDS}")
    target = first_names(F.col("cast_list")) if field == "cast" else F.col(field)
    return catalog.where(F.coalesce(target.rlike("(?iu)" + pattern), F.lit(False)))


def movie_details(catalog: DataFrame, title: str) -> DataFrame:
    """The lowest-id movie with exactly this title, with display fields."""
    hit = catalog.where(F.col("title") == F.lit(title)).orderBy("movie_id").limit(1)
    return hit.select(
        "movie_id", "title", "overview",
        first_names(F.col("genres_list")).alias("genres"),
        first_names(F.col("cast_list")).alias("cast"),
        "director", "year", "runtime", "vote_average", "vote_count",
    )


def browse_catalog(catalog: DataFrame, limit: int = 1000) -> DataFrame:
    """Six display columns of the ``limit`` lowest-id movies."""
    return (
        catalog.select(
            "movie_id", "title", first_names(F.col("genres_list")).alias("genres"),
            "year", "vote_average", "runtime",
        )
        .orderBy("movie_id")
        .limit(limit)
    )


def incomplete_rows(movies: DataFrame, id_col: str = "id") -> DataFrame:
    """Rows of a raw export with any null, and the names of their null columns."""
    names = movies.columns
    nulls = F.filter(
        F.array(*[F.when(F.col(n).isNull(), F.lit(n)) for n in names]), lambda x: x.isNotNull()
    )
    return movies.select(F.col(id_col).alias("id"), nulls.alias("null_columns")).where(
        F.size("null_columns") > 0
    )


def roi(catalog: DataFrame) -> DataFrame:
    """(revenue - budget) / budget; null when the budget is 0."""
    return catalog.select(
        "movie_id",
        F.try_divide(F.col("revenue") - F.col("budget"), F.col("budget").cast("double")).alias("roi"),
    )


def popularity_tier(catalog: DataFrame) -> DataFrame:
    tier = (
        F.when(F.col("popularity") > 80, "Blockbuster")
        .when(F.col("popularity") > 40, "Popular")
        .otherwise("Indie/Lesser Known")
    )
    return catalog.select("movie_id", tier.alias("tier"))
