"""Catalog jobs: load and clean the catalog, and the descriptive queries
over it.

Each query starts from the raw exports and builds the clean catalog
lazily; Catalyst prunes what a query does not read (a query on numeric
columns never parses the JSON lists).  ``load_catalog`` publishes the
clean table; long-running deployments point the queries at that table
with ``catalog_path``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.operators import analytics, catalog as cat, people, sampling
from reelgraph.session import source_path, stored, work_path
from reelgraph.sources.tables import read_table
from reelgraph.sources.writers import write_table


def clean_catalog(spark: SparkSession, data_dir: str, catalog_path: str | None = None) -> DataFrame:
    """The clean catalog: from a stored table when given, else from the raw exports."""
    if catalog_path:
        return spark.read.parquet(catalog_path)
    return cat.clean_catalog(read_table(spark, data_dir, "movies"), read_table(spark, data_dir, "credits"))


def shared_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean catalog written once to the shared folder for a job that
    reads it several times (text features, title resolution, display
    fields): the JSON exports are parsed once per job, and a lost executor
    re-reads the written rows instead of re-parsing."""
    return stored(clean_catalog(spark, data_dir))


def build_people(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the table of people and their careers."""
    catalog = shared_catalog(spark, data_dir)
    entries = people.credit_entries(catalog, read_table(spark, data_dir, "credits")).checkpoint()
    return write_table(people.build_people(entries, catalog), out_path or source_path(spark, data_dir, "tables", "people"))


def load_catalog(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Read both exports with their schemas, join and clean them, and write
    the clean catalog (replacing any earlier copy)."""
    out = out_path or work_path(spark, "tables", "catalog")
    return write_table(clean_catalog(spark, data_dir), out)


def resolve_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.title_index(clean_catalog(spark, data_dir)).select("title", "movie_id", "n_movies")


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.genre_counts(clean_catalog(spark, data_dir))


def genre_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.genre_cooccurrence(clean_catalog(spark, data_dir))


def genre_avg_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.genre_avg_rating(clean_catalog(spark, data_dir))


def movies_per_year(spark: SparkSession, data_dir: str, from_year: int | None = None) -> DataFrame:
    return analytics.movies_per_year(clean_catalog(spark, data_dir), from_year)


def movies_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.movies_per_decade(clean_catalog(spark, data_dir))


def yearly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.yearly_metrics(clean_catalog(spark, data_dir))


def top_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_directors(clean_catalog(spark, data_dir))


def top_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_actors(clean_catalog(spark, data_dir))


def actor_avg_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.actor_avg_rating(clean_catalog(spark, data_dir))


def language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.language_counts(clean_catalog(spark, data_dir))


def keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.keyword_counts(clean_catalog(spark, data_dir))


def roi(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.roi(clean_catalog(spark, data_dir))


def popularity_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.popularity_tier(clean_catalog(spark, data_dir))


def filter_catalog(
    spark: SparkSession,
    data_dir: str,
    year_from: int = 2000,
    year_to: int = 2026,
    runtime_from: float = 60,
    runtime_to: float = 180,
    languages: tuple[str, ...] = ("en",),
) -> DataFrame:
    c = clean_catalog(spark, data_dir)
    return cat.filter_catalog(c, year_from, year_to, runtime_from, runtime_to, languages).select(
        "movie_id", "title", "year", "runtime", "original_language"
    )


# The actors chosen by default for the cast filter: the first billed name
# of the most popular movie (a cast member every catalog has).
def _default_actors(catalog: DataFrame) -> list[str]:
    row = (
        catalog.where(F.size("cast_list") > 0)
        .orderBy(F.col("popularity").desc(), F.col("movie_id"))
        .select(F.get("cast_list", 0).alias("a"))
        .first()
    )
    return [row["a"]] if row else []


def filter_by_cast(spark: SparkSession, data_dir: str, actors: list[str] | None = None) -> DataFrame:
    c = clean_catalog(spark, data_dir)
    chosen = _default_actors(c) if actors is None else actors
    return cat.filter_by_cast(c, chosen).select("movie_id", "title")


def search_catalog(spark: SparkSession, data_dir: str, pattern: str = "the", field: str = "title") -> DataFrame:
    return cat.search_catalog(clean_catalog(spark, data_dir), pattern, field).select("movie_id", "title")


def movie_details(spark: SparkSession, data_dir: str, title: str | None = None) -> DataFrame:
    """Details of one exact title (by default the title of the most popular movie)."""
    c = clean_catalog(spark, data_dir)
    if title is None:
        row = c.orderBy(F.col("popularity").desc(), F.col("movie_id")).select("title").first()
        title = row["title"] if row else ""
    return cat.movie_details(c, title)


def browse_catalog(spark: SparkSession, data_dir: str, limit: int = 1000) -> DataFrame:
    return cat.browse_catalog(cat.filter_catalog(clean_catalog(spark, data_dir)), limit)


def incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.incomplete_rows(read_table(spark, data_dir, "movies"))


def rating_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    return analytics.rating_histogram(clean_catalog(spark, data_dir), "vote_average", bins)


def rating_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.rating_density(clean_catalog(spark, data_dir))


def runtime_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.runtime_buckets(clean_catalog(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.numeric_summary(clean_catalog(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.correlation_matrix(clean_catalog(spark, data_dir))


def data_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.data_profile(read_table(spark, data_dir, "movies"))


def catalog_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.catalog_overview(clean_catalog(spark, data_dir))


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.facet_values(clean_catalog(spark, data_dir))


def trending(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.trending(clean_catalog(spark, data_dir))


def top_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_rated(clean_catalog(spark, data_dir))


def featured(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.featured(clean_catalog(spark, data_dir))


def recent_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.recent_releases(clean_catalog(spark, data_dir))


def top_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_roi(clean_catalog(spark, data_dir))


def weighted_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.weighted_rating(clean_catalog(spark, data_dir))


def random_sample(spark: SparkSession, data_dir: str, k: int = 1000, seed: int | str = 42) -> DataFrame:
    return sampling.random_sample(clean_catalog(spark, data_dir), k, seed)


def daily_pick(spark: SparkSession, data_dir: str, date: str = "2026-06-01") -> DataFrame:
    return sampling.daily_pick(clean_catalog(spark, data_dir), date)


def hidden_gem_pick(spark: SparkSession, data_dir: str, seed: int | str = 42) -> DataFrame:
    return sampling.hidden_gem_pick(clean_catalog(spark, data_dir), seed)


def onboarding_slate(spark: SparkSession, data_dir: str, seed: int | str = 42) -> DataFrame:
    return sampling.onboarding_slate(clean_catalog(spark, data_dir), seed)


def headline_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.headline_findings(clean_catalog(spark, data_dir))
