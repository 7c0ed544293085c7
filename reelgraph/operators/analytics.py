"""Descriptive analytics over the clean catalog.

Every function is one lazy plan: a pruned scan, a partial/final
aggregate, and a top-k where the report is a top-k.  One-row statistics
(bounds, means, quantiles) are joined back as a one-row broadcast, which
is size-bounded by construction.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelgraph.functions.ranking import top_k
from reelgraph.operators.factors import dense_index

NUMERIC_COLUMNS = ("budget", "revenue", "runtime", "popularity", "vote_average", "vote_count")


def _distinct_items(catalog: DataFrame, list_col: str, alias: str, first: int | None = None) -> DataFrame:
    items = F.col(list_col) if first is None else F.slice(F.col(list_col), 1, first)
    return catalog.select("movie_id", F.explode(F.array_distinct(items)).alias(alias), "vote_average")


def genre_counts(catalog: DataFrame, top: int = 15) -> DataFrame:
    """Movies per genre (once per distinct genre of a movie), the ``top`` largest."""
    counts = _distinct_items(catalog, "genres_list", "genre").groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_movies")
    )
    return top_k(counts, [F.col("n_movies").desc(), F.col("genre").asc()], top).select(
        "genre", "n_movies", F.col("rank").cast("int")
    )


def genre_cooccurrence(catalog: DataFrame, top: int = 10) -> DataFrame:
    """Movies holding both genres, for every ordered pair of the top genres
    (diagonal and zero cells included)."""
    names = [r["genre"] for r in genre_counts(catalog, top).collect()]  # at most ``top`` names
    spark = catalog.sparkSession
    pairs = spark.createDataFrame([(a, b) for a in names for b in names], "genre_a string, genre_b string")
    per_movie = _distinct_items(catalog, "genres_list", "genre").where(F.col("genre").isin(names))
    co = (
        per_movie.alias("x")
        .join(per_movie.alias("y"), "movie_id")
        .groupBy(F.col("x.genre").alias("genre_a"), F.col("y.genre").alias("genre_b"))
        .agg(F.count(F.lit(1)).alias("n_movies"))
    )
    return pairs.join(co, ["genre_a", "genre_b"], "left").select(
        "genre_a", "genre_b", F.coalesce("n_movies", F.lit(0)).cast("bigint").alias("n_movies")
    )


def genre_avg_rating(catalog: DataFrame, min_movies: int = 10, top: int = 15) -> DataFrame:
    stats = _distinct_items(catalog, "genres_list", "genre").groupBy("genre").agg(
        F.avg("vote_average").alias("avg_rating"), F.count(F.lit(1)).alias("n_movies")
    )
    kept = stats.where(F.col("n_movies") >= min_movies)
    return top_k(kept, [F.col("avg_rating").desc(), F.col("genre").asc()], top).drop("rank")


def movies_per_year(catalog: DataFrame, from_year: int | None = None) -> DataFrame:
    rows = catalog.where(F.col("year").isNotNull())
    if from_year is not None:
        rows = rows.where(F.col("year") >= from_year)
    return rows.groupBy("year").agg(F.count(F.lit(1)).alias("n_movies"))


def movies_per_decade(catalog: DataFrame) -> DataFrame:
    decade = (F.floor(F.col("year") / 10) * 10).cast("int")
    return (
        catalog.where(F.col("year").isNotNull())
        .groupBy(decade.alias("decade"))
        .agg(F.count(F.lit(1)).alias("n_movies"))
    )


def yearly_metrics(catalog: DataFrame) -> DataFrame:
    return (
        catalog.where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(
            F.avg("budget").alias("avg_budget"),
            F.avg("revenue").alias("avg_revenue"),
            F.avg("vote_average").alias("avg_rating"),
        )
    )


def top_directors(catalog: DataFrame, min_movies: int = 3, top: int = 10) -> DataFrame:
    stats = (
        catalog.where(F.col("director") != "")
        .groupBy("director")
        .agg(
            F.avg("vote_average").alias("avg_rating"),
            F.count(F.lit(1)).alias("n_movies"),
            F.sum("vote_count").alias("total_votes"),
        )
        .where(F.col("n_movies") >= min_movies)
    )
    return top_k(stats, [F.col("avg_rating").desc(), F.col("director").asc()], top).drop("rank")


def top_actors(catalog: DataFrame, billed: int = 5, top: int = 20) -> DataFrame:
    counts = _distinct_items(catalog, "cast_list", "actor", billed).groupBy("actor").agg(
        F.count(F.lit(1)).alias("n_movies")
    )
    return top_k(counts, [F.col("n_movies").desc(), F.col("actor").asc()], top).select(
        "actor", "n_movies", F.col("rank").cast("int")
    )


def actor_avg_rating(catalog: DataFrame, billed: int = 3, top: int = 10) -> DataFrame:
    stats = _distinct_items(catalog, "cast_list", "actor", billed).groupBy("actor").agg(
        F.avg("vote_average").alias("avg_rating"), F.count(F.lit(1)).alias("n_movies")
    )
    order = [F.col("avg_rating").desc(), F.col("n_movies").desc(), F.col("actor").asc()]
    return top_k(stats, order, top).drop("rank")


def language_counts(catalog: DataFrame, top: int = 10) -> DataFrame:
    counts = (
        catalog.where(F.col("original_language").isNotNull())
        .groupBy("original_language")
        .agg(F.count(F.lit(1)).alias("n_movies"))
    )
    best = top_k(counts, [F.col("n_movies").desc(), F.col("original_language").asc()], top)
    total = F.sum("n_movies").over(Window.partitionBy(F.lit(1)))
    return best.select("original_language", "n_movies", (F.col("n_movies") / total).alias("share"))


def keyword_counts(catalog: DataFrame, top: int = 15) -> DataFrame:
    counts = _distinct_items(catalog, "keywords_list", "keyword").groupBy("keyword").agg(
        F.count(F.lit(1)).alias("n_movies")
    )
    return top_k(counts, [F.col("n_movies").desc(), F.col("keyword").asc()], top).drop("rank")


def rating_histogram(catalog: DataFrame, column: str = "vote_average", bins: int = 20) -> DataFrame:
    """Equal-width bins between the column's min and max; the maximum falls
    in the last bin and empty bins are reported with 0.  The bounds are
    one-row scalar subqueries; the counts one partial/final aggregate."""
    spark = catalog.sparkSession
    values = catalog.select(F.col(column).alias("x")).where(F.col("x").isNotNull())
    lo = values.agg(F.min("x")).scalar()
    hi = values.agg(F.max("x")).scalar()
    width = (hi - lo) / F.lit(bins)
    binned = values.select(
        F.when(hi == lo, F.lit(1))
        .otherwise(F.least(F.floor((F.col("x") - lo) / width) + 1, F.lit(bins)))
        .cast("int")
        .alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n_movies"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).where((hi != lo) | (F.col("bin") == 1))
    return grid.join(counts, "bin", "left").select(
        "bin",
        (lo + (F.col("bin") - 1) * width).alias("bin_low"),
        F.when(hi == lo, hi).otherwise(lo + F.col("bin") * width).alias("bin_high"),
        F.coalesce("n_movies", F.lit(0)).cast("bigint").alias("n_movies"),
    )


def rating_density(catalog: DataFrame, column: str = "vote_average", points: int = 200) -> DataFrame:
    """Gaussian kernel density (Scott's bandwidth) on an even grid from min to max.

    Values are first counted per distinct value (a partial aggregate, and
    exact); each distinct value then spreads its kernel over the grid
    points with an ``explode`` and the contributions are summed per point.
    Work is distinct values x grid points, never movies x grid points."""
    values = catalog.select(F.col(column).alias("v")).where(F.col("v").isNotNull())
    stats = values.agg(
        F.min("v").alias("lo"), F.max("v").alias("hi"), F.count(F.lit(1)).alias("n"),
        F.stddev_samp("v").alias("sd"), F.avg("v").alias("mean"),
        F.percentile("v", 0.5).alias("median"),
    ).first()  # one row of six numbers
    lo, hi, n = stats["lo"], stats["hi"], stats["n"]
    h = stats["sd"] * n ** -0.2 if stats["sd"] is not None else None
    step = (hi - lo) / (points - 1) if n else 0.0
    weights = values.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    spread = weights.select("v", "c", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"))
    x = F.lit(lo) + (F.col("point") - 1) * F.lit(step)
    z = (x - F.col("v")) / F.lit(h)
    kernel = F.col("c") * F.lit(1.0 / math.sqrt(2 * math.pi)) * F.exp(-0.5 * z * z) / F.lit(h)
    dens = spread.groupBy("point").agg(F.sum(kernel).alias("ksum"))
    return dens.select(
        F.col("point").cast("int").alias("point"),
        (F.lit(lo) + (F.col("point") - 1) * F.lit(step)).alias("x"),
        (F.col("ksum") / F.lit(n)).alias("density"),
        F.lit(stats["mean"]).alias("mean"),
        F.lit(stats["median"]).cast("double").alias("median"),
    )


RUNTIME_EDGES = (0, 60, 90, 120, 150, 180, 300)


def runtime_buckets(catalog: DataFrame, edges: Sequence[float] = RUNTIME_EDGES) -> DataFrame:
    """Counts in right-closed bins (a, b]; values outside every bin are left out."""
    spark = catalog.sparkSession
    labels = [f"({a:g},{b:g}]" for a, b in zip(edges[:-1], edges[1:])]
    bucket: Column = F.lit(None).cast("string")
    for label, a, b in reversed(list(zip(labels, edges[:-1], edges[1:]))):
        bucket = F.when((F.col("runtime") > a) & (F.col("runtime") <= b), F.lit(label)).otherwise(bucket)
    counts = catalog.select(bucket.alias("bucket")).where(F.col("bucket").isNotNull()).groupBy(
        "bucket"
    ).agg(F.count(F.lit(1)).alias("n_movies"))
    grid = spark.createDataFrame([(label, i) for i, label in enumerate(labels)], "bucket string, ord int")
    return (
        grid.join(counts, "bucket", "left")
        .select("bucket", F.coalesce("n_movies", F.lit(0)).cast("bigint").alias("n_movies"), "ord")
        .orderBy("ord")
        .drop("ord")
    )


def numeric_summary(catalog: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per column,
    computed in one aggregate over an unpivoted view."""
    long = catalog.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("x"))
                    for c in columns
                ]
            )
        ).alias("kv")
    ).select("kv.column", "kv.x")
    return long.groupBy("column").agg(
        F.count("x").alias("count"),
        F.avg("x").alias("mean"),
        F.stddev_samp("x").alias("std"),
        F.min("x").alias("min"),
        F.percentile("x", 0.25).alias("p25"),
        F.percentile("x", 0.5).alias("p50"),
        F.percentile("x", 0.75).alias("p75"),
        F.max("x").alias("max"),
    )


def correlation_matrix(catalog: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Pairwise-complete Pearson correlation for every ordered pair; null when
    either side is constant over the pair's rows."""
    pairs = [(a, b) for a in columns for b in columns]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        xa = F.when(both, F.col(a).cast("double"))
        xb = F.when(both, F.col(b).cast("double"))
        aggs.append(
            F.try_divide(
                F.covar_samp(xa, xb), F.stddev_samp(xa) * F.stddev_samp(xb)
            ).alias(f"c{i}")
        )
    row = catalog.agg(*aggs)
    entries = F.array(
        *[
            F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"c{i}").alias("corr"))
            for i, (a, b) in enumerate(pairs)
        ]
    )
    out = row.select(F.explode(entries).alias("e")).select("e.col_a", "e.col_b", "e.corr")
    return out.select(
        "col_a", "col_b",
        F.when(F.col("corr").isNull() | F.isnan("corr"), F.lit(None).cast("double"))
        .otherwise(F.least(F.greatest(F.col("corr"), F.lit(-1.0)), F.lit(1.0)))
        .alias("corr"),
    )


def data_profile(raw: DataFrame) -> DataFrame:
    """Rows, nulls per column and duplicate rows of a raw table, one row per column."""
    names = raw.columns
    counts = raw.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(n).isNull()).alias(f"n{i}") for i, n in enumerate(names)],
    )
    n_distinct = raw.distinct().agg(F.count(F.lit(1))).scalar()
    both = counts.withColumn("n_distinct", n_distinct)
    entries = F.array(
        *[F.struct(F.lit(n).alias("column"), F.col(f"n{i}").alias("n_nulls")) for i, n in enumerate(names)]
    )
    return both.select(
        F.explode(entries).alias("e"), "n_rows", (F.col("n_rows") - F.col("n_distinct")).alias("dups")
    ).select("e.column", "n_rows", "e.n_nulls", F.col("dups").alias("n_duplicate_rows"))


def catalog_overview(catalog: DataFrame) -> DataFrame:
    base = catalog.agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"),
        F.avg("vote_average").alias("avg_rating"),
    )
    n_genres = catalog.select(F.explode("genres_list").alias("g")).agg(F.count_distinct("g")).scalar()
    return base.withColumn("n_genres", n_genres).select("n_movies", "min_year", "max_year", "n_genres", "avg_rating")


def facet_values(catalog: DataFrame, runtime_floor: int = 1, runtime_cap: int = 300) -> DataFrame:
    """Sorted distinct genres, languages and actors, plus year and clamped runtime bounds."""
    def listed(facet: str, values: DataFrame) -> DataFrame:
        # Positions come from a range-partitioned sort and ``zipWithIndex``,
        # so no single task holds a whole facet (the actor list grows with
        # the catalog).
        d = values.where(F.col("value").isNotNull()).distinct()
        numbered = dense_index(d, "value", "pos0")
        return numbered.select(F.lit(facet).alias("facet"), (F.col("pos0") + 1).alias("pos"), "value")

    genres = listed("genre", catalog.select(F.explode("genres_list").alias("value")))
    langs = listed("language", catalog.select(F.col("original_language").alias("value")))
    actors = listed("actor", catalog.select(F.explode("cast_list").alias("value")))
    b = catalog.agg(
        F.min("year").alias("year_min"),
        F.max("year").alias("year_max"),
        F.min("runtime").alias("rt_min"),
        F.max("runtime").alias("rt_max"),
    )
    def clamp(c: str) -> Column:
        return F.least(F.greatest(F.col(c), F.lit(runtime_floor)), F.lit(runtime_cap))

    bounds = b.select(
        F.explode(
            F.array(
                F.struct(F.lit("year_min").alias("facet"), F.col("year_min").cast("string").alias("value")),
                F.struct(F.lit("year_max").alias("facet"), F.col("year_max").cast("string").alias("value")),
                F.struct(F.lit("runtime_min").alias("facet"), F.floor(clamp("rt_min")).cast("bigint").cast("string").alias("value")),
                F.struct(F.lit("runtime_max").alias("facet"), F.floor(clamp("rt_max")).cast("bigint").cast("string").alias("value")),
            )
        ).alias("e")
    ).select("e.facet", F.lit(1).alias("pos"), "e.value")
    cols = ["facet", F.col("pos").cast("int").alias("pos"), "value"]
    return (
        genres.select(*cols).unionByName(langs.select(*cols)).unionByName(actors.select(*cols))
        .unionByName(bounds.select(*cols))
    )


# ---- top-k shelves -------------------------------------------------------


def trending(catalog: DataFrame, top: int = 10) -> DataFrame:
    best = top_k(catalog, [F.col("popularity").desc(), F.col("movie_id").asc()], top)
    return best.select(F.col("rank").cast("int"), "movie_id", "popularity")


def top_rated(catalog: DataFrame, top: int = 10) -> DataFrame:
    best = top_k(catalog, [F.col("vote_average").desc(), F.col("movie_id").asc()], top)
    return best.select(F.col("rank").cast("int"), "movie_id", "vote_average")


def featured(catalog: DataFrame, top: int = 5) -> DataFrame:
    """Five movies from the strict pool, or from the looser pool when the strict one is empty."""
    strict = (F.col("vote_average") >= 7.5) & (F.col("vote_count") >= 500) & (F.col("popularity") >= 50)
    loose = (F.col("vote_average") >= 7.5) & (F.col("vote_count") >= 200)
    s = top_k(
        catalog.where(strict),
        [F.col("vote_average").desc(), F.col("popularity").desc(), F.col("movie_id").asc()],
        top,
    ).withColumn("tier", F.lit("strict"))
    lo = top_k(catalog.where(loose), [F.col("vote_average").desc(), F.col("movie_id").asc()], top).withColumn(
        "tier", F.lit("loose")
    )
    strict_n = catalog.where(strict).agg(F.count(F.lit(1))).scalar()
    lo = lo.where(strict_n == 0)
    cols = [F.col("rank").cast("int").alias("rank"), "movie_id", "tier"]
    return s.select(*cols).unionByName(lo.select(*cols))


def recent_releases(catalog: DataFrame, from_year: int = 2020, top: int = 5) -> DataFrame:
    best = top_k(
        catalog.where(F.col("year") >= from_year), [F.col("year").desc(), F.col("movie_id").asc()], top
    )
    return best.select(F.col("rank").cast("int"), "movie_id", "year")


def top_roi(catalog: DataFrame, top: int = 10) -> DataFrame:
    r = catalog.where((F.col("budget") > 0) & (F.col("revenue") > 0)).select(
        "movie_id", ((F.col("revenue") - F.col("budget")) / F.col("budget").cast("double")).alias("roi")
    )
    best = top_k(r, [F.col("roi").desc(), F.col("movie_id").asc()], top)
    return best.select(F.col("rank").cast("int"), "movie_id", "roi", (F.col("roi") * 100).alias("roi_pct"))


def weighted_rating(catalog: DataFrame, quantile: float = 0.90, top: int = 10) -> DataFrame:
    """Vote-weighted rating v/(v+m)·R + m/(v+m)·C over movies with at least m votes;
    C and m come from the whole catalog."""
    c = catalog.agg(F.avg("vote_average")).scalar()
    m = catalog.agg(F.percentile("vote_count", quantile)).scalar()
    v, r = F.col("vote_count"), F.col("vote_average")
    scored = (
        catalog.where(v >= m)
        .select("movie_id", (v / (v + m) * r + m / (v + m) * c).alias("score"))
    )
    best = top_k(scored, [F.col("score").desc(), F.col("movie_id").asc()], top)
    return best.select(F.col("rank").cast("int"), "movie_id", "score")


def headline_findings(catalog: DataFrame) -> DataFrame:
    """The catalog's headline numbers as ``(finding, value)`` text rows:
    the most common genre, runtime bucket, release year and language; the
    mean budget, revenue, rating and runtime; the budget-revenue
    correlation; and the movie with the best return on investment."""
    spark = catalog.sparkSession

    def modal(df: DataFrame, col: str):
        row = df.groupBy(col).agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), F.col(col)).first()
        return None if row is None else str(row[col])

    genres = catalog.select(F.explode(F.array_distinct("genres_list")).alias("genre"))
    buckets = runtime_buckets(catalog).orderBy(F.col("n_movies").desc(), F.col("bucket")).first()
    means = catalog.agg(
        F.avg("budget").alias("b"), F.avg("revenue").alias("r"), F.avg("vote_average").alias("v"),
        F.avg("runtime").alias("t"),
        F.try_divide(F.covar_samp("budget", "revenue"), F.stddev_samp("budget") * F.stddev_samp("revenue")).alias("c"),
    ).first()
    best = top_roi(catalog, 1).first()
    rows = [
        ("most_common_genre", modal(genres, "genre")),
        ("most_common_runtime_bucket", None if buckets is None else buckets["bucket"]),
        ("most_common_year", modal(catalog.where(F.col("year").isNotNull()), "year")),
        ("most_common_language", modal(catalog, "original_language")),
        ("mean_budget", None if means["b"] is None else repr(float(means["b"]))),
        ("mean_revenue", None if means["r"] is None else repr(float(means["r"]))),
        ("mean_rating", None if means["v"] is None else repr(float(means["v"]))),
        ("mean_runtime", None if means["t"] is None else repr(float(means["t"]))),
        ("budget_revenue_correlation", None if means["c"] is None else repr(float(means["c"]))),
        ("best_roi_movie_id", None if best is None else str(best["movie_id"])),
    ]
    return spark.createDataFrame(rows, "finding string, value string")
