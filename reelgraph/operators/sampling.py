"""Random picks and samples that are reproducible on any cluster shape.

Draws use ``functions.hashing.uniform`` (an MD5 of seed and movie id), so
a seed always gives the same rows whatever the partitioning, and picking
k rows is a top-k on the hashed key rather than a full shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgraph.functions.hashing import md5_mod, uniform


def random_sample(catalog: DataFrame, k: int = 1000, seed: int | str = 0) -> DataFrame:
    """Exactly min(k, catalog size) distinct movies, each k-subset equally likely."""
    keyed = catalog.select("movie_id", uniform(seed, F.col("movie_id")).alias("_u"))
    return keyed.orderBy("_u", "movie_id").limit(k).select("movie_id")


def date_seed(date_text: str, modulus: int = 10000):
    """md5 of the date text read as an integer, modulo ``modulus``."""
    return md5_mod(F.lit(date_text), modulus)


def daily_pick(catalog: DataFrame, date: str, min_rating: float = 7.5, min_votes: int = 100) -> DataFrame:
    """One movie of the day, drawn with probability proportional to popularity.

    Weighted sampling without replacement by the smallest -ln(u)/w key
    (Efraimidis and Spirakis, 2006); when no movie of the pool has a
    positive finite weight the draw is uniform.
    """
    seed = date_seed(date)
    pool = catalog.where((F.col("vote_average") >= min_rating) & (F.col("vote_count") >= min_votes))
    w = F.col("popularity")
    valid = w.isNotNull() & ~F.isnan(w) & (w > 0) & (w < F.lit(float("inf")))
    keyed = pool.select(
        "movie_id",
        F.when(valid, w).alias("w"),
        uniform(seed, F.col("movie_id")).alias("u"),
    )
    n_valid = keyed.agg(F.count("w")).scalar()
    key = F.when(n_valid > 0, -F.log("u") / F.col("w")).otherwise(-F.log("u"))
    ranked = keyed.select("movie_id", key.alias("k")).where(F.col("k").isNotNull())
    return ranked.orderBy("k", "movie_id").limit(1).select("movie_id", seed.alias("seed"))


def hidden_gem_pick(catalog: DataFrame, seed: int | str = 0, min_rating: float = 7.0, quantile: float = 0.9) -> DataFrame:
    """One uniform draw among well-rated movies below the popularity quantile."""
    cut = catalog.agg(F.percentile("popularity", quantile)).scalar()
    pool = catalog.where((F.col("vote_average") > min_rating) & (F.col("popularity") < cut))
    return (
        pool.select("movie_id", uniform(seed, F.col("movie_id")).alias("u"))
        .orderBy("u", "movie_id")
        .limit(1)
        .select("movie_id")
    )


# Onboarding strata in draw order: (name, quota, condition).
def _strata():
    r, v, p, y = F.col("vote_average"), F.col("vote_count"), F.col("popularity"), F.col("year")
    return [
        ("blockbuster", 10, (r >= 7.0) & (v >= 2500) & (p >= 80)),
        ("acclaimed", 5, (r >= 8.0) & v.between(500, 2500)),
        ("international", 3, (r >= 7.5) & (v >= 300) & (F.col("original_language") != "en")),
        ("classic_60s_70s", 2, (r >= 7.5) & (v >= 500) & y.between(1960, 1979)),
        ("classic_80s_90s", 2, (r >= 7.5) & (v >= 500) & y.between(1980, 1999)),
        ("hidden_gem", 3, (r >= 7.5) & v.between(100, 300)),
    ]


def _pick_slate(steps: list[tuple[str, int]], size: int):
    """Greedy stratum-by-stratum choice over a bounded candidate table."""
    import pandas as pd

    def pick(pdf: "pd.DataFrame") -> "pd.DataFrame":
        pdf = pdf.sort_values(["step", "_u", "movie_id"])
        chosen: dict[int, str] = {}
        for step, (name, quota) in enumerate(steps):
            room = min(quota, size - len(chosen))
            for movie_id in pdf.loc[pdf["step"] == step, "movie_id"]:
                if room <= 0:
                    break
                if int(movie_id) not in chosen:
                    chosen[int(movie_id)] = name
                    room -= 1
        return pd.DataFrame({"movie_id": list(chosen), "stratum": list(chosen.values())})

    return pick


def onboarding_slate(catalog: DataFrame, seed: int | str = 0, size: int = 25) -> DataFrame:
    """A slate of up to ``size`` distinct movies drawn stratum by stratum,
    each stratum uniformly among movies not chosen before, then topped up
    from well-rated, well-voted movies.

    A stratum loses at most the movies chosen before it, so its first
    (earlier quotas + own quota) rows by the hashed key are enough
    candidates.  Each stratum is a top-k over the catalog; the greedy
    choice then runs over that bounded candidate table (at most a few
    hundred rows), never over the catalog.
    """
    keyed = catalog.select(
        "movie_id", "vote_average", "vote_count", "popularity", "year", "original_language",
    )
    steps = _strata() + [
        ("top_up", size, (F.col("vote_average") >= 6.5) & (F.col("vote_count") >= 500))
    ]
    candidates = None
    before = 0
    for i, (name, quota, cond) in enumerate(steps):
        need = min(before, size) + quota
        part = (
            keyed.where(cond)
            # Each stratum draws anew, else movies passed over once would be again.
            .withColumn("_u", uniform(seed, F.lit(name), F.col("movie_id")))
            .orderBy("_u", "movie_id")
            .limit(need)
            .select(F.lit(i).alias("step"), "movie_id", "_u")
        )
        candidates = part if candidates is None else candidates.unionByName(part)
        before += quota
    plan = [(name, quota) for name, quota, _ in steps]
    return candidates.groupBy(F.lit(0).alias("_g")).applyInPandas(
        _pick_slate(plan, size), "movie_id long, stratum string"
    )
