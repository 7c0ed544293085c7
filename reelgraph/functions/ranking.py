"""Ranking helpers: best N per group and global top-k with a 1-based rank."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCORE_DIGITS = 9


def score_key(score: Column | str) -> Column:
    """Scores are compared after rounding so summation order cannot flip ties."""
    c = F.col(score) if isinstance(score, str) else score
    return F.round(c, SCORE_DIGITS)


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    n: int | None,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the best ``n`` rows of each group, numbered 1..n by ``order``.

    Spark plans the filter on ``row_number`` as a WindowGroupLimit, so each
    map task pre-trims its groups before the shuffle on the group key.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked if n is None else ranked.where(F.col(rank_col) <= n)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Global top-k: a TakeOrderedAndProject, then numbering of the k survivors."""
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def recs_order(score: str = "score", item: str = "movie_id") -> list[Column]:
    return [score_key(score).desc(), F.col(item).asc()]


def depth_for(places: Column) -> Column:
    """The power of two at which a list is cut for someone who needs its first places."""
    return F.ceil(F.log2(places.cast("double"))).cast("int")


def cut_lists(lists: DataFrame, wanted: DataFrame, key: Sequence[str], place: str = "place") -> DataFrame:
    """The first ``2 ** depth`` rows of each list that ``wanted`` (key, depth) asks for, with
    that depth.  Joined on key and depth, a short cut never meets the rest of a long list."""
    longest = wanted.groupBy(*key).agg(F.max("depth").alias("longest"))
    first = lists.join(longest, list(key)).where(F.col(place) <= F.pow(F.lit(2.0), "longest"))
    # Every row goes to the depths that reach it, of which few differ.
    depths = F.sequence(depth_for(F.col(place)), F.col("longest"))
    return first.withColumn("depth", F.explode(depths)).drop("longest").join(
        wanted.select(*key, "depth").distinct(), [*key, "depth"], "left_semi")


def first_unseen(users: DataFrame, list_key: str, scores: DataFrame, seen: DataFrame, n: int) -> DataFrame:
    """Each user's best ``n`` movies of a ranking that many users share, without those of
    ``seen`` (user_key, movie_id).

    ``users`` is (user_key, list_key), ``scores`` (list_key, movie_id, score).  A user who has
    seen k movies needs the first n + k of a list at most.  Lists are cut at powers of two, and
    users meet only the shortest cut that is long enough, so the join is as large as what
    users have seen, not users times movies."""
    counts = seen.select("user_key", "movie_id").distinct().groupBy("user_key").agg(F.count("*").alias("k"))
    depth = depth_for(F.lit(n) + F.coalesce("k", F.lit(0)))
    asking = users.join(counts, "user_key", "left").select("user_key", list_key, depth.alias("depth")).checkpoint()
    ranked = top_n_per_group(scores.select(list_key, "movie_id", "score"), [list_key], recs_order(), None, "place")
    unseen = asking.join(cut_lists(ranked, asking, [list_key]), [list_key, "depth"]).join(
        seen.select("user_key", "movie_id"), ["user_key", "movie_id"], "left_anti")
    return top_n_per_group(unseen, ["user_key"], recs_order(), n).select(
        "user_key", F.col("rank").cast("int"), "movie_id", "score")
