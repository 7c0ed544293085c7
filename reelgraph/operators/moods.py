"""Recommendations by mood: what people who enjoy a mood like more often than others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgraph.functions.ranking import SCORE_DIGITS, first_unseen


def mood_appeal(moods: DataFrame, interactions: DataFrame) -> DataFrame:
    """(mood, movie_id, appeal): the share of the users who enjoy a mood that has the movie,
    less the same share of those who don't.  ``moods`` is (user_key, mood, enjoyed)."""
    sizes = moods.groupBy("mood").agg(F.count_if("enjoyed").alias("n_yes"), F.count_if(~F.col("enjoyed")).alias("n_no"))
    fans = moods.join(interactions.select("user_key", "movie_id"), "user_key").groupBy("mood", "movie_id").agg(
        F.count_if("enjoyed").alias("yes"), F.count_if(~F.col("enjoyed")).alias("no"))
    share = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    return fans.join(sizes, "mood").select("mood", "movie_id", (share("yes", "n_yes") - share("no", "n_no")).alias("appeal"))


def recommend_by_mood(moods: DataFrame, interactions: DataFrame, seen: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` unseen movies with the highest mean appeal over a user's moods.

    Users who enjoy the same moods share one ranking.  Rows of ``moods`` without a value
    don't count."""
    moods = moods.where("enjoyed is not null")
    users = moods.where("enjoyed").groupBy("user_key").agg(F.array_sort(F.collect_set("mood")).alias("moods"))
    appeal = mood_appeal(moods, interactions)
    sets = users.select("moods").distinct()
    scores = sets.select("moods", F.explode("moods").alias("mood")).join(appeal, "mood").groupBy("moods", "movie_id").agg(
        (F.sum("appeal") / F.size("moods")).alias("score"))
    scores = scores.where(F.round("score", SCORE_DIGITS) > 0)
    return first_unseen(users, "moods", scores, seen, n)
