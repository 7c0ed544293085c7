"""Trending titles by day, kept current from the action log read as a stream.

Who showed interest in which title on which day is kept in the stream's state, so a
repeated or late action changes a count by one at most, and only on its own day.  There is
no watermark: a finished day's list can still change.  Each batch writes the counts that it
raised into a folder of its own; a batch that runs again after a stop writes the same ones,
and as counts only grow, the highest is the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.functions.keys import normalized_action, user_key
from reelgraph.functions.ranking import top_n_per_group
from reelgraph.session import source_path
from reelgraph.sources.tables import table_path
from reelgraph.streaming.actions import action_stream, run_available

INTEREST = ("add_watchlist", "mark_watched", "like")
COUNTS = "day date, title string, n_users long"


def interested_users(actions: DataFrame) -> DataFrame:
    """(day, title, n_users): distinct users who listed, watched or liked a title that day.
    ``actions`` may be a table or a stream; a stream gives the running counts."""
    counted = actions.where(normalized_action(F.col("action")).isin(*INTEREST) & F.col("title").isNotNull())
    users = counted.select(F.to_date("ts").alias("day"), "title", user_key(F.col("user_name")).alias("user_key"))
    return users.dropDuplicates(["day", "title", "user_key"]).groupBy("day", "title").agg(F.count("*").alias("n_users"))


def update_trending(spark: SparkSession, source: str, state_dir: str, n: int = 10, files_per_trigger: int | None = 1) -> DataFrame:
    """Reads what is new in ``source``, then returns the ``n`` titles of each day that most
    users showed interest in, ties in code-point order.  ``state_dir`` holds the stream's
    checkpoint and counts; a later run goes on from there."""

    def keep(raised: DataFrame, batch: int) -> None:
        raised.write.mode("overwrite").parquet(f"{state_dir}/counts/batch={batch}")

    run_available(interested_users(action_stream(spark, source, files_per_trigger)), keep, f"{state_dir}/checkpoint")
    counts = spark.read.schema(COUNTS).parquet(f"{state_dir}/counts").groupBy("day", "title").agg(F.max("n_users").alias("n_users"))
    return top_n_per_group(counts, ["day"], [F.col("n_users").desc(), F.col("title")], n).select(
        "day", F.col("rank").cast("int"), "title", "n_users")


def stream_trending_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten titles of each day that most users listed, watched or liked."""
    source, state_dir = table_path(data_dir, "user_actions"), source_path(spark, data_dir, "streams", "trending")
    return update_trending(spark, source, state_dir, files_per_trigger=None)
