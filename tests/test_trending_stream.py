"""Trending titles: arrival order, the cut into batches and a stop don't matter."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from reelgraph.functions.ranking import top_n_per_group
from reelgraph.session import source_path
from reelgraph.sources.tables import USER_ACTIONS_SCHEMA, read_table
from reelgraph.streaming.trending import interested_users, stream_trending_titles, update_trending


@pytest.mark.parametrize("files", [1, 5])
def test_batches_late_rows_and_a_restart(spark, sf001, scratch, files):
    actions = read_table(spark, sf001, "user_actions").checkpoint()
    counts = interested_users(actions)
    expected = top_n_per_group(counts, ["day"], [F.col("n_users").desc(), F.col("title")], 10).select("day", "rank", "title", "n_users")
    folder = tempfile.mkdtemp(dir=scratch)
    source, state = os.path.join(folder, "log"), os.path.join(folder, "state")
    # Dealt by a hash, every file holds rows of all days, and some rows come twice.
    dealt = actions.repartition(files, F.xxhash64("title", "user_name"))
    dealt.write.parquet(source)
    first = update_trending(spark, source, state)
    assert first.count() == expected.count()
    dealt.limit(50).write.mode("append").parquet(source)
    late = spark.createDataFrame([(10**9 + k, f"late {k}", "like") for k in range(40)], "action_id long, user_name string, action string")
    day = actions.agg(F.min("ts")).first()[0]
    late = late.select("action_id", F.lit(day).alias("ts"), "user_name", "action", F.lit("Late").alias("title"),
                       F.lit(None).cast("double").alias("rating"), F.lit(None).cast("string").alias("review"))
    late.write.mode("append").parquet(source)
    final = {tuple(r) for r in update_trending(spark, source, state).collect()}
    assert (day.date(), 1, "Late", 40) in final
    others = {tuple(r) for r in expected.where(F.col("day") != F.lit(day.date())).collect()}
    assert {r for r in final if r[0] != day.date()} == others


def test_a_count_that_ran_before_is_written_again(spark, sf001, scratch):
    """A stop after a batch's counts were written, but before the batch was recorded."""
    folder = tempfile.mkdtemp(dir=scratch)
    source, state = os.path.join(folder, "log"), os.path.join(folder, "state")
    actions = read_table(spark, sf001, "user_actions")
    actions.repartition(2).write.parquet(source)
    before = sorted(map(tuple, update_trending(spark, source, state).collect()))
    commits = sorted(f for f in os.listdir(f"{state}/checkpoint/commits") if f.isdigit())
    for name in (commits[-1], f".{commits[-1]}.crc"):
        if os.path.exists(f"{state}/checkpoint/commits/{name}"):
            os.remove(f"{state}/checkpoint/commits/{name}")
    assert sorted(map(tuple, update_trending(spark, source, state).collect())) == before


def test_many_small_files_are_one_batch(spark, scratch):
    # Made-up actions, one a file.
    data_dir = f"{scratch}/many-files"
    at = dt.datetime(2026, 5, 1)
    rows = [(k, at, f"user{k}", "like", "A", None, None) for k in range(6)]
    spark.createDataFrame(rows, USER_ACTIONS_SCHEMA).repartition(6, "action_id").write.option("maxRecordsPerFile", 1).parquet(f"{data_dir}/user_actions.parquet")
    assert [tuple(r)[1:] for r in stream_trending_titles(spark, data_dir).collect()] == [(1, "A", 6)]
    counts = spark.read.parquet(source_path(spark, data_dir, "streams", "trending") + "/counts")
    assert [r.batch for r in counts.select("batch").distinct().collect()] == [0]
