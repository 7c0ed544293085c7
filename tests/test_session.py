"""Settings that jobs change for a while."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from reelgraph.session import brief_shuffles, stored

NAME = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def test_brief_shuffles_restore_the_setting_and_keep_stored_rows(spark):
    before = spark.conf.get(NAME)
    with brief_shuffles(spark):
        assert spark.conf.get(NAME) == "true"
        stored = spark.range(100).groupBy("id").count().checkpoint()
    assert spark.conf.get(NAME) == before and stored.count() == stored.count() == 100
    with pytest.raises(ValueError), brief_shuffles(spark):
        raise ValueError
    assert spark.conf.get(NAME) == before


def test_stored_rows_leave_no_shuffle_files(spark):
    def shuffle_files() -> set[str]:
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {n for n in (files.apply(i).getName() for i in range(files.size())) if n.startswith("shuffle_")}

    before = shuffle_files()
    rows = stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
    for _ in range(50):  # Spark deletes them in the background.
        if not shuffle_files() - before:
            break
        time.sleep(0.2)
    assert not shuffle_files() - before
    assert rows.count() == 7
