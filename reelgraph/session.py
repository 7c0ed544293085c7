"""Session settings and the shared work folder."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (runtime re-planning,
# partition coalescing and skew-join splitting), UTC wall clock, and
# last-wins for repeated keys inside one JSON object.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "reelgraph",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key in ("spark.sql.mapKeyDedupPolicy", "spark.sql.session.timeZone"):
        spark.conf.set(key, settings[key])
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write model tables, snapshots and stream checkpoints below it, so
    they survive the loss of any executor.  It must be set by whoever runs
    the session; there is no machine-local fallback.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return str(path)


def use_checkpoint_dir(spark: SparkSession, path: str) -> str:
    """Use ``path`` as the shared folder only where the session names none;
    return the folder in force.  ``spark.checkpoint.dir`` is fixed when a
    session starts, so an unset one is supplied through the context."""
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return str(current)
    os.makedirs(path, exist_ok=True)
    spark.sparkContext.setCheckpointDir(path)
    return str(spark.sparkContext.getCheckpointDir())


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder."""
    return "/".join([shared_dir(spark).rstrip("/"), *parts])


def source_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """As ``work_path``, but of its own for each input folder, so that what jobs keep for
    one input never mixes with another's."""
    source = hashlib.sha1(data_dir.encode()).hexdigest()[:12]
    return work_path(spark, *parts[:-1], f"{parts[-1]}-{source}")


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this block, Spark deletes a query's shuffle files as soon as it has run.

    For jobs of many steps that store each step's result: their disk use is then that of
    the largest step, not of all.  Frames that are to be run more than once, such as a
    job's result, must be made after the block."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def stored(rows: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the shared folder, for jobs that read them
    several times.  The shuffle files of their computation are deleted at once."""
    with brief_shuffles(rows.sparkSession):
        # Spark reads the setting when a frame is made, so this needs a new one.
        return rows.select("*").checkpoint()
