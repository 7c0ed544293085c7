"""User state maintained from the action log read as a stream.

Actions arrive out of order (late rows up to days old) and sometimes twice.  The stream's
own state holds the distinct actions of each user and title.  A batch emits only the titles
that it touched, with all their actions, so a late one takes its place by ``(ts, action_id)``
and no watermark drops any.  From these, the state of just those titles is computed with the
operators of ``operators.state`` and saved as a new version.

A version has the number of its batch: a batch that runs again after a stop writes the same
rows in the same place.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.operators import state
from reelgraph.session import work_path
from reelgraph.sources import user_files as uf
from reelgraph.sources.models import ModelStore, stored_once
from reelgraph.sources.tables import USER_ACTIONS_SCHEMA, read_table, table_path

STATE_TABLES = ("watchlists", "ratings", "feedback", "users")

# Version of the layout below a state folder.
STATE_LAYOUT = "v4"

# What a batch takes of the log where no number of files is given.  Every batch has a fixed
# cost, so one for each file would take long for a log of many files.
BATCH_BYTES = 256_000_000

# Keeps a stream's state on the executors' disks instead of in their memory.
_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def action_stream(spark: SparkSession, source: str, files_per_trigger: int | None = 1) -> DataFrame:
    """The action log as a stream of its files; with None, of about BATCH_BYTES at a time.  A source that is a single file is watched
    through its folder, restricted to that file name."""
    size = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_trigger is None else ("maxFilesPerTrigger", files_per_trigger)
    reader = spark.readStream.schema(USER_ACTIONS_SCHEMA).option(*size)
    jpath = spark._jvm.org.apache.hadoop.fs.Path(source)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        reader = reader.option("pathGlobFilter", jpath.getName())
        source = jpath.getParent().toString()
    return reader.parquet(source)


def run_available(rows: DataFrame, process, checkpoint: str) -> None:
    """Runs a streaming aggregate over all input there is now, handing ``process`` the groups
    that each batch changed."""
    conf = rows.sparkSession.conf
    before = conf.get(_PROVIDER)
    conf.set(_PROVIDER, _ON_DISK)
    try:
        query = rows.writeStream.foreachBatch(process).outputMode("update").option("checkpointLocation", checkpoint)
        query.trigger(availableNow=True).start().awaitTermination()
    finally:
        conf.set(_PROVIDER, before)


def actions_by_title(actions: DataFrame) -> DataFrame:
    """(user_key, title, actions): the distinct known actions of each user and title.
    Clearings, which have no title, come under a null one."""
    known = state.known_actions(actions).withColumn("title", F.when(F.col("action") != "clear_history", F.col("title")))
    known = known.where("title is not null or action = 'clear_history'")
    return known.groupBy("user_key", "title").agg(
        F.collect_set(F.struct("action_id", "ts", "action", "rating", "review")).alias("actions"))


class ActionStateStream:
    """Keeps the state of every user and title of one action source below ``state_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, state_dir: str):
        self.spark, self.data_dir, self.state_dir = spark, data_dir, state_dir.rstrip("/")
        self.store = ModelStore(spark, f"{self.state_dir}/titles", "user_key", "title", "whole")

    def stored(self) -> DataFrame:
        """The watchlists that the stream starts from."""
        return stored_once(self.spark, f"{self.state_dir}/stored", lambda: uf.watchlist_entries(
            read_table(self.spark, self.data_dir, "user_files")))

    def _states(self, touched: DataFrame, stored: DataFrame) -> DataFrame:
        """One row per touched title, and one per user with clearings (``whole``)."""
        key = ["user_key", "title"]
        actions = touched.select(*key, F.inline("actions"))
        events = state.watchlist_events(actions, stored)
        parts = (
            state.title_states(events),
            state.rating_upserts(actions, stored).withColumnRenamed("last_ts", "rated_ts"),
            state.item_feedback_state(actions).withColumnRenamed("last_ts", "signal_ts"),
            state.clear_times(events),
        )
        rows = touched.select(*key)
        for part in parts:
            rows = rows.unionByName(part, allowMissingColumns=True)
        values = [c for c in rows.columns if c not in key]
        return rows.groupBy("user_key", F.coalesce("title", F.lit("")).alias("title"), F.col("title").isNull().alias("whole")).agg(
            *[F.any_value(c, F.lit(True)).alias(c) for c in values])

    def process(self, touched: DataFrame, batch: int) -> None:
        """Saves the state of the titles that a batch of ``actions_by_title`` touched."""
        stored = self.stored()
        if not self.store.versions():
            self.store.save(self._states(touched.limit(0), stored), 0)
        touched = touched.checkpoint()
        self.store.save(self._states(touched, stored.join(touched, ["user_key", "title"], "left_semi")), batch + 1)

    def run(self, source: str, files_per_trigger: int | None = 1) -> None:
        """Consume every file of ``source`` available now, then stop."""
        stream = action_stream(self.spark, source, files_per_trigger)
        run_available(actions_by_title(stream), self.process, f"{self.state_dir}/checkpoint")

    def table(self, name: str) -> DataFrame:
        """One of ``STATE_TABLES`` as it is now."""
        rows = self.store.latest()
        titles = rows.where("not whole")
        ratings = titles.where("rating is not null").select("user_key", "title", "rating", F.col("rated_ts").alias("last_ts"), "watched")
        if name == "ratings":
            return ratings
        if name == "feedback":
            return titles.where("signal is not null").select("user_key", "title", "signal", F.col("signal_ts").alias("last_ts"))
        listed = titles.where("watched_at is not null").select("user_key", "title", "entered_at", "watched_at")
        lists = state.final_watchlists(listed, rows.where("whole").select("user_key", "cleared_at"))
        return lists if name == "watchlists" else state.user_counters(lists, ratings, rows.select("user_key"))


def state_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> ActionStateStream:
    """The stream over ``<data_dir>/user_actions.parquet``, run to the end of
    the available input.  Its state lives below the shared folder, under a
    name derived from the source path and the layout, so a rerun resumes from
    its checkpoint."""
    source = table_path(data_dir, "user_actions")
    name = f"actions-{hashlib.sha1(source.encode()).hexdigest()[:12]}-{STATE_LAYOUT}"
    s = ActionStateStream(spark, data_dir, state_dir or work_path(spark, "streams", name))
    s.run(source, files_per_trigger=None)
    return s


def stream_watchlist_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_stream(spark, data_dir).table("watchlists").select("user_key", "list", "title", "pos")


def stream_rating_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_stream(spark, data_dir).table("ratings").select("user_key", "title", "rating", "last_ts", "watched")


def stream_item_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_stream(spark, data_dir).table("feedback").select("user_key", "title", "signal", "last_ts")


def stream_user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_stream(spark, data_dir).table("users").select("user_key", "n_watched", "n_to_watch", "mean_rating")
