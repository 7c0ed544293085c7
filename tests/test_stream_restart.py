"""The action stream reaches the same state after a stop, and a batch computes only what
it touches."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from reelgraph.sources.tables import USER_ACTIONS_SCHEMA, read_table
from reelgraph.streaming.actions import STATE_TABLES, ActionStateStream


def _state(stream):
    return {t: sorted(map(repr, stream.table(t).collect())) for t in STATE_TABLES}


@pytest.fixture(scope="module")
def source(spark, sf001, scratch):
    path = os.path.join(tempfile.mkdtemp(dir=scratch), "log")
    read_table(spark, sf001, "user_actions").limit(600).repartition(3).write.parquet(path)
    return path


@pytest.fixture(scope="module")
def expected(spark, sf001, source, scratch):
    stream = ActionStateStream(spark, sf001, tempfile.mkdtemp(dir=scratch))
    stream.run(source, files_per_trigger=10)
    return _state(stream)


@pytest.mark.parametrize("saves", range(4))
def test_a_stop_before_or_after_any_save(spark, sf001, source, expected, scratch, saves):
    stream = ActionStateStream(spark, sf001, tempfile.mkdtemp(dir=scratch))
    save, done = stream.store.save, []

    def stop(rows, number):
        if len(done) == saves:
            raise RuntimeError("stopped")
        save(rows, number)
        done.append(number)
        if saves == 3 and len(done) == 3:
            raise RuntimeError("stopped after the save")

    stream.store.save = stop
    with pytest.raises(Exception, match="stopped"):
        stream.run(source)
    stream.store.save = save
    stream.run(source)
    assert _state(stream) == expected


def test_one_action_touches_one_title(spark, sf001, source, scratch):
    stream = ActionStateStream(spark, sf001, tempfile.mkdtemp(dir=scratch))
    log = os.path.join(tempfile.mkdtemp(dir=scratch), "log")
    read_table(spark, sf001, "user_actions").write.parquet(log)
    stream.run(log)
    # A late like, older than everything else (made up).
    late = [(10**9, dt.datetime(2020, 1, 1), "guest", "like", "A title", None, None)]
    spark.createDataFrame(late, USER_ACTIONS_SCHEMA).coalesce(1).write.mode("append").parquet(log)
    stream.run(log)
    last = stream.store.versions()[-1]
    changed = stream.store._rows().where(f"version = {last}").collect()
    assert [(r.user_key, r.title, r.signal) for r in changed] == [("guest", "A title", "like")]
