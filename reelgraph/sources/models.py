"""Stored models that know what they were built from.

``ModelStore`` keeps one row per key (such as a user's profile) in numbered versions.  A
save adds a version with the rows that changed and leaves the others alone, so a stop at
any point loses nothing; a version counts once Spark has marked it complete.  Every tenth
save writes all rows again, and reading starts at the last such snapshot.

``stored_once`` keeps a whole model under a name that says what it was built from.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Saves between two snapshots.
SNAPSHOT_EVERY = 10


def content_hash(*columns: Column | str) -> Column:
    """A hash of a set of distinct rows that doesn't depend on their order (an aggregate)."""
    return F.xxhash64(F.bit_xor(F.xxhash64(*columns)), F.count(F.lit(1)))


def _file_system(spark: SparkSession, path: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()), folder


def _complete(spark: SparkSession, path: str) -> bool:
    fs, marker = _file_system(spark, f"{path}/_SUCCESS")
    return bool(fs.exists(marker))


def stored_once(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table at ``path``, built and written only if it isn't there yet."""
    if not _complete(spark, path):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


class ModelStore:
    """Rows by ``key`` columns.  Models also have ``built_from``, a hash of what each row was
    built from."""

    def __init__(self, spark: SparkSession, path: str, *key: str):
        self.spark, self.path, self.key = spark, path.rstrip("/"), list(key)

    def _folders(self) -> list[tuple[int, str, bool]]:
        """(number, kind, complete) of every version, oldest first."""
        fs, folder = _file_system(self.spark, self.path)
        if not fs.exists(folder):
            return []
        named = [re.fullmatch(r"(\d+)-(all|changed)", f.getPath().getName()) for f in fs.listStatus(folder)]
        return sorted((int(m[1]), m[2], _complete(self.spark, f"{self.path}/{m[0]}")) for m in named if m)

    def versions(self) -> list[int]:
        """Numbers of the complete versions, oldest first."""
        return [number for number, _, complete in self._folders() if complete]

    def _rows(self, before: int | None = None) -> DataFrame | None:
        """All rows since the last snapshot, with their version."""
        found = [(number, kind) for number, kind, complete in self._folders()
                 if complete and (before is None or number < before)]
        starts = [place for place, (_, kind) in enumerate(found) if kind == "all"]
        rows = None
        for number, kind in found[starts[-1] if starts else 0 :]:
            one = self.spark.read.parquet(f"{self.path}/{number:06d}-{kind}").withColumn("version", F.lit(number))
            rows = one if rows is None else rows.unionByName(one)
        return rows

    def _newest(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Found by the small columns first, so that models aren't shuffled."""
        newest = rows.groupBy(*self.key, *columns).agg(F.max("version").alias("version"))
        return rows.join(newest.select(*self.key, "version"), [*self.key, "version"], "left_semi").drop("version")

    def latest(self) -> DataFrame | None:
        """The newest row of every key; None if nothing is stored."""
        rows = self._rows()
        return None if rows is None else self._newest(rows)

    def current(self, wanted: DataFrame) -> DataFrame | None:
        """The stored rows that were built from what ``wanted`` (key, built_from) names;
        None if nothing is stored."""
        rows = self._rows()
        if rows is None:
            return None
        # A row may have been built from the same twice.
        named = [*self.key, "built_from"]
        return self._newest(rows.join(wanted.select(*named), named, "left_semi"), "built_from")

    def save(self, rows: DataFrame, number: int | None = None) -> None:
        """Adds a version with ``rows``, which replace the earlier ones of their keys.  With a
        ``number``, a version that was written under it before is replaced."""
        if number is None:
            number = max((n for n, _, _ in self._folders()), default=-1) + 1
        kind = "all" if number % SNAPSHOT_EVERY == 0 else "changed"
        earlier = self._rows(before=number) if kind == "all" else None
        if earlier is not None:
            rows = rows.checkpoint()
            rows = rows.unionByName(self._newest(earlier).join(rows.select(*self.key), self.key, "left_anti"))
        rows.write.mode("overwrite").parquet(f"{self.path}/{number:06d}-{kind}")
