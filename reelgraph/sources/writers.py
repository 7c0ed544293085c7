"""Table sinks.

Every job that produces a table writes it whole as Parquet and reads it
back, which both publishes the result and cuts the lineage: a lost
executor re-reads the written files instead of recomputing the plan.
Writes replace their target (``overwrite``), so a rerun after a failure
leaves exactly one copy of the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` (replacing it) and return the written table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def write_json_report(df: DataFrame, path: str) -> DataFrame:
    """Write a small report table as JSON lines and read it back."""
    df.coalesce(1).write.mode("overwrite").json(path)
    return df.sparkSession.read.schema(df.schema).json(path)
