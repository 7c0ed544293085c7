"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A graph of so few links (both ways) is finished in one task.
LAST = 10_000


def _order(round_: int, node: str) -> Column:
    return F.struct(F.xxhash64(F.lit(round_), F.col(node)).alias("place"), F.col(node).alias("id"))


def least_reached(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """For nodes 0 to ``count`` - 1, the smallest one that links a-b lead to."""
    least = np.arange(count)
    while True:
        before = least.copy()
        np.minimum.at(least, a, before[b])
        np.minimum.at(least, b, least[a])
        least = least[least]
        if (least == before).all():
            return least


def _finish(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    links = pd.concat(frames)
    nodes, at = np.unique(links[["a", "b"]].to_numpy().T, return_inverse=True)
    a, b = at.reshape(2, -1)
    yield pd.DataFrame({"a": nodes, "to": nodes[least_reached(a, b, len(nodes))]})


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b).

    ``component`` is the smallest node that can be reached.  In each round
    every node joins the neighbour (or itself) that a fresh random order puts
    first, and the links are drawn anew between those chosen; the graph
    shrinks by a constant factor a round in expectation, whatever its shape.
    Only links and labels are shuffled, a node's neighbours are never
    gathered, and each round is checkpointed.  Once LAST links are left, they
    are finished at once.  Links of a node with itself or with null are ignored.
    """
    ends = links.where("a <> b").select("a", "b")
    ends = ends.union(ends.select("b", "a")).distinct().checkpoint()
    labels = None
    round_ = 0
    while True:
        left = ends.count()
        if 0 < left <= LAST:
            chosen = ends.coalesce(1).mapInPandas(_finish, "a long, to long").checkpoint()
        else:
            chosen = (
                ends.groupBy("a")
                .agg(F.min(_order(round_, "b")).alias("first"))
                .select("a", F.least("first", _order(round_, "a")).getField("id").alias("to"))
                .checkpoint()
            )
        step = chosen.toDF("label", "to")
        labels = chosen.toDF("node", "label") if labels is None else labels.join(step, "label", "left").select(
            "node", F.coalesce("to", "label").alias("label")
        ).checkpoint()
        if left <= LAST:
            break
        a, b = chosen.toDF("a", "ta"), chosen.toDF("b", "tb")
        ends = ends.join(a, "a").join(b, "b").where("ta <> tb").select(F.col("ta").alias("a"), F.col("tb").alias("b"))
        ends = ends.distinct().checkpoint()
        round_ += 1
    if round_ == 0:
        return labels.withColumnRenamed("label", "component")
    least = labels.groupBy("label").agg(F.min("node").alias("component")).checkpoint()
    return labels.join(least, "label").select("node", "component")


def spread(key: Column, groups: Column) -> Column:
    """A part from 0 to ``groups`` - 1 for each key, to split a large group."""
    return F.pmod(F.xxhash64(key), F.greatest(groups.cast("bigint"), F.lit(1)))
