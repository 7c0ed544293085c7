"""Near-duplicate vectors by a forest of random projection trees.

Every tree splits the space again and again by the projection on a random
direction.  A vector close to a split goes to both sides, so that similar
vectors rarely part, and several trees make up for those that do.  Vectors
are compared only within a leaf.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgraph.llm.components import components, least_reached, spread

TREES = 8
# Mean number of distinct vectors in a leaf before overlap.
LEAF = 256
# Width of the overlap, as a share of the greatest distance of a linked pair
# divided by the root of the dimension (the spread of its projection).
OVERLAP = 0.6
# Distinct vectors that the thresholds are taken from, and the fewest that a
# node needs for a threshold of its own.
SAMPLE = 20_000
FEWEST = 8
# Most vectors on either side of one comparison.
BLOCK = 1024


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _directions(size: int, trees: int, depth: int) -> np.ndarray:
    drawn = np.random.default_rng(size).standard_normal((trees, depth, size))
    return drawn / np.linalg.norm(drawn, axis=2, keepdims=True)


def _grow(sample: np.ndarray, trees: int, depth: int) -> list[dict[int, float]]:
    """Per tree, the median projection at each node; node n has the children
    2n and 2n + 1.  Nodes with few sampled vectors use their level's median,
    which is kept under minus the level."""
    forest = []
    for tree in _directions(sample.shape[1], trees, depth):
        cuts: dict[int, float] = {}
        node = np.ones(len(sample), np.int64)
        for level, direction in enumerate(tree):
            seen = sample @ direction
            cuts[-level] = float(np.median(seen))
            for n in np.unique(node):
                own = seen[node == n]
                if len(own) >= FEWEST:
                    cuts[int(n)] = float(np.median(own))
            cut = np.array([cuts.get(int(n), cuts[-level]) for n in node])
            node = 2 * node + (seen > cut)
        forest.append(cuts)
    return forest


def _leaves(rows: np.ndarray, forest: list[dict[int, float]], depth: int, overlap: float) -> list[np.ndarray]:
    """The leaves of each vector, in ascending order."""
    owners, found = [], []
    for t, (tree, cuts) in enumerate(zip(_directions(rows.shape[1], len(forest), depth), forest)):
        owner, node = np.arange(len(rows)), np.ones(len(rows), np.int64)
        for level, direction in enumerate(tree):
            seen = (rows @ direction)[owner]
            names, at = np.unique(node, return_inverse=True)
            away = seen - np.array([cuts.get(int(n), cuts[-level]) for n in names])[at]
            low, high = away <= overlap, away > -overlap
            owner = np.concatenate((owner[low], owner[high]))
            node = np.concatenate((2 * node[low], 2 * node[high] + 1))
        owners.append(owner)
        found.append(node * len(forest) + t)
    owner, leaf = np.concatenate(owners), np.concatenate(found)
    order = np.lexsort((leaf, owner))
    return np.split(leaf[order], np.flatnonzero(np.diff(owner[order])) + 1)


def _compare(threshold: float):
    """Links between the two blocks of a task (or within its only block).

    A pair that meets in several leaves counts in the first of them.  Returns
    per vector the copies linked here and the smallest vector it is connected
    with here."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        ids, copies = rows["vec"].to_numpy(), rows["copies"].to_numpy()
        unit = _unit(rows["embedding"])
        side, leaf = rows["side"].to_numpy(), int(rows["leaf"].iloc[0])
        left = np.flatnonzero(side == 0)
        right = np.flatnonzero(side == 1) if (side == 1).any() else left
        near = unit[left] @ unit[right].T >= threshold
        a, b = np.nonzero(near)
        a, b = left[a], right[b]
        a, b = a[a != b], b[a != b]
        earlier = [np.asarray(x)[np.asarray(x) < leaf] for x in rows["leaves"]]
        table = np.full((len(ids), max(map(len, earlier), default=0)), -1)
        for i, x in enumerate(earlier):
            table[i, : len(x)] = x
        met = np.zeros(len(a), bool)
        for p in range(table.shape[1]):
            one = table[a, p]
            for q in range(table.shape[1]):
                met |= (one == table[b, q]) & (one >= 0)
        links = np.bincount(a[~met], weights=copies[b[~met]], minlength=len(ids))
        if right is not left:
            links += np.bincount(b[~met], weights=copies[a[~met]], minlength=len(ids))
        order = np.argsort(ids, kind="stable")
        rank = np.argsort(order, kind="stable")
        least = least_reached(rank[a], rank[b], len(ids))[rank]
        out = pd.DataFrame({"a": ids, "b": ids[order[least]], "links": links.astype(np.int64)})
        return out[(out["links"] > 0) | (out["a"] != out["b"])]

    return compare


def near_vectors(vectors: DataFrame, threshold: float = 0.98, trees: int = TREES) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors``
    (vec_id, embedding, label).

    Vectors link when their labels are equal and their cosine is at least
    ``threshold``; a pair is found with high probability, and no pair below
    the threshold is linked.  Vectors that are null, empty or zero, or that
    hold null or non-finite numbers, and those without a label link with
    nothing; neither do vectors of different lengths.  Equal vectors are
    compared once and counted by their number, so a large group of copies
    costs no more than one vector.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), "label")
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    sound = sound & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    valid = rows.where(F.coalesce(sound, F.lit(False)))
    distinct = valid.groupBy("label", "embedding").agg(F.min("vec_id").alias("vec"), F.count("*").alias("copies"))
    distinct = distinct.withColumn("size", F.size("embedding")).checkpoint()
    links = None
    for size, many in distinct.groupBy("size").count().collect():
        own = distinct.where(F.col("size") == size)
        depth = max(1, math.ceil(math.log2(many / LEAF)))
        overlap = OVERLAP * math.sqrt(max(0.0, 2 - 2 * threshold) / size)
        sample = own.orderBy(F.xxhash64("vec")).limit(SAMPLE).select("embedding").toPandas()
        forest = _grow(_unit(sample["embedding"]), trees, depth)

        def deal(frames: Iterator[pd.DataFrame], forest=forest, depth=depth, overlap=overlap) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for low in range(0, len(frame), BLOCK):
                    part = frame.iloc[low : low + BLOCK]
                    yield part.assign(leaves=_leaves(_unit(part["embedding"]), forest, depth, overlap))

        dealt = own.mapInPandas(
            deal, "label long, embedding array<double>, vec long, copies long, size int, leaves array<long>"
        ).checkpoint()
        placed = dealt.select("label", "vec", F.explode("leaves").alias("leaf"))
        blocks = placed.groupBy("label", "leaf").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
        placed = placed.join(blocks.checkpoint(), ["label", "leaf"]).withColumn("own", spread(F.col("vec"), F.col("blocks")))
        # Each block meets itself and every other block of its leaf once.
        others = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
        placed = placed.select("label", "leaf", "vec", "own", F.explode(others).alias("other")).select(
            "label", "leaf", "vec",
            F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
            F.when(F.col("own") > F.col("other"), 1).otherwise(0).alias("side"),
        )
        pairs = placed.join(dealt.select("vec", "embedding", "copies", "leaves"), "vec")
        found = pairs.groupBy("label", "leaf", "low", "high").applyInPandas(
            _compare(threshold), "a long, b long, links long"
        ).checkpoint()
        links = found if links is None else links.union(found)
    if links is None:
        return rows.select(
            "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept")
        )
    counts = links.groupBy("a").agg(F.sum("links").alias("links")).withColumnRenamed("a", "vec")
    groups = components(links.select("a", "b")).withColumnRenamed("node", "vec")
    result = distinct.join(counts, "vec", "left").join(groups, "vec", "left").select(
        "label", "embedding",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "vec").alias("component_id"),
    ).checkpoint()
    return rows.join(result, ["label", "embedding"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )
