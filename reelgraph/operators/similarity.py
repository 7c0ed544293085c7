"""Blocked all-pairs scoring: the best ``k`` right rows for every left row.

Several recommenders need, for each row of one table, the most similar
rows of another: users against users, seeds against catalog movies,
taste profiles against term vectors.  A self-join on the shared feature
(term, movie, user) would emit every pair inside a feature group; one hot
feature (a blockbuster seen by a third of all users, a word in every
overview) turns that into a quadratic shuffle.

Instead, both sides are dealt by key into a few parts, and each pair of
parts is one group of a cogrouped ``applyInPandas``.  A vector travels as
one row with the arrays of its features and values, once per part of the
other side; as parts are large, that is a few times, however many keys
there are.  The task compares its parts block by block: it accumulates dot
products in one dense block matrix with numpy (hot features by a dense
matrix product, the rest by scattering the few pairs they make), turns dots
into the requested score and keeps the best ``k`` per key, against which
the next block has to compete.  Only those leave the task; a window merges
them across parts.  Memory is bounded by the sizes of parts and blocks,
whatever the skew of the features.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelgraph.functions.ranking import top_n_per_group
from reelgraph.session import brief_shuffles

# The block scorer runs in Python workers.  Its functions travel with the
# task (pickled by value), so executors need numpy and pandas but not this
# package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Scores are compared after rounding to this many decimals, so the
# summation order inside a block cannot flip a tie.
SCORE_DIGITS = 9
_SCALE = 10.0**SCORE_DIGITS

# Largest number of (left, right) pairs a sparse scatter handles at once.
_PAIR_CHUNK = 4_000_000

# Each side has up to this many parts for parallel work, and more only where a part
# would exceed so many entries.
_PARTS = 6
_PART_ENTRIES = 3_000_000


def _round_key(x: np.ndarray) -> np.ndarray:
    """Half-up rounding to SCORE_DIGITS decimals, as Spark's ``round``."""
    return np.floor(x * _SCALE + 0.5) / _SCALE


class _Vectors:
    """The sparse vectors of a part, sorted by key."""

    def __init__(self, rows: pd.DataFrame):
        rows = rows.sort_values("key")
        self.keys = rows["key"].to_numpy()
        self.ends = np.concatenate(([0], np.cumsum([len(x) for x in rows["features"]])))
        self.features = np.concatenate(list(rows["features"]))
        self.values = np.concatenate(list(rows["values"])).astype(np.float64)
        self.k = rows["k"].to_numpy(np.int64) if "k" in rows else None

    def block(self, first: int, size: int) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
        """Number of keys from ``first`` on, and each entry's key (from 0), feature and value."""
        ends = self.ends[first : first + size + 1]
        part = slice(ends[0], ends[-1])
        return len(ends) - 1, np.repeat(np.arange(len(ends) - 1), np.diff(ends)), self.features[part], self.values[part]


def _dense(n: int, at: np.ndarray, column: np.ndarray, values: np.ndarray, width: int) -> np.ndarray:
    return np.bincount(at * width + column, weights=values, minlength=n * width).reshape(n, width)


def _norms(n: int, at: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.sqrt(np.bincount(at, weights=values * values, minlength=n))


def block_dots(left: tuple, right: tuple, nf: int) -> np.ndarray:
    """Dense dot products between two blocks of sparse vectors, whose features are
    numbered below ``nf``.

    A feature whose pairs would fill more than 1/256 of the block goes through a dense
    matrix product; the others scatter their pairs with ``bincount``."""
    (nl, li, lf, lval), (nr, ri, rf, rval) = left, right
    lcnt = np.bincount(lf, minlength=nf)
    rcnt = np.bincount(rf, minlength=nf)
    hot = lcnt * rcnt * 256 > nl * nr
    dots = np.zeros(nl * nr)

    if hot.any():
        place, h = np.cumsum(hot) - 1, int(hot.sum())
        ml, mr = hot[lf], hot[rf]
        dots += (_dense(nl, li[ml], place[lf[ml]], lval[ml], h) @ _dense(nr, ri[mr], place[rf[mr]], rval[mr], h).T).ravel()

    ml, mr = ~hot[lf] & (rcnt[lf] > 0), ~hot[rf] & (lcnt[rf] > 0)
    if ml.any() and mr.any():
        order = np.argsort(rf[mr], kind="stable")
        rf_s, ri_s, rv_s = rf[mr][order], ri[mr][order], rval[mr][order]
        lf_l, li_l, lv_l = lf[ml], li[ml], lval[ml]
        rstart = np.searchsorted(rf_s, lf_l)
        reps = rcnt[lf_l]
        ends = np.cumsum(reps)
        lo = 0
        while lo < len(lf_l):
            base = ends[lo - 1] if lo else 0
            hi = int(np.searchsorted(ends, base + _PAIR_CHUNK, side="right"))
            hi = max(hi, lo + 1)
            n = reps[lo:hi]
            ridx = np.arange(int(n.sum())) + np.repeat(rstart[lo:hi] - np.cumsum(n) + n, n)
            flat = np.repeat(li_l[lo:hi] * nr, n) + ri_s[ridx]
            dots += np.bincount(flat, weights=np.repeat(lv_l[lo:hi], n) * rv_s[ridx], minlength=nl * nr)
            lo = hi
    return dots.reshape(nl, nr)


def _distances(left: tuple, right: tuple, nf: int, k: np.ndarray | None, floor: np.ndarray) -> np.ndarray:
    """Euclidean distances, exact for all pairs that can be among the best ``k`` of their
    row with a score above ``floor``, and infinite for the others.

    Those pairs are found by a matrix product, whose error is small beside ``slack``."""
    a, b = (_dense(n, at, feature, value, nf) for n, at, feature, value in (left, right))
    sizes = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1)
    rough, slack = sizes - 2 * (a @ b.T), 1e-12 * sizes
    with np.errstate(divide="ignore"):
        most = np.where(floor > 0, 1 / np.maximum(floor, 0) - 1, np.inf)
    if k is not None and np.isinf(most).any():
        last = min(int(k.max()), b.shape[0] - 1)  # one more, as a key itself may be left out
        most = np.minimum(most, np.sqrt(np.maximum(np.partition(rough + slack, last, axis=1)[:, last], 0)))
    # Scores that are equal after rounding compete by key.
    most = most + 2 / _SCALE * (1 + most) ** 2
    rows, cols = np.nonzero(rough - slack <= (most * most)[:, None])
    out = np.full(rough.shape, np.inf)
    for s in range(0, len(rows), _PAIR_CHUNK // 8):
        r, c = rows[s : s + _PAIR_CHUNK // 8], cols[s : s + _PAIR_CHUNK // 8]
        out[r, c] = np.sqrt(((a[r] - b[c]) ** 2).sum(axis=1))
    return out


def _bar(score: np.ndarray, k: np.ndarray) -> np.ndarray:
    """For each row a bar that its best ``k`` scores reach, found in one pass: the k-th best
    of the maxima of short runs of columns.  Some further scores reach it too."""
    nl, nr = score.shape
    width = max(1, nr // (4 * int(k.max()) + 1))
    heads = score[:, : nr - nr % width].reshape(nl, -1, width).max(axis=2)
    if k.max() > heads.shape[1]:
        return np.full(nl, -np.inf)
    heads.sort(axis=1)
    bar = heads[np.arange(nl), heads.shape[1] - np.maximum(k, 1)]
    # Scores that are equal after rounding compete by key.
    return np.where(np.isnan(bar), -np.inf, bar - 2 / _SCALE)


def _places(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the true entries, in the order of memory, which is much faster
    for a transposed matrix."""
    if chosen.flags.c_contiguous:
        return np.divmod(np.flatnonzero(chosen), chosen.shape[1])
    return np.divmod(np.flatnonzero(chosen.T), chosen.shape[0])[::-1]


class _Best:
    """The best ``k`` scores above ``least`` of each key of a block (all of them if ``k`` is
    None).  The other side's blocks must come in the order of their keys, as ties go to
    the first."""

    def __init__(self, n: int, k: np.ndarray | None, least: float):
        self.n, self.k, self.least = n, k, least
        self.floor = np.full(n, least)
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]

    def add(self, score: np.ndarray, first: int) -> None:
        """Scores with a block of the other side that begins at place ``first``."""
        valid = score > self.floor[:, None]
        if self.k is not None and np.count_nonzero(valid) > 2 * self.k.sum():
            valid &= score >= _bar(score, self.k)[:, None]
        rows, cols = _places(valid)
        if len(rows):
            self.found.append((rows, cols + first, score[rows, cols]))
            if self.k is not None and sum(len(x[0]) for x in self.found) > 2 * self.k.sum():
                self._cut()

    def _cut(self) -> None:
        rows, cols, score = (np.concatenate(x) for x in zip(*self.found))
        order = np.lexsort((cols, -_round_key(score), rows))
        rows, cols, score = rows[order], cols[order], score[order]
        place, k = np.arange(len(rows)) - np.searchsorted(rows, np.arange(self.n))[rows], self.k[rows]
        kept, last = place < k, place == k - 1
        self.found = [(rows[kept], cols[kept], score[kept])]
        # A later score must be greater after rounding.
        self.floor[rows[last]] = np.maximum(self.least, _round_key(score[last]) + 0.4 / _SCALE)

    def all(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of this side's key in the block and of the other side's key, and score."""
        if self.k is not None:
            self._cut()
        return tuple(np.concatenate(x) for x in zip(*self.found))


def _part_udf(metric: str, k: int | None, exclude_self: bool, min_score: float | None, clip, symmetric: bool, size: int):
    least = -np.inf if min_score is None else min_score

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"lkey": left["key"].iloc[:0], "rkey": right["rkey"].iloc[:0], "score": pd.Series([], dtype="float64")})
        # Two different parts of one table also answer for the right part's keys.
        mirrored = symmetric and left["lb"].iloc[0] != left["rb"].iloc[0]
        a, b = _Vectors(left), _Vectors(right.set_axis(left.columns, axis=1))
        names, numbers = np.unique(np.concatenate([a.features, b.features]), return_inverse=True)
        a.features, b.features = np.split(numbers, [len(a.features)])

        def scores(one: tuple, other: tuple, best: _Best) -> np.ndarray:
            if metric == "euclidean":
                screened = (None, np.full(one[0], -np.inf)) if mirrored else (best.k, best.floor)
                distance = _distances(one, other, len(names), *screened)
                return np.where(np.isinf(distance), -np.inf, 1 / (1 + distance))
            dots = block_dots(one, other, len(names))
            if metric == "cosine":
                norms = _norms(one[0], one[1], one[3])[:, None] * _norms(other[0], other[1], other[3])
                dots = np.divide(dots, norms, out=np.zeros_like(dots), where=norms > 0)
            return dots if clip is None else np.clip(dots, *clip)

        out = []

        def keep(best: _Best, keys: np.ndarray, others: np.ndarray) -> None:
            rows, cols, score = best.all()
            out.append(pd.DataFrame({"lkey": keys[rows], "rkey": others[cols], "score": score}))

        firsts = range(0, len(b.keys), size)
        mirror = [_Best(min(size, len(b.keys) - j), None if k is None else b.k[j : j + size], least) for j in firsts] if mirrored else []
        for i in range(0, len(a.keys), size):
            one = a.block(i, size)
            best = _Best(one[0], None if k is None else a.k[i : i + size], least)
            for place, j in enumerate(firsts):
                score = scores(one, b.block(j, size), best)
                if exclude_self:
                    _, same, too = np.intersect1d(a.keys[i : i + size], b.keys[j : j + size], assume_unique=True, return_indices=True)
                    score[same, too] = -np.inf
                best.add(score, j)
                if mirrored:
                    mirror[place].add(score.T, i)
            keep(best, a.keys[i : i + size], b.keys)
        for best, j in zip(mirror, firsts):
            keep(best, b.keys[j : j + size], a.keys)
        return pd.concat(out, ignore_index=True)

    return run


def _packed(rows: DataFrame, group: str) -> DataFrame:
    """One row per key with its features, as numbers, and their values."""
    kind = rows.schema["feature"].dataType
    feature = F.col("feature").cast("long") if isinstance(kind, T.IntegralType) else F.xxhash64("feature")
    entry = F.struct(feature.alias("feature"), F.col("value").cast("double").alias("value"))
    packed = rows.groupBy(group, "key").agg(F.collect_list(entry).alias("e"))
    with brief_shuffles(rows.sparkSession):
        return packed.select(group, "key", F.col("e.feature").alias("features"), F.col("e.value").alias("values")).checkpoint()


def blocked_top_k(
    left: DataFrame,
    right: DataFrame,
    k: int | None,
    *,
    metric: str = "dot",
    exclude_self: bool = False,
    min_score: float | None = 0.0,
    left_extra: DataFrame | None = None,
    clip: tuple[float, float] | None = None,
    group: str | None = None,
    symmetric: bool = False,
    keys_per_block: int = 2000,
) -> DataFrame:
    """For every left key, the best ``k`` right keys by a similarity score.

    ``left`` and ``right`` hold sparse vectors as rows ``(key, feature,
    value)``; keys of both sides share a type (bigint or string), as do
    features.  ``metric`` is ``dot``, ``cosine`` (a zero vector scores 0)
    or ``euclidean`` (score ``1 / (1 + distance)``); ``clip`` bounds a dot
    score before ranking.  Only scores strictly above ``min_score`` are
    kept (``None`` keeps all).  ``left_extra`` (``key, extra``) widens the
    cut of chosen left keys by ``extra``, so a caller can remove that many
    rows afterwards and still hold ``k``.  ``k=None`` keeps every valid
    pair.  With ``group`` (a column of both sides) only keys of the same
    group are compared, and each group gets its own number of blocks.
    ``symmetric=True`` says both sides are the same table and the score is
    symmetric: only pairs of parts with left part <= right part are scored,
    and each off-diagonal pair answers for both of its parts, halving the
    work (``left_extra`` is not supported then).

    Returns ``(lkey, rkey, score)``, at most ``k (+ extra)`` rows per left
    key, best first by score rounded to 9 decimals, ties by ``rkey``.
    """
    if symmetric and left_extra is not None:
        raise ValueError("left_extra is not supported with symmetric=True")
    g = group or "_g"
    lsrc, rsrc = (x if group else x.withColumn("_g", F.lit(0)) for x in (left, right))
    lrows = _packed(lsrc, g)
    rrows = lrows if symmetric else _packed(rsrc, g)
    # Parts per group from the numbers of keys and entries on each side.
    parts = F.greatest(
        F.least(F.ceil(F.count("*") / keys_per_block), F.lit(_PARTS)), F.ceil(F.sum(F.size("features")) / _PART_ENTRIES)
    ).cast("int")
    if group is None:
        lbn, rbn = (F.lit(x.agg(parts).first()[0] or 1) for x in (lrows, rrows))
        lrows, rrows = (x.withColumn("lbn", lbn).withColumn("rbn", rbn) for x in (lrows, rrows))
    else:
        sizes = lrows.groupBy(g).agg(parts.alias("lbn")).join(rrows.groupBy(g).agg(parts.alias("rbn")), g)
        lrows, rrows = lrows.join(sizes, g), rrows.join(sizes, g)
    wanted = F.lit(k).cast("long")
    if left_extra is not None:
        lrows = lrows.join(left_extra.select("key", "extra"), "key", "left")
        wanted = wanted + F.coalesce("extra", F.lit(0))
    # Part ids are ints on both sides: the two sides of a cogroup must
    # carry keys of one type to meet in the same shuffle partition.
    own = lambda count: F.pmod(F.xxhash64("key"), F.col(count)).cast("int")
    each = lambda first, last: F.explode(F.sequence(first, last).cast("array<int>"))
    lrows = lrows.withColumn("lb", own("lbn")).select(
        g, "lb", each(F.col("lb") if symmetric else F.lit(0), F.col("rbn") - 1).alias("rb"),
        "key", "features", "values", wanted.alias("k"),
    )
    rrows = rrows.withColumn("rb", own("rbn")).select(
        g, each(F.lit(0), F.col("rb") if symmetric else F.col("lbn") - 1).alias("lb"), "rb",
        F.col("key").alias("rkey"), F.col("features").alias("rfeatures"), F.col("values").alias("rvalues"), F.lit(k).cast("long").alias("rk"),
    )
    schema = T.StructType(
        [
            T.StructField("lkey", left.schema["key"].dataType),
            T.StructField("rkey", right.schema["key"].dataType),
            T.StructField("score", T.DoubleType()),
        ]
    )
    fn = _part_udf(metric, k, exclude_self, min_score, clip, symmetric, keys_per_block)
    cands = lrows.groupBy(g, "lb", "rb").cogroup(rrows.groupBy(g, "lb", "rb")).applyInPandas(fn, schema)
    if k is None:
        return cands
    order = [F.round("score", SCORE_DIGITS).desc(), F.col("rkey").asc()]
    if left_extra is None:
        return top_n_per_group(cands, ["lkey"], order, k).drop("rank")
    extra = left_extra.select(F.col("key").alias("lkey"), F.col("extra").cast("long").alias("_x"))
    ranked = top_n_per_group(cands, ["lkey"], order, None, rank_col="_r").join(extra, "lkey", "left")
    return ranked.where(F.col("_r") <= F.lit(k) + F.coalesce("_x", F.lit(0))).drop("_r", "_x")
