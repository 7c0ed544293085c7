"""The blocked top-k scorer against a dense numpy computation."""

from __future__ import annotations

import numpy as np
import pytest

from reelgraph.operators.similarity import _bar, _Best, blocked_top_k


def _rows(mat, keys, feature_names):
    out = []
    for i, k in enumerate(keys):
        for j, f in enumerate(feature_names):
            if mat[i, j] != 0:
                out.append((k, f, float(mat[i, j])))
    return out


def _expected(score, valid, lkeys, rkeys, k):
    res = set()
    for i, lk in enumerate(lkeys):
        cand = [(-round(score[i, j], 9), rkeys[j], score[i, j]) for j in range(len(rkeys)) if valid[i, j]]
        cand.sort()
        for c in cand[: (len(cand) if k is None else k)]:
            res.add((lk, c[1], round(c[2], 9)))
    return res


def _df(spark, rows, key_type="string"):
    return spark.createDataFrame(rows, f"key {key_type}, feature string, value double")


@pytest.mark.parametrize("metric", ["dot", "cosine", "euclidean"])
@pytest.mark.parametrize("per_block", [3, 1000])
def test_matches_dense(spark, metric, per_block):
    rng = np.random.default_rng(7)
    nl, nr, nf = 9, 14, 6
    left = (rng.random((nl, nf)) < 0.5) * rng.integers(1, 4, (nl, nf))
    right = (rng.random((nr, nf)) < 0.5) * rng.integers(1, 4, (nr, nf))
    right[:, 0] = 1  # a feature every right row has: the hot path
    left[0, :] = 0  # a zero vector
    lkeys = [f"u{i:02d}" for i in range(nl)]
    rkeys = [f"u{i:02d}" for i in range(nr)]
    feats = [f"f{j}" for j in range(nf)]
    dots = left @ right.T
    if metric == "dot":
        score = dots.astype(float)
        valid = score > 0
    elif metric == "cosine":
        den = np.linalg.norm(left, axis=1)[:, None] * np.linalg.norm(right, axis=1)[None, :]
        score = np.divide(dots, den, out=np.zeros(dots.shape), where=den > 0)
        valid = score > 0
    else:
        d = np.sqrt(((left[:, None, :] - right[None, :, :]) ** 2).sum(axis=2))
        score = 1 / (1 + d)
        valid = np.ones_like(score, dtype=bool)
    for i, lk in enumerate(lkeys):
        for j, rk in enumerate(rkeys):
            if lk == rk:
                valid[i, j] = False
    got = blocked_top_k(
        _df(spark, _rows(left, lkeys, feats)),
        _df(spark, _rows(right, rkeys, feats)),
        3,
        metric=metric,
        exclude_self=True,
        min_score=0.0 if metric != "euclidean" else None,
        keys_per_block=per_block,
    ).collect()
    actual = {(r.lkey, r.rkey, round(r.score, 9)) for r in got}
    if metric == "euclidean":
        # A zero left vector still has distances; keep the rows with any feature.
        present = {lk for i, lk in enumerate(lkeys) if left[i].any()}
        actual = {t for t in actual if t[0] in present}
        exp = {t for t in _expected(score, valid, lkeys, rkeys, 3) if t[0] in present}
    else:
        exp = _expected(score, valid, lkeys, rkeys, 3)
    assert actual == exp


def test_ties_break_by_right_key_and_extra_widens(spark):
    left = [("a", "x", 1.0)]
    right = [(k, "x", 1.0) for k in ("r5", "r1", "r3", "r2", "r4")]
    got = blocked_top_k(_df(spark, left), _df(spark, right), 2, keys_per_block=2).collect()
    assert sorted(r.rkey for r in got) == ["r1", "r2"]
    extra = spark.createDataFrame([("a", 2)], "key string, extra long")
    got = blocked_top_k(_df(spark, left), _df(spark, right), 2, left_extra=extra, keys_per_block=2).collect()
    assert sorted(r.rkey for r in got) == ["r1", "r2", "r3", "r4"]


def test_all_pairs_and_groups(spark):
    left = [(1, "x", 1.0), (2, "x", 1.0), (3, "y", 2.0)]
    right = [(1, "x", 1.0), (2, "x", 3.0), (3, "y", 1.0), (4, "y", 1.0)]
    l = spark.createDataFrame(left, "key long, feature string, value double")
    r = spark.createDataFrame(right, "key long, feature string, value double")
    got = {(x.lkey, x.rkey, x.score) for x in blocked_top_k(l, r, None, exclude_self=True).collect()}
    assert got == {(1, 2, 3.0), (2, 1, 1.0), (3, 4, 2.0)}
    lg = l.withColumn("g", (l.key % 2).cast("int"))
    rg = r.withColumn("g", (r.key % 2).cast("int"))
    got = {(x.lkey, x.rkey) for x in blocked_top_k(lg, rg, None, group="g").collect()}
    # Only keys of the same parity meet.
    assert got == {(1, 1), (2, 2), (3, 3)}


def test_clip_bounds_scores(spark):
    l = spark.createDataFrame([("u", "x", 10.0)], "key string, feature string, value double")
    r = spark.createDataFrame([("a", "x", 1.0), ("b", "x", 2.0), ("c", "x", 0.01)], "key string, feature string, value double")
    got = blocked_top_k(l, r, 3, min_score=None, clip=(0.5, 5.0)).collect()
    assert {(x.rkey, x.score) for x in got} == {("a", 5.0), ("b", 5.0), ("c", 0.5)}


def test_many_blocks_and_partitions_lose_nothing(spark):
    # Block ids of both sides must meet in the same shuffle partition
    # whatever the number of partitions.
    rng = np.random.default_rng(5)
    n, nf = 300, 12
    mat = (rng.random((n, nf)) < 0.4) * rng.random((n, nf))
    mat[:, 0] = 0.5
    rows = _rows(mat, list(range(n)), [f"f{j}" for j in range(nf)])
    df = spark.createDataFrame(rows, "key long, feature string, value double")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "17")
    try:
        got = blocked_top_k(df, df, 4, exclude_self=True, keys_per_block=23).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    per_key = {}
    for r in got:
        per_key.setdefault(r.lkey, []).append((r.rkey, r.score))
    assert len(per_key) == n and all(len(v) == 4 for v in per_key.values())
    dots = mat @ mat.T
    np.fill_diagonal(dots, -1)
    for key in range(0, n, 37):
        exp = sorted(range(n), key=lambda j: (-round(dots[key, j], 9), j))[:4]
        assert [k for k, _ in sorted(per_key[key], key=lambda t: (-round(t[1], 9), t[0]))] == exp


@pytest.mark.parametrize("k", [3, None])
def test_symmetric_mode_equals_full(spark, k):
    rng = np.random.default_rng(9)
    n, nf = 120, 10
    mat = (rng.random((n, nf)) < 0.3) * rng.random((n, nf))
    mat[:40, 0] = 1.0  # a hot feature
    df = spark.createDataFrame(_rows(mat, list(range(n)), [f"f{j}" for j in range(nf)]), "key long, feature string, value double")
    for metric in ("dot", "cosine"):
        full = blocked_top_k(df, df, k, metric=metric, exclude_self=True, keys_per_block=17).collect()
        half = blocked_top_k(df, df, k, metric=metric, exclude_self=True, keys_per_block=17, symmetric=True).collect()
        a = sorted((r.lkey, r.rkey, round(r.score, 9)) for r in full)
        b = sorted((r.lkey, r.rkey, round(r.score, 9)) for r in half)
        assert a == b


def test_rows_travel_a_few_times_whatever_the_number_of_blocks(spark):
    rng = np.random.default_rng(3)
    df = _df(spark, [(i, f"f{j}", 1.0) for i in range(400) for j in rng.choice(50, 5, replace=False)], "long")
    best = blocked_top_k(df, df, 3, exclude_self=True, keys_per_block=4)
    plan = best._jdf.queryExecution()
    best.collect()
    sent = []

    def walk(node):
        if node.nodeName() == "Exchange":
            sent.append(node.metrics().apply("shuffleRecordsWritten").value())
        for found in ([node.executedPlan()] if node.nodeName() == "AdaptiveSparkPlan" else [node.plan()] if "QueryStage" in node.nodeName() else []):
            walk(found)
        children = node.children()
        for i in range(children.size()):
            walk(children.apply(i))

    walk(plan.executedPlan())
    # With 100 blocks on each side, a row for every entry and block would make 200,000.
    assert 0 < max(sent) <= 10 * 400


def test_best_scores_of_many_blocks_with_ties():
    draw = np.random.default_rng(3)
    score = np.round(draw.random((40, 900)), 2)  # many ties
    k = np.arange(40) % 5 + 1
    best = _Best(40, k, 0.5)
    for first in range(0, 900, 300):
        # Each second block comes as a transposed matrix.
        part = score[:, first : first + 300]
        best.add(np.asfortranarray(part) if first == 300 else np.ascontiguousarray(part), first)
    rows, cols, found = best.all()
    expected = {(r, c) for r in range(40) for c in np.lexsort((np.arange(900), -score[r]))[: k[r]]}
    assert set(zip(rows.tolist(), cols.tolist())) == {(r, int(c)) for r, c in expected} and len(rows) == k.sum()
    assert (found == score[rows, cols]).all()
    # One pass leaves few scores to sort.
    assert np.count_nonzero(score >= _bar(score, np.full(40, 3))[:, None]) < score.size / 20
