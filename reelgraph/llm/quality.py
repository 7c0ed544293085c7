"""Text quality as a Bradley-Terry ranking learned from preference pairs.

A pair is a text labelled good and one labelled bad.  The score of a text is a
weighted sum of measures of its surface, and the weights make the better text
of each pair likely to win (logistic loss on the difference of the measures).
The threshold is the quantile of the training scores at the share of bad texts.

All labelled texts count.  They are dealt into blocks, within which pairs are drawn so
that each text is in some; every step of the fit adds up the slopes of all blocks.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgraph.llm.words import word_spans

# Labelled texts in a block, and pairs drawn of them.  Of the rarer label, each block has
# at least FEWEST, if need be the same as others.
BLOCK = 20_000
PAIRS = 200_000
FEWEST = 100
PENALTY = 1e-3
STEPS = 30
# The score that the threshold gets on the scale from 0 to 1.
CUT = 0.7

_KINDS = {"Lu": 1, "Ll": 2, "Nd": 3, "Po": 4, "Pd": 4, "Zs": 5, "Cc": 5}


def _kinds() -> np.ndarray:
    """Upper case, lower case, digit, punctuation, space or other (0), for the
    characters of the first plane; letters without case count as lower case."""
    kinds = [_KINDS.get(c, 2 if c[0] == "L" else 0) for c in (unicodedata.category(chr(x)) for x in range(1 << 16))]
    return np.array(kinds, np.uint8)


def _measure(text: str | None, kinds: np.ndarray) -> list[float]:
    """Shares of characters and words by kind, repetition and length."""
    text = text or ""
    codes = np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), (1 << 16) - 1)
    kind = kinds[codes]
    other, upper, lower, digit, mark, _ = np.bincount(kind, minlength=6)
    words, start, end = word_spans(text.encode("utf-8", "surrogatepass"))
    letters, seen, count = max(1, upper + lower), max(1, len(text)), max(1, len(words))
    marks = np.isin(codes, (33, 35, 37, 38, 42)).sum()
    times = np.unique(words, return_counts=True)[1]
    shares = [
        upper / letters, other / seen, digit / seen, mark / seen, marks / count, text.count("|") / count,
        1 - len(times) / count, (words[1:] == words[:-1]).sum() / count, (times.max() if len(times) else 0) / count,
        text.count("\n") / count,
    ]
    rooted = [x**0.5 for x in shares]
    return [*shares, *rooted, min(20.0, (end - start).mean() if len(words) else 0.0) / 10, np.log1p(len(words)) / 10]


def measures(docs: DataFrame) -> DataFrame:
    """(doc_id, measures) for every text; null counts as empty."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kinds = _kinds()
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"], "measures": [_measure(t, kinds) for t in frame["text"]]})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, measures array<double>")


def _gaps(values: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Differences of the measures of good and bad texts, in pairs that hold each text."""
    drawn = np.random.default_rng(1)

    def members(of: np.ndarray) -> np.ndarray:
        return drawn.permutation(np.concatenate([of, drawn.choice(of, max(0, PAIRS - len(of)))]))

    better, worse = members(np.flatnonzero(good)), members(np.flatnonzero(~good))
    return values[np.resize(better, max(len(better), len(worse)))] - values[np.resize(worse, max(len(better), len(worse)))]


def _dealt(known: DataFrame, n_good: int, n_bad: int) -> DataFrame:
    """``known`` with the block of each row; rows of a rare label may be in several."""
    blocks = (n_good + n_bad) // BLOCK + 1
    copies = F.when(F.col("quality") == 1, min(blocks, -(-FEWEST * blocks // n_good))).otherwise(min(blocks, -(-FEWEST * blocks // n_bad)))
    first = F.pmod(F.xxhash64("doc_id"), F.lit(blocks))
    return known.withColumn("block", F.explode(F.sequence(first, first + copies - 1))).withColumn("block", F.col("block") % blocks)


def fit(dealt: DataFrame, width: int) -> np.ndarray:
    """Weights of the measures, by Newton's method."""
    weights = np.zeros(width)

    def slopes(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id")
        gap = _gaps(np.stack(rows["measures"]), rows["quality"].to_numpy() == 1)
        lost = 1 / (1 + np.exp(np.clip(gap @ weights, -500, 500)))
        bend = (gap * (lost * (1 - lost))[:, None]).T @ gap
        return pd.DataFrame({"place": range(width * (width + 1) + 1), "x": [*(gap.T @ lost), *bend.ravel(), len(gap)]})

    for _ in range(STEPS):
        sums = dealt.groupBy("block").applyInPandas(slopes, "place long, x double").groupBy("place").agg(F.sum("x").alias("x"))
        x = sums.toPandas().sort_values("place")["x"].to_numpy()
        slope = PENALTY * weights - x[:width] / x[-1]
        step = np.linalg.solve(x[width:-1].reshape(width, width) / x[-1] + PENALTY * np.eye(width), slope)
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def exact_quantile(rows: DataFrame, share: float) -> float:
    """The quantile of column ``x``, interpolated between its two neighbours.

    Counts by hundredths tell where these are, and only the values there are put in order."""
    bins = rows.groupBy(F.floor(F.col("x") * 100).alias("bin")).agg(F.count("*").alias("n")).toPandas().sort_values("bin")
    upto = bins["n"].cumsum().to_numpy()
    place = (upto[-1] - 1) * share
    low, high = int(np.floor(place)), int(np.ceil(place))
    first, last = np.searchsorted(upto, [low, high], side="right")
    inside = F.floor(F.col("x") * 100).isin([int(b) for b in bins["bin"].iloc[[first, last]]])
    values = rows.where(inside).groupBy("x").agg(F.count("*").alias("n")).toPandas().sort_values("x")
    ends = values["n"].cumsum().to_numpy() + (upto[first - 1] if first else 0)
    a, b = values["x"].to_numpy()[np.searchsorted(ends, [low, high], side="right")]
    return float(a + (b - a) * (place - low))


def rank_quality(docs: DataFrame, labels: DataFrame, learn: Column) -> DataFrame:
    """(doc_id, score, predicted) for every row of ``docs``.

    ``labels`` has doc_id and quality (1 good, 0 bad, null unknown); only rows
    where ``learn`` (a condition on doc_id) holds are learned from, and all of
    them.  ``score`` is from 0 to 1, and ``predicted`` is 1 from CUT on.  Only
    the text decides, so equal texts have equal scores; an empty text is scored
    like any other.  With labels of one kind only, all texts get it.
    """
    measured = measures(docs).checkpoint()
    known = labels.where(F.col("quality").isin(0, 1) & learn).select("doc_id", "quality").join(measured, "doc_id")
    n_good, n_bad = known.agg(F.count_if(F.col("quality") == 1), F.count_if(F.col("quality") == 0)).first()
    if n_good and n_bad:
        dealt = _dealt(known, n_good, n_bad).repartition("block").checkpoint()
        weights = fit(dealt, len(_measure("", _kinds())))
        terms = F.zip_with("measures", F.array(*[F.lit(float(w)) for w in weights]), lambda x, w: x * w)
        total = F.aggregate(terms, F.lit(0.0), lambda a, x: a + x)
        total -= exact_quantile(known.select(total.alias("x")), n_bad / (n_good + n_bad))
        score = 1 / (1 + F.exp(-(total + float(np.log(CUT / (1 - CUT)) + 1e-9))))
    else:
        score = F.lit(CUT + 1e-9 if n_good else 0.0)
    return measured.select("doc_id", score.alias("score")).withColumn("predicted", (F.col("score") >= CUT).cast("int"))
