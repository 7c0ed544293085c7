"""Language identification with a string kernel.

The blended-spectrum presence kernel of two texts is the number of character
n-grams (all lengths up to three) that both have, divided by the geometric mean
of their own numbers.  Some training texts serve as landmarks (Nystroem), which
turn the kernel into plain features; kernel ridge regression then fits one
function for each language against the rest, and texts are scored in batches by
matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LENGTHS = 3
# n-grams are hashed into so many places.
PLACES = 1 << 14
# Expected number of training texts of each language (all, where there are
# fewer), and landmarks among all of them.
SAMPLE = 500
LANDMARKS = 160
RIDGE = 1e-2
BATCH = 256


def _grams(text: str) -> np.ndarray:
    """The places of the text's n-grams; letters in lower case."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    found, run = np.zeros(PLACES, bool), np.zeros(len(codes), np.uint32)
    for n in range(min(LENGTHS, len(codes))):
        run = (run[: len(codes) - n] + codes[n:] + np.uint32(1)) * np.uint32(0x9E3779B1)
        run ^= run >> np.uint32(15)
        found[run & np.uint32(PLACES - 1)] = True
    return found


def _has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def _kernel(texts: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    texts, landmarks = texts.astype(np.float32), landmarks.astype(np.float32)
    size = np.sqrt(np.outer(texts.sum(axis=1), landmarks.sum(axis=1)))
    return (texts @ landmarks.T) / np.maximum(size, 1)


def fit(grams: np.ndarray, langs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(landmarks, weights, languages): the score of each language is the
    kernel with the landmarks times the weights."""
    names, own = np.unique(langs, return_inverse=True)
    # Landmarks in turn from every language.
    turn = np.zeros(len(own), np.int64)
    for k in range(len(names)):
        turn[own == k] = np.arange((own == k).sum())
    landmarks = grams[np.lexsort((own, turn))[:LANDMARKS]]
    values, vectors = np.linalg.eigh(_kernel(landmarks, landmarks).astype(np.float64))
    good = values > 1e-6
    root = vectors[:, good] / np.sqrt(values[good])
    features = _kernel(grams, landmarks) @ root
    # Every language weighs the same, however many texts it has.
    weight = 1 / np.bincount(own)[own]
    scaled = features.T * weight
    target = own[:, None] == np.arange(len(names))[None, :]
    ridge = RIDGE * np.eye(features.shape[1])
    return landmarks, root @ np.linalg.solve(scaled @ features + ridge, scaled @ target), names


def identify_languages(docs: DataFrame, learn: Column) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs``.

    Learns from the text and lang of rows where ``learn`` holds and lang isn't
    null, about SAMPLE of each language, drawn by doc_id.  Whole texts are read.  ``score`` is
    the winning function's value, held between 0 and 1.  A text that is null or
    has no letter is `und` with score 0, and so is every text if there is
    nothing to learn from; ties go to the first language by name.
    """

    def present(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"lang": frame["lang"], "grams": [np.packbits(_grams(t)).tobytes() for t in frame["text"]]})

    known = docs.where(learn & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    # One row per language, so it can be sent to every task.
    many = F.broadcast(known.groupBy("lang").agg(F.count("*").alias("many")))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    chosen = known.select("doc_id", "text", "lang").join(many, "lang").where(drawn * F.col("many") < SAMPLE)
    sample = chosen.select("text", "lang").mapInPandas(present, "lang string, grams binary").toPandas()
    sample = sample.sort_values(["lang", "grams"])
    if len(sample):
        grams = np.unpackbits(np.stack([np.frombuffer(g, np.uint8) for g in sample["grams"]]), axis=1).astype(bool)
        landmarks, weights, names = fit(grams, sample["lang"].to_numpy(str))
    else:
        landmarks, weights, names = np.zeros((1, PLACES), bool), np.zeros((1, 1)), np.array(["und"])

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for low in range(0, len(frame), BATCH):
                part = frame.iloc[low : low + BATCH]
                told = np.array([_has_letter(t) for t in part["text"]])
                values = _kernel(np.stack([_grams(t or "") for t in part["text"]]), landmarks) @ weights
                best = values.argmax(axis=1)
                top = np.where(told, np.clip(values.max(axis=1), 0, 1), 0.0)
                yield pd.DataFrame({"doc_id": part["doc_id"], "lang_pred": np.where(told, names[best], "und"), "score": top})

    return docs.select("doc_id", "text").mapInPandas(score, "doc_id long, lang_pred string, score double")
