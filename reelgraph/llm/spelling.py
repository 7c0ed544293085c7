"""Groups the spelling variants of a corpus: each word is led back to a far more
frequent word that differs from it by a single character.

Near words are found by blocked Gram matrices.  The product of two blocks of letter
counts gives the squared distance of every pair of words; one replaced letter makes it
two at most, one inserted letter makes it one, so only pairs within two, of equal or
adjacent lengths, are compared letter by letter.

The blocks keep the work in proportion to the vocabulary: of two words that differ by
one character, either the first or the last half is equal, so only words that share a
half meet.  Large groups are cut into blocks of a fixed size, which meet in pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A longest run of Latin letters.
LETTERS = r"[A-Za-zÀ-ÿ]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Words in a block.
BLOCK = 256
# A word leads to a near word only if that one is so many times as frequent.
LEAD = 2


def letter_runs(docs: DataFrame, least: int = 1) -> DataFrame:
    """(doc_id, word): every longest run of at least ``least`` Latin letters in ``text``,
    with A-Z lower-cased.  Null texts have none."""
    found = F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit(LETTERS), 0)
    return docs.select("doc_id", F.explode(found).alias("word")).where(F.length("word") >= least)


def _halves(word: Column, size: Column) -> Column:
    """The groups that a word belongs to: the first half of the longer word of a pair,
    and the rest of it, for pairs in which the word is the longer or the shorter one."""
    groups = []
    for longest in (size, size + 1):
        half = F.floor(longest / 2).cast("int")
        groups.append(F.struct(longest.alias("longest"), F.lit(True).alias("start"), F.substring(word, F.lit(1), half).alias("half")))
        rest = longest - half
        groups.append(F.struct(longest.alias("longest"), F.lit(False).alias("start"), F.substring(word, size - rest + 1, rest).alias("half")))
    return F.array(*groups)


def _squared_distances(codes: np.ndarray) -> np.ndarray:
    """Squared distances between the letter counts of all words of a block."""
    letters, place = np.unique(codes, return_inverse=True)
    rows = np.repeat(np.arange(len(codes)), codes.shape[1])
    counts = np.bincount(rows * len(letters) + place.ravel(), minlength=len(codes) * len(letters))
    counts = counts.reshape(len(codes), len(letters)).astype(np.float32)
    if letters[0] == 0:  # what fills up shorter words
        counts[:, 0] = 0
    norms = (counts * counts).sum(axis=1)
    return norms[:, None] + norms[None, :] - 2 * (counts @ counts.T)


def _near_pairs(block: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Places of the pairs in a block that belong to one group and differ by one edit."""
    words = block["word"].to_numpy().astype(str)
    codes = words.view(np.uint32).reshape(len(words), -1)
    size = (codes != 0).sum(axis=1)
    group, side = block["block"].to_numpy(), block["side"].to_numpy()
    met = (group[:, None] == group[None, :]) & (_squared_distances(codes) <= 2.5)
    a, b = np.nonzero(np.triu(met, 1))
    longest = block["longest"].to_numpy()[a]
    # Pairs of two blocks are made of one word from each; a pair of shorter words
    # belongs to another group.
    kept = ((side[a] < 0) | (side[a] != side[b])) & (np.maximum(size[a], size[b]) == longest)
    a, b, longest = a[kept], b[kept], longest[kept]
    a, b = np.where(size[a] >= size[b], a, b), np.where(size[a] >= size[b], b, a)
    same = codes[a] == codes[b]
    first = np.where(same.all(axis=1), same.shape[1], same.argmin(axis=1))
    # Behind the first difference, the rest must agree: in place, or moved by one.
    at = np.arange(codes.shape[1])
    moved = np.zeros_like(same)
    moved[:, 1:] = codes[a][:, 1:] == codes[b][:, :-1]
    rest = np.where((size[a] == size[b])[:, None], same, moved)
    one_edit = (rest | (at[None, :] <= first[:, None])).all(axis=1)
    # Pairs that share both halves are taken from the group of the first half.
    once = block["start"].to_numpy()[a] | (first < longest // 2)
    return a[one_edit & once], b[one_edit & once]


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compares the words of sorted blocks; small ones are taken together."""

    def near(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = _near_pairs(rows)
        left, right = np.concatenate((a, b)), np.concatenate((b, a))
        word, n = rows["word"].to_numpy(), rows["n"].to_numpy()
        return pd.DataFrame({"word": word[left], "other": word[right], "other_n": n[right]})

    held = None
    for batch in batches:
        held = batch if held is None else pd.concat((held, batch), ignore_index=True)
        group = held["block"].to_numpy()
        ends = np.flatnonzero(group[1:] != group[:-1]) + 1
        done = 0
        while len(ends) and ends[-1] - done >= BLOCK:
            end = ends[np.searchsorted(ends, done + BLOCK)]
            yield near(held.iloc[done:end])
            done = end
        held = held.iloc[done:]
    if held is not None and len(held):
        yield near(held)


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, other, other_n): all pairs of words of a vocabulary (word, n), in both
    directions, that differ by one inserted, deleted or replaced character."""
    size = F.length("word")
    rows = vocabulary.select("word", "n", F.explode(_halves(F.col("word"), size)).alias("group")).select("word", "n", "group.*")
    key = ["longest", "start", "half"]
    sizes = rows.groupBy(*key).agg(
        F.count("*").alias("members"), F.max(F.length("word")).alias("size")).where("members > 1 and size = longest")
    rows = rows.join(sizes.select(*key, F.ceil(F.col("members") / BLOCK).alias("parts")), key)
    # In a group of several blocks, each block meets itself and every other one.
    own = F.pmod(F.xxhash64("word"), F.col("parts"))
    rows = rows.withColumn("own", own).withColumn("met", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
    blocks = rows.select(
        "word", "n", F.col("longest").cast("int").alias("longest"), "start",
        F.when(F.col("own") == F.col("met"), -1).when(F.col("own") < F.col("met"), 0).otherwise(1).alias("side"),
        F.xxhash64(*key, F.least("own", "met"), F.greatest("own", "met")).alias("block"),
    )
    sorted_ = blocks.repartition("block").sortWithinPartitions("block")
    return sorted_.mapInPandas(_compare, "word string, other string, other_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for words with a form: the end of the chain of forms.  Each step
    at least doubles the frequency, so chains are short; every pass doubles the steps."""
    reached = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = reached.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        reached = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return reached


def spelling_forms(words: DataFrame, least_letters: int = 5, least_times: int = 3) -> DataFrame:
    """The words of a corpus with their likely right spelling.

    ``words`` has one row per occurrence (``word``; further columns are ignored, null
    words too).  Words with fewer than ``least_letters`` characters or ``least_times``
    occurrences are left out.  Returns per word: ``n`` occurrences; ``n_near``, how many
    other words differ by one character; ``form``, the most frequent of them (the first
    in code-point order among equals) if it is at least twice as frequent, else null;
    ``form_n``, its occurrences; ``root``, the last word reached by following forms.
    An empty corpus has no words.
    """
    vocabulary = words.where(F.length("word") >= least_letters).groupBy("word").agg(
        F.count("*").alias("n")).where(F.col("n") >= least_times).checkpoint()
    # The least (-n, word) is the most frequent word.
    best = near_words(vocabulary).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("minus"), "other")).alias("best"))
    leads = -F.col("best.minus") >= LEAD * F.col("n")
    known = vocabulary.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(leads, F.col("best.other")).alias("form"), F.when(leads, -F.col("best.minus")).alias("form_n"),
    ).checkpoint()
    roots = _roots(known.where("form is not null"))
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
