"""Document fingerprints from terms of middling document frequency (I-Match).

The terms whose inverse document frequency lies in a band are put into many
random lexicons.  A text's fingerprint has a hash for each lexicon, made of the
sorted distinct terms that the text and the lexicon share; an edit changes only
the hashes of those lexicons that have a term it adds or removes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgraph.llm.words import mix, word_hashes

# Terms are counted in a table of this size.  Terms that clash add their counts;
# with some hundred terms a text, that is far below the band at any corpus size.
COUNTERS = 1 << 20
# Shares of the texts that a term of the band occurs in.
BAND = (0.001, 0.2)
# Each lexicon holds one term in 4**level; so texts of any length share one or
# two terms with some lexicons.  Hashes of more than MOST terms say little.
LEVELS = 7
SEEDS = 16
MOST = 2
_DIGITS = 4
_PART = 1 << 14
BUCKET_BYTES = 8_000_000


def _terms(text: str | None) -> np.ndarray:
    return np.unique(word_hashes(text))


def _count_terms(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = np.zeros(COUNTERS, np.int32)
    for frame in frames:
        for text in frame["text"]:
            np.add.at(counts, np.unique((_terms(text) % np.uint64(COUNTERS)).astype(np.int64)), 1)
    parts = counts.reshape(-1, _PART)
    yield pd.DataFrame({"part": range(len(parts)), "counts": [p.tobytes() for p in parts]})


def _add_counts(rows: pd.DataFrame) -> pd.DataFrame:
    total = np.zeros(_PART, np.int64)
    for counts in rows["counts"]:
        total += np.frombuffer(counts, np.int32)
    return pd.DataFrame({"part": rows["part"].iloc[:1], "counts": [total.tobytes()]})


def term_band(docs: DataFrame, band: tuple[float, float] = BAND) -> np.ndarray:
    """For each counter, whether its terms lie in the band: a table of fixed
    size, counted over all texts."""
    counted = docs.select("text").mapInPandas(_count_terms, "part int, counts binary")
    rows = counted.groupBy("part").applyInPandas(_add_counts, "part int, counts binary").toPandas()
    counts = np.zeros(COUNTERS, np.int64)
    for part, own in zip(rows["part"], rows["counts"]):
        counts[part * _PART : (part + 1) * _PART] = np.frombuffer(own, np.int64)
    total = docs.count()
    return (counts >= band[0] * total) & (counts <= band[1] * total)


def fingerprint(text: str | None, band: np.ndarray) -> np.ndarray:
    """One hash per lexicon, 0 where the text shares none or too many terms.

    A text without terms in the band uses all of its terms."""
    terms = _terms(text)
    inside = terms[band[(terms % np.uint64(len(band))).astype(np.int64)]]
    terms = inside if len(inside) else terms
    if not len(terms):
        return np.zeros(LEVELS * SEEDS, np.uint64)
    drawn = mix(terms[None, :] + np.arange(1, SEEDS + 1, dtype=np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15))
    value = mix(drawn)
    hashes = []
    for level in range(LEVELS):
        held = drawn < np.uint64(2 ** (64 - 2 * level) - 1)
        few = held.sum(axis=1)
        hashes.append(np.where((few > 0) & (few <= MOST), mix((value * held).sum(axis=1, dtype=np.uint64)) | np.uint64(1), np.uint64(0)))
    return np.concatenate(hashes) >> np.uint64(64 - 4 * _DIGITS)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal hashes among the lexicons that say something of a or b."""
    told = (a > 0) | (b > 0)
    return float((a == b)[told].mean()) if told.any() else 1.0


def _text(hashes: np.ndarray) -> str:
    return "".join(f"{int(x):0{_DIGITS}x}" for x in hashes)


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint) of every text; null counts as empty."""
    band = term_band(docs)

    def make(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"], "fingerprint": [_text(fingerprint(t, band)) for t in frame["text"]]})

    return docs.select("doc_id", "text").mapInPandas(make, "doc_id long, fingerprint string")


def edit_resistance(docs: DataFrame) -> DataFrame:
    """How far each text's fingerprint survives an edit, and how far it tells
    the text from another one.

    The edited text has its last third (rounded down, in code points) replaced
    by as many of the first code points of the next text, by descending doc_id;
    the last text is followed by the first.  Texts are dealt into ranges of
    ids, and each range also gets the text that follows it, so every text is
    moved once and no task sees more than a range.  Null counts as empty, and
    rows without a doc_id are left out.  Returns doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited and near_next.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    band = term_band(docs)
    size, last = docs.agg(F.sum(F.octet_length("text")), F.max("doc_id")).first()
    steps = int(size or 0) // BUCKET_BYTES + 1
    inner = docs.approxQuantile("doc_id", [k / steps for k in range(1, steps)], 0.1 / steps) if steps > 1 else []
    # The ids that end each range; all of them exist.
    ends = np.unique(np.array([*inner, *([] if last is None else [last])], np.int64))

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            part = np.searchsorted(ends, frame["doc_id"].to_numpy())
            frame = frame.assign(part=part, follows=False)
            follows = frame[ends[part] == frame["doc_id"]]
            yield frame
            yield follows.assign(part=(follows["part"] + 1) % len(ends), follows=True)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["follows", "doc_id"], ascending=[True, False])
        texts = [t or "" for t in rows["text"]]
        prints = [fingerprint(t, band) for t in texts]
        out = []
        for k, doc_id in enumerate(rows["doc_id"].to_numpy()[:-1]):
            text, cut = texts[k], len(texts[k]) // 3
            edited = text[: len(text) - cut] + texts[k + 1][:cut]
            other = fingerprint(edited, band)
            out.append((
                doc_id, len(text), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
                _text(prints[k]), _text(other), likeness(prints[k], other), likeness(prints[k], prints[k + 1]),
            ))
        return pd.DataFrame(out, columns=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    dealt = docs.mapInPandas(deal, "doc_id long, text string, part long, follows boolean")
    return dealt.groupBy("part").applyInPandas(
        compare,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )
