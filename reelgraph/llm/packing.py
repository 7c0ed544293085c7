"""Training sequences packed from documents that retrieve each other.

Documents are ordered by their rarest terms, and the order is cut into shards of
about equal size, so that documents with rare terms in common meet, whatever the
size of the corpus; a group too large for one shard is cut where its next terms
differ.  Each shard has an inverted index of its own, with the document frequencies
and the mean length of the whole corpus.  A sequence starts with one document and takes in the unused documents that BM25
ranks highest for it, until the window is full; the last one is cut there, and
its rest starts the next sequence.  So only the last sequence of a shard needs
padding.
"""

from __future__ import annotations

import base64
import uuid
from bisect import bisect_right
from collections.abc import Callable, Iterator, Mapping
from types import MappingProxyType

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgraph.session import work_path

WINDOW = 2048
SHARD_BYTES = 8_000_000
# Rare terms by which documents are ordered, and documents a shard that are
# looked at to cut the order.
RARE, LOOKED_AT = 8, 64
K1, B = 1.2, 0.75
# How byte-level BPE vocabularies split a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def encoder(path: str, added: Mapping[str, int]) -> Callable[[str], np.ndarray]:
    """Encodes with a byte-level BPE vocabulary, given as a file of ranks (a
    base64 token and its id on each line).  ``added`` are the tokens that stand for
    themselves wherever a text has them."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    model = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=dict(added))
    return lambda text: np.array(model.encode(text, allowed_special="all"), np.uint32)


def _vocabulary(path: str) -> int:
    """One more than the highest id in a file of ranks."""
    with open(path, "rb") as lines:
        return max((int(line.split()[1]) for line in lines), default=0) + 1


def _held(encoded: DataFrame, kind: str, size: int) -> tuple[np.ndarray, int, int]:
    """How many documents hold each term, the documents and their tokens."""
    parts = 16
    cells = -(-(size + 2) // parts) * parts

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(cells, np.int64)
        for frame in frames:
            for ids in frame["ids"]:
                ids = np.frombuffer(ids, kind)
                total[np.unique(ids)] += 1
                total[size : size + 2] += 1, len(ids)
        yield pd.DataFrame({"part": range(parts), "counts": [x.tobytes() for x in np.split(total, parts)]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(x, np.int64) for x in rows["counts"])
        return pd.DataFrame({"part": rows["part"].iloc[:1], "counts": [total.tobytes()]})

    rows = encoded.select("ids").mapInPandas(count, "part int, counts binary").groupBy("part")
    rows = rows.applyInPandas(add, "part int, counts binary").toPandas().sort_values("part")
    total = np.frombuffer(b"".join(rows["counts"]), np.int64) if len(rows) else np.zeros(cells, np.int64)
    return total[:size], int(total[size]), int(total[size + 1])


def _places(ids: pd.Series, ties: pd.Series, kind: str, order: np.ndarray) -> list[bytes]:
    """Where documents stand in the order of the corpus: by their rarest terms, as
    places in ``order``, then by ``ties``."""
    return [
        np.unique(order[np.frombuffer(x, kind)])[:RARE].astype(">u4").tobytes().ljust(4 * RARE, b"\xff") + int(tie).to_bytes(8, "big", signed=True)
        for x, tie in zip(ids, ties)
    ]


def _cuts(places: list[bytes], sizes: list[int], shards: int) -> list[bytes]:
    """The first places of all shards but the first, for shards of equal size."""
    by_place = sorted(zip(places, sizes))
    if not by_place:
        return []
    ends = np.cumsum([size for _, size in by_place])
    at = np.searchsorted(ends, ends[-1] * np.arange(1, shards) / shards)
    return [by_place[k][0] for k in at]


class _Index:
    """BM25 over the documents of a shard, with the weights of terms and the mean
    length in the whole corpus.

    A search adds up the scores of all terms of its document.  Those that many
    documents hold have a row of a table each, the others a list."""

    def __init__(self, docs: list[np.ndarray], weight: np.ndarray, mean: float):
        counted = [np.unique(d, return_counts=True) for d in docs]
        sizes = np.array([len(t) for t, _ in counted])
        terms = np.concatenate([t for t, _ in counted])
        owners = np.repeat(np.arange(len(docs)), sizes)
        times = np.concatenate([c for _, c in counted]).astype(np.float64)
        length = np.array([len(d) for d in docs])
        gain = times * (K1 + 1) / (times + K1 * (1 - B + B * length / mean)[owners])
        found, at, held = np.unique(terms, return_inverse=True, return_counts=True)
        scores = gain * weight[found][at]
        common = held > len(docs) / 8
        self.row = np.where(common, np.cumsum(common) - 1, -1)
        self.table = np.zeros((common.sum(), len(docs)), np.float32)
        self.table[self.row[at[common[at]]], owners[common[at]]] = scores[common[at]]
        order = np.argsort(at, kind="stable")
        self.start = np.concatenate(([0], np.cumsum(held)))
        self.owners, self.scores = owners[order], scores[order]
        self.terms = np.split(at, np.cumsum(sizes)[:-1])
        self.free = np.ones(len(docs), bool)

    def neighbours(self, doc: int) -> Iterator[int]:
        """The free documents, best first."""
        terms = self.terms[doc]
        rows = self.row[terms]
        total = self.table[rows[rows >= 0]].sum(axis=0).astype(np.float64)
        spans = [slice(self.start[t], self.start[t + 1]) for t in terms[rows < 0]]
        if spans:
            owners = np.concatenate([self.owners[s] for s in spans])
            total += np.bincount(owners, np.concatenate([self.scores[s] for s in spans]), len(total))
        total[~self.free] = -1
        best = np.argpartition(-total, min(32, len(total) - 1))[:32]
        yield from best[np.lexsort((best, -total[best]))]
        yield from np.argsort(-total, kind="stable")


def _pack(docs: list[np.ndarray], window: int, weight: np.ndarray, mean: float) -> Iterator[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) of every piece."""
    sequence = 0
    rest = []
    for k, doc in enumerate(docs):
        whole = len(doc) // window
        for start in range(0, whole * window, window):
            yield k, start, window, sequence, 0
            sequence += 1
        if len(doc) > whole * window:
            rest.append((k, whole * window))
    if not rest:
        return
    index = _Index([docs[k][start:] for k, start in rest], weight, mean)
    first, used = 0, 0
    seed, done = None, 0
    while True:
        if seed is None:
            while first < len(rest) and not index.free[first]:
                first += 1
            if first == len(rest):
                return
            seed, done = first, 0
            index.free[seed] = False
        near, used, one = index.neighbours(seed), 0, seed
        seed = None
        while one is not None:
            k, start = rest[one]
            length = min(len(docs[k]) - start - done, window - used)
            yield k, start + done, length, sequence, used
            used += length
            if start + done + length < len(docs[k]):
                seed, done = one, done + length
                break
            done = 0
            if used == window:
                break
            one = next((int(x) for x in near if index.free[x]), None)
            if one is not None:
                index.free[one] = False
        sequence += 1


def pack_documents(
    docs: DataFrame, ranks_path: str, added: Mapping[str, int] = MappingProxyType({}), end_id: int = 1, window: int = WINDOW
) -> DataFrame:
    """One row per piece of a document: doc_id, start (its document's ids before
    it), length, ids (little-endian unsigned 32-bit), doc_tokens, sequence_id
    and offset (in the sequence, without gaps).

    Every document is encoded whole and ends with ``end_id``, so a null or
    empty text is that id alone.  Each id lies in exactly one piece, and no
    sequence is longer than ``window``.  ``added`` gives the ids of tokens that the
    file of ranks lacks, such as an end mark.  Further columns are ignored.
    """
    added = dict(added)
    vocabulary = max(_vocabulary(ranks_path), end_id + 1, *(i + 1 for i in added.values()))
    kind = "<u2" if vocabulary <= 1 << 16 else "<u4"

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids = encoder(ranks_path, added)
        for frame in frames:
            frame["ids"] = [np.append(ids(t or ""), np.uint32(end_id)).astype(kind).tobytes() for t in frame.pop("text")]
            yield frame

    spark = docs.sparkSession
    path = work_path(spark, "packing", uuid.uuid4().hex)
    sized = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("tie"), F.coalesce(F.octet_length("text"), F.lit(0)).alias("size"), "text")
    sized.mapInPandas(encode, "doc_id long, tie long, size long, ids binary").write.option("compression", "zstd").parquet(path)
    encoded = spark.read.parquet(path)

    held, count, tokens = _held(encoded, kind, vocabulary)
    weight, mean = np.log1p((count - held + 0.5) / (held + 0.5)), tokens / max(count, 1)
    # Terms that one document holds bring none together, so they come last.
    order = np.empty(vocabulary, np.uint32)
    order[np.lexsort((held, held < 2))] = np.arange(vocabulary)
    shards = (encoded.agg(F.sum("size")).first()[0] or 0) // SHARD_BYTES + 1
    cuts: list[bytes] = []
    if shards > 1:
        place = F.pandas_udf(lambda ids, ties: pd.Series(_places(ids, ties, kind, order)), "binary")
        some = encoded.where(F.pmod("tie", F.lit(max(1, count // (LOOKED_AT * shards)))) == 0)
        seen = some.select(place("ids", "tie").alias("place"), "size").toPandas()
        cuts = _cuts([bytes(x) for x in seen["place"]], list(seen["size"]), shards)
    shard_of = F.pandas_udf(lambda ids, ties: pd.Series([bisect_right(cuts, x) for x in _places(ids, ties, kind, order)], dtype="int64"), "long")

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id")
        ids = [np.frombuffer(x, kind) for x in rows["ids"]]
        names, shard = rows["doc_id"].to_numpy(), int(rows["shard"].iloc[0])
        out = [
            (names[k], start, length, ids[k][start : start + length].astype("<u4").tobytes(), len(ids[k]), (shard << 32) + sequence, offset)
            for k, start, length, sequence, offset in _pack(ids, window, weight, mean)
        ]
        return pd.DataFrame(out, columns=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    return encoded.select("doc_id", "ids", shard_of("ids", "tie").alias("shard")).groupBy("shard").applyInPandas(
        pack, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )
