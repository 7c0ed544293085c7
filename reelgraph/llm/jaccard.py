"""Near-duplicate texts: a set-similarity join with a token-group matrix.

Each text is the set of its word shingles.  Similar sets are put into small
groups, and the matrix holds, for each shingle, the groups whose union has
it.  A set is compared with the members of a group only if its overlap with
the group's union is large enough for any member to be similar.

Three exact filters keep the work near the number of truly similar texts:

* most shingles of a corpus occur in one text only, and a set whose shingles
  occur elsewhere in less than the required share can't have a partner;
* equal sets are compared once, as one;
* two similar sets share one of their rarest shingles, so the matrix needs
  only those, and only between sets that aren't connected yet.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelgraph.llm.components import components, least_reached, spread
from reelgraph.llm.words import mix, shingle_set
from reelgraph.session import brief_shuffles

# Shingles that a task sorts at a time; text bytes per bucket of shingles.
BATCH = 2_000_000
BUCKET_BYTES = 2_000_000
# Most sets of a group of likely copies, of a group of the matrix, and of those
# compared with a group in one task.
GROUP = 64
WIDE_GROUP = 512
# Least hashes of a set, each of which puts it into a group of similar sets.
SKETCH = 6
QUERIES = 256
_COLUMNS = 1 << 14
# Bits of the table that tells likely copies from other texts.
BITS = 1 << 26


def _needed(n, percent: int):
    """Smallest overlap of a set of n with any set it is similar to."""
    return -(-n * percent // 100)


def _deal_shingles(width: int, buckets: int):
    """Shingles of a batch of texts by bucket.

    A shingle that several texts of the batch hold is sent once, without a
    text, and counted here; so a frequent one makes a row per batch, not per
    text.  One row per batch holds the texts' ids, sizes and those counts.
    """

    def flush(ids: list[int], sets: list[np.ndarray]) -> pd.DataFrame:
        sizes = np.array([len(s) for s in sets], np.int64)
        shingles = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
        texts = np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(shingles, kind="stable")
        shingles, texts = shingles[order], texts[order]
        first = np.flatnonzero(np.concatenate((np.ones(min(1, len(shingles)), bool), shingles[1:] != shingles[:-1])))
        times = np.diff(np.append(first, len(shingles)))
        known = np.bincount(texts[np.repeat(times > 1, times)], minlength=len(sets))
        owner = np.where(times > 1, len(sets), texts[first])
        shingles = shingles[first]
        bucket = ((shingles >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
        order = np.argsort(bucket * (len(sets) + 1) + owner, kind="stable")
        bucket, shingles, owner = bucket[order], shingles[order], owner[order]
        cut = np.append(0, np.flatnonzero(np.diff(bucket)) + 1)
        batch = int(mix(np.array([ids[0], ids[-1], len(ids)], np.int64).astype(np.uint64)).sum() >> np.uint64(1))
        rows = []
        for i, j in zip(cut, np.append(cut[1:], len(bucket))):
            if i < j:
                held = np.bincount(owner[i:j], minlength=len(sets) + 1)
                kind = np.min_scalar_type(held.max())
                low, high = shingles[i:j].astype(np.uint16), (shingles[i:j] >> np.uint64(16)).astype(np.uint8)
                rows.append((int(bucket[i]), batch, low.tobytes() + high.tobytes(), held.astype(kind).tobytes(), kind.itemsize, None))
        rows.append((batch % buckets, batch, None, None, 0, np.stack((np.array(ids, np.int64), sizes, known)).tobytes()))
        return pd.DataFrame(rows, columns=["bucket", "batch", "shingles", "owners", "width", "texts"])

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, sets, held = [], [], 0
        for frame in frames:
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                ids.append(doc_id)
                sets.append(shingle_set(text, width) if width else np.asarray(text, np.int64).view(np.uint64))
                held += len(sets[-1])
                if held >= BATCH or len(ids) == 65_000:
                    yield flush(ids, sets)
                    ids, sets, held = [], [], 0
        if ids:
            yield flush(ids, sets)

    return deal


def _times(values: np.ndarray) -> np.ndarray:
    _, at, times = np.unique(values, return_inverse=True, return_counts=True)
    return times[at]


def _find_repeated(rows: pd.DataFrame) -> pd.DataFrame:
    """For each batch, which texts share shingles of the bucket with other texts.

    The bucket and 24 more bits stand for a shingle.  As buckets have a fixed
    size, about one in fifty is taken for another, which can only let a text
    through that a later step drops."""
    sent = rows[rows["shingles"].notna()]
    out = [(b, None, t) for b, t in zip(rows["batch"], rows["texts"]) if t is not None]
    held = [np.frombuffer(x, f"u{w}") for x, w in zip(sent["owners"], sent["width"])]
    count = np.array([int(h.sum()) for h in held])
    shingles = [
        np.frombuffer(x, np.uint16, n).astype(np.uint32) + (np.frombuffer(x, np.uint8, offset=2 * n).astype(np.uint32) << 16)
        for x, n in zip(sent["shingles"], count)
    ]
    if shingles:
        at = np.concatenate(shingles)
        again = np.split(_times(at) > 1, np.cumsum(count)[:-1])
        for batch, own, more in zip(sent["batch"], held, again):
            # The last place counts the shingles that the batch holds repeatedly.
            owner = np.repeat(np.arange(len(own)), own)[more]
            owner = owner[owner < len(own) - 1]
            if len(owner):
                out.append((batch, owner.astype(np.uint16).tobytes(), None))
    return pd.DataFrame(out, columns=["batch", "owners", "texts"])


def _count_repeated(rows: pd.DataFrame) -> pd.DataFrame:
    """Per text of a batch: id, size and number of shingles found elsewhere."""
    ids, sizes, known = np.frombuffer(next(t for t in rows["texts"] if t is not None), np.int64).reshape(3, -1)
    for owners in rows["owners"].dropna():
        known = known + np.bincount(np.frombuffer(owners, np.uint16), minlength=len(ids))
    return pd.DataFrame({"doc_id": ids, "n_shingles": sizes, "n_shared": known})


def shared_shingles(docs: DataFrame, width: int = 5) -> DataFrame:
    """(doc_id, n_shingles, n_shared): size of each text's shingle set and how
    many of them other texts have too (at least so many are reported).  With a
    ``width`` of 0, ``text`` holds the sets themselves."""
    size = F.octet_length("text") if width else F.size("text").cast("long") * 6
    buckets = (docs.agg(F.sum(size)).first()[0] or 0) // BUCKET_BYTES + 1
    dealt = docs.select("doc_id", "text").mapInPandas(
        _deal_shingles(width, buckets), "bucket long, batch long, shingles binary, owners binary, width int, texts binary"
    )
    found = dealt.groupBy("bucket").applyInPandas(_find_repeated, "batch long, owners binary, texts binary")
    return found.groupBy("batch").applyInPandas(_count_repeated, "doc_id long, n_shingles long, n_shared long")


def likely(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``docs`` without nearly all that aren't ``wanted``, found without a shuffle, so that a
    join moves few other texts.

    The hashes of the wanted ids set bits of a table of ``BITS`` bits, which is broadcast: 8 MB
    at any number of documents.  The more bits are set, the more others pass."""
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(BITS))
    place = lambda: (F.shiftright(bit, 15).alias("page"), bit.bitwiseAND(F.lit(32767)).alias("bit"))
    pages = wanted.select(*place()).groupBy("page").agg(F.bitmap_construct_agg("bit").alias("bits"))
    found = docs.select("*", *place()).join(F.broadcast(pages), "page")
    byte = F.conv(F.hex(F.substring("bits", (F.shiftright("bit", 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    mask = F.pow(F.lit(2), F.col("bit") % 8).cast("int")
    return found.where(byte.bitwiseAND(mask) != 0).select(docs.columns)


def _sets(width: int):
    def build(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sets = [shingle_set(t, width) for t in frame["text"]]
            marks = [s * np.uint64(2) + np.uint64(1) for s in sets]
            yield pd.DataFrame({
                "doc_id": frame["doc_id"],
                "n": [len(s) for s in sets],
                "same": [mix(s).sum().tobytes() + mix(m).sum().tobytes() for s, m in zip(sets, marks)],
                "least": [[int(mix(s + np.uint64(k)).min() >> np.uint64(1)) for k in range(SKETCH)] for s in sets],
                "shingles": [s.view(np.int64) for s in sets],
            })

    return build


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections, by matrix products over slices of the
    shingles, so that memory doesn't grow with the texts' length."""
    sets = left if left is right else left + right
    values, at = np.unique(np.concatenate(sets), return_inverse=True)
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    total = np.zeros((len(left), len(right)), np.float64)
    order = np.argsort(at, kind="stable")
    at, rows = at[order], rows[order]
    for low in range(0, len(values), _COLUMNS):
        i, j = np.searchsorted(at, (low, low + _COLUMNS))
        held = np.zeros((len(sets), min(_COLUMNS, len(values) - low)), np.float32)
        held[rows[i:j], at[i:j] - low] = 1
        total += held[: len(left)] @ held[len(sets) - len(right) :].T
    return total


def _near(ids: np.ndarray, n: np.ndarray, sets: np.ndarray, asks: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Compares the queries of a task with the group's members, and the members
    with each other where there are no queries; (a, b) with the smallest set
    that each is connected with here."""
    members = queries = np.flatnonzero(~asks)
    if asks.any() and len(members):
        union = np.unique(np.concatenate([sets[i] for i in members]))
        queries = np.flatnonzero(asks)
        at = [np.searchsorted(union, sets[i]) for i in queries]
        bound = [(np.append(union, 0)[p] == sets[i])[p < len(union)].sum() for p, i in zip(at, queries)]
        queries = queries[np.array(bound, np.int64) >= _needed(n[queries], percent)]
    if not len(queries) or not len(members):
        return ids[:0], ids[:0]
    held = [sets[i] for i in members]
    both = _overlaps(held if queries is members else [sets[i] for i in queries], held)
    a, b = np.nonzero(100 * both >= percent * (n[queries][:, None] + n[members][None, :] - both))
    order = np.argsort(ids, kind="stable")
    rank = np.argsort(order, kind="stable")
    root = ids[order[least_reached(rank[queries[a]], rank[members[b]], len(ids))[rank]]]
    return ids[ids != root], root[ids != root]


def _compare(percent: int):
    """Compares the sets of each task; the rows come sorted by task."""

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for frame in chain(frames, [None]):
            if frame is not None:
                rest = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
            if rest is None:
                return
            tasks, ids, n, asks, sets = (rest[c].to_numpy() for c in ("task", "set_id", "n", "asks", "shingles"))
            cuts = [0, *np.flatnonzero(tasks[1:] != tasks[:-1]) + 1]
            if frame is None:
                cuts.append(len(rest))
            found = [_near(ids[i:j], n[i:j], sets[i:j], asks[i:j], percent) for i, j in zip(cuts, cuts[1:]) if j - i > 1]
            if found:
                yield pd.DataFrame({"a": np.concatenate([a for a, _ in found]), "b": np.concatenate([b for _, b in found])})
            rest = rest.iloc[cuts[-1] :]

    return compare


def _linked(tasks: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) within ``tasks`` (task, set_id, asks).  Many small tasks share a
    partition and are read one after the other.  Should two have one hash, they are
    compared as one, which loses nothing."""
    rows = tasks.withColumn("task", F.xxhash64("task")).join(sets.select("set_id", "n", "shingles"), "set_id")
    return rows.repartition("task").sortWithinPartitions("task").mapInPandas(_compare(percent), "a long, b long")


def _connected(docs: DataFrame, percent: int, width: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Stored tables: (doc_id, n_shingles, n_shared) of all texts, the set of each text
    with likely partners (doc_id, set_id), and the component of each linked set."""
    sizes = shared_shingles(docs, width).checkpoint()
    enough = (F.col("n_shingles") > 0) & (F.col("n_shared") * 100 >= F.col("n_shingles") * percent)
    wanted = sizes.where(enough).select("doc_id").distinct()
    # An inner join: Spark would move a semi join before the filter.
    kept = likely(docs, wanted).join(wanted, "doc_id")
    found = kept.mapInPandas(
        _sets(width), "doc_id long, n long, same binary, least array<long>, shingles array<long>"
    ).checkpoint()
    firsts = found.groupBy("same").agg(F.min("doc_id").alias("set_id")).checkpoint()
    members = found.select("doc_id", "same").join(firsts, "same").select("doc_id", "set_id")
    sets = found.join(firsts.select(F.col("set_id").alias("doc_id")), "doc_id", "left_semi")
    # Without their copies, most of these have no shingles in common with others.
    left = shared_shingles(sets.select("doc_id", F.col("shingles").alias("text")), 0).where(enough).select("doc_id")
    sets = sets.join(left, "doc_id", "left_semi").withColumnRenamed("doc_id", "set_id").drop("same").checkpoint()

    # The rarest shingles of each set, of those that several sets have.
    held = sets.select("set_id", F.explode("shingles").alias("shingle"))
    common = held.groupBy("shingle").agg(F.count("*").alias("times")).where("times > 1")
    held = held.join(common, "shingle")
    by_set = Window.partitionBy("set_id")
    placed = held.select(
        "set_id", "shingle", F.count("*").over(by_set).alias("shared"),
        F.row_number().over(by_set.orderBy("times", "shingle")).alias("place"))
    # The sizes join here: the rows above are many, and moved twice.
    spare = F.col("shared") - F.ceil(F.col("n") * percent / 100) + 1
    rare = placed.join(sets.select("set_id", "n"), "set_id").where(F.col("place") <= spare)
    rare = rare.select("set_id", "shingle").checkpoint()
    sets = sets.join(rare.select("set_id").distinct(), "set_id", "left_semi").checkpoint()

    # Similar sets are likely to agree in some of their least hashes.  The parts
    # of a large group have its first set in common, which connects them.
    placed = sets.select("set_id", F.posexplode("least").alias("turn", "least"))
    alike = placed.groupBy("turn", "least").agg(F.count("*").alias("many"), F.min("set_id").alias("pivot"))
    placed = placed.join(alike.where("many > 1").checkpoint(), ["turn", "least"])
    part = spread(F.col("set_id"), F.ceil(F.col("many") / GROUP)).alias("part")
    placed = placed.withColumn("task", F.struct("turn", "least", part))
    shared = placed.select("task", F.col("pivot").alias("set_id")).distinct()
    tasks = placed.select("task", "set_id").union(shared).distinct()
    # Several least hashes often bring the same sets together; one of these groups is enough.
    marks = F.struct(F.count("*"), F.bit_xor(F.xxhash64("set_id")), F.bit_xor(F.xxhash64(F.lit(1), F.col("set_id"))))
    once = tasks.groupBy("task").agg(marks.alias("sets")).groupBy("sets").agg(F.min("task").alias("task"))
    tasks = tasks.join(once.select("task"), "task", "left_semi").withColumn("asks", F.lit(False))
    links = _linked(tasks, sets, percent).checkpoint()
    joined = sets.select("set_id").join(
        components(links).withColumnRenamed("node", "set_id"), "set_id", "left"
    ).withColumn("component", F.coalesce("component", "set_id"))

    # The matrix.  Sets that least hashes connect, similar or not, share groups, so
    # that a large crowd of fairly similar sets has few of them.
    crowds = components(placed.select(F.col("set_id").alias("a"), F.col("pivot").alias("b")))
    joined = joined.join(crowds.toDF("set_id", "crowd"), "set_id", "left").withColumn("crowd", F.coalesce("crowd", "set_id"))
    joined = joined.join(joined.groupBy("crowd").agg(F.count("*").alias("many")).checkpoint(), "crowd")
    group = F.struct("crowd", spread(F.col("set_id"), F.ceil(F.col("many") / WIDE_GROUP)).alias("part"))
    joined = joined.select("set_id", "component", group.alias("group")).checkpoint()
    cells = rare.join(joined, "set_id")
    # A set asks the groups that hold one of its shingles in a later component.
    matrix = cells.groupBy("shingle", "group").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    open_ = matrix.groupBy("shingle").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    open_ = open_.where("low < high").select("shingle").checkpoint()
    asked = cells.join(open_, "shingle", "left_semi").select("shingle", "set_id", "component")
    asked = asked.join(matrix.join(open_, "shingle", "left_semi").select("shingle", "group", "high").withColumnRenamed("group", "asked"), "shingle")
    asked = asked.where("component < high").select("set_id", F.col("asked").alias("group")).distinct().checkpoint()
    busy = asked.groupBy("group").agg(F.ceil(F.count("*") / QUERIES).alias("parts")).checkpoint()
    asked = asked.join(busy, "group")
    queries = asked.select(
        F.struct("group", spread(F.col("set_id"), F.col("parts")).alias("part")).alias("task"), "set_id", F.lit(True).alias("asks")
    )
    opened = joined.select("set_id", "group").join(busy, "group").select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), "group", "set_id"
    )
    opened = opened.select(F.struct("group", "part").alias("task"), "set_id", F.lit(False).alias("asks"))
    links = links.union(_linked(queries.union(opened), sets, percent))
    return sizes, members, components(links)


def similar_texts(docs: DataFrame, percent: int = 75, width: int = 5) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    Two texts link when the Jaccard similarity of their sets of ``width``-word
    shingles is at least ``percent`` hundredths; ``component_id`` is the
    smallest doc_id reachable by links.  Texts that are null or have no word
    have an empty set and link with nothing; rows with a null doc_id are
    left out.  A doc_id is expected once; further columns are ignored.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    with brief_shuffles(docs.sparkSession):
        sizes, members, linked = _connected(docs, percent, width)
    whole = members.join(linked.withColumnRenamed("node", "set_id"), "set_id", "left")
    whole = whole.select("doc_id", F.coalesce("component", "set_id").alias("component_id"))
    return sizes.join(whole, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
