"""Removal of repeated lines by a deletion-neighbourhood join.

Two lines are copies if they are equal or, from ``near_words`` words on, differ
by one word at most (replaced, added or missing).  Such lines turn equal when
the right word is deleted, so each line's deletion variants are hashed and
equal hashes are joined.  The work stays small because

* equal lines are first joined into one, whose earliest place counts;
* of two lines that differ by one word, either the first or the last half is
  equal, so only lines that share a half get variants, and only by deleting
  words outside that half;
* all lines that become equal by deleting their i-th word are copies of each
  other, as are all variants of a line that equals them: it is enough to
  compare each line with the earliest one under each hash, however many
  lines share it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgraph.session import work_path

NEAR_WORDS = 10


def _stored(rows: DataFrame) -> DataFrame:
    """``rows``, written to the shared folder and read again: for the large
    tables, which take a third of the space of a checkpoint."""
    path = work_path(rows.sparkSession, "lines", uuid.uuid4().hex)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _half_keys(line: Column, words: Column) -> Column:
    """Hashes of the first and last half of a line, for the length at hand and
    for one word less, so that they also meet after a word is lost.  First
    halves have even places in the array; a repeated half is null."""
    whole, less = F.floor(words / 2).cast("int"), F.floor((words - 1) / 2).cast("int")
    keys = []
    for half in (less, F.when(whole > less, whole)):
        for side in (half, -half):
            keys.append(F.when(half.isNotNull(), F.xxhash64(side, F.call_function("substring_index", line, F.lit(" "), side))))
    return F.array(*keys)


def _one_edit(a: Column, b: Column) -> Column:
    """Whether two arrays of words differ by one word at most."""

    def same(x: Column, y: Column) -> Column:
        first = F.array_position(F.zip_with(x, y, lambda p, q: p.eqNullSafe(q)), F.lit(False))
        return F.when(first == 0, F.size(x)).otherwise(first - 1)

    return same(a, b) + same(F.reverse(a), F.reverse(b)) >= F.greatest(F.size(a), F.size(b)) - 1


def repeated_lines(docs: DataFrame, near_words: int = NEAR_WORDS) -> DataFrame:
    """(doc_id, line): the places (from 0) of lines that copy an earlier one.

    Lines are ordered by doc_id and place.  Blank lines never count.
    """
    texts = docs.where("doc_id is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "text"))
    texts = texts.where(F.col("text").rlike(r"\S"))
    key = F.struct(F.xxhash64("text").alias("one"), F.xxhash64(F.lit(1), F.col("text")).alias("two"))
    place = F.struct("doc_id", "line")
    counted = texts.withColumn("words", F.size(F.split("text", " ")))
    lines = _stored(counted.select(place.alias("place"), key.alias("key"), F.when(
        F.col("words") >= near_words, _half_keys(F.col("text"), F.col("words"))).alias("halves")))
    firsts = _stored(lines.groupBy("key").agg(F.min("place").alias("first"), F.count("*").alias("times")))

    # Distinct long lines with half of their words in common with another.
    halves = lines.select(F.col("key.one").alias("one"), F.posexplode("halves").alias("side", "half")).where(
        "half is not null").select("one", "half", (F.col("side") % 2 == 0).alias("start"))
    shared = halves.groupBy("half").agg(F.min("one").alias("low"), F.max("one").alias("high")).where("low < high")
    open_ = halves.join(shared.select("half").checkpoint(), "half", "left_semi").groupBy("one").agg(
        F.max("start").alias("start"), F.max(~F.col("start")).alias("end"))
    open_ = firsts.withColumn("one", F.col("key.one")).join(open_, "one").select("first.*", "start", "end")
    words = texts.join(open_.checkpoint(), ["doc_id", "line"]).select(
        place.alias("first"), F.split("text", " ").alias("words"), "start", "end"
    ).checkpoint()

    # Only words outside a shared half can differ.
    half = F.floor((F.size("words") - 1) / 2).cast("int")
    low = F.when(F.col("end"), 0).otherwise(half)
    high = F.when(F.col("start"), F.size("words") - 1).otherwise(F.size("words") - 1 - half)
    # Each word is packed into eight bytes, so that variants are cut from bytes.
    packed = F.unhex(F.array_join(F.transform("words", lambda w: F.lpad(F.hex(F.xxhash64(w)), 16, "0")), ""))
    packed = words.select("first", packed.alias("packed"), low.alias("low"), high.alias("high"))
    rest = lambda i: F.concat(F.substring("packed", F.lit(1), i * 8), F.substring("packed", i * 8 + 9, F.length("packed")))
    variants = packed.select("first", "low", F.posexplode(F.transform(
        F.sequence("low", "high"), lambda i: F.xxhash64(rest(i)))).alias("at", "hash"))
    whole = packed.select("first", F.lit(-1).alias("at"), F.xxhash64("packed").alias("hash"))
    variants = variants.select("first", (F.col("low") + F.col("at")).alias("at"), "hash").union(whole).checkpoint()
    # Most variants occur once; the rest are few.
    often = variants.groupBy("hash").agg(F.count("*").alias("times")).where("times > 1")
    variants = variants.join(often.select("hash"), "hash", "left_semi").checkpoint()
    by_place = variants.where("at >= 0").groupBy("hash", "at").agg(F.min("first").alias("other"), F.count("*").alias("times"))
    by_hash = variants.groupBy("hash").agg(
        F.min(F.when(F.col("at") < 0, F.col("first"))).alias("line"),
        F.min(F.when(F.col("at") >= 0, F.col("first"))).alias("shorter"),
    )
    replaced = variants.join(by_place.where("times > 1").select("hash", "at", "other"), ["hash", "at"])
    added = variants.join(by_hash.where("line is not null and shorter is not null"), "hash").withColumn(
        "other", F.when(F.col("at") < 0, F.col("shorter")).otherwise(F.col("line")))
    earlier = replaced.select("first", "other").union(added.select("first", "other")).where("other < first").distinct()
    others = words.select(F.col("first").alias("other"), F.col("words").alias("earlier"))
    near = earlier.join(words, "first").join(others, "other").where(_one_edit(F.col("words"), F.col("earlier")))
    near = near.select("first").distinct().withColumn("near", F.lit(True))

    copied = firsts.join(near, "first", "left").where("near or times > 1").checkpoint()
    found = lines.select("key", "place").join(copied, "key").where("near or place > first")
    return found.select("place.doc_id", "place.line")


def remove_repeated_lines(docs: DataFrame, near_words: int = NEAR_WORDS) -> DataFrame:
    """``docs`` without the lines that copy an earlier one, and ``n_removed``.

    The earliest of all copies (by doc_id, then place) stays.  Further columns
    are kept (n_removed is replaced), and so are null texts, blank lines and
    the row of a text that loses all its lines, which is then empty.
    """
    gone = repeated_lines(docs, near_words).groupBy("doc_id").agg(F.collect_set("line").alias("n_removed"))
    lines = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("n_removed"))
    # The lines are split once and then picked by their places.
    text = F.transform(F.array(lines), lambda all_: F.array_join(F.transform(kept, lambda i: all_[i]), "\n"))[0]
    return docs.drop("n_removed").join(gone, "doc_id", "left").select(
        *[F.coalesce(F.when(F.col("n_removed").isNotNull(), text), F.col("text")).alias("text") if c == "text" else F.col(c)
          for c in docs.columns if c != "n_removed"],
        F.when(F.col("n_removed").isNull(), 0).otherwise(F.size("n_removed")).alias("n_removed"),
    )
