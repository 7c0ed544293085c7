"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and works on what the stage before kept;
all but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.llm.jaccard import similar_texts
from reelgraph.llm.jobs import added_tokens, pseudonym_key, ranks_path
from reelgraph.llm.lines import remove_repeated_lines
from reelgraph.llm.packing import pack_documents
from reelgraph.llm.pseudonyms import replace_personal
from reelgraph.llm.quality import rank_quality
from reelgraph.session import work_path

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _counted(docs: DataFrame) -> DataFrame:
    """The columns of documents, with the length of the text at hand."""
    return docs.withColumn("n_chars", F.length("text").cast("bigint")).select(*COLUMNS)


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that the quality ranking rejects."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    good = rank_quality(docs, labels, F.lit(True)).where("predicted = 1")
    return docs.join(good.select("doc_id"), "doc_id", "left_semi").select(*COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops lines that copy an earlier one, and documents that had no others."""
    left = remove_repeated_lines(docs)
    return _counted(left.where("n_removed = 0 or text rlike '\\\\S'"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the first document of each group of near-duplicates."""
    first = similar_texts(docs).where("doc_id = component_id")
    return docs.join(first.select("doc_id"), "doc_id", "left_semi").select(*COLUMNS)


def hide_personal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data by pseudonyms."""
    return _counted(replace_personal(docs, pseudonym_key(spark)))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs what is left into training sequences."""
    return pack_documents(docs, ranks_path(), added_tokens())


STAGES = [
    ("quality", keep_good),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("personal data", hide_personal),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to ``documents``.  Each stage's result is written to the
    shared folder and read again, so a lost executor costs one stage at most."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = work_path(spark, "corpus", uuid.uuid4().hex)
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
