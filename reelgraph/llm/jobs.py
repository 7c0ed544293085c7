"""Runnable jobs over the raw tables: (spark, data_dir) -> DataFrame."""

from __future__ import annotations

import json
import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.llm.forest import near_vectors
from reelgraph.llm.imatch import edit_resistance
from reelgraph.llm.jaccard import similar_texts
from reelgraph.llm.language import identify_languages
from reelgraph.llm.lines import remove_repeated_lines
from reelgraph.llm.lm import score_texts
from reelgraph.llm.packing import pack_documents
from reelgraph.llm.pieces import sample_pieces
from reelgraph.llm.pseudonyms import replace_personal
from reelgraph.llm.quality import rank_quality
from reelgraph.session import work_path
from reelgraph.sources.models import stored_once

# Names the key of the pseudonyms.  Set it to a secret: whoever knows the key can
# restore the numbers.
KEY_VARIABLE = "PSEUDONYM_KEY"


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def held_out(parts: int) -> Column:
    """Whether a document is kept from training: one in ``parts``, by doc_id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == 2


def pseudonym_key(spark: SparkSession) -> str:
    """The key that the environment names, or else one that is drawn at random once and
    kept in the shared folder, so that later runs give the same pseudonyms."""
    key = os.environ.get(KEY_VARIABLE)
    if key:
        return key
    drawn = spark.range(1).select(F.lit(secrets.token_hex(32)).alias("key"))
    return stored_once(spark, work_path(spark, "pseudonyms", "key"), lambda: drawn).first()["key"]


def ranks_path() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def added_tokens() -> dict[str, int]:
    """The tokens that the vocabulary has besides its ranks, with their ids."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with at least three quarters of their five-word
    shingles in common."""
    return similar_texts(_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learned from three quarters of the documents."""
    docs = _documents(spark, data_dir)
    return identify_languages(docs, ~held_out(4)).select("doc_id", held_out(4).alias("held_out"), "lang_pred", "score")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's log10 probability under a model of six sevenths of them."""
    return score_texts(_documents(spark, data_dir), ~held_out(7)).select(
        "doc_id", held_out(7).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of at least 0.98."""
    return near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sampled segmentation of every document, and whether it decodes back."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sample_pieces(_documents(spark, data_dir), path)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that copy an earlier line of any document."""
    return remove_repeated_lines(_documents(spark, data_dir)).select("doc_id", "text", "n_removed")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint, and how it changes when a third is replaced."""
    return edit_resistance(_documents(spark, data_dir))


def documents_with_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms."""
    return replace_personal(_documents(spark, data_dir), pseudonym_key(spark)).select("doc_id", "text", "n_found")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences of 2048 tokens."""
    return pack_documents(_documents(spark, data_dir), ranks_path(), added_tokens()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality, learned from three quarters of the labels."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    ranked = rank_quality(_documents(spark, data_dir), labels, ~held_out(4))
    return ranked.select("doc_id", held_out(4).alias("held_out"), "score", "predicted")
