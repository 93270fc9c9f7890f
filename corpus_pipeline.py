"""Corpus preparation from raw documents to token ids, one written table per stage.

Stages run in order over all that the one before kept: reject poor text, keep one of
each group of near duplicates, drop documents that repeat benchmark passages, mask
personal data, encode. All but the last return the documents' own columns.

A NULL text counts as an empty one and stays NULL until it is encoded, to no ids. Empty texts
are near duplicates of each other, as are repeated rows, so one of them stays at most. An
empty table stays empty through all stages.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.llm import byte_bpe, decontamination, personal_data, quality, simhash
from tendero.session import storage_dir


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def reject_poor_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality network accepts; it learns from the labelled ones among them."""
    return quality.good_documents(docs, _table(spark, sf_dir, "labels"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each SimHash group."""
    return simhash.one_of_each(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return decontamination.without_passages(docs, _table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with personal data masked and their length brought up to date."""
    clean = personal_data.masked(docs, personal_data.learned_weights(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else clean


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, checked to decode to its text."""
    tokens = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    decoded = byte_bpe.encode_and_decode(docs.select("doc_id", "text"), tokens)
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return decoded.select("doc_id", "ids", F.size("ids").cast("bigint").alias("n_tokens"), same.alias("round_trip"))


STAGES = [
    ("quality", reject_poor_text),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_copies),
    ("personal_data", mask_personal_data),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; their tables stay in a new folder of the shared storage."""
    folder = f"{storage_dir(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    docs = _table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
