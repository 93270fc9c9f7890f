"""Jobs over a folder of corpus tables, each taking ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tendero.llm import (byte_bpe, decontamination, metric_search, passage_dedup, personal_data, quality,
                         quality_rules, simhash, suffix_dedup, url_filter)

PAGE_RULES = [
    url_filter.Rule("allow", "org", "/"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
]


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return quality.quality_report(_table(spark, root, "documents"), _table(spark, root, "labels"))


def apply_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts of every document and whether it is kept by them and by its language's references."""
    return quality_rules.judged(_table(spark, root, "documents"))


def find_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages found in every document."""
    return decontamination.contamination_report(
        _table(spark, root, "documents"), _table(spark, root, "benchmark"))


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Byte-level BPE ids of every document, and their decoding, as digests."""
    return byte_bpe.encoding_report(_table(spark, root, "documents"))


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.personal_data_report(_table(spark, root, "documents"))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, root, "documents"))


def judge_urls(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on every page by ``PAGE_RULES`` and its aliases."""
    return url_filter.judge_pages(_table(spark, root, "pages"), PAGE_RULES)


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document without word passages that stand earlier."""
    return passage_dedup.passage_report(_table(spark, root, "documents"))


def remove_repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document without byte strings of documents before it."""
    return suffix_dedup.string_report(_table(spark, root, "documents"))


def search_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five best partners of every fiftieth embedding."""
    return metric_search.nearest_embeddings(_table(spark, root, "embeddings"))
