"""Corpus jobs: each applies one operator to the stored tables under a root folder.

Every function takes `(spark, root)`, where `root` holds `documents.parquet` and the other
tables, and returns the operator's result for every row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.llm.decontamination import find_contamination
from strongroom.llm.language_id import predict_language, train_language_model
from strongroom.llm.license_scans import scan_licenses
from strongroom.llm.line_dedup import drop_common_lines
from strongroom.llm.lm_scoring import score_texts
from strongroom.llm.near_duplicates import group_near_duplicates
from strongroom.llm.packing import pack_documents
from strongroom.llm.quality_rules import score_quality
from strongroom.llm.repeated_spans import remove_repeats
from strongroom.llm.token_shards import write_token_shards
from strongroom.llm.url_filters import filter_urls
from strongroom.session import new_run_dir


#: Host, path and verdict of the rules for crawled pages.
URL_RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block"))


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def ranks_file(folder: str | None = None) -> str:
    """The byte-level vocabulary in a tokenizer folder, by default `TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document by the quality rules."""
    return score_quality(_table(spark, root, "documents"))


def url_filters(spark: SparkSession, root: str) -> DataFrame:
    """Judge the URL of every crawled page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return filter_urls(_table(spark, root, "pages"), rules)


def lm_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; a fifth of them, by a hash of the id, is held out of training."""
    return score_texts(_table(spark, root, "documents"), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1)


def packing(spark: SparkSession, root: str) -> DataFrame:
    """Pack every document into training sequences."""
    return pack_documents(_table(spark, root, "documents"), ranks_file())


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group documents that share 85 % of their three-word shingles."""
    return group_near_duplicates(_table(spark, root, "documents"), shingle_words=3, percent=85)


def license_scans(spark: SparkSession, root: str) -> DataFrame:
    """Find licence statements in every document."""
    return scan_licenses(_table(spark, root, "documents"))


def token_shards(spark: SparkSession, root: str) -> DataFrame:
    """Store all documents' ids in training order; returns the index of the new shards."""
    return write_token_shards(_table(spark, root, "documents"), new_run_dir(spark, "token-shards"), ranks_file())


def decontamination(spark: SparkSession, root: str) -> DataFrame:
    """Find the benchmark items that each document repeats."""
    return find_contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def repeated_spans(spark: SparkSession, root: str) -> DataFrame:
    """Measure what every document repeats of earlier ones, and digest what remains."""
    return remove_repeats(_table(spark, root, "documents"), with_text=False)


def language_id(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language; a quarter, by a hash of the id, is held out of training."""
    docs = _table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(True))
    predicted = predict_language(docs, train_language_model(docs.where(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def common_lines(spark: SparkSession, root: str) -> DataFrame:
    """Drop lines that ten or more documents share, and digest what remains."""
    return drop_common_lines(_table(spark, root, "documents"), min_docs=10, with_text=False)
