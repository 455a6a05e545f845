"""A training corpus in five stages, each written and read again by the next.

Low-quality documents go, one document of each group of similar ones stays,
repeated passages are cut from all but their first document, documents with
benchmark passages go, and the rest is encoded to token ids.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from arcflow.llm import decontamination, passages, quality, similar_texts, tokens
from arcflow.llm.groups import written
from arcflow.llm.queries import default_vocabulary, held_out
from arcflow.sources.tables import table


def _keep_where(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], condition: str) -> DataFrame:
    """The documents that meet ``condition`` on the columns that ``judge`` adds.

    Other columns pass by under names that none of the added ones can have.
    """
    plain = docs.toDF(*[c if c in ("doc_id", "text") else f"_{i}" for i, c in enumerate(docs.columns)])
    return judge(plain).where(condition).select(*plain.columns).toDF(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = table(spark, data_dir, "labels").where(~held_out(5, 0))
    model = quality.fit_quality(docs, labels)
    return _keep_where(docs, lambda plain: quality.score_quality(plain, model), "predicted = 1")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group that shares four fifths of its five-word shingles.

    Of rows with the same ``doc_id`` and text any one stays.
    """
    groups = similar_texts.find_similar(docs, percent=80, size=5)
    kept = docs.join(groups.where("doc_id <> component_id").select("doc_id").hint("merge"), "doc_id", "left_anti")
    number = F.row_number().over(Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("doc_id"))
    return kept.withColumn("__number__", number).where(F.col("doc_id").isNull() | (F.col("__number__") == 1)).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has too."""
    return passages.cut_passages(docs, passages.find_repeated_passages(docs))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    benchmark = table(spark, data_dir, "benchmark")
    return _keep_where(docs, lambda plain: decontamination.find_contamination(plain, benchmark), "n_hit = 0")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    decoded = tokens.encode_texts(docs, default_vocabulary(), keep=["doc_id", "text"], decoded=True)
    return decoded.select("doc_id", "n_tokens", "token_ids",
                          (F.coalesce("text", F.lit("")).cast("binary") == F.col("decoded")).alias("round_trip"))


STAGES = [
    ("quality", keep_good),
    ("similar documents", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
