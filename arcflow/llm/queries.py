"""Jobs over a data folder: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from arcflow.llm import (decontamination, language, lines, passages, phrases, quality, search, similar_texts, tokens, toxicity,
                         url_rules, vectors)
from arcflow.sources.tables import table

#: Verdicts that are known for parts of the web; mined rules decide on the rest.
URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
             ("allow", "com/fr/"), ("block", "com/de/")]


def held_out(folds: int, fold: int) -> Column:
    """True for documents that no model may learn from, by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "documents").select("doc_id", "text")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents outside the held-out third."""
    documents, out = _documents(spark, data_dir), held_out(3, 1)
    labels = table(spark, data_dir, "labels").where(~out)
    scored = toxicity.score_toxicity(documents, toxicity.fit_toxicity(documents, labels), keep=["doc_id"])
    return scored.select("doc_id", out.alias("held_out"), "score", "predicted")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled documents outside the held-out fifth."""
    documents, out = _documents(spark, data_dir), held_out(5, 0)
    labels = table(spark, data_dir, "labels").where(~out)
    scored = quality.score_quality(documents, quality.fit_quality(documents, labels), keep=["doc_id"])
    return scored.select("doc_id", out.alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, with profiles from those outside the held-out third."""
    documents, out = table(spark, data_dir, "documents").select("doc_id", "text", "lang"), held_out(3, 1)
    model = language.fit_languages(documents.where(~out))
    found = language.identify_language(documents, model, keep=["doc_id"])
    return found.select("doc_id", out.alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many of its words lie in passages of the benchmark, and of which items."""
    found = decontamination.find_contamination(
        _documents(spark, data_dir), table(spark, data_dir, "benchmark"), keep=["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "spans")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by written rules or else by mined ones."""
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def default_vocabulary() -> tokens.Vocabulary:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return tokens.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    encoded = tokens.encode_texts(_documents(spark, data_dir), default_vocabulary(), keep=["doc_id"], decoded=True)
    return (encoded
            .select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 in 100 of their four-word shingles."""
    return similar_texts.find_similar(_documents(spark, data_dir), percent=85, size=4)


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return vectors.find_close(table(spark, data_dir, "embeddings"), least=0.9)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that repeat one in an earlier document."""
    return passages.find_repeated_passages(_documents(spark, data_dir))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two to five words in each language."""
    return phrases.mine_phrases(table(spark, data_dir, "documents"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines of each document go because five or more documents hold them, and a digest of what stays."""
    kept = lines.drop_repeated_lines(_documents(spark, data_dir))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that fit each benchmark item best."""
    return search.search_documents(_documents(spark, data_dir), table(spark, data_dir, "benchmark"))
