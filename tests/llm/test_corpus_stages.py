"""Every stage of the corpus job on odd documents and on empty tables."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

#: Columns of documents whose names the operators use for their own.
EXTRA = ["score", "predicted", "n_hit", "spans", "low", "id", "component_id", "windows"]


def _words(draw: random.Random, n: int) -> str:
    return " ".join("".join(draw.choices("abcdefghijklmnop", k=6)) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Small tables made up for the test."""
    draw = random.Random(11)
    leak, shared, copied = _words(draw, 20), _words(draw, 70), _words(draw, 60)
    texts = [None, "", " \n ", copied, copied, _words(draw, 20_000), f"{_words(draw, 30)} {leak}",
             f"{_words(draw, 80)} {shared}", f"{_words(draw, 90)} {shared}"]
    rows = [(i, t, None, None, None, *[f"{name} {i}" for name in EXTRA]) for i, t in enumerate(texts)]
    rows += [(None, _words(draw, 50), "en", "a", 1, *[None] * len(EXTRA)), rows[5]]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in EXTRA)
    root = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": spark.createDataFrame(rows, schema),
        "labels": spark.createDataFrame([(3, 1, 0), (None, 1, None), (5, None, None)], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([("q", leak), ("r", None), (None, "")], "item_id string, text string"),
    }
    for name, frame in tables.items():
        frame.write.parquet(f"{root}/full/{name}.parquet")
        frame.limit(0).write.parquet(f"{root}/empty/{name}.parquet")
    return root


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_on_odd_and_empty_tables(spark, folder, name, stage):
    for size in ("full", "empty"):
        docs = spark.read.parquet(f"{folder}/{size}/documents.parquet")
        out = stage(spark, docs, f"{folder}/{size}")
        got = out.collect()
        if stage is not corpus_pipeline.encode:
            assert out.columns == docs.columns
            assert all(r["score"] == f"score {r['doc_id']}" and r["low"] == f"low {r['doc_id']}"
                       for r in got if r["doc_id"] is not None)
        if size == "empty":
            assert got == []


def test_decisions_take_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/full/documents.parquet")

    def left(stage):
        return {r["doc_id"]: r for r in stage(spark, docs, f"{folder}/full").collect()}

    every = set(range(9)) | {None}
    assert set(left(corpus_pipeline.keep_one_of_similar)) == every - {4}
    assert set(left(corpus_pipeline.drop_benchmark_leaks)) == every - {6}
    cut = left(corpus_pipeline.cut_repeated_passages)
    assert len(cut[8]["text"]) < len(cut[7]["text"]) and cut[8]["n_chars"] == len(cut[8]["text"])
    assert all(r["round_trip"] for r in left(corpus_pipeline.encode).values())
