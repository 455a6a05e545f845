"""Ranked search against a plain score of every document."""

from __future__ import annotations

import math
import random
import re

import numpy as np

from arcflow.llm import search


def terms(text):
    return re.findall(r"[^\x00-/:-@\[-`{-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(documents, items, top):
    docs = [(doc_id, terms(text)) for doc_id, text in documents]
    docs = [(doc_id, own) for doc_id, own in docs if own]
    n, total = len(docs), sum(len(own) for _, own in docs)
    weights, out = {}, []
    for item_id in {item_id for item_id, _ in items}:
        scores = []
        wanted = {t for other, text in items if other == item_id for t in terms(text)}
        for t in wanted - weights.keys():
            weights[t] = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in own for _, own in docs) + 1)))
        for doc_id, own in docs:
            m = 50 + 50 * len(own) * n // total
            score = sum(weights[t] * (10**9 * own.count(t) // (1000 * own.count(t) + 20 * m)) for t in wanted if t in own)
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        out += [(item_id, i + 1, doc_id, -score) for i, (score, doc_id) in enumerate(sorted(scores)[:top])]
    return sorted(out)


def test_ranked_search_matches_a_plain_score(spark, monkeypatch):
    draw = random.Random(7)
    vocabulary = [f"w{i}" for i in range(60)] + ["ÉTÉ", "été", "中", "THE", "the", "x_y", "a\x00b"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    docs = [(None, "w1 w2 the"), (5000, None), (5001, ""), (5002, "--"), (5003, "w1 " * 50_000), (5004, "the")]
    docs += [(i, " ".join(draw.choices(vocabulary, weights, k=draw.randint(1, 60)))) for i in range(400)]
    docs += [(1000 + i, docs[-1][1]) for i in range(30)]
    items = [(1, None), (2, ""), (3, "nowhere"), (4, "w1"), (5, "the THE w59 中 ÉTÉ"), (6, "w3 w9"), (6, "w30, w9")]
    items += [(10 + i, " ".join(draw.choices(vocabulary, k=draw.randint(1, 50)))) for i in range(10)]
    documents = spark.createDataFrame([(*row, 1) for row in docs], "doc_id long, text string, score int").repartition(3)
    wanted = spark.createDataFrame(items, "item_id int, text string")
    expected = plain(docs, items, 20)
    assert sorted(tuple(r) for r in search.search_documents(documents, wanted, 20).collect()) == expected
    monkeypatch.setattr(search, "ITEM_CHARACTERS", 700)  # in several parts
    assert sorted(tuple(r) for r in search.search_documents(documents, wanted, 20).collect()) == expected
    assert search.search_documents(documents.limit(0), wanted).count() == 0
    assert search.search_documents(documents, wanted.limit(0)).count() == 0


def test_searches_end_early_when_the_best_are_settled():
    size = 100_000
    first = np.arange(size), np.concatenate([[10**6] * 5, np.ones(size - 5, dtype=np.int64)])
    class Guarded(np.ndarray):
        def __getitem__(self, key):
            assert not isinstance(key, slice) or key.start < 1000
            return super().__getitem__(key)
    found, scores = search.best_documents([(first[0].view(Guarded), first[1])] * 2, size, 5, 1)
    assert sorted(found.tolist()) == [0, 1, 2, 3, 4] and set(scores.tolist()) == {2 * 10**6}
