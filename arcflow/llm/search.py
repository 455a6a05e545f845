"""Ranked lexical search that reads postings in the order of their impact.

What a term adds to a document's score is known beforehand: its impact.  Each task
keeps, for a block of documents, a list of postings per term with the highest impact
first.  A search reads its terms' lists step by step and holds for each document the
score so far and the most it can still reach.  It ends when no document outside the best
can get in, ties included, and the scores of the best are final.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from arcflow.llm.groups import written
from arcflow.llm.shingles import words

#: Characters of the items that are searched for together; tasks hold their terms.
ITEM_CHARACTERS = 4_000_000
#: Postings of a block of documents.
BLOCK = 1_000_000
#: Bytes of text whose terms are looked up together.
TOGETHER = 500_000
#: Postings of each list that a search reads first; every further step reads four times as many.
STEP = 64

#: Terms are runs of ASCII letters, digits and everything beyond ASCII.
_APART = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])


def _terms(text: str | None) -> np.ndarray:
    """The distinct terms of an item."""
    return np.unique(words(text.encode(), _APART)[0]) if text else np.zeros(0, dtype=np.uint64)


def _count_terms(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id, n, terms, counts``: all terms of each document, and how often it holds those of the vocabulary."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count(ids: list, texts: list[bytes]) -> pa.RecordBatch:
        hashes, starts, _ = words(b"\n".join(texts), _APART)
        begins = np.cumsum([0] + [len(t) + 1 for t in texts])
        own = np.searchsorted(begins, starts, side="right") - 1
        known = shared.value
        term = np.searchsorted(known, hashes).clip(max=max(len(known) - 1, 0))
        hit = known[term] == hashes if len(known) else np.zeros(len(hashes), dtype=bool)
        keys, counts = np.unique(own[hit] * len(known) + term[hit], return_counts=True)
        offsets = np.searchsorted(keys, np.arange(len(texts) + 1) * len(known)).astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, type=pa.int64()), pa.array(np.bincount(own, minlength=len(texts))),
             pa.ListArray.from_arrays(offsets, (keys % max(len(known), 1)).astype(np.int32)),
             pa.ListArray.from_arrays(offsets, counts.astype(np.int32))], names=["doc_id", "n", "terms", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, held = [], [], 0
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), strict=True):
                ids.append(key)
                texts.append(text)
                held += len(text)
                if held >= TOGETHER:
                    yield count(ids, texts)
                    ids, texts, held = [], [], 0
            if ids:
                yield count(ids, texts)

    return (documents.select(F.col("doc_id").cast("long"), "text").where("text is not null")
            .mapInArrow(run, "doc_id long, n long, terms array<int>, counts array<int>").where("n > 0"))


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], size: int, top: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Of ``size`` documents, those that may be among the ``top`` and score ``least`` or more, with their scores.

    ``lists`` holds for each term the documents with it and its impact on them, highest first.
    """
    low = np.zeros(size, dtype=np.int64)
    unseen = np.ones((len(lists), size), dtype=bool)
    at, step = 0, STEP
    while True:
        for i, (documents, impacts) in enumerate(lists):
            read = documents[at:at + step]
            low[read] += impacts[at:at + step]
            unseen[i, read] = False
        at, step = at + step, 4 * step
        high, going = low.copy(), False
        for i, (_, impacts) in enumerate(lists):
            if at < len(impacts):
                high += unseen[i] * impacts[at]
                going = True
        if size > top:
            least = max(least, int(np.partition(low, size - top)[size - top]))
        able = high >= max(least, 1)
        if not going or (high[able] == low[able]).all():
            found = np.flatnonzero(able)
            return found, low[found]


def _search(counted: DataFrame, items: list[tuple[str, np.ndarray]], weights: np.ndarray, n: int, total: int,
            top: int) -> DataFrame:
    """``item, doc_id, score`` with the best documents of each task for each item, given by its number."""
    shared = counted.sparkSession.sparkContext.broadcast((items, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights = shared.value
        best = [(np.zeros(0, dtype=np.int64),) * 2] * len(items)

        def search(block: pa.Table) -> None:
            ids, length = block.column("doc_id").to_numpy(), block.column("n").to_numpy()
            own = np.repeat(np.arange(len(ids)), block.column("terms").combine_chunks().value_lengths().to_numpy())
            terms = block.column("terms").combine_chunks().flatten().to_numpy()
            times = block.column("counts").combine_chunks().flatten().to_numpy().astype(np.int64)
            long = 50 + 50 * length * n // total
            impacts = weights[terms] * (1_000_000_000 * times // (1000 * times + 20 * long[own]))
            order = np.lexsort((-impacts, terms))
            own, impacts = own[order], impacts[order]
            ends = np.searchsorted(terms[order], np.arange(len(weights) + 1))
            for i, wanted in enumerate(items):
                known, scores = best[i]
                lists = [(own[ends[t]:ends[t + 1]], impacts[ends[t]:ends[t + 1]]) for t in wanted.tolist() if ends[t] < ends[t + 1]]
                found, more = best_documents(lists, len(ids), top, int(scores[-1]) if len(scores) == top else 1)
                known, scores = np.concatenate([known, ids[found]]), np.concatenate([scores, more])
                order = np.lexsort((known, -scores))[:top]
                best[i] = known[order], scores[order]

        waiting, held = [], 0
        for batch in batches:
            waiting.append(batch)
            held += len(batch.column(2).flatten())
            if held >= BLOCK:
                search(pa.Table.from_batches(waiting))
                waiting, held = [], 0
        if waiting:
            search(pa.Table.from_batches(waiting))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(items), dtype=np.int32), [len(known) for known, _ in best])),
             pa.array(np.concatenate([known for known, _ in best])), pa.array(np.concatenate([scores for _, scores in best]))],
            names=["item", "doc_id", "score"])

    return counted.where("doc_id is not null").mapInArrow(run, "item int, doc_id long, score long")


def search_documents(documents: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` documents for each item: ``item_id, rank, doc_id, score``.

    Terms are runs of ASCII letters, digits and all characters beyond ASCII, A-Z as a-z.
    A rare term counts more, a further occurrence in the same document less, and so do
    terms of long documents.  Scores are whole numbers, equal ones rank by ``doc_id``.

    Only ``doc_id``, ``text`` and ``item_id`` are read.  Null texts have no terms; items
    without a term that any document holds have no rows.  Rows without ``doc_id`` count in the statistics
    but are never found.  Rows that repeat an ``item_id`` are one item with the terms of
    all; rows that repeat a ``doc_id`` are documents of their own.  Items are searched for
    in parts that fit a task, so there may be any number of them.
    """
    spark = documents.sparkSession
    items = items.where("text is not null").select("item_id", "text")
    parts = math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / ITEM_CHARACTERS)
    found = []
    for part in range(max(parts, 1)):
        own: dict = {}
        for row in items.where(F.pmod(F.xxhash64("item_id"), F.lit(max(parts, 1))) == part).collect():
            own[row["item_id"]] = np.union1d(own.get(row["item_id"], np.zeros(0, dtype=np.uint64)), _terms(row["text"]))
        vocabulary = np.unique(np.concatenate([np.zeros(0, dtype=np.uint64), *own.values()]))
        counted = written(_count_terms(documents, vocabulary), "counted-terms")
        n, total = counted.agg(F.count("*"), F.sum("n")).first()
        holding = np.zeros(len(vocabulary))
        for term, held in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holding[term] = held
        weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in holding.tolist()], dtype=np.int64)
        numbers = spark.createDataFrame(list(enumerate(own)), f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
        wanted = [np.searchsorted(vocabulary, terms) for terms in own.values()]
        rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
        found.append(_search(counted, wanted, weights, n, total or 1, top).withColumn("rank", rank).where(F.col("rank") <= top)
                     .join(F.broadcast(numbers), "item").select("item_id", "rank", "doc_id", "score"))
    whole = found[0]
    for other in found[1:]:
        whole = whole.unionAll(other)
    return whole
