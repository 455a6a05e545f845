"""Benchmark decontamination with an Aho-Corasick automaton.

The automaton holds every window of consecutive words of the benchmark items.
Each document is normalised and scanned once; matches are mapped back to offsets
in the original text.  A benchmark too large for one automaton is scanned for in
parts, whose matches are united per text.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from arcflow.llm.batches import append_columns

WINDOW = 10
#: Characters of the benchmark in one automaton, which then takes about 230 MB in a task.
PART_CHARACTERS = 500_000

#: Words are runs of ASCII letters, digits and everything beyond ASCII; A-Z counts as a-z.
_NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32
                for c in range(256))
_IS_WORD = np.frombuffer(_NORMAL, dtype=np.uint8) != 32

#: Runs of hit words, by word numbers and by character offsets.
RUNS = "array<struct<first:long,last:long,start:long,end:long>>"
_RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("first", "last", "start", "end")]))


def _words(text: bytes) -> list[bytes]:
    return text.translate(_NORMAL).split()


def read_parts(benchmark: DataFrame) -> Iterator[list[tuple[str, str]]]:
    """Ids (as text) and texts of the benchmark, in parts of similar size that fit an automaton.

    An item is never divided; one beyond the size of a part is in a part of its own size.
    """
    items = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("string"), "text")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(1, math.ceil(size / PART_CHARACTERS))
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part)
        yield sorted({(r[0] or "", r[1]) for r in own.collect()})


def build_automaton(items: list[tuple[str, str]], window: int = WINDOW) -> ahocorasick.Automaton | None:
    """Windows of all items with the items they belong to; None if there are none."""
    owners: dict[str, tuple[int, set[str]]] = {}
    for item, text in items:
        words = _words(text.encode())
        for i in range(max(len(words) - window, 0) + 1 if words else 0):
            part = words[i:i + window]
            owners.setdefault((b" " + b" ".join(part) + b" ").decode("latin-1"), (len(part), set()))[1].add(item)
    if not owners:
        return None
    automaton = ahocorasick.Automaton()
    for key, (length, own) in owners.items():
        automaton.add_word(key, (len(key), length, own))
    automaton.make_automaton()
    return automaton


def _matches(text: bytes, words: list[bytes], found: list) -> tuple[list[str], list[dict]]:
    """Items and the runs of hit words, with character offsets in the original text."""
    starts = list(accumulate((len(w) + 1 for w in words), initial=0))  # of the blank before each word
    hit, items = np.zeros(len(words) + 2, dtype=np.int64), set()
    for end, (size, length, own) in found:
        first = bisect_left(starts, end - size + 1)
        hit[first + 1] += 1
        hit[first + 1 + length] -= 1
        items |= own
    hit = (np.cumsum(hit) > 0).astype(np.int8)
    edges = np.diff(hit, append=0)
    first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    is_word = np.concatenate([[False], _IS_WORD[np.frombuffer(text, dtype=np.uint8)], [False]]).astype(np.int8)
    turns = np.diff(is_word)
    begins, ends = np.flatnonzero(turns == 1), np.flatnonzero(turns == -1)
    # Bytes that continue a character don't count as characters.
    at = np.concatenate([[0], np.cumsum((np.frombuffer(text, dtype=np.uint8) & 0xC0) != 0x80)])
    runs = [{"first": int(a), "last": int(b), "start": int(at[begins[a]]), "end": int(at[ends[b - 1]])}
            for a, b in zip(first, last, strict=True)]
    return sorted(items), runs


def _scan(documents: DataFrame, items: list[tuple[str, str]], window: int, keep: list[str] | None) -> DataFrame:
    """Add ``n_words``, ``item_ids`` and the hit runs for one part of a benchmark."""
    shared = documents.sparkSession.sparkContext.broadcast(items)

    def prepare():
        automaton = build_automaton(shared.value, window)

        def compute(texts):
            rows = []
            for text in texts:
                words = _words(text) if text else []
                found = []
                if words and automaton is not None:
                    found = list(automaton.iter((b" " + b" ".join(words) + b" ").decode("latin-1")))
                rows.append((len(words), *(_matches(text, words, found) if found else ([], []))))
            columns = [list(c) for c in zip(*rows, strict=True)] or [[]] * 3
            return [*columns[:2], pa.array(columns[2], type=_RUNS)]
        return compute

    return append_columns(documents, "text", keep, f"n_words long, item_ids array<string>, __runs__ {RUNS}", prepare)


def _united(runs: Column) -> Column:
    """Runs in order, those that overlap or adjoin as one."""
    def add(done: Column, run: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        longer = F.struct(last["first"].alias("first"), F.greatest(last["last"], run["last"]).alias("last"),
                          last["start"].alias("start"), F.greatest(last["end"], run["end"]).alias("end"))
        return (F.when(last["last"] >= run["first"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer)))
                .otherwise(F.concat(done, F.array(run))))
    return F.aggregate(F.array_sort(runs), F.array().cast(RUNS), add)


def _with_parts(documents: DataFrame, first: list[tuple[str, str]], rest: list[list[tuple[str, str]]], window: int,
                keep: list[str] | None) -> DataFrame:
    """As :func:`_scan` for several parts; what further parts find is joined on by a digest of the text."""
    marked = documents.withColumn("__digest__", F.sha2("text", 256))
    found = _scan(marked, first, window, keep and [*keep, "__digest__"])
    more = reduce(DataFrame.unionAll, [_scan(marked.select("__digest__", "text"), part, window, ["__digest__"])
                                       .where(F.size("__runs__") > 0) for part in rest])
    more = more.groupBy("__digest__").agg(F.collect_set(F.struct("item_ids", "__runs__")).alias("__more__"))
    both = found.join(more, "__digest__", "left")
    hits = F.col("__more__").isNotNull()
    return both.withColumns({
        "item_ids": F.when(hits, F.array_sort(F.array_distinct(F.concat("item_ids", F.flatten("__more__.item_ids")))))
        .otherwise(F.col("item_ids")),
        "__runs__": F.when(hits, _united(F.concat("__runs__", F.flatten("__more__.__runs__")))).otherwise(F.col("__runs__")),
    }).drop("__digest__", "__more__")


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                       keep: list[str] | None = None) -> DataFrame:
    """Add to each document what it shares with the benchmark.

    ``n_words``; ``n_hit``, its words inside an occurrence of a window of
    ``window`` item words (items with fewer words are one window); ``item_ids``,
    sorted as text; and ``spans``, character offsets of the hit passages.  Null
    and empty texts, and an empty benchmark, give zeros and empty lists.  Input
    columns of these names are replaced.
    """
    first, *rest = read_parts(benchmark)
    found = _with_parts(documents, first, rest, window, keep) if rest else _scan(documents, first, window, keep)
    added = {"n_words", "n_hit", "item_ids", "spans", "__runs__"}
    runs = F.col("__runs__")
    return found.select(
        *[f"`{name}`" for name in found.columns if name.lower() not in added], "n_words",
        F.aggregate(runs, F.lit(0).cast("long"), lambda n, run: n + run["last"] - run["first"]).alias("n_hit"), "item_ids",
        F.transform(runs, lambda run: F.struct(run["start"].alias("start"), run["end"].alias("end"))).alias("spans"))
