"""Phrases whose words occur together more often than apart.

Phrases are counted length by length.  A phrase can only be frequent if the two shorter
ones in it are, so each pass over the texts counts what a bitmap of the frequent phrases
of the pass before lets through.  Every task counts in a shallow trie of words with hash
tables below it, and spills whole subtrees as sorted runs when it holds too much; Spark
merges the runs of all tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from arcflow.llm.groups import written
from arcflow.llm.shingles import mix, shingles, words

#: Entries of a hash table before it bursts into one per next word, and of a trie before it spills.
BURST, MOST = 5_000, 300_000
#: Words on the way down to the deepest hash tables.
DEPTH = 2
#: Bytes of text that are counted together.
TOGETHER = 500_000
#: Bits of the bitmap of frequent phrases, however many there are: a full one only lets more phrases through.
BITS = 1 << 26

_PIECES = b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes.maketrans(bytes(range(65, 91)) + b"\t" + _PIECES, bytes(range(97, 123)) + b" " + b"\n" * len(_PIECES))
_APART = np.isin(np.arange(256), list(b" \n"))


class _Node(dict):
    """Hash tables, or further nodes, by the next word."""


class PhraseTrie:
    """Counts of phrases per language, in hash tables below their first words."""

    def __init__(self, burst: int = BURST, most: int = MOST):
        self.root, self.sizes = _Node(), {}
        self.burst, self.most, self.size = burst, most, 0

    def add(self, lang: str, phrase: bytes, count: int) -> None:
        word, _, rest = phrase.partition(b" ")
        node, key, depth = self.root, (lang, word), 1
        subtree = key
        while isinstance(below := node.get(key), _Node):
            node, depth = below, depth + 1
            key, _, rest = rest.partition(b" ")
        if below is None:
            below = node[key] = {}
        if rest in below:
            below[rest] += count
            return
        below[rest] = count
        self.size += 1
        self.sizes[subtree] = self.sizes.get(subtree, 0) + 1
        if len(below) > self.burst and depth < DEPTH:
            node[key] = burst = _Node()
            for ending, n in below.items():
                word, _, rest = ending.partition(b" ")
                burst.setdefault(word, {})[rest] = n

    def spill(self, upto: int = 0) -> Iterator[tuple[str, list[tuple[bytes, int]]]]:
        """Takes out the largest subtrees, each as a sorted run, until at most ``upto`` phrases are left."""
        def walk(path: bytes, below: dict) -> Iterator[tuple[bytes, int]]:
            for ending, under in below.items():
                whole = path + b" " + ending if ending else path
                if isinstance(below, _Node):
                    yield from walk(whole, under)
                else:
                    yield whole, under

        for subtree in sorted(self.sizes, key=self.sizes.get, reverse=True):
            if self.size <= upto:
                break
            self.size -= self.sizes.pop(subtree)
            yield subtree[0], sorted(walk(subtree[1], self.root.pop(subtree)))


def _hashes(hashes: np.ndarray, lang: str, size: int) -> np.ndarray:
    """One hash for each run of ``size`` words of a language."""
    return shingles(mix(hashes ^ np.uint64(words(b"-" + lang.encode().hex().encode())[0][0])), size)


def _phrases(texts: list[bytes], lang: str, size: int, bitmap: np.ndarray | None) -> Iterator[tuple[bytes, int]]:
    """Phrases of ``size`` words and how often they occur, without those that the bitmap rules out."""
    data = re.sub(b"  +", b" ", b"\n".join(texts).translate(_PLAIN))
    hashes, starts, ends = words(data, _APART)
    if len(hashes) < size:
        return
    piece = np.searchsorted(np.flatnonzero(np.frombuffer(data, dtype=np.uint8) == 10), starts)
    whole = piece[:len(piece) - size + 1] == piece[size - 1:]
    if bitmap is not None:
        slots = _hashes(hashes, lang, size - 1) % np.uint64(BITS)
        known = (bitmap[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        whole &= known[:-1] & known[1:]
    at = np.flatnonzero(whole)
    _, first, counts = np.unique(_hashes(hashes, lang, size)[at], return_index=True, return_counts=True)
    for a, b, n in zip(starts[at[first]].tolist(), ends[at[first] + size - 1].tolist(), counts.tolist(), strict=True):
        yield data[a:b], n


def _count(texts: DataFrame, size: int, shorter: DataFrame | None) -> DataFrame:
    """``lang, phrase, n`` of the phrases of ``size`` words, given the frequent ones with a word less."""
    shared = None if shorter is None else texts.sparkSession.sparkContext.broadcast(_bitmap(shorter, size - 1))

    def batch(runs: list[tuple[str, list[tuple[bytes, int]]]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([lang for lang, run in runs for _ in run], type=pa.string()),
             pa.array([phrase for _, run in runs for phrase, _ in run], type=pa.binary()).cast(pa.string()),
             pa.array([n for _, run in runs for _, n in run], type=pa.int64())], names=["lang", "phrase", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PhraseTrie()
        bitmap = None if shared is None else np.frombuffer(shared.value, dtype=np.uint8)
        waiting: dict[str, list[bytes]] = {}
        held = 0

        def count() -> Iterator[pa.RecordBatch]:
            for lang, own in waiting.items():
                for phrase, n in _phrases(own, lang, size, bitmap):
                    trie.add(lang, phrase, n)
            if trie.size > trie.most:
                yield batch(list(trie.spill(trie.most // 2)))

        for rows in batches:
            for lang, text in zip(rows.column(0).to_pylist(), rows.column(1).cast(pa.binary()).to_pylist(), strict=True):
                waiting.setdefault(lang, []).append(text)
                held += len(text)
                if held >= TOGETHER:
                    yield from count()
                    waiting, held = {}, 0
        yield from count()
        yield batch(list(trie.spill()))

    return texts.mapInArrow(run, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _bitmap(phrases: DataFrame, size: int) -> bytes:
    """A bit for the hash of each of the phrases, which all have ``size`` words."""
    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            own = [_hashes(words(phrase, _APART)[0], lang, size)[0] % np.uint64(BITS) for lang, phrase in zip(
                rows.column(0).to_pylist(), rows.column(1).cast(pa.binary()).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(own, type=pa.int64())], names=["slot"])

    # Spark's bitmaps number slots from 1 and buckets of 32,768 slots from 1.
    slot = F.col("slot") + 1
    parts = (phrases.select("lang", "phrase").mapInArrow(slots, "slot long").groupBy(F.bitmap_bucket_number(slot).alias("bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect())
    whole = bytearray(BITS // 8)
    for part in parts:
        at = (part["bucket"] - 1) * 4096
        whole[at:at + 4096] = part["bits"]
    return bytes(whole)


def frequent_phrases(documents: DataFrame, least: int = 100, longest: int = 5) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words that occur ``least`` times or more in a language.

    Returns ``lang, phrase, size, n`` and, as the second table, ``lang, total`` with all
    word occurrences.  See :func:`mine_phrases` for what a phrase is.
    """
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text").where("text is not null")
    level = written(_count(texts, 1, None), "words")
    totals = level.groupBy("lang").agg(F.sum("n").alias("total"))
    level = level.where(F.col("n") >= least)
    found = level.withColumn("size", F.lit(1))
    for size in range(2, longest + 1):
        level = written(_count(texts, size, level).where(F.col("n") >= least), "phrases")
        found = found.unionByName(level.withColumn("size", F.lit(size)))
    return found, totals


def mine_phrases(documents: DataFrame, least: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """The ``top`` collocations of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase is a run of two to ``longest`` words without one of ``.,;:!?`` or a line end
    between them, A-Z as a-z, that occurs ``a`` times, ``least`` or more.  It is cut in two
    where ``1000 * a * n / (l * r)``, rounded down, is lowest: ``l`` and ``r`` count the
    two parts, ``n`` all words of the language.  That is its score.  Phrases that never
    occur outside a certain longer one are left out.

    Only ``text`` and ``lang`` are read.  A null ``lang`` counts as ``und``, a null or
    empty text has no words, repeated rows count as often as they occur, and an empty
    table gives no rows.  Equal scores rank by ``a``, then by the phrase.
    """
    found, totals = frequent_phrases(documents, least, longest)
    phrases = found.where("size > 1")
    inside = (phrases.where("size > 2")
              .select("lang", F.explode(F.array(F.expr("substring_index(phrase, ' ', size - 1)"),
                                                F.expr("substring_index(phrase, ' ', 1 - size)"))).alias("phrase"), "n")
              .groupBy("lang", "phrase").agg(F.max("n").alias("most")))
    own = phrases.join(inside, ["lang", "phrase"], "left").where("most is null or most < n").drop("most")
    cuts = own.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", F.col("n").alias("a"), "k", F.expr("substring_index(phrase, ' ', k)").alias("first"),
        F.expr("substring_index(phrase, ' ', k - size)").alias("rest"))
    parts = (cuts.join(found.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
             .join(found.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
             .join(totals.withColumnRenamed("total", "n"), "lang"))
    score = F.expr("(1000 * cast(a as decimal(38, 0)) * n) div (cast(l as decimal(38, 0)) * r)")
    lowest = parts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    return (lowest.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
