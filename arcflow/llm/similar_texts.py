"""Exact n-gram Jaccard join over whole documents.

Documents with equal shingle sets are compared once.  Min-hash bands bring
together the sets that may be similar; those are compared in tiles of bounded
size: within a band of set sizes, the bits of hashed bitmap signatures bound the
overlap from above, and only pairs that pass are intersected exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from arcflow.llm.batches import append_columns
from arcflow.llm.groups import connected_components, map_groups, written
from arcflow.llm.shingles import shingle_set

#: Min-hashes that must agree in a band, and the chance to miss a pair that is
#: exactly as similar as asked; more similar pairs are missed far more rarely.
ROWS, MISSED = 8, 1e-6
#: Documents on each side of a tile.
SIDE = 128


def band_count(similarity: float) -> int:
    return math.ceil(math.log(MISSED) / math.log1p(-similarity ** ROWS))


class Bands:
    """Min-hash bands of a shingle set."""

    def __init__(self, similarity: float) -> None:
        self.count = band_count(similarity)
        draw = np.random.default_rng(7)
        self.factors = draw.integers(0, 2**31, (self.count * ROWS, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        self.terms = draw.integers(0, 2**32, (self.count * ROWS, 1), dtype=np.uint32)
        self.joins = draw.integers(1, 2**63, (self.count, ROWS), dtype=np.uint64) | np.uint64(1)

    def of(self, shingles: np.ndarray) -> np.ndarray:
        values = (shingles >> np.uint64(32)).astype(np.uint32)
        lowest = np.full(self.count * ROWS, 2**32 - 1, dtype=np.uint32)
        for i in range(0, len(values), 1024):
            np.minimum(lowest, (self.factors * values[i:i + 1024] + self.terms).min(axis=1), out=lowest)
        mixed = (lowest.reshape(self.count, ROWS).astype(np.uint64) + np.uint64(1)) * self.joins
        mixed ^= mixed >> np.uint64(31)
        return ((mixed * self.joins[:, ::-1]).sum(axis=1)).view(np.int64)


def similar_pairs(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs of ``left`` and ``right`` members with ``100 * common >= percent * union``,
    enough of them to join the same groups."""
    sizes = np.array([len(s) for s in sets])
    width = 1 << max(9, int(2 * sizes.max()).bit_length())
    bits = np.zeros((len(sets), min(width, 8192)), dtype=np.float32)
    for i, own in enumerate(sets):
        bits[i, (own & np.uint64(bits.shape[1] - 1)).astype(np.int64)] = 1
    held = bits.sum(axis=1)
    common = bits[left] @ bits[right].T
    # Each bit that only one of the two has stands for a shingle that the other lacks.
    bound = np.minimum(sizes[left][:, None] - held[left][:, None] + common, sizes[right] - held[right] + common)
    total = sizes[left][:, None] + sizes[right]
    narrow = np.minimum(sizes[left][:, None], sizes[right]) * 100 >= percent * np.maximum(sizes[left][:, None], sizes[right])
    rows, columns = np.nonzero(narrow & ((100 + percent) * bound >= percent * total) & (left[:, None] != right))
    order = np.argsort(-(bound / total)[rows, columns], kind="stable")
    root, found = list(range(len(sets))), []

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for a, b in zip(left[rows[order]].tolist(), right[columns[order]].tolist(), strict=True):
        if top(a) != top(b):
            both = np.concatenate([sets[a], sets[b]])
            both.sort()
            shared = int((both[1:] == both[:-1]).sum())
            if 100 * shared >= percent * (len(both) - shared):
                root[top(a)] = top(b)
                found.append((a, b))
    return found


def find_similar(documents: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each document with ``text``.

    Two documents are linked if their sets of ``size``-word shingles have a Jaccard
    similarity of ``percent`` or more in a hundred; texts with fewer words are one
    shingle.  ``component_id`` is the smallest id reachable by links.  Null and
    empty texts have no shingles and no links.  Rows that share an id count as
    documents of their own, but are in one group.
    """
    def prepare():
        bands = Bands(percent / 100)

        def compute(texts):
            sets = [shingle_set(text, size) for text in texts]
            values = np.concatenate([bands.of(s) if len(s) else np.zeros(0, dtype=np.int64) for s in sets]
                                    or [np.zeros(0, dtype=np.int64)])
            offsets = np.concatenate([[0], np.cumsum([bands.count * (len(s) > 0) for s in sets])]).astype(np.int32)
            keys = [b"".join(int(f).to_bytes(8, "little") for f in (s.sum(), np.bitwise_xor.reduce(s * (s | np.uint64(1)))))
                    for s in sets]
            return [[len(s) for s in sets], pa.array(keys, type=pa.binary()), pa.ListArray.from_arrays(offsets, pa.array(values))]
        return compute

    described = written(append_columns(documents.select("doc_id", "text"), "text", ["doc_id"],
                                       "n_shingles long, set_key binary, bands array<long>", prepare), "shingle-sets")
    # One document stands for all with the same set.
    same = described.where("n_shingles > 0").groupBy("set_key", "n_shingles").agg(F.min("doc_id").alias("first_id"))
    firsts = written(described.join(same, ["set_key", "n_shingles"])
                     .select("doc_id", "first_id", F.when(F.col("doc_id") == F.col("first_id"), F.col("bands")).alias("bands")),
                     "first-of-sets")
    banded = firsts.where("bands is not null").select("doc_id", F.explode("bands").alias("band"))
    shared = (banded.groupBy("band").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
              .where("low < high").select("band", "low"))
    near = connected_components(banded.join(shared, "band").where("doc_id <> low")
                                .select(F.col("doc_id").alias("a"), F.col("low").alias("b")).distinct())
    links = _compare(documents, near, percent, size)
    joined = connected_components(firsts.where("doc_id <> first_id").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
                                  .unionAll(links))
    return (described.select("doc_id", "n_shingles").join(joined, F.col("doc_id") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def _compare(documents: DataFrame, near: DataFrame, percent: int, size: int) -> DataFrame:
    """Links ``a, b`` between documents of the same candidate group.

    A group of more than ``SIDE`` documents is cut into blocks; each pair of blocks
    is a tile of its own, so that no task holds a whole large group.
    """
    blocks = near.groupBy("component").agg(F.ceil(F.count("*") / SIDE).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    tiles = (near.join(blocks, "component").select("node", "component", own.alias("own"), other.alias("other"))
             .select(F.col("node").alias("doc_id"), "own",
                     F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("tile")))
    placed = documents.where("text is not null").select("doc_id", "text").join(tiles.hint("merge"), "doc_id")

    def handle(table: pa.Table) -> list[tuple]:
        ids = table.column("doc_id").to_pylist()
        if len(ids) < 2:
            return []
        sets = [shingle_set(t, size) for t in table.column("text").cast(pa.binary()).to_pylist()]
        side = table.column("own").to_numpy()
        left, right = np.flatnonzero(side == side.min()), np.flatnonzero(side == side.max())
        return [(ids[a], ids[b]) for a, b in similar_pairs(sets, left, right, percent)]

    return map_groups(placed, "tile", handle, "a long, b long")
