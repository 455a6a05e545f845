"""Embedding near-duplicates by product quantisation.

Vectors lie in coarse inverted lists; within a list each is a short code of its
residual.  A query vector probes the lists nearest to it, computes one table of distances
per subspace and adds up table entries instead of comparing whole vectors.  What the codes
cannot rule out is compared exactly by cosine in double precision.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from arcflow.llm.groups import connected_components, map_groups, spanning_links, written

#: Vectors the index is fitted on, or four per list if that is more; every vector is indexed.
SAMPLE = 20_000
#: Vectors aimed at per inverted list.  Beyond so many lists their number grows with the
#: square root of the table, as each vector is compared with all centroids.
PER_LIST, MANY_LISTS = 1000, 1000
#: Lists that each vector searches.  A link is found if either end searches the other's list:
#: of pairs at a cosine of exactly 0.9 among evenly spread vectors, 98 in 100 or more are.
PROBES = 12
#: Of sample vectors as close as this only one may shape the lists, so that a large group of
#: near copies lies in one list and not in lists of its own, of which each vector searches few.
APART = 0.8
SUBSPACES, CODES = 8, 64
#: Vectors on each side of a tile.
SIDE = 1024


@dataclass(frozen=True)
class VectorIndex:
    centroids: np.ndarray  # list, dimension
    codebooks: np.ndarray  # subspace, code, dimension within the subspace


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between rows."""
    return np.maximum((a * a).sum(axis=1)[:, None] - 2 * a @ b.T + (b * b).sum(axis=1), 0)


def _nearest(points: np.ndarray, centres: np.ndarray, count: int = 1) -> np.ndarray:
    """The ``count`` nearest centres of each point, nearest first."""
    found = []
    for i in range(0, len(points), 1000):
        apart = _squares(points[i:i + 1000], centres)
        some = np.argpartition(apart, count - 1, axis=1)[:, :count]
        found.append(np.take_along_axis(some, np.take_along_axis(apart, some, axis=1).argsort(axis=1), axis=1))
    return np.concatenate(found)


def _thinned(sample: np.ndarray) -> np.ndarray:
    """Unit vectors of the sample of which no two have a cosine of ``APART`` or more."""
    kept = sample[:0]
    for i in range(0, len(sample), 1000):
        part = sample[i:i + 1000]
        if len(kept):
            part = part[(part @ kept.T).max(axis=1) < APART]
        near, stays = part @ part.T >= APART, np.ones(len(part), dtype=bool)
        for j in range(len(part)):
            stays[j] = not (near[j, :j] & stays[:j]).any()
        kept = np.concatenate([kept, part[stays]])
    return kept


def _means(points: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Centroids by k-means; fewer points than centroids are centroids themselves."""
    centres = points[np.random.default_rng(3).permutation(len(points))[:count]].copy()
    for _ in range(rounds):
        nearest = _nearest(points, centres)[:, 0]
        held = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres[held > 0] = sums[held > 0] / held[held > 0][:, None]
    return centres


def _split(vectors: np.ndarray) -> np.ndarray:
    """Subspace, row, dimension; the dimensions are padded with zeros to fit."""
    padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % SUBSPACES)))
    return padded.reshape(len(padded), SUBSPACES, -1).transpose(1, 0, 2)


def lists_for(count: int) -> int:
    """How many inverted lists ``count`` vectors get."""
    lists = max(count // PER_LIST, 1)
    return lists if lists <= MANY_LISTS else int(MANY_LISTS * np.sqrt(lists / MANY_LISTS))


def fit_index(sample: np.ndarray, lists: int) -> VectorIndex:
    """An index with ``lists`` lists, or fewer, from unit vectors."""
    centroids = _means(_thinned(sample), lists)
    residuals = _split(sample - centroids[_nearest(sample, centroids)[:, 0]])
    width = min(CODES, len(sample))
    return VectorIndex(centroids, np.stack([_means(part, width) for part in residuals]))


def encode(residuals: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The codes of residuals, and how far each is from what its code stands for."""
    parts = _split(residuals)
    apart = [_squares(part, book) for part, book in zip(parts, codebooks, strict=True)]
    return (np.stack([a.argmin(axis=1) for a in apart], axis=1),
            np.sqrt(sum(a.min(axis=1) for a in apart)))


def close_pairs(queries: np.ndarray, items: np.ndarray, centroid: np.ndarray, codebooks: np.ndarray,
                least: float) -> np.ndarray:
    """Which queries (rows) and items (columns) of one list have a cosine of ``least`` or more."""
    codes, error = encode(items - centroid, codebooks)
    tables = [_squares(part, book) for part, book in zip(_split(queries - centroid), codebooks, strict=True)]
    apart = np.sqrt(sum(table[:, codes[:, k]] for k, table in enumerate(tables)))
    able = apart <= np.sqrt(2 - 2 * least) + error + 1e-9
    rows, columns = np.flatnonzero(able.any(axis=1)), np.flatnonzero(able.any(axis=0))
    close = np.zeros(apart.shape, dtype=bool)
    close[np.ix_(rows, columns)] = queries[rows] @ items[columns].T >= least
    return close & able


def find_close(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row with ``vec_id`` and ``embedding``.

    Two vectors are linked if their cosine is ``least`` or more; ``component_id`` is
    the smallest id reachable by links, ``kept`` marks the row that stands for its
    group.  Vectors that are null, empty, zero or hold null or non-finite values
    are linked with nothing, and vectors of other lengths than most are compared
    among those of their own length only.  Equal vectors are searched for once.  Rows
    that repeat a ``vec_id`` are vectors of their own; other columns are not read.
    """
    spark = vectors.sparkSession
    size = F.aggregate("embedding", F.lit(0.0).cast("double"), lambda s, x: s + x.cast("double") * x.cast("double"))
    usable = vectors.select("vec_id", "embedding").where(
        (F.size("embedding") > 0) & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        & (size > 0))
    distinct = written(usable.groupBy("embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")),
                       "distinct-vectors")
    counts = {r["n"]: r["count"] for r in distinct.groupBy(F.size("embedding").alias("n")).count().collect()}
    indexes = {}
    for n, count in sorted(counts.items()):
        own = distinct.where(F.size("embedding") == n)
        unit_hash = F.pmod(F.xxhash64("first_id"), F.lit(10**12)) / 10**12
        rows = own.where(unit_hash < max(SAMPLE, 4 * lists_for(count)) / count).select("first_id", "embedding").collect() or own.limit(1).collect()
        rows.sort(key=lambda r: r["first_id"])
        indexes[n] = fit_index(unit(np.array([r["embedding"] for r in rows], dtype=float)), lists_for(count))
    shared = spark.sparkContext.broadcast(indexes)

    def place(batches):
        for batch in batches:
            out = []
            for first, embedding, copies in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                out.append((first, embedding, copies))
            for n in sorted({len(e) for _, e, _ in out}):
                own = [r for r in out if len(r[1]) == n]
                centroids = shared.value[n].centroids
                lists = _nearest(unit(np.array([r[1] for r in own], dtype=float)), centroids, min(PROBES, len(centroids)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[0] for r in own], type=pa.int64()), pa.array([r[1] for r in own], type=pa.list_(pa.float32())),
                     pa.array([r[2] for r in own], type=pa.int64()), pa.array(lists.tolist(), type=pa.list_(pa.int32()))],
                    names=["first_id", "embedding", "copies", "lists"])

    placed = written(distinct.select(F.col("first_id").cast("long"), F.col("embedding").cast("array<float>"), "copies")
                     .mapInArrow(place, "first_id long, embedding array<float>, copies long, lists array<int>"), "placed-vectors")
    found = _search(placed, shared, least)
    links = found.groupBy("first_id").agg(F.sum("n_links").alias("n_links"))
    groups = connected_components(found.select(F.explode("near").alias("a"), F.col("first_id").alias("b")))
    known = (distinct.join(links, "first_id", "left").join(groups, F.col("first_id") == F.col("node"), "left")
             .select("embedding", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "first_id").alias("component_id")))
    return (vectors.select("vec_id", "embedding").join(known, "embedding", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def _search(placed: DataFrame, shared, least: float) -> DataFrame:
    """Per query vector and tile: the copies linked with it, and links that join its groups.

    A list is cut into blocks of items, and its queries into blocks, so that no
    task holds a whole long list.
    """
    n = F.size("embedding").alias("n")
    items = placed.select("first_id", "embedding", "copies", "lists", n, F.element_at("lists", 1).alias("list"))
    queries = placed.select("first_id", "embedding", "copies", "lists", n, F.explode("lists").alias("list"))
    blocks = (items.groupBy("n", "list").agg(F.ceil(F.count("*") / SIDE).alias("item_blocks"))
              .join(queries.groupBy("n", "list").agg(F.ceil(F.count("*") / SIDE).alias("query_blocks")), ["n", "list"]))

    def tiled(rows: DataFrame, own: str, other: str, is_item: bool) -> DataFrame:
        mine = F.pmod(F.xxhash64("first_id"), F.col(own))
        each = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))
        both = rows.join(blocks, ["n", "list"]).withColumn("mine", mine).withColumn("each", each)
        pair = ("mine", "each") if is_item else ("each", "mine")
        return both.select("first_id", "embedding", "copies", "lists", "list", F.lit(is_item).alias("is_item"),
                           F.xxhash64("n", "list", *pair).alias("tile"))

    def handle(table: pa.Table) -> list[tuple]:
        is_item = table.column("is_item").to_numpy()
        if is_item.all() or not is_item.any():
            return []
        ids, copies = table.column("first_id").to_numpy(), table.column("copies").to_numpy()
        vectors = unit(np.array(table.column("embedding").to_pylist(), dtype=float))
        index = shared.value[vectors.shape[1]]
        close = close_pairs(vectors[~is_item], vectors[is_item], index.centroids[table.column("list")[0].as_py()],
                            index.codebooks, least)
        close &= ids[~is_item][:, None] != ids[is_item]
        near: dict[int, list[int]] = {}
        for a, b in spanning_links(close):
            near.setdefault(a, []).append(int(ids[is_item][b]))
        linked = close @ copies[is_item]
        rows = [(int(ids[~is_item][i]), int(linked[i]), near.get(i, [])) for i in np.flatnonzero(close.any(axis=1)).tolist()]
        # Items that do not search the list of a query that found them have the link from here.
        lists = np.array(table.column("lists").to_pylist())
        a, b = np.nonzero(close)
        alone = (lists[is_item][b] != lists[~is_item][a, :1]).all(axis=1)
        gained = np.bincount(b[alone], weights=copies[~is_item][a[alone]], minlength=close.shape[1])
        return rows + [(int(ids[is_item][i]), int(gained[i]), []) for i in np.flatnonzero(gained).tolist()]

    tiles = tiled(items, "item_blocks", "query_blocks", True).unionAll(tiled(queries, "query_blocks", "item_blocks", False))
    return written(map_groups(tiles, "tile", handle, "first_id long, n_links long, near array<long>"), "vector-links")
