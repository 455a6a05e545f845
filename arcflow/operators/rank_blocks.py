"""Ranks passed along links in blocks of vertices.

Vertices are dealt into blocks by a hash of their id, and each knows its position there.
A block's links are kept in cells that hold positions, not ids.  In an iteration each
cell adds up what its links pass on to the same vertex and sends every other block one
packed vector.  Both ends keep the order of its values, so no id travels with them.

What travels is the change of a rank, not the rank: changes soon get small, and their
leading bytes, which are then zero, are placed side by side for the shuffle to compress.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arcflow.session import stored

#: Links of one cell at most, and links and vertices of one block on average.
LINKS_TOGETHER = 1 << 19


@dataclass
class RankBlocks:
    """``cells (home, cell, start, to, cuts)`` and ``fixed (home, ids, at, out, given)``, a row per cell and block.

    ``start`` has the position of each link's source, ``to`` the place of its target in what
    the cell sends, and ``cuts`` where that is cut for the blocks.  ``at`` has the positions
    of all that a block is sent, by sender.  ``given`` is what a vertex has of the rank that
    comes along no link.
    """

    cells: DataFrame
    fixed: DataFrame
    blocks: int
    vertices: int

    def release(self) -> None:
        self.cells.unpersist()
        self.fixed.unpersist()


def _home(column: str, blocks: int):
    return F.pmod(F.xxhash64(column), F.lit(blocks)).cast("int")


def _by_home(frame: DataFrame, blocks: int) -> DataFrame:
    """Dealt by block, over no more tasks than there are blocks."""
    return frame.repartition(min(blocks, int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))), "home")


def _kept(frame: DataFrame, blocks: int) -> DataFrame:
    """Stored, and persisted by block, so that iterations shuffle only what is sent."""
    return _by_home(stored(frame, "rank-blocks"), blocks).persist()


def _joined(arrays) -> np.ndarray:
    arrays = [a for a in arrays if len(a)]
    return np.concatenate(arrays) if arrays else np.empty(0)


@F.pandas_udf(T.BinaryType())
def _positions(ids: pd.Series, wanted: pd.Series) -> pd.Series:
    """Where the ids of each list in ``wanted`` are in ``ids``, which is sorted."""
    return pd.Series([np.searchsorted(i, _joined(w)).astype("i4").tobytes() if len(i) else b"" for i, w in zip(ids, wanted)])


@F.pandas_udf(T.BinaryType())
def _starts(ids: pd.Series, own: pd.Series, start: pd.Series) -> pd.Series:
    return pd.Series([np.searchsorted(i, o).astype("i4")[np.frombuffer(s, "i4")].tobytes() for i, o, s in zip(ids, own, start)])


@F.pandas_udf(T.BinaryType())
def _link_counts(ids: pd.Series, starts: pd.Series) -> pd.Series:
    return pd.Series([sum((np.bincount(np.frombuffer(s, "i4"), minlength=len(i)) for s in ([] if cells is None else cells)),
                          np.zeros(len(i))).tobytes() for i, cells in zip(ids, starts)])


@F.pandas_udf(T.BinaryType())
def _aligned(ids: pd.Series, known: pd.Series, values: pd.Series, others: pd.Series) -> pd.Series:
    """``values`` of the ``known`` ids in the order of ``ids``, and ``others`` for the rest."""
    def one(i, k, v, rest):
        rest = np.frombuffer(rest).copy()
        if k is not None and len(i):
            place = np.minimum(np.searchsorted(i, k), len(i) - 1)
            found = i[place] == k
            rest[place[found]] = v[found]
        return rest.tobytes()
    return pd.Series([one(*row) for row in zip(ids, known, values, others)])


def _values_of(blocks: RankBlocks, rows: DataFrame, others: str) -> DataFrame:
    """``fixed`` with ``aligned``, the ``value`` of each vertex in ``rows (id, value)``."""
    id_type = blocks.fixed.schema["ids"].dataType.elementType
    lists = rows.withColumn("id", F.col("id").cast(id_type)).groupBy(_home("id", blocks.blocks).alias("home")).agg(
        F.collect_list(F.struct("id", F.col("value").cast("double").alias("value"))).alias("rows"))
    lists = lists.select("home", F.col("rows.id").alias("known"), F.col("rows.value").alias("values"))
    return blocks.fixed.join(lists, "home", "left").withColumn("aligned", _aligned("ids", "known", "values", others)).drop("known", "values")


def rank_blocks(edges: DataFrame, vertex_ids: DataFrame | None = None, together: int = LINKS_TOGETHER) -> RankBlocks:
    """Blocks of the distinct links of ``edges (src, dst)`` and of all their ends and ``vertex_ids``."""
    edges = edges.select("src", "dst").where("src is not null and dst is not null")
    id_type = edges.schema["src"].dataType.simpleString()
    more = edges.select(F.col("src").alias("id")).limit(0) if vertex_ids is None else vertex_ids.where("id is not null")
    more = more.select(F.col("id").cast(id_type).alias("id"))
    blocks = max(1, math.ceil((edges.count() + more.count()) / LINKS_TOGETHER))

    def pack(key, links):
        links = links.sort_values(["target", "dst"])
        own, start = np.unique(links["src"].to_numpy(), return_inverse=True)
        dst = links["dst"].to_numpy()
        first = np.r_[True, dst[1:] != dst[:-1]]
        cuts = np.searchsorted(links["target"].to_numpy()[first], np.arange(blocks + 1))
        sent = dst[first]
        return pd.DataFrame({"home": [key[0]], "cell": [key[1]], "own": [own], "start": [start.astype("i4").tobytes()],
                             "to": [(np.cumsum(first) - 1).astype("i4").tobytes()], "cuts": [cuts.astype("i4").tobytes()],
                             "sent": [[sent[a:b] for a, b in zip(cuts, cuts[1:])]]})

    links = edges.withColumn("home", _home("src", blocks))
    links = _by_home(links, blocks).distinct().withColumn("target", _home("dst", blocks))
    number = F.row_number().over(Window.partitionBy("home").orderBy("target", "dst"))
    packed = stored(links.withColumn("cell", F.floor((number - 1) / together).cast("int")).groupBy("home", "cell")
              .applyInPandas(pack, f"home int, cell int, own array<{id_type}>, start binary, to binary, cuts binary, sent array<array<{id_type}>>"), "packed-links")
    # Who is in a block: sources of its links, targets that others send to, and further ids.
    sent = packed.select(F.col("home").alias("sender"), "cell", F.posexplode("sent").alias("home", "ids")).where(F.size("ids") > 0)
    own = packed.select("home", F.explode("own").alias("id")).unionAll(more.select(_home("id", blocks), "id"))
    sent = sent.groupBy("home").agg(F.array_sort(F.collect_list(F.struct("sender", "cell", "ids"))).alias("sent"))
    own = own.groupBy("home").agg(F.collect_set("id").alias("own"))

    @F.pandas_udf(f"array<{id_type}>")
    def members(own: pd.Series, sent: pd.Series) -> pd.Series:
        return pd.Series([np.unique(_joined([*([] if o is None else [o]), *([] if s is None else s)])) for o, s in zip(own, sent)])

    empty = F.array().cast(f"array<array<{id_type}>>")
    fixed = own.join(sent, "home", "full").select("home", "own", F.coalesce("sent.ids", empty).alias("sent"))
    fixed = fixed.select("home", members("own", "sent").alias("ids"), "sent").select("home", "ids", _positions("ids", "sent").alias("at"))
    fixed = stored(fixed, "blocks")
    cells = _kept(packed.join(fixed.select("home", "ids"), "home").select("home", "cell", _starts("ids", "own", "start").alias("start"), "to", "cuts"), blocks)
    out = cells.groupBy("home").agg(F.collect_list("start").alias("starts"))
    whole = _kept(fixed.join(out, "home", "left").select("home", "ids", "at", _link_counts("ids", "starts").alias("out"))
                  .withColumn("given", _ones("out")), blocks)
    n = whole.agg(F.coalesce(F.sum(F.size("ids")), F.lit(0))).first()[0]
    return RankBlocks(cells, whole, blocks, n)


@F.pandas_udf(T.BinaryType())
def _ones(like: pd.Series) -> pd.Series:
    return like.map(lambda v: np.ones(len(v) // 8).tobytes())


def with_seeds(blocks: RankBlocks, seeds: DataFrame) -> RankBlocks:
    """Blocks in which the distinct ids of ``seeds`` alone are given rank, in equal shares."""
    @F.pandas_udf(T.BinaryType())
    def scaled(flags: pd.Series, factor: pd.Series) -> pd.Series:
        return pd.Series([(np.frombuffer(v) * f).tobytes() for v, f in zip(flags, factor)])

    none = blocks.fixed.withColumn("given", scaled("given", F.lit(0.0)))
    marked = _values_of(replace(blocks, fixed=none), seeds.select("id", F.lit(1.0).alias("value")), "given").drop("given")
    marked = stored(marked, "seeds")
    chosen = marked.agg(F.sum(_total("aligned"))).first()[0] or 1.0
    fixed = _kept(marked.select("home", "ids", "at", "out", scaled("aligned", F.lit(blocks.vertices / chosen)).alias("given")), blocks.blocks)
    blocks.fixed.unpersist()
    return replace(blocks, fixed=fixed)


@F.pandas_udf(T.DoubleType())
def _total(vectors: pd.Series) -> pd.Series:
    return vectors.map(lambda v: float(np.frombuffer(v).sum()))


def _pack(sums: np.ndarray, unit: float) -> np.ndarray:
    """Bytes of each value, those of equal weight side by side.

    Values are whole numbers of ``unit``, or single-precision numbers if it is 0.
    """
    if unit:
        whole = np.rint(sums / unit).astype("i8")
        values = (whole << 1) ^ (whole >> 63)
    else:
        values = sums.astype("f4")
    return values.view("u1").reshape(len(values), values.itemsize)


def _unpack(packed: bytes, unit: float) -> np.ndarray:
    width = 8 if unit else 4
    values = np.ascontiguousarray(np.frombuffer(packed, "u1").reshape(width, -1).T)
    if not unit:
        return values.view("f4").ravel().astype("f8")
    whole = values.view("u8").ravel()
    return ((whole >> np.uint64(1)).astype("i8") ^ -(whole & np.uint64(1)).astype("i8")) * unit


_STATE = "rank binary, unsent binary, share binary, dangling double, moved double, moving boolean"


def _state(rank, unsent, change, out, damping, least) -> tuple:
    """A block's new state: a change is passed on once it is more than ``least`` times the rank."""
    moving = (np.abs(unsent) > least * rank) & (out > 0)
    share = np.where(moving, unsent, 0.0) * damping / np.maximum(out, 1)
    left = np.where(moving, 0.0, unsent).tobytes() if least else b""
    return rank.tobytes(), left, share.tobytes(), float(rank[out == 0].sum()), float(np.abs(change).max(initial=0)), bool(moving.any())


def first_state(blocks: RankBlocks, damping: float, least: float = 0.0, start: DataFrame | None = None) -> DataFrame:
    """The state to start from: the ranks in ``start (id, rank)``, or else what each vertex is given."""
    @F.pandas_udf(_STATE)
    def begin(rank: pd.Series, out: pd.Series) -> pd.DataFrame:
        rows = [(np.frombuffer(r), np.frombuffer(o)) for r, o in zip(rank, out)]
        return pd.DataFrame([_state(r, r, r, o, damping, least) for r, o in rows], columns=[c.split()[0] for c in _STATE.split(", ")])

    fixed = blocks.fixed.withColumn("aligned", F.col("given"))
    if start is not None:
        fixed = _values_of(blocks, start.select("id", F.col("rank").alias("value")), "given")
    return fixed.select("home", begin("aligned", "out").alias("s")).select("home", "s.*")


def next_state(blocks: RankBlocks, state: DataFrame, damping: float, base: float, before: float | None, least: float = 0.0) -> DataFrame:
    """One iteration: ``base`` times what each vertex is given, plus what comes along its links.

    ``before`` is the ``base`` of the iteration before, or None in the first one.
    """
    # Small enough for sums of ranks to be exact to about 1e-17 of all ranks, and never too large for 63 bits.
    unit = 0.0 if least else 2.0 ** (math.ceil(math.log2(blocks.vertices)) - 60)

    @F.pandas_udf("array<binary>")
    def send(share: pd.Series, start: pd.Series, to: pd.Series, cuts: pd.Series) -> pd.Series:
        def one(share, start, to, cuts):
            sums = np.bincount(np.frombuffer(to, "i4"), np.frombuffer(share)[np.frombuffer(start, "i4")])
            packed, cuts = _pack(sums, unit), np.frombuffer(cuts, "i4")
            return [packed[a:b].T.tobytes() for a, b in zip(cuts, cuts[1:])]
        return pd.Series([one(*row) for row in zip(share, start, to, cuts)])

    @F.pandas_udf(_STATE)
    def receive(rank: pd.Series, unsent: pd.Series, out: pd.Series, given: pd.Series, at: pd.Series, heard: pd.Series) -> pd.DataFrame:
        def one(rank, unsent, out, given, at, heard):
            rank, out, given = np.frombuffer(rank), np.frombuffer(out), np.frombuffer(given)
            change = base * given - (rank if before is None else before * given)
            if heard is not None:
                change = change + np.bincount(np.frombuffer(at, "i4"), _joined([_unpack(h, unit) for h in heard]), len(rank))
            return _state(rank + change, change + np.frombuffer(unsent) if least else change, change, out, damping, least)
        return pd.DataFrame([one(*row) for row in zip(rank, unsent, out, given, at, heard)], columns=[c.split()[0] for c in _STATE.split(", ")])

    sent = (blocks.cells.join(state.select("home", "share"), "home")
            .select(F.col("home").alias("sender"), "cell", F.posexplode(send("share", "start", "to", "cuts")).alias("home", "values"))
            .where(F.length("values") > 0))
    heard = _by_home(sent, blocks.blocks).groupBy("home").agg(F.array_sort(F.collect_list(F.struct("sender", "cell", "values"))).alias("heard"))
    return (blocks.fixed.join(state.select("home", "rank", "unsent"), "home").join(heard, "home", "left")
            .select("home", receive("rank", "unsent", "out", "given", "at", "heard.values").alias("s")).select("home", "s.*"))


def ranks_of(blocks: RankBlocks, state: DataFrame, factor: float = 1.0) -> DataFrame:
    """``(id, rank)`` of every vertex, ranks times ``factor``."""
    @F.pandas_udf("array<double>")
    def plain(rank: pd.Series) -> pd.Series:
        return rank.map(lambda r: np.frombuffer(r) * factor)

    rows = blocks.fixed.select("home", "ids").join(state.select("home", "rank"), "home").select("ids", plain("rank").alias("ranks"))
    return rows.select(F.explode(F.arrays_zip("ids", "ranks")).alias("row")).select(F.col("row.ids").alias("id"), F.col("row.ranks").alias("rank"))


def rank_total(state: DataFrame) -> float:
    """The sum of all ranks of a state."""
    return state.agg(F.sum(_total("rank"))).first()[0] or 0.0
