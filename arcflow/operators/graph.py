"""Basic operators over an edge DataFrame ``(src, dst)``.

Edges are directed ``src -> dst`` (follower -> followee).  Repeated rows are
parallel edges and ``src == dst`` is a self-loop; operators say when they
count repeats.  All aggregations here are hash aggregations with map-side
partial aggregation, so a followee holding a large share of all rows costs one
partial row per map task, not one task holding all its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def follower_count(edges: DataFrame) -> DataFrame:
    """``(id, followers)``: edge rows ending at each ``dst``, repeats counted.

    Vertices that are never a ``dst`` are absent; the followers sum to the
    number of edge rows.
    """
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("followers"))


def distinct_follower_count(edges: DataFrame) -> DataFrame:
    """``(id, followers)``: distinct ``src`` values per ``dst``, self-loops
    excluded.

    Spark plans the distinct count as two aggregations, first on
    ``(dst, src)`` and then on ``dst``, each with partial aggregation, so no
    single task ever holds the follower set of a hot followee.
    """
    return (edges.where(F.col("src") != F.col("dst"))
            .groupBy(F.col("dst").alias("id"))
            .agg(F.countDistinct("src").alias("followers")))


def approx_distinct_follower_count(edges: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """``(id, followers_estimate)`` from HyperLogLog sketches.

    Uses Spark's DataSketches HLL aggregate: small follower sets stay in the
    sketch's compact list/set form (effectively exact), large ones use
    ``2**lg_config_k`` registers (relative standard error about
    ``1.04 / sqrt(2**lg_config_k)``, 0.8% for the default).  Sketches merge
    map-side, so a hot followee costs one small sketch per map task instead of
    a shuffle of its distinct followers.  Repeated rows never change an
    estimate; self-loops are excluded.
    """
    return (edges.where(F.col("src") != F.col("dst"))
            .groupBy(F.col("dst").alias("id"))
            .agg(F.hll_sketch_agg("src", lg_config_k).alias("_sketch"))
            .select("id", F.hll_sketch_estimate("_sketch").cast("double")
                    .alias("followers_estimate")))


def degrees(edges: DataFrame) -> DataFrame:
    """``(id, in_degree, out_degree)`` in one pass over the edges.

    Each edge row is expanded to one row for each end and summed; a self-loop
    adds one to both degrees.  Only ids that occur in some edge appear.
    """
    ends = edges.select(F.inline(F.array(
        F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
        F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")))))
    return ends.groupBy("id").agg(F.sum("i").cast("long").alias("in_degree"),
                                  F.sum("o").cast("long").alias("out_degree"))


def cap_ids(edges: DataFrame, max_id: int, inclusive: bool = False) -> DataFrame:
    """Keep edges whose two ids are both ``< max_id`` (``<=`` if inclusive).

    Written as a column predicate so that Catalyst pushes it into the scan.
    """
    cap = F.lit(int(max_id))
    if inclusive:
        cond = (F.col("src") <= cap) & (F.col("dst") <= cap)
    else:
        cond = (F.col("src") < cap) & (F.col("dst") < cap)
    return edges.where(cond)


def maybe_cap(edges: DataFrame, max_id: int | None, inclusive: bool = True) -> DataFrame:
    """:func:`cap_ids` when ``max_id`` is given, else the edges unchanged."""
    return edges if max_id is None else cap_ids(edges, max_id, inclusive)


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap the ends of every edge; other columns are kept."""
    others = [c for c in edges.columns if c not in ("src", "dst")]
    return edges.select(*others, F.col("dst").alias("src"), F.col("src").alias("dst"))


def distinct_edges(edges: DataFrame) -> DataFrame:
    """The set of distinct ``(src, dst)`` pairs, self-loops included."""
    return edges.select("src", "dst").distinct()


def weighted_edges(edges: DataFrame) -> DataFrame:
    """``(src, dst, n)``: each distinct pair with its number of edge rows.

    This is the pre-aggregation used by every path and triangle count, so
    parallel edges are never multiplied out before a join.
    """
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))


def adjacency(edges: DataFrame, distinct: bool = True) -> DataFrame:
    """``(id, successors)``: the sorted successors of every ``src``.

    With ``distinct`` each successor appears once; otherwise repeats are kept.
    The array is the requested output shape; graph algorithms in this package
    work on edge tables instead and never build adjacency arrays.
    """
    if distinct:
        agg = F.sort_array(F.collect_set("dst"))
    else:
        agg = F.sort_array(F.collect_list("dst"))
    return edges.groupBy(F.col("src").alias("id")).agg(agg.alias("successors"))


def vertices(edges: DataFrame, extra_ids: DataFrame | None = None) -> DataFrame:
    """``id`` of every edge end, plus the ids of ``extra_ids`` when given."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    if extra_ids is not None:
        ends = ends.unionByName(extra_ids.select("id"))
    return ends.distinct()


def dangling_vertices(edges: DataFrame, vertex_ids: DataFrame | None = None) -> DataFrame:
    """Vertices that are never a ``src``.

    ``vertex_ids`` (an ``id`` column) adds vertices that are not in the edge
    list, such as accounts nobody follows; they are dangling.
    """
    verts = vertices(edges, vertex_ids)
    return verts.join(edges.select(F.col("src").alias("id")).distinct(), "id", "left_anti")


def isolated_vertices(edges: DataFrame, vertex_ids: DataFrame) -> DataFrame:
    """Rows of ``vertex_ids`` whose ``id`` is in no edge at either end."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    return vertex_ids.join(ends, "id", "left_anti")


def mutual_pairs(edges: DataFrame) -> DataFrame:
    """``(a, b)`` with ``a < b`` and edges both ways; repeats count once."""
    pairs = (edges.where(F.col("src") != F.col("dst"))
             .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"),
                     (F.col("src") < F.col("dst")).alias("forward")))
    return (pairs.groupBy("a", "b")
            .agg(F.max(F.col("forward").cast("int")).alias("f"),
                 F.min(F.col("forward").cast("int")).alias("r"))
            .where((F.col("f") == 1) & (F.col("r") == 0))
            .select("a", "b"))


def count_histogram(counts: DataFrame, ids: DataFrame, count_col: str = "followers",
                    out_count: str = "accounts") -> DataFrame:
    """How many of ``ids`` have each count value, missing counts as 0."""
    per_id = (ids.join(counts.select("id", count_col), "id", "left")
              .select(F.coalesce(F.col(count_col), F.lit(0)).cast("long").alias(count_col)))
    return per_id.groupBy(count_col).agg(F.count(F.lit(1)).alias(out_count))


def top_k(df: DataFrame, k: int, order: list, position: str = "position") -> DataFrame:
    """The first ``k`` rows under ``order`` with a 1-based ``position``.

    Runs as a per-partition top-k followed by a merge of at most ``k`` rows
    per partition (``TakeOrderedAndProject``); numbering happens on those
    ``k`` rows only.
    """
    best = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return best.withColumn(position, F.row_number().over(w).cast("int"))
