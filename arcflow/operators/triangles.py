"""Directed triangle counts under several multiplicity rules.

With ``n(x, y)`` the number of edge rows ``x -> y`` and ``e(x, y) = [n > 0]``,
the closed-path count of a mode sums a term over ordered triples ``(a, b, c)``:

=============  ======================================  =============
mode           term                                    triples
=============  ======================================  =============
walks          ``n(a,b) n(b,c) n(c,a)``                all
probe_walks    ``n(a,b) e(b,c) e(c,a)``                all
paths          ``n(a,b) n(b,c) e(c,a)``                ``a != c``
probe_paths    ``n(a,b) e(b,c) e(c,a)``                ``a != c``
simple         ``e(a,b) e(b,c) e(c,a)``, no self-loops  distinct, per cycle
=============  ======================================  =============

and ``triangles = closed_paths div 3``.  The modes agree on graphs without
parallel edges and self-loops.

All modes come from one enumeration of *undirected* triangles of the distinct
vertex pairs, each found exactly once at its lowest-ranked vertex, where a
vertex ranks by (distinct-neighbour degree, id) (Suri and Vassilvitskii,
"Counting Triangles and the Curse of the Last Reducer", WWW 2011).  Orienting
every pair from lower to higher rank bounds each vertex's out-degree by
``sqrt(2 * pairs)``: a hub is ranked last and never centres a wedge, so the
wedge join stays near ``pairs ** 1.5`` rows instead of ``sum in * out``.  The
six directed multiplicities of each triangle ride along, so every mode is a
column expression.  Triples with a repeated vertex involve only one vertex
pair plus self-loops and are added from the pair table directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcflow.operators.graph import weighted_edges
from arcflow.operators.skew import expand_weights, split_weights
from arcflow.session import stored

MODES = ("walks", "probe_walks", "paths", "probe_paths", "simple")

#: Equal closed walks that one task lists in a row at most.
WALKS_TOGETHER = 16_384


def _pairs_and_loops(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct vertex pairs ``(lo, hi, n_f, n_r)`` with ``n_f = n(lo, hi)`` and
    ``n_r = n(hi, lo)``, and self-loops ``(v, l)``."""
    w = weighted_edges(edges)
    loops = w.where(F.col("src") == F.col("dst")).select(F.col("src").alias("v"),
                                                          F.col("n").alias("l"))
    lo = F.least("src", "dst")
    pairs = (w.where(F.col("src") != F.col("dst"))
             .groupBy(lo.alias("lo"), F.greatest("src", "dst").alias("hi"))
             .agg(F.sum(F.when(F.col("src") == lo, F.col("n")).otherwise(0)).alias("n_f"),
                  F.sum(F.when(F.col("src") != lo, F.col("n")).otherwise(0)).alias("n_r")))
    return pairs, loops


def _oriented(pairs: DataFrame) -> DataFrame:
    """Each pair as ``u -> x`` from lower to higher (degree, id) rank, with
    ``n_ux``, ``n_xu`` and the degrees ``du``, ``dx``."""
    deg = (pairs.select(F.explode(F.array("lo", "hi")).alias("v"))
           .groupBy("v").agg(F.count(F.lit(1)).alias("d")))
    with_deg = (pairs.join(deg.select(F.col("v").alias("lo"), F.col("d").alias("d_lo")), "lo")
                .join(deg.select(F.col("v").alias("hi"), F.col("d").alias("d_hi")), "hi"))
    lo_first = (F.col("d_lo") < F.col("d_hi")) | (
        (F.col("d_lo") == F.col("d_hi")) & (F.col("lo") < F.col("hi")))
    return with_deg.select(
        F.when(lo_first, F.col("lo")).otherwise(F.col("hi")).alias("u"),
        F.when(lo_first, F.col("hi")).otherwise(F.col("lo")).alias("x"),
        F.when(lo_first, F.col("n_f")).otherwise(F.col("n_r")).alias("n_ux"),
        F.when(lo_first, F.col("n_r")).otherwise(F.col("n_f")).alias("n_xu"),
        F.when(lo_first, F.col("d_lo")).otherwise(F.col("d_hi")).alias("du"),
        F.when(lo_first, F.col("d_hi")).otherwise(F.col("d_lo")).alias("dx"))


def _corners(oriented: DataFrame) -> DataFrame:
    """``(u, v, w)``: the three vertices of each triangle, in rank order.

    Every vertex sends each of its higher-ranked neighbours the list of those above it, which
    is compared there with that neighbour's own list.  So wedges travel as lists of
    ids, not as rows, and only triangles become rows.
    """
    lists = (oriented.groupBy("u").agg(F.sort_array(F.collect_list(F.struct("dx", "x"))).alias("above"))
             .select("u", F.col("above.x").alias("above")))
    sent = (lists.where(F.size("above") > 1).select("u", "above", F.posexplode("above").alias("i", "v"))
            .where(F.col("i") < F.size("above") - 1)
            .select("u", "v", F.slice("above", F.col("i") + 2, F.size("above")).alias("later")))
    met = sent.join(lists.select(F.col("u").alias("v"), "above"), "v")
    return met.select("u", "v", F.explode_outer(F.array_intersect("later", "above")).alias("w")).where("w is not null")


def _triangles_of_pairs(pairs: DataFrame) -> DataFrame:
    """Triangles of a pair table from :func:`_pairs_and_loops`."""
    o = stored(_oriented(pairs), "oriented-pairs")
    closing = o.select(F.col("u").alias("v"), F.col("x").alias("w"),
                       F.col("n_ux").alias("n_vw"), F.col("n_xu").alias("n_wv"))
    tri = _corners(o).join(closing, ["v", "w"])
    uv = o.select(F.col("u"), F.col("x").alias("v"), F.col("n_ux").alias("n_uv"),
                  F.col("n_xu").alias("n_vu"))
    uw = o.select(F.col("u"), F.col("x").alias("w"), F.col("n_ux").alias("n_uw"),
                  F.col("n_xu").alias("n_wu"))
    tri = tri.join(uv, ["u", "v"]).join(uw, ["u", "w"])
    return tri.select("u", "v", "w", "n_uv", "n_vu", "n_uw", "n_wu", "n_vw", "n_wv")


def undirected_triangles(edges: DataFrame) -> DataFrame:
    """Every set ``{u, v, w}`` of three distinct vertices joined pairwise,
    once, with the six multiplicities ``n_uv, n_vu, n_uw, n_wu, n_vw, n_wv``.

    ``u`` has the lowest rank and ``v`` ranks below ``w``.  Multiplicities are
    attached to the triangles found.
    """
    pairs, _ = _pairs_and_loops(edges)
    return _triangles_of_pairs(pairs)


def triangle_corners(edges: DataFrame) -> DataFrame:
    """``(u, v, w)`` of :func:`undirected_triangles`, without the multiplicities."""
    pairs, _ = _pairs_and_loops(edges)
    return _corners(stored(_oriented(pairs), "oriented-pairs"))


def timed_triangles(links: DataFrame) -> DataFrame:
    """``(first, last)``: the earliest and latest link time of every directed 3-cycle.

    ``links`` holds distinct ``(src, dst)`` of different vertices and a ``time`` that
    is never null.  Three vertices that all follow each other make two cycles.
    """
    forth = F.col("src") < F.col("dst")
    pairs = links.groupBy(F.least("src", "dst").alias("lo"), F.greatest("src", "dst").alias("hi")).agg(
        F.max(F.when(forth, F.col("time"))).alias("n_f"), F.max(F.when(~forth, F.col("time"))).alias("n_r"))
    cycles = (F.array("n_uv", "n_vw", "n_wu"), F.array("n_uw", "n_wv", "n_vu"))
    times = _triangles_of_pairs(pairs).select(F.explode(F.array(*cycles)).alias("times"))
    return (times.where(~F.exists("times", lambda t: t.isNull()))
            .select(F.array_min("times").alias("first"), F.array_max("times").alias("last")))


def _e(c: str):
    return (F.col(c) > 0).cast("long")


def triangle_counts(edges: DataFrame) -> DataFrame:
    """One row with the closed-path count of every mode in :data:`MODES`.

    ``simple`` here is the number of directed 3-cycles among distinct pairs
    without self-loops (its closed-path count is three times that).
    """
    pairs, loops = _pairs_and_loops(edges)
    pairs, loops = stored(pairs, "pairs"), stored(loops, "self-follows")
    tri = _triangles_of_pairs(pairs)
    c1 = _e("n_uv") * _e("n_vw") * _e("n_wu")
    c2 = _e("n_uw") * _e("n_wv") * _e("n_vu")
    tri_terms = tri.select(
        (3 * (F.col("n_uv") * F.col("n_vw") * F.col("n_wu")
              + F.col("n_uw") * F.col("n_wv") * F.col("n_vu"))).alias("walks"),
        (c1 * (F.col("n_uv") + F.col("n_vw") + F.col("n_wu"))
         + c2 * (F.col("n_uw") + F.col("n_wv") + F.col("n_vu"))).alias("probe_walks"),
        (c1 * (F.col("n_uv") * F.col("n_vw") + F.col("n_vw") * F.col("n_wu")
               + F.col("n_wu") * F.col("n_uv"))
         + c2 * (F.col("n_uw") * F.col("n_wv") + F.col("n_wv") * F.col("n_vu")
                 + F.col("n_vu") * F.col("n_uw"))).alias("paths"),
        (c1 * (F.col("n_uv") + F.col("n_vw") + F.col("n_wu"))
         + c2 * (F.col("n_uw") + F.col("n_wv") + F.col("n_vu"))).alias("probe_paths"),
        (c1 + c2).alias("simple"))

    mutual = pairs.where((F.col("n_f") > 0) & (F.col("n_r") > 0))
    lx = loops.select(F.col("v").alias("lo"), F.col("l").alias("l_x"))
    ly = loops.select(F.col("v").alias("hi"), F.col("l").alias("l_y"))
    mp = (mutual.join(lx, "lo", "left").join(ly, "hi", "left")
          .fillna(0, ["l_x", "l_y"]))
    ex, ey = _e("l_x"), _e("l_y")
    zero = F.lit(0).cast("long")
    pair_terms = mp.select(
        (3 * (F.col("l_x") + F.col("l_y")) * F.col("n_f") * F.col("n_r")).alias("walks"),
        (F.col("l_x") + F.col("l_y") + F.col("n_r") * ex + F.col("n_f") * ey
         + F.col("n_f") * ex + F.col("n_r") * ey).alias("probe_walks"),
        ((F.col("l_x") + F.col("l_y")) * (F.col("n_f") + F.col("n_r"))).alias("paths"),
        (F.col("l_x") + F.col("l_y") + F.col("n_r") * ex + F.col("n_f") * ey).alias("probe_paths"),
        zero.alias("simple"))
    loop_terms = loops.select((F.col("l") * F.col("l") * F.col("l")).alias("walks"),
                              F.col("l").alias("probe_walks"), zero.alias("paths"),
                              zero.alias("probe_paths"), zero.alias("simple"))
    terms = tri_terms.unionByName(pair_terms).unionByName(loop_terms)
    return terms.agg(*[F.coalesce(F.sum(m), zero).cast("long").alias(m) for m in MODES])


def triangles_per_vertex(edges: DataFrame) -> DataFrame:
    """``(id, triangles)``: the number of directed 3-cycles among distinct
    pairs (self-loops and repeats ignored) that pass through each vertex,
    for vertices on at least one.

    Each undirected triangle is found once and credits its cycles (zero, one
    or both orientations) to its three corners, so no cycle is listed three
    times and a hub costs no more than its triangles.
    """
    tri = undirected_triangles(edges)
    cycles = (_e("n_uv") * _e("n_vw") * _e("n_wu") + _e("n_uw") * _e("n_wv") * _e("n_vu"))
    corners = tri.select(cycles.alias("k"), F.explode(F.array("u", "v", "w")).alias("id"))
    return (corners.where(F.col("k") > 0).groupBy("id")
            .agg(F.sum("k").cast("long").alias("triangles")))


def closed_counts(counts: DataFrame, mode: str) -> DataFrame:
    """``(closed_paths, triangles)`` of one mode from :func:`triangle_counts`."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    if mode == "simple":
        return counts.select((3 * F.col("simple")).cast("long").alias("closed_paths"),
                             F.col("simple").alias("triangles"))
    return counts.select(F.col(mode).alias("closed_paths"),
                         F.expr(f"{mode} div 3").cast("long").alias("triangles"))


def triangle_count(edges: DataFrame, mode: str = "walks") -> DataFrame:
    """One row ``(closed_paths, triangles)`` for ``mode``."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    return closed_counts(triangle_counts(edges), mode)


def closed_walks(edges: DataFrame) -> DataFrame:
    """Every closed walk ``a -> b -> c -> a``, one row ``(a, b, c)`` per
    triple of edge rows; ``a``, ``b``, ``c`` need not differ.

    Each directed 3-cycle of single edges appears three times, once per
    rotation; the row count equals the ``walks`` closed-path count.
    """
    pairs, loops = _pairs_and_loops(edges)
    pairs, loops = stored(pairs, "pairs"), stored(loops, "self-follows")
    tri = _triangles_of_pairs(pairs)
    cycles = tri.select(F.inline(F.array(
        F.struct(F.col("u").alias("a"), F.col("v").alias("b"), F.col("w").alias("c"),
                 (F.col("n_uv") * F.col("n_vw") * F.col("n_wu")).alias("k")),
        F.struct(F.col("u").alias("a"), F.col("w").alias("b"), F.col("v").alias("c"),
                 (F.col("n_uw") * F.col("n_wv") * F.col("n_vu")).alias("k")))))

    mutual = pairs.where((F.col("n_f") > 0) & (F.col("n_r") > 0))
    both = mutual.select(F.inline(F.array(
        F.struct(F.col("lo").alias("x"), F.col("hi").alias("y"),
                 (F.col("n_f") * F.col("n_r")).alias("m")),
        F.struct(F.col("hi").alias("x"), F.col("lo").alias("y"),
                 (F.col("n_f") * F.col("n_r")).alias("m")))))
    with_loop = both.join(loops.select(F.col("v").alias("x"), "l"), "x")
    degenerate = with_loop.select(F.col("x").alias("a"), F.col("x").alias("b"), F.col("y").alias("c"),
                                  (F.col("l") * F.col("m")).alias("k"))
    cubes = loops.select(F.col("v").alias("a"), F.col("v").alias("b"), F.col("v").alias("c"),
                         (F.col("l") * F.col("l") * F.col("l")).alias("k"))
    weighted = cycles.unionByName(degenerate).unionByName(cubes).where(F.col("k") > 0)
    # A few accounts with many repeats make most of the rows, so their walks are dealt over all tasks.
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = split_weights(weighted, "k", WALKS_TOGETHER).repartition(parts, "a", "b", "c", "_part")
    turns = F.array(F.struct("a", "b", "c"), F.struct(F.col("b").alias("a"), F.col("c").alias("b"), F.col("a").alias("c")),
                    F.struct(F.col("c").alias("a"), F.col("a").alias("b"), F.col("b").alias("c")))
    once = (F.col("a") == F.col("b")) & (F.col("b") == F.col("c"))
    rotated = dealt.select("k", F.inline(F.when(once, F.slice(turns, 1, 1)).otherwise(turns)))
    return expand_weights(rotated, "k").select("a", "b", "c")
