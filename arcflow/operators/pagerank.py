"""PageRank with dangling-vertex handling, in two variants.

Both start every vertex at 1.0, so ranks sum to ``N`` (not 1), use damping
0.85 and run a fixed number of iterations.

``exact``
    Links are the distinct edges.  ``D`` is the old rank of the dangling
    vertices and ``r'(v) = 0.15 + 0.85 * sum_{u->v} r(u)/out(u) + 0.85 * D/N``.

``deferred``
    Links are edge rows, repeats counting.  The dangling mass is truncated to
    five decimals and added at the start of the next iteration:
    ``x(u) = s(u) + c``, ``s'(v) = 0.15 + 0.85 * sum_{u->v} x(u)/out(u)``,
    ``c' = sum_dangling floor(x(u) * 1e5) / 1e5 * 0.85 / N``.  The stored score
    ``s`` never includes the last carry.

Plan per iteration: the rank table (one row per vertex) joins the link table
on the source and the contributions are summed per destination with partial
aggregation.  Links of a source with more than ``block`` out-links are spread
over several salt buckets and that source's rank row is replicated to each,
so a bot following millions of accounts does not pin one task.  The link table
is persisted once, hash-partitioned by its join key.  Each iteration's ranks
are cached and reliably checkpointed every few iterations, so the lineage
stays short and a lost executor recomputes at most a few iterations; the
dangling mass is a one-number aggregate that also builds the cached state.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcflow.functions.numeric import truncate_decimals
from arcflow.operators.graph import distinct_edges, vertices, weighted_edges
from arcflow.operators.rank_blocks import LINKS_TOGETHER, first_state, next_state, rank_blocks, rank_total, ranks_of, with_seeds
from arcflow.session import stored

DAMPING = 0.85
TELEPORT = 0.15

#: Out-links per salt bucket of a high out-degree source.
LINK_BLOCK = 4096


@dataclass
class DeferredResult:
    """Scores after the last iteration and the carry not yet applied."""

    scores: DataFrame
    carry: float


def link_table(weighted: DataFrame, block: int = LINK_BLOCK) -> tuple[DataFrame, DataFrame]:
    """``links (src, _salt, dst, n)`` and ``out (id, out, _s)`` from weighted
    edges ``(src, dst, n)``; ``out`` sums ``n``."""
    out = weighted.groupBy(F.col("src").alias("id")).agg(
        F.sum("n").cast("double").alias("out"), F.count(F.lit(1)).alias("_rows"))
    out = out.withColumn("_s", F.ceil(F.col("_rows") / block).cast("int")).drop("_rows")
    links = (weighted.join(out.select(F.col("id").alias("src"), "_s"), "src")
             .select("src", F.pmod(F.xxhash64("dst"), F.col("_s")).cast("int").alias("_salt"),
                     "dst", F.col("n").cast("double").alias("n")))
    return links, out


def along_links(links: DataFrame, values: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of each row of ``values (id, _s, ...)`` at every successor ``id`` it has in ``links``.

    The links are streamed past the values, which are few per partition, and are never sorted.
    """
    src = values.select(F.col("id").alias("src"), F.explode(F.sequence(F.lit(0), F.col("_s") - 1)).alias("_salt"), *columns)
    kept = [c for c in links.columns if c not in ("src", "_salt", "dst")]
    return links.join(src.hint("shuffle_hash"), ["src", "_salt"]).select(F.col("dst").alias("id"), *kept, *columns)


def _contributions(state: DataFrame, links: DataFrame, value: str) -> DataFrame:
    """``(id, _sum)``: ``sum over links u->v of n * value(u) / out(u)``."""
    shares = state.where(F.col("out") > 0).select("id", "_s", (F.col(value) / F.col("out")).alias("_share"))
    return along_links(links, shares, "_share").groupBy("id").agg(F.sum(F.col("n") * F.col("_share")).alias("_sum"))


def initial_state(edges: DataFrame, vertex_ids: DataFrame | None = None) -> DataFrame:
    """``(id, rank, links)``: every vertex at rank 1.0 with its distinct
    successors sorted; dangling vertices get an empty list."""
    verts = vertices(edges, vertex_ids)
    adj = (distinct_edges(edges).groupBy(F.col("src").alias("id"))
           .agg(F.sort_array(F.collect_list("dst")).alias("links")))
    return (verts.join(adj, "id", "left")
            .select("id", F.lit(1.0).alias("rank"),
                    F.coalesce("links", F.array().cast(adj.schema["links"].dataType)).alias("links")))


def contributions(edges: DataFrame) -> DataFrame:
    """``(src, dst, contribution)``: ``1.0 / out(src)`` for every edge row,
    ``out`` counting rows; the shares of one source sum to 1."""
    out = edges.groupBy(F.col("src").alias("_src")).agg(F.count(F.lit(1)).alias("_out"))
    return (edges.join(out, edges["src"] == out["_src"])
            .select("src", "dst", (F.lit(1.0) / F.col("_out")).alias("contribution")))


def one_step(edges: DataFrame, vertex_ids: DataFrame | None = None,
             block: int = LINK_BLOCK) -> DataFrame:
    """``(id, rank)`` after one damped step from all-ones ranks, without
    dangling redistribution; edge rows count with repeats and vertices
    without in-links get exactly 0.15."""
    links, out = link_table(weighted_edges(edges), block)
    verts = vertices(edges, vertex_ids)
    state = (verts.join(out, "id", "left").fillna({"out": 0.0, "_s": 1})
             .withColumn("rank", F.lit(1.0)))
    sums = _contributions(state, links, "rank")
    return (verts.join(sums, "id", "left")
            .select("id", (F.lit(TELEPORT) + F.lit(DAMPING) * F.coalesce("_sum", F.lit(0.0)))
                    .alias("rank")))


def dangling_mass(edges: DataFrame, vertex_ids: DataFrame | None = None) -> DataFrame:
    """One row ``(dangling_mass, vertices, share)`` for all-ones ranks:
    the number of dangling vertices, ``N`` and ``0.85 * mass / N``."""
    verts = vertices(edges, vertex_ids)
    srcs = edges.select(F.col("src").alias("id")).distinct().withColumn("_has_out", F.lit(1))
    flagged = verts.join(srcs, "id", "left")
    agg = flagged.agg(F.sum(F.when(F.col("_has_out").isNull(), 1.0).otherwise(0.0)).alias("m"),
                      F.count(F.lit(1)).alias("n"))
    return agg.select(F.coalesce("m", F.lit(0.0)).alias("dangling_mass"),
                      F.col("n").cast("long").alias("vertices"),
                      F.when(F.col("n") > 0, F.lit(DAMPING) * F.coalesce("m", F.lit(0.0)) / F.col("n"))
                      .otherwise(F.lit(0.0)).alias("share"))


def _vertex_state(verts: DataFrame, out: DataFrame, value: str) -> DataFrame:
    return (verts.join(out, "id", "left").fillna({"out": 0.0, "_s": 1})
            .withColumn(value, F.lit(1.0)))


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def prepare_links(links: DataFrame) -> DataFrame:
    """Persist the loop-invariant link table hash-partitioned by its join key,
    so iterations shuffle only the (much smaller) rank side."""
    return links.repartition(_partitions(links), "src", "_salt").persist()


def by_id(state: DataFrame) -> DataFrame:
    """Persist what stays the same for each vertex, partitioned by ``id``, so that
    an iteration shuffles only the new sums."""
    return state.repartition(_partitions(state), "id").persist()


def _advance(state: DataFrame, step: int, every: int, last: bool,
             cached: list[DataFrame]) -> DataFrame:
    """Materialize the new state and return the table to continue from.

    Every state is cached (so it is computed once, however often it is read).
    Every ``every`` iterations and after the last one it is also reliably
    checkpointed, which cuts the lineage; the checkpoint job reads the cache
    instead of recomputing the iteration, and the caches of the states before
    it are released.  The last state is returned as its checkpoint, uncached.
    ``cached`` holds the states still in memory.
    """
    state = state.persist()
    cached.append(state)
    if step % every == 0 or last:
        state = state.checkpoint(eager=True)
        for old in cached:
            old.unpersist()
        cached[:] = []
        if not last:
            state = state.persist()
            cached.append(state)
    return state


def pagerank_exact(edges: DataFrame, vertex_ids: DataFrame | None = None, iterations: int = 10,
                   block: int = LINK_BLOCK, checkpoint_every: int = 4) -> DataFrame:
    """``(id, rank)`` after ``iterations`` exact-mode iterations."""
    if iterations < 0:
        raise ValueError("iterations must be >= 0")
    links, out = link_table(weighted_edges(distinct_edges(edges)), block)
    links = prepare_links(links)
    fixed = by_id(_vertex_state(vertices(edges, vertex_ids), out, "rank"))
    state, n, cached = fixed, fixed.count(), []
    for i in range(1, iterations + 1 if n else 1):
        d = state.where(F.col("out") == 0).agg(F.sum("rank")).first()[0] or 0.0
        sums = _contributions(state, links, "rank")
        nxt = (fixed.join(sums, "id", "left")
               .select("id", "out", "_s",
                       (F.lit(TELEPORT) + F.lit(DAMPING) * F.coalesce("_sum", F.lit(0.0))
                        + F.lit(DAMPING * d / n)).alias("rank")))
        state = _advance(nxt, i, checkpoint_every, i == iterations, cached)
    links.unpersist()
    if iterations and n:
        fixed.unpersist()
    return state.select("id", "rank")


def pagerank_converged(edges: DataFrame, vertex_ids: DataFrame | None = None,
                       tolerance: float = 1e-4, max_iterations: int | None = None,
                       block: int = LINK_BLOCK, checkpoint_every: int = 4) -> tuple[DataFrame, int]:
    """Exact-mode iterations until no rank changes by ``tolerance`` or more.

    Returns ``(id, rank)`` and the number of iterations run.  If
    ``max_iterations`` is given and passes without convergence, an error is
    raised, so ranks that still move are never returned.  One aggregate over each new, cached state gives
    both the largest change and the dangling mass of the next step.
    """
    if tolerance <= 0:
        raise ValueError("tolerance must be > 0")
    links, out = link_table(weighted_edges(distinct_edges(edges)), block)
    links = prepare_links(links)
    verts = vertices(edges, vertex_ids)
    state = _vertex_state(verts, out, "rank").select("id", "out", "_s", "rank").persist()
    n = state.count()
    cached = [state]
    d = state.where(F.col("out") == 0).agg(F.sum("rank")).first()[0] or 0.0
    i = 0
    while n:
        if i == max_iterations:
            raise RuntimeError(f"ranks still move by {tolerance} or more after {i} iterations")
        i += 1
        sums = _contributions(state, links, "rank")
        rank = (F.lit(TELEPORT) + F.lit(DAMPING) * F.coalesce("_sum", F.lit(0.0))
                + F.lit(DAMPING * d / n))
        nxt = (state.join(sums, "id", "left")
               .select("id", "out", "_s", rank.alias("rank"),
                       F.abs(rank - F.col("rank")).alias("_delta")))
        state = _advance(nxt, i, checkpoint_every, False, cached)
        check = state.agg(F.max("_delta"),
                          F.sum(F.when(F.col("out") == 0, F.col("rank")).otherwise(0.0))).first()
        d = check[1] or 0.0
        if check[0] is None or check[0] < tolerance:
            break
    result = state.select("id", "rank").checkpoint(eager=True)
    for old in cached:
        old.unpersist()
    links.unpersist()
    return result, i


def settled_ranks(edges: DataFrame, vertex_ids: DataFrame | None = None, seeds: DataFrame | None = None,
                  start: DataFrame | None = None, tolerance: float = 5e-5, block: int = LINKS_TOGETHER,
                  checkpoint_every: int = 2) -> DataFrame:
    """``(id, rank)`` once no rank has changed by more than ``tolerance`` times itself since it was passed on.

    Ranks solve the equation of the *exact* form.  ``seeds``, distinct ids, makes it
    personal: what is not passed along links, and what dangling vertices hold, goes to
    the seeds alone, so vertices that no seed reaches have rank 0, and all have if there is
    no seed.  ``start`` holds ranks to go on from, for example of the graph a day ago:
    the fewer links have changed since, the fewer ranks move.  Vertices without
    a row there start like all others do otherwise.
    """
    blocks = rank_blocks(edges, vertex_ids, block)
    if seeds is not None:
        blocks = with_seeds(blocks, seeds)
    state, before, i = first_state(blocks, DAMPING, tolerance, start).persist(), None, 0
    cached = [state]
    while True:
        moving, dangling = state.agg(F.max("moving"), F.sum("dangling")).first()
        if not moving and (before is not None or not blocks.vertices):
            break
        i += 1
        base = TELEPORT + DAMPING * dangling / blocks.vertices
        state = _advance(next_state(blocks, state, DAMPING, base, before, tolerance), i, checkpoint_every, False, cached)
        before = base
    total = rank_total(state)
    ranks = stored(ranks_of(blocks, state, blocks.vertices / total if total else 1.0), "ranks")
    for kept in cached:
        kept.unpersist()
    blocks.release()
    return ranks


def deferred_iterations(weighted: DataFrame, scores: DataFrame, iterations: int,
                        carry: float = 0.0, n: int | None = None, block: int = LINK_BLOCK,
                        on_iteration: Callable[[int, DataFrame, float], DataFrame] | None = None,
                        checkpoint_every: int = 4) -> DeferredResult:
    """Run deferred-mode iterations from stored ``scores (id, score)``.

    ``weighted`` holds ``(src, dst, n)`` link entries with repeats counted in
    ``n``; every link end must have a score row.  ``on_iteration(i, state,
    carry)`` may persist the state of iteration ``i`` and return the table to
    continue from (for example the state read back from its written folder);
    otherwise states are cached and checkpointed every ``checkpoint_every``
    iterations.
    """
    if iterations < 0:
        raise ValueError("iterations must be >= 0")
    links, out = link_table(weighted, block)
    links = prepare_links(links)
    fixed = by_id(scores.select("id", "score").join(out, "id", "left").fillna({"out": 0.0, "_s": 1}))
    if n is None:
        n = fixed.count()
    state, cached = fixed, []
    for i in range(1, iterations + 1 if n else 1):
        x = state.withColumn("_x", F.col("score") + F.lit(carry))
        units = x.where(F.col("out") == 0).agg(F.sum(truncate_decimals("_x"))).first()[0] or 0
        sums = _contributions(x, links, "_x")
        nxt = (fixed.join(sums, "id", "left")
               .select("id", "out", "_s",
                       (F.lit(TELEPORT) + F.lit(DAMPING) * F.coalesce("_sum", F.lit(0.0))).alias("score")))
        carry = units / 100000.0 * DAMPING / n
        if on_iteration is not None:
            written = on_iteration(i, nxt, carry)
            state = (fixed.select("id", "out", "_s").join(written.select("id", "score"), "id").persist())
            for old in cached:
                old.unpersist()
            cached = [state]
        else:
            state = _advance(nxt, i, checkpoint_every, i == iterations, cached)
    links.unpersist()
    return DeferredResult(state.select("id", "score"), carry)


def pagerank_deferred(edges: DataFrame, vertex_ids: DataFrame | None = None,
                      iterations: int = 10, block: int = LINK_BLOCK,
                      on_iteration: Callable[[int, DataFrame, float], DataFrame] | None = None
                      ) -> DeferredResult:
    """Deferred-mode PageRank over edge rows (repeats count), all scores
    starting at 1.0 and the carry at 0."""
    verts = vertices(edges, vertex_ids)
    scores = verts.withColumn("score", F.lit(1.0))
    return deferred_iterations(weighted_edges(edges), scores, iterations, 0.0,
                               block=block, on_iteration=on_iteration)


def first_by_id(ranks: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` rows with the lowest ids, ordered by id (not by rank)."""
    return ranks.orderBy("id").limit(n)


def rank_sum(ranks: DataFrame, first_n: int | None = None) -> DataFrame:
    """One row ``(rank_sum, vertices)`` over all rows or the ``first_n``
    lowest ids."""
    rows = ranks if first_n is None else first_by_id(ranks, first_n)
    return rows.agg(F.coalesce(F.sum("rank"), F.lit(0.0)).alias("rank_sum"),
                    F.count(F.lit(1)).cast("long").alias("vertices"))
