"""PageRank jobs: state building, single steps, full runs and reports.

Vertices are every account plus every endpoint of the follow log, so
isolated accounts and deleted accounts that are still followed take part.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcflow.operators import pagerank as pr
from arcflow.operators.chains import chain_edges
from arcflow.operators.graph import top_k, weighted_edges
from arcflow.session import new_work_dir
from arcflow.sinks.text import write_rank_state, write_small_text
from arcflow.sources.rank_state import read_rank_state, require_one_line_per_page
from arcflow.sources.tables import account_ids, accounts, follow_edges, follows, table
from arcflow.sources.rank_state import parse_rank_state

log = logging.getLogger(__name__)


def _graph(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return follow_edges(follows(spark, data_dir)), account_ids(accounts(spark, data_dir))


def initial_rank_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vertex at rank 1.0 with its sorted distinct out-links."""
    edges, ids = _graph(spark, data_dir)
    return pr.initial_state(edges, ids)


def rank_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share ``1 / out(src)`` each follow row passes on."""
    return pr.contributions(follow_edges(follows(spark, data_dir)))


def pagerank_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """One damped step from all-ones ranks, before dangling redistribution."""
    edges, ids = _graph(spark, data_dir)
    return pr.one_step(edges, ids)


def dangling_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Starting rank held by dangling vertices, ``N`` and the damped share."""
    edges, ids = _graph(spark, data_dir)
    return pr.dangling_mass(edges, ids)


def pagerank_exact(spark: SparkSession, data_dir: str, iterations: int = 10) -> DataFrame:
    """Exact PageRank of the follow graph."""
    edges, ids = _graph(spark, data_dir)
    return pr.pagerank_exact(edges, ids, iterations)


def pagerank_converged(spark: SparkSession, data_dir: str, tolerance: float = 1e-4,
                       max_iterations: int | None = None) -> DataFrame:
    """Exact PageRank of the follow graph run until no rank moves by
    ``tolerance`` or more, with the number of iterations it took."""
    edges, ids = _graph(spark, data_dir)
    ranks, iterations = pr.pagerank_converged(edges, ids, tolerance, max_iterations)
    return ranks.withColumn("iterations", F.lit(iterations))


def _run_stored(spark: SparkSession, data_dir: str, iterations: int, folder: str) -> DataFrame:
    """Deferred iterations up to ``iterations`` in all, each stored in ``folder``.

    Iteration ``i`` is ``iter=<i>`` with the scores and the carry.  Spark marks a
    folder as complete when all of it is written; the run goes on from the last
    such iteration and replaces an unfinished one.
    """
    edges, ids = _graph(spark, data_dir)

    def store(i: int, state: DataFrame, carry: float) -> DataFrame:
        i += done
        state.select("id", "score", F.lit(carry).alias("carry")).write.mode("overwrite").parquet(f"{folder}/iter={i}")
        return spark.read.parquet(f"{folder}/iter={i}")

    done = last_complete(spark, folder)
    if done:
        stored = spark.read.parquet(f"{folder}/iter={done}")
        first = stored.first()
        result = pr.deferred_iterations(weighted_edges(edges), stored.select("id", "score"), max(iterations - done, 0),
                                        first["carry"] if first else 0.0, on_iteration=store)
    else:
        result = pr.pagerank_deferred(edges, ids, iterations, on_iteration=store)
    write_small_text(spark, f"{folder}/carry-{uuid.uuid4().hex[:8]}.txt", f"{result.carry!r}\n")
    return result.scores


def last_complete(spark: SparkSession, folder: str) -> int:
    """The highest iteration stored completely in ``folder``, 0 if there is none."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    found = files.globStatus(path(f"{folder}/iter=*/_SUCCESS")) or []
    return max((int(f.getPath().getParent().getName().removeprefix("iter=")) for f in found), default=0)


def pagerank_deferred(spark: SparkSession, data_dir: str, iterations: int = 10,
                      state_dir: str | None = None) -> DataFrame:
    """Deferred-mode PageRank of the follow log (repeats count).

    The state of every iteration and the final carry are stored in
    ``state_dir``, by default a new work folder.  A run that finds complete
    iterations there goes on from the last one.
    """
    return _run_stored(spark, data_dir, iterations, state_dir or new_work_dir(spark, "pagerank-deferred"))


def pagerank_restart_job(spark: SparkSession, data_dir: str, stop_after: int = 2, iterations: int = 5,
                         state_dir: str | None = None) -> DataFrame:
    """Deferred PageRank that stops after ``stop_after`` iterations and is taken up
    again from its stored state, up to ``iterations`` in all; the scores equal
    those of an unbroken run."""
    folder = state_dir or new_work_dir(spark, "pagerank-restart")
    _run_stored(spark, data_dir, stop_after, folder)
    return _run_stored(spark, data_dir, iterations, folder)


def rank_sum(spark: SparkSession, data_dir: str, iterations: int = 10,
             first_n: int | None = None) -> DataFrame:
    """Total exact PageRank, over all vertices or the ``first_n`` lowest ids."""
    return pr.rank_sum(pagerank_exact(spark, data_dir, iterations), first_n)


def ranks_first_by_id(spark: SparkSession, data_dir: str, n: int = 100,
                      iterations: int = 10) -> DataFrame:
    """Exact PageRank rows of the ``n`` lowest vertex ids."""
    return pr.first_by_id(pagerank_exact(spark, data_dir, iterations), n)


def pagerank_top_accounts(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` highest exact ranks with handles, ties by lower id."""
    ranks = pagerank_exact(spark, data_dir)
    best = top_k(ranks, k, [F.col("rank").desc(), F.col("id").asc()])
    handles = accounts(spark, data_dir).select(F.col("account_id").alias("id"), "handle")
    named = handles.join(F.broadcast(best.select("id")), "id")
    return best.join(named, "id", "left").select("position", "id", "handle", "rank")


def chain_graph(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Accounts by ascending id laid into chains of ``k``: the chain edges."""
    return chain_edges(account_ids(accounts(spark, data_dir)), k)


def chain_graph_sink(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Chains of ``k`` whose ends all point to sink vertex 0."""
    return chain_edges(account_ids(accounts(spark, data_dir)), k, sink=0)


def pagerank_chain_exact_job(spark: SparkSession, data_dir: str, k: int = 3,
                             iterations: int = 3, report: int = 101) -> DataFrame:
    """Exact PageRank on the chain graph with a dummy sink 0.

    Links into the sink make the chain ends dangling; the sink itself is not
    ranked and reports 0.0.  Returns the ``report`` lowest ids (sink
    included) with their ranks and writes their sum to a report file.
    """
    ids = account_ids(accounts(spark, data_dir))
    edges = chain_edges(ids, k)
    ranks = pr.pagerank_exact(edges, ids, iterations)
    sink = spark.createDataFrame([(0, 0.0)], "id long, rank double")
    first = pr.first_by_id(ranks.unionByName(sink), report)
    total = first.agg(F.sum("rank")).first()[0]
    write_small_text(spark, f"{new_work_dir(spark, 'pagerank-chain-exact')}/rank-sum.txt", f"{total!r}\n")
    return first


def _text_state(edges: DataFrame, ids: DataFrame) -> DataFrame:
    """``(id, score, links)`` with text ids, score 1.0 and links in order."""
    adj = edges.groupBy(F.col("src").alias("id")).agg(F.collect_list("dst").alias("links"))
    return (ids.join(adj, "id", "left")
            .select(F.col("id").cast("string").alias("id"), F.lit(1.0).alias("score"),
                    F.coalesce(F.transform("links", lambda x: x.cast("string")),
                               F.array().cast("array<string>")).alias("links")))


def run_deferred_state(spark: SparkSession, state: DataFrame, work_dir: str,
                       iterations: int, carry: float = 0.0) -> pr.DeferredResult:
    """Deferred iterations over a rank state ``(id, score, links)``.

    Iteration ``i`` is written to ``<work_dir>/<i>`` in rank-state text and
    read back as the input of the next one; the carry after each iteration is
    written to ``<work_dir>/carry-<i>``.  Returns the final state with links.
    """
    links_of = state.select("id", "links")
    weighted = (state.select(F.col("id").alias("src"), F.explode("links").alias("dst"))
                .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n")))
    n = state.count()

    def persist(i: int, scores: DataFrame, c: float) -> DataFrame:
        folder = f"{work_dir}/{i}"
        write_rank_state(scores.select("id", "score").join(links_of, "id"), folder)
        write_small_text(spark, f"{work_dir}/carry-{i}.txt", f"{c!r}\n")
        return read_rank_state(spark, folder).rows.select("id", "score")

    result = pr.deferred_iterations(weighted, state.select("id", "score"), iterations, carry, n,
                                    on_iteration=persist)
    final = result.scores.join(links_of, "id").select("id", "score", "links")
    return pr.DeferredResult(final, result.carry)


def pagerank_deferred_job(spark: SparkSession, data_dir: str, k: int = 2, iterations: int = 5,
                          work_dir: str | None = None) -> DataFrame:
    """Write the chain graph of the accounts as ``initial.txt`` rank state,
    then run deferred iterations, one state folder per iteration."""
    folder = work_dir or new_work_dir(spark, "pagerank-chain")
    ids = account_ids(accounts(spark, data_dir))
    state = _text_state(chain_edges(ids, k), ids)
    write_rank_state(state, f"{folder}/initial.txt")
    initial = read_rank_state(spark, f"{folder}/initial.txt").rows.select("id", "score", "links")
    result = run_deferred_state(spark, initial, folder, iterations)
    log.info("deferred PageRank final carry %r", result.carry)
    return result.scores


def pagerank_resume_job(spark: SparkSession, data_dir: str, iterations: int = 5,
                        carry: float = 0.0, work_dir: str | None = None) -> DataFrame:
    """Resume deferred PageRank from stored rank-state lines."""
    folder = work_dir or new_work_dir(spark, "pagerank-resume")
    parsed = parse_rank_state(table(spark, data_dir, "rank_state_lines"))
    parsed.quarantine.write.parquet(f"{folder}/quarantine")
    state = parsed.rows.select("id", "score", "links")
    require_one_line_per_page(state)
    if iterations == 0:
        return state
    result = run_deferred_state(spark, state, folder, iterations, carry)
    log.info("deferred PageRank final carry %r", result.carry)
    return result.scores
