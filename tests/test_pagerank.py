import pytest
from pyspark.sql import functions as F

from arcflow.operators import pagerank as pr
from arcflow.operators.chains import chain_edges, ordinal_positions
from arcflow.plans.pagerank import run_deferred_state
from arcflow.sinks.text import write_rank_state
from arcflow.sources.rank_state import parse_rank_state, read_rank_state
from arcflow.plans import pagerank as jobs
from arcflow_rows import edges_df, rows


def _chain(spark, k):
    ids = spark.range(1, k * k + 1).select(F.col("id"))
    return chain_edges(ids, k), ids


def _ranks(df, col="rank"):
    return {r["id"]: r[col] for r in df.collect()}


def test_chain_generator_links_within_chains(spark):
    edges, _ = _chain(spark, 3)
    assert rows(edges) == [(1, 2), (2, 3), (4, 5), (5, 6), (7, 8), (8, 9)]


def test_chain_generator_with_sink(spark):
    ids = spark.range(1, 5).select("id")
    assert rows(chain_edges(ids, 2, sink=0)) == [(1, 2), (2, 0), (3, 4), (4, 0)]


def test_chain_keeps_ids_and_closes_the_last_chain(spark):
    ids = spark.createDataFrame([(30,), (10,), (20,), (40,), (50,)], "id long")
    assert rows(chain_edges(ids, 2)) == [(10, 20), (30, 40)]


def test_ordinal_positions_are_dense_across_partitions(spark):
    ids = spark.range(0, 1000, 1, 7).select((F.col("id") * 7 % 1000).alias("id"))
    pos, n = ordinal_positions(ids, "id", partitions=5)
    got = rows(pos, "id", "position")
    assert n == 1000 and got == [(i, i + 1) for i in range(1000)]


def test_exact_chain_k3(spark):
    edges, ids = _chain(spark, 3)
    r = _ranks(pr.pagerank_exact(edges, ids, 3))
    assert r[1] == pytest.approx(0.604593, abs=1e-6)
    assert r[2] == pytest.approx(1.041162, abs=1e-6)
    assert r[3] == pytest.approx(1.354245, abs=1e-6)
    assert sum(r.values()) == pytest.approx(9.0, abs=1e-9)


def test_exact_chain_k10(spark):
    edges, ids = _chain(spark, 10)
    r = _ranks(pr.pagerank_exact(edges, ids, 10, checkpoint_every=3))
    assert r[1] == pytest.approx(0.285448, abs=1e-6)
    assert r[10] == pytest.approx(1.443056, abs=1e-6)
    assert sum(r.values()) == pytest.approx(100.0, abs=1e-8)


def test_deferred_chain_k10(spark):
    edges, ids = _chain(spark, 10)
    r = _ranks(pr.pagerank_deferred(edges, ids, 10).scores, "score")
    assert r[1] == pytest.approx(0.15, abs=1e-9)
    assert r[10] == pytest.approx(1.307606, abs=1e-6)
    assert sum(r.values()) == pytest.approx(86.455022, abs=1e-6)


def test_exact_named_graph_without_dangling(spark):
    named = [("M", "Ba"), ("M", "Bl"), ("Ba", "M"), ("Bl", "G"), ("Bl", "Ba"), ("G", "M")]
    r = _ranks(pr.pagerank_exact(edges_df(spark, named, "string"), None, 10))
    assert r["M"] == pytest.approx(1.546762, abs=1e-6)
    assert r["Ba"] == pytest.approx(1.151619, abs=1e-6)
    assert r["Bl"] == pytest.approx(0.809989, abs=1e-6)
    assert r["G"] == pytest.approx(0.491630, abs=1e-6)


# The k = 2 chain as stored rank state, and the recorded page-2 scores of the
# deferred run after iterations 1..5 (page 1 stays 0.15); iterations 4 and 5
# differ from the untruncated values, so they check the truncation.
K2_STATE = ["1 1.0 2", "2 1.0 ", "3 1.0 4", "4 1.0 "]
K2_PAGE2 = [1.0, 0.6387499999999999, 0.79228125, 0.7270286625, 0.7547582125]
K2_EXACT_PAGE1 = [0.575, 0.755625, 0.678859375, 0.711484765625, 0.697618974609]


def test_deferred_rank_state_files_match_recorded_iterations(spark, tmp_dir):
    lines = spark.createDataFrame(list(enumerate(K2_STATE)), "line_id long, line string")
    write_rank_state(parse_rank_state(lines).rows, f"{tmp_dir}/initial")
    state = read_rank_state(spark, f"{tmp_dir}/initial").rows.select("id", "score", "links")
    result = run_deferred_state(spark, state, f"{tmp_dir}/work", 5)
    for i, want in enumerate(K2_PAGE2, 1):
        got = _ranks(read_rank_state(spark, f"{tmp_dir}/work/{i}").rows, "score")
        assert got["1"] == pytest.approx(0.15, abs=1e-12)
        assert got["2"] == pytest.approx(want, abs=1e-12)
        assert got["4"] == pytest.approx(want, abs=1e-12)
    assert result.carry == pytest.approx(0.5476125, abs=1e-9)


def test_deferred_plus_carry_is_exact_up_to_truncation(spark):
    edges, ids = _chain(spark, 2)
    for i, want in enumerate(K2_EXACT_PAGE1, 1):
        d = pr.pagerank_deferred(edges, ids, i)
        s = _ranks(d.scores, "score")
        assert s[1] + d.carry == pytest.approx(want, abs=1e-5)
        e = _ranks(pr.pagerank_exact(edges, ids, i))
        assert e[1] == pytest.approx(want, abs=1e-9)


def test_resume_equals_one_run(spark, tmp_dir):
    edges, ids = _chain(spark, 4)
    whole = pr.pagerank_deferred(edges, ids, 6)
    first = pr.pagerank_deferred(edges, ids, 2)
    rest = pr.deferred_iterations(pr.weighted_edges(edges), first.scores, 4, first.carry)
    a, b = _ranks(whole.scores, "score"), _ranks(rest.scores, "score")
    assert a.keys() == b.keys()
    for k in a:
        assert a[k] == pytest.approx(b[k], abs=1e-12)
    assert whole.carry == pytest.approx(rest.carry, abs=1e-12)


def test_high_out_degree_source_is_split_without_changing_ranks(spark):
    hub = [(0, i) for i in range(1, 300)] + [(i, (i * 7) % 300) for i in range(1, 300) if i % 3]
    e = edges_df(spark, hub)
    plain = _ranks(pr.pagerank_exact(e, None, 4))
    split = _ranks(pr.pagerank_exact(e, None, 4, block=16))
    for k in plain:
        assert split[k] == pytest.approx(plain[k], abs=1e-12)
    d_plain = pr.pagerank_deferred(e, None, 4)
    d_split = pr.pagerank_deferred(e, None, 4, block=16)
    assert d_plain.carry == pytest.approx(d_split.carry, abs=1e-12)


def test_dangling_mass_and_rank_sum(spark):
    edges, ids = _chain(spark, 3)
    row = pr.dangling_mass(edges, ids).first().asDict()
    assert row["vertices"] == 9
    ranks = pr.pagerank_exact(edges, ids, 2)
    total = pr.rank_sum(ranks).first()
    assert total["rank_sum"] == pytest.approx(9.0) and total["vertices"] == 9
    assert [r["id"] for r in pr.first_by_id(ranks, 4).collect()] == [1, 2, 3, 4]


def test_deferred_job_writes_every_iteration_state(spark, data_root, tmp_dir):
    from arcflow.plans.pagerank import pagerank_deferred

    data_dir = f"{data_root}/sf0.001"
    plain = _ranks(pagerank_deferred(spark, data_dir, 3), "score")
    written = _ranks(pagerank_deferred(spark, data_dir, 3, state_dir=f"{tmp_dir}/state"), "score")
    assert written.keys() == plain.keys()
    assert all(abs(written[k] - plain[k]) < 1e-12 for k in plain)
    for i in (1, 2, 3):
        state = spark.read.parquet(f"{tmp_dir}/state/iter={i}")
        assert state.columns == ["id", "score", "carry"]
        assert state.count() == len(plain)
    last = _ranks(spark.read.parquet(f"{tmp_dir}/state/iter=3"), "score")
    assert all(abs(last[k] - plain[k]) < 1e-12 for k in plain)


def test_converged_run_stops_at_the_first_step_under_tolerance(spark):
    pairs = [(1, 2), (2, 3), (3, 1), (3, 4), (4, 4), (5, 1), (1, 2)]
    edges = edges_df(spark, pairs)
    ids = spark.createDataFrame([(1,), (6,)], "id long")
    ranks, steps = pr.pagerank_converged(edges, ids, tolerance=1e-6, max_iterations=200)
    assert 1 < steps < 200
    got = _ranks(ranks)
    same = _ranks(pr.pagerank_exact(edges, ids, steps))
    before = _ranks(pr.pagerank_exact(edges, ids, steps - 1))
    assert got.keys() == same.keys() == set(range(1, 7))
    assert all(abs(got[k] - same[k]) < 1e-12 for k in got)
    assert max(abs(got[k] - before[k]) for k in got) < 1e-6
    earlier = _ranks(pr.pagerank_exact(edges, ids, steps - 2))
    assert max(abs(before[k] - earlier[k]) for k in got) >= 1e-6
    with pytest.raises(RuntimeError):
        pr.pagerank_converged(edges, ids, tolerance=1e-12, max_iterations=3)


def test_a_stopped_run_is_finished_from_its_stored_state(spark, tmp_dir):
    spark.createDataFrame([(1, 2, 1), (3, 4, 2)], "follower_id long, followee_id long, follow_id long").write.parquet(f"{tmp_dir}/follows.parquet")
    spark.createDataFrame([(i,) for i in (1, 2, 3, 4)], "account_id long").write.parquet(f"{tmp_dir}/accounts.parquet")
    state = f"{tmp_dir}/state"
    jobs.pagerank_deferred(spark, tmp_dir, 2, state)
    # An unfinished iteration, made up for the test: rows without the mark of a complete write.
    spark.range(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{state}/iter=3")
    assert jobs.last_complete(spark, state) == 2
    got = {r["id"]: round(r["score"], 10) for r in jobs.pagerank_deferred(spark, tmp_dir, 5, state).collect()}
    assert got == {1: 0.15, 2: 0.7547582125, 3: 0.15, 4: 0.7547582125}


def test_an_empty_graph_has_no_ranks(spark):
    edges = edges_df(spark, [])
    assert pr.pagerank_exact(edges, iterations=2).count() == 0
    assert pr.pagerank_deferred(edges, iterations=2).scores.count() == 0
