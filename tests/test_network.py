"""Cores, trusses, components, audiences, settled ranks and triangle times against plain versions on small graphs."""

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from itertools import combinations, permutations

import pytest
from arcflow_rows import edges_df, rows

from arcflow.operators import audiences, cohesion, pagerank, rank_blocks
from arcflow.plans import network


def _random_edges(seed, vertices, count):
    draw = random.Random(seed)
    return [(draw.randrange(vertices), min(draw.randrange(vertices), draw.randrange(vertices))) for _ in range(count)]


GRAPHS = [[], [(5, 5)], [(1, 2), (2, 3), (3, 1), (3, 4), (4, 4), (1, 2)], _random_edges(1, 30, 60), _random_edges(2, 25, 140),
          [(i, i + 1) for i in range(12)] + [(8, 3), (40, 41), (41, 40)]]


def _plain_cores(edges):
    near = defaultdict(set)
    for a, b in edges:
        near[a], near[b]
        if a != b:
            near[a].add(b)
            near[b].add(a)
    core, left, k = {}, {v: set(n) for v, n in near.items()}, 0
    while left:
        low = min(left, key=lambda v: len(left[v]))
        k = max(k, len(left[low]))
        core[low] = k
        for other in left.pop(low):
            left[other].discard(low)
    return sorted(core.items())


@pytest.mark.parametrize("edges", GRAPHS)
def test_core_numbers_equal_peeling(spark, edges):
    assert rows(cohesion.core_numbers(edges_df(spark, edges))) == _plain_cores(edges)


def _count_stored(monkeypatch, module):
    """Names and row counts of what ``module`` stores from now on."""
    kept, plain = [], module.stored

    def counted(frame, name):
        frame = plain(frame, name)
        kept.append((name, frame.count()))
        return frame

    monkeypatch.setattr(module, "stored", counted)
    return kept


def test_core_numbers_leave_settled_vertices_alone(spark, monkeypatch):
    kept = _count_stored(monkeypatch, cohesion)
    edges = [(i, i + 1) for i in range(24)] + [(100 + 2 * i, 101 + 2 * i) for i in range(300)]
    assert rows(cohesion.core_numbers(edges_df(spark, edges))) == _plain_cores(edges)
    assert sum(n for name, n in kept if name == "cores") < 6 * 625


def _plain_trusses(edges):
    left = {(min(e), max(e)) for e in edges if e[0] != e[1]}
    truss, k = dict.fromkeys(left, 2), 2
    while left:
        near = defaultdict(set)
        for a, b in left:
            near[a].add(b)
            near[b].add(a)
        loose = {(a, b) for a, b in left if len(near[a] & near[b]) < k - 1}
        if loose:
            truss.update(dict.fromkeys(loose, k))
            left -= loose
        else:
            k += 1
    return sorted((a, b, k) for (a, b), k in truss.items())


FOUR_AND_A_TAIL = [(1, 2), (3, 1), (1, 4), (2, 3), (3, 2), (4, 2), (3, 4), (4, 5), (5, 5)]


@pytest.mark.parametrize("edges", [*GRAPHS, FOUR_AND_A_TAIL, _random_edges(3, 14, 90)])
def test_truss_numbers_equal_peeling(spark, edges):
    assert rows(cohesion.truss_numbers(edges_df(spark, edges))) == _plain_trusses(edges)


def _plain_components(edges):
    reach = {v: {v} for e in edges for v in e}
    for _ in reach:
        for a, b in edges:
            reach[a] |= reach[b]
    own = {v: min(u for u in reach[v] if v in reach[u]) for v in reach}
    return sorted((v, c, list(own.values()).count(c)) for v, c in own.items())


@pytest.mark.parametrize("edges", GRAPHS)
def test_strong_components_equal_reachability(spark, edges):
    assert rows(cohesion.strong_components(edges_df(spark, edges))) == _plain_components(edges)


def test_strong_components_write_links_again_only_if_some_fall_away(spark, monkeypatch):
    kept = _count_stored(monkeypatch, cohesion)
    edges = [(1, 2), (2, 3), (3, 1)]
    assert rows(cohesion.strong_components(edges_df(spark, edges))) == _plain_components(edges)
    assert [name for name, _ in kept].count("links") == 3  # all, those within a colour and those left for the next pass


def _plain_ranks(edges, ids, seeds=None):
    links = {(a, b) for a, b in edges}
    every = sorted(ids | {v for e in edges for v in e})
    out = {v: sum(a == v for a, _ in links) for v in every}
    given = {v: 1.0 if seeds is None else len(every) / len(seeds) * (v in seeds) for v in every}
    rank = dict(given)
    for _ in range(300):
        idle = sum(rank[v] for v in every if not out[v])
        new = {v: (0.15 + 0.85 * idle / len(every)) * given[v] for v in every}
        for a, b in links:
            new[b] += 0.85 * rank[a] / out[a]
        rank = new
    return rank


@pytest.mark.parametrize("edges, seeds", [([(1, 2), (2, 3), (4, 1)], {1}), (GRAPHS[4], None), (GRAPHS[4], {3, 7})])
def test_settled_ranks_solve_the_equation(spark, edges, seeds):
    ids = spark.createDataFrame([(1,), (7,), (3,), (900,)], "id long")
    chosen = None if seeds is None else spark.createDataFrame([(s,) for s in seeds], "id long")
    want = _plain_ranks(edges, {1, 7, 3, 900}, seeds)
    first = pagerank.settled_ranks(edges_df(spark, edges[:-1]), ids, seeds=chosen)
    for start in (None, first):
        got = dict(rows(pagerank.settled_ranks(edges_df(spark, edges), ids, seeds=chosen, start=start)))
        assert got.keys() == want.keys() and all(abs(got[v] - r) <= 5e-4 * r for v, r in want.items())


def test_blocks_send_packed_vectors_and_only_ranks_that_move(spark, monkeypatch):
    monkeypatch.setattr(rank_blocks, "LINKS_TOGETHER", 40)
    edges = GRAPHS[4] + [(7, 7)]
    blocks = rank_blocks.rank_blocks(edges_df(spark, edges), together=16)
    assert blocks.blocks > 2 and blocks.cells.count() > blocks.blocks
    state, before, moving = rank_blocks.first_state(blocks, 0.85, 1e-2), None, []
    for _ in range(12):
        base = 0.15 + 0.85 * state.agg({"dangling": "sum"}).first()[0] / blocks.vertices
        state = rank_blocks.next_state(blocks, state, 0.85, base, before, 1e-2).checkpoint()
        moving.append(sum(any(r["share"]) for r in state.collect()))
        before = base
    assert moving[0] == blocks.blocks and moving[-1] < blocks.blocks
    want = _plain_ranks(edges, set())
    assert dict(rows(rank_blocks.ranks_of(blocks, state))) == pytest.approx(want, rel=0.07)


def _log(spark, links, folder):
    """A follow log made up for the test: (follower, followee, days or None, day of arrival)."""
    start = datetime(2024, 1, 30, 12, tzinfo=timezone.utc)
    log = [(i, a, b, None if t is None else start + timedelta(days=t), start + timedelta(days=arrived))
           for i, (a, b, t, arrived) in enumerate(links)]
    spark.createDataFrame(log, "follow_id long, follower_id long, followee_id long, followed_at timestamp, ingested_at timestamp") \
        .write.parquet(f"{folder}/follows.parquet")
    spark.createDataFrame([(1, True), (2, False)], "account_id long, verified boolean").write.parquet(f"{folder}/accounts.parquet")
    return folder


def test_rank_update_of_the_last_day(spark, tmp_dir):
    folder = _log(spark, [(1, 2, 0, 0), (2, 3, 1, 5)], tmp_dir)
    got = {r["id"]: (r["rank_before"], r["rank"]) for r in network.rank_update_job(spark, folder).collect()}
    assert got[3] == pytest.approx((0.779221, 1.423237), rel=1e-3) and len(got) == 3
    seeded = {r["id"]: r["rank"] for r in network.seeded_rank_job(spark, folder).collect()}
    want = _plain_ranks([(1, 2), (2, 3)], {1, 2}, {1})
    assert seeded == pytest.approx(want, rel=1e-3)


def test_triangle_times_equal_a_plain_version(spark, tmp_dir):
    draw = random.Random(9)
    links = [(a, b, draw.choice([None, *range(60)]) if a != 5 else draw.random() * 9, 99) for a, b in _random_edges(4, 12, 150)]
    times = {}
    for a, b, t, _ in links:
        if a != b and t is not None:
            times[a, b] = min(t, times.get((a, b), t))
    months = defaultdict(list)
    for a, b, c in permutations(range(12), 3):
        if a == min(a, b, c) and {(a, b), (b, c), (c, a)} <= times.keys():
            own = times[a, b], times[b, c], times[c, a]
            closed = datetime(2024, 1, 30, 12) + timedelta(days=max(own))
            months[closed.date().replace(day=1)].append(max(own) - min(own))
    got = network.timed_triangles_job(spark, _log(spark, links, tmp_dir)).orderBy("month").collect()
    assert len(months) > 1
    assert [(r["month"], r["triangles"], r["within_week"]) for r in got] == [
        (m, len(d), sum(x <= 7 for x in d)) for m, d in sorted(months.items())]
    assert [r["mean_days"] for r in got] == pytest.approx([sum(d) / len(d) for _, d in sorted(months.items())])
