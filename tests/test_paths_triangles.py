import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from arcflow.operators import triangles as t
from arcflow_rows import edges_df, rows


def _parse(text):
    return [tuple(pair.split(",")) for pair in text.split()]


# Small graphs that separate the counting modes, with their expected values:
# (two-hop walks, two-hop paths, distinct-second open paths,
#  walks, probe_walks, paths, probe_paths closed-path counts).
GRAPHS = {
    "mutual": ("1,2 2,1 3,4 4,3", (4, 0, 0, 0, 0, 0, 0)),
    "named": ("M,Ba M,Bl Ba,M Bl,G Bl,Ba G,M", (9, 7, 7, 6, 6, 6, 6)),
    "cycle": ("1,2 2,3 3,1", (3, 3, 3, 3, 3, 3, 3)),
    "transitive": ("1,2 2,3 1,3", (1, 1, 1, 0, 0, 0, 0)),
    "both_ways": ("1,2 2,3 3,1 2,1 3,2 1,3", (12, 6, 6, 6, 6, 6, 6)),
    "duplicate": ("1,2 1,2 2,3 3,1", (5, 5, 4, 6, 4, 5, 4)),
    "self_loop": ("1,1 1,2 2,1", (5, 2, 2, 4, 4, 2, 2)),
    "mixed": ("1,2 1,2 1,2 2,3 2,3 3,1 1,1 2,1", (23, 16, 9, 28, 12, 15, 8)),
}


def brute(pairs):
    """All counts by enumerating ordered vertex triples."""
    n = Counter(pairs)
    verts = sorted({v for e in pairs for v in e})
    e = lambda a, b: 1 if n[(a, b)] else 0
    out = Counter()
    for a, b, c in itertools.product(verts, repeat=3):
        out["walks"] += n[(a, b)] * n[(b, c)] * n[(c, a)]
        out["probe_walks"] += n[(a, b)] * e(b, c) * e(c, a)
        if a != c:
            out["paths"] += n[(a, b)] * n[(b, c)] * e(c, a)
            out["probe_paths"] += n[(a, b)] * e(b, c) * e(c, a)
    simple = {(a, b) for a, b in n if a != b}
    cyc = sum(1 for a, b, c in itertools.product(verts, repeat=3)
              if (a, b) in simple and (b, c) in simple and (c, a) in simple)
    out["simple"] = cyc // 3
    return out


def test_triangle_division_truncates(spark):
    e = edges_df(spark, _parse(GRAPHS["mixed"][0]), "string")
    assert rows(t.triangle_count(e, "walks")) == [(28, 9)]
    assert rows(t.triangle_count(e, "probe_paths")) == [(8, 2)]


def test_cap_changes_cycle(spark):
    from arcflow.operators.graph import cap_ids
    e = edges_df(spark, [(1, 2), (2, 3), (3, 1)])
    assert t.triangle_count(cap_ids(e, 3, inclusive=True)).first()["triangles"] == 1
    assert t.triangle_count(cap_ids(e, 3)).first()["triangles"] == 0


def _random_graph(seed, n_vertices=9, n_edges=40):
    rnd = random.Random(seed)
    pairs = [(rnd.randrange(n_vertices), rnd.randrange(n_vertices)) for _ in range(n_edges)]
    hub = [(v, 0) for v in range(1, n_vertices)] * 2 + [(0, v) for v in range(1, n_vertices)]
    return pairs + hub


def test_many_repeats_of_one_self_follow_are_listed(spark):
    e = edges_df(spark, [(1, 1)] * 1300)
    assert t.closed_walks(e).limit(5).count() == 5


def test_closed_walks_of_one_account_are_dealt_over_tasks(spark):
    listed = t.closed_walks(edges_df(spark, [(1, 1)] * 60))
    shares = [r["count"] for r in listed.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(shares) == 60 ** 3 and max(shares) < 60 ** 3 / 2


def test_wedges_are_never_rows_of_a_join(spark):
    """One join finds the triangles: neighbours compare lists of ids."""
    draw = random.Random(5)
    edges = [(draw.randrange(25), draw.randrange(25)) for _ in range(150)] + [(0, i) for i in range(1, 25)]
    linked = {frozenset(e) for e in edges if e[0] != e[1]}
    found = t.triangle_corners(edges_df(spark, edges))
    want = [set(c) for c in itertools.combinations(range(25), 3) if all(frozenset(pair) in linked for pair in itertools.combinations(c, 2))]
    got = [set(row) for row in found.collect()]
    assert len(got) == len(want) > 50 and all(c in got for c in want)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join") == 1
