from collections import Counter

from pyspark.sql import functions as F

from arcflow.operators import graph as g
from arcflow_rows import edges_df, rows

# The 13-edge follower sample: src follows dst.
SAMPLE = [("1", "11"), ("1", "22"), ("1", "33"), ("2", "22"), ("4", "33"), ("5", "33"),
          ("7", "44"), ("3", "22"), ("3", "33"), ("343434", "6"), ("375445", "7"),
          ("22", "12852"), ("11", "90259")]


def test_follower_count_matches_recorded_output(spark):
    counts = dict(rows(g.follower_count(edges_df(spark, SAMPLE, "string"))))
    assert counts == {"33": 4, "22": 3, "6": 1, "7": 1, "11": 1, "44": 1, "12852": 1, "90259": 1}


def test_follower_count_with_text_ids(spark):
    sample = [(s, "22a" if d == "22" else d) for s, d in SAMPLE]
    counts = dict(rows(g.follower_count(edges_df(spark, sample, "string"))))
    assert counts["22a"] == 3 and "22" not in counts


def test_follower_count_counts_every_row(spark):
    e = edges_df(spark, [(1, 2), (1, 2), (2, 2), (3, 2), (2, 3)])
    assert dict(rows(g.follower_count(e))) == {2: 4, 3: 1}
    assert dict(rows(g.distinct_follower_count(e))) == {2: 2, 3: 1}


def test_degrees_one_pass(spark):
    pairs = [(1, 2), (1, 2), (2, 2), (3, 1)]
    got = {r["id"]: (r["in_degree"], r["out_degree"]) for r in g.degrees(edges_df(spark, pairs)).collect()}
    assert got == {1: (1, 2), 2: (3, 1), 3: (0, 1)}
    assert sum(i for i, _ in got.values()) == sum(o for _, o in got.values()) == len(pairs)


def test_caps_boundary(spark):
    e = edges_df(spark, [(1, 3), (3, 3), (2, 4), (4, 1)])
    assert rows(g.cap_ids(e, 3)) == []
    assert rows(g.cap_ids(e, 3, inclusive=True)) == [(1, 3), (3, 3)]


def test_reverse_twice_is_identity(spark):
    e = spark.createDataFrame([(10, 1, 2), (11, 1, 2), (12, 3, 3)], "follow_id long, src long, dst long")
    r = g.reverse_edges(e)
    assert rows(r, "follow_id", "src", "dst") == [(10, 2, 1), (11, 2, 1), (12, 3, 3)]
    assert rows(g.reverse_edges(r), "follow_id", "src", "dst") == rows(e, "follow_id", "src", "dst")


def test_adjacency_sets_and_lists(spark):
    e = edges_df(spark, [(1, 3), (1, 2), (1, 3), (2, 2)])
    assert rows(g.adjacency(e, distinct=True)) == [(1, [2, 3]), (2, [2])]
    assert rows(g.adjacency(e, distinct=False)) == [(1, [2, 3, 3]), (2, [2])]


def test_dangling_and_isolated(spark):
    e = edges_df(spark, [(1, 2), (2, 3), (4, 4)])
    ids = spark.createDataFrame([(1,), (5,), (4,)], "id long")
    assert rows(g.dangling_vertices(e, ids)) == [(3,), (5,)]
    assert rows(g.isolated_vertices(e, ids)) == [(5,)]


def test_mutual_pairs(spark):
    e = edges_df(spark, [(1, 2), (2, 1), (2, 1), (3, 3), (3, 4), (5, 4), (4, 5)])
    assert rows(g.mutual_pairs(e)) == [(1, 2), (4, 5)]


def test_histogram_and_top_k(spark):
    e = edges_df(spark, [(1, 2), (3, 2), (1, 3), (2, 2)])
    counts = g.distinct_follower_count(e)
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, 9)], "id long")
    assert rows(g.count_histogram(counts, ids)) == [(0, 2), (1, 1), (2, 1)]
    top = g.top_k(counts, 5, [F.col("followers").desc(), F.col("id").asc()])
    assert rows(top, "position", "id", "followers") == [(1, 2, 2), (2, 3, 1)]


def test_approx_distinct_is_close_and_ignores_repeats(spark):
    pairs = [(s, d) for d in range(1, 6) for s in range(100, 100 + 30 * d)]
    e = edges_df(spark, pairs + pairs[:50])
    est = dict(rows(g.approx_distinct_follower_count(e)))
    exact = Counter(d for _, d in set(pairs))
    for d, n in exact.items():
        assert abs(est[d] - n) <= max(2, 0.05 * n)
