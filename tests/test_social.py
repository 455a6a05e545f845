"""Recommendations, communities, distances and tree tuning against plain versions on small graphs."""

import random
from collections import Counter

import pytest
from arcflow_rows import rows

from arcflow.operators import classify
from arcflow.plans import answers

FRIENDS = [(1, 2), (1, 3), (2, 3), (3, 4), (4, 5), (4, 6), (5, 6)]


def _random_edges(seed, vertices=14, count=60):
    draw = random.Random(seed)
    return [(draw.randrange(vertices), draw.randrange(vertices)) for _ in range(count)]


def _plain_communities(edges, rounds):
    links = {(a, b) for a, b in edges if a != b}
    friends = {}
    for a, b in links:
        if (b, a) in links:
            friends.setdefault(a, set()).add(b)
    label = {v: v for v in friends}
    for _ in range(rounds):
        votes = {v: Counter(label[u] for u in [v, *friends[v]]) for v in friends}
        label = {v: min(c, key=lambda x: (-c[x], x)) for v, c in votes.items()}
    sizes = Counter(label.values())
    return sorted((v, c, sizes[c]) for v, c in label.items())


def _plain_pairs(edges, most):
    follow = {}
    for a, b in edges:
        follow.setdefault(a, set()).add(b)
        follow.setdefault(b, set())
    reached, out = {v: {v} for v in follow}, []
    for hops in range(1, most + 1):
        reached = {v: set().union({v}, *(reached[u] for u in follow[v])) for v in follow}
        out.append((hops, float(sum(len(r) - 1 for r in reached.values()))))
    return out


def test_cross_validation_predicts_every_training_row_once(spark):
    data = [(i, int(i % 10 > 4), float(i % 10), i // 10 % 5) for i in range(400)]
    train = spark.createDataFrame(data, "id long, label int, x double, fold int")
    assert classify.cross_validate(train, ["x"], depths=[1, 3], folds=5) == [(1, 400, 0.0), (3, 400, 0.0)]


def test_tuning_chooses_one_depth_that_beats_the_most_frequent_label(spark, data_root, tmp_dir):
    tuned = answers.answer_tree_tuning_job(spark, f"{data_root}/sf0.001", f"{tmp_dir}/model").collect()
    chosen = [row for row in tuned if row.chosen]
    assert len(chosen) == 1 and chosen[0].error_rate == min(row.error_rate for row in tuned)
    labels = answers._split(spark, f"{data_root}/sf0.001").where("is_train").groupBy("label").count().collect()
    assert chosen[0].error_rate < 1 - max(r["count"] for r in labels) / sum(r["count"] for r in labels)
    assert classify.tree_of(classify.load_tree(f"{tmp_dir}/model")).depth <= chosen[0].max_depth


def _plain_recommendations(edges, accounts, k):
    links = {(a, b) for a, b in edges if a != b}
    followers = Counter(b for _, b in links)
    shared = Counter((a, c) for a, b in links for via, c in links if b == via and a != c)
    out = []
    for a in accounts:
        found = [(-n, -followers[c], c) for (x, c), n in shared.items() if x == a and c in accounts and (a, c) not in links]
        out += [(a, i, c, -n, -f) for i, (n, f, c) in enumerate(sorted(found)[:k], 1)]
    return sorted(out)
