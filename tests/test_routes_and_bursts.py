"""Shortest chains, audience cover, bursts of followers and the yearly tree test against plain versions."""

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from arcflow_rows import edges_df, rows

from arcflow.operators import audiences
from arcflow.plans import answers
from arcflow.streaming import follows as streams


def _distances(edges, source):
    hops, edge = {source: 0}, [source]
    while edge:
        edge = sorted({b for a, b in edges if a in edge} - hops.keys())
        hops.update(dict.fromkeys(edge, max(hops.values()) + 1))
    return hops


def test_audience_cover_equals_plain_choice(spark):
    first = [(i, 10) for i in (1, 2, 3, 4)] + [(i, 20) for i in (1, 2, 3)] + [(5, 30), (30, 30), (1, 10)]
    assert audiences.audience_cover(edges_df(spark, first)) == [(1, 10, 4, 4), (2, 30, 1, 5)]
    assert audiences.audience_cover(edges_df(spark, [])) == []
    draw = random.Random(5)
    edges = [(draw.randrange(60), min(draw.randrange(20), draw.randrange(20))) for _ in range(200)]
    audience, reached, want = defaultdict(set), set(), []
    for a, b in edges:
        if a != b:
            audience[b].add(a)
    for position in range(1, 5):
        best = min(audience, key=lambda v: (-len(audience[v] - reached), v))
        new = len(audience[best] - reached)
        reached |= audience[best]
        want.append((position, best, new, len(reached)))
    assert audiences.audience_cover(edges_df(spark, edges), 4) == want


def test_bursts_join_when_a_later_action_closes_the_gap(spark, tmp_dir):
    # A follow log made up for the test; hours are cut into batches at random.
    draw, start = random.Random(6), datetime(2024, 3, 1, tzinfo=timezone.utc)
    log = [(i, i, draw.choice([1, 1, 2, 3]), None if i % 17 == 0 else draw.randrange(2500), draw.choice([1, 50, 168, 169])) for i in range(250)]
    log += [(900, 1, 7, 0, 1), (901, 1, 7, 48, 1), (902, 1, 7, 24, 1)]  # exactly a day apart, the middle one last
    runs = []
    for who in (1, 2, 3, 7):
        previous = None
        for hour in sorted(t for _, _, b, t, late in log if b == who and t is not None and late <= 168):
            if previous is None or hour - previous > 24:
                runs.append([who, hour, hour, 0])
            runs[-1][2:] = [hour, runs[-1][3] + 1]
            previous = hour
    schema = "follow_id long, follower_id long, followee_id long, followed_at timestamp, ingested_at timestamp"
    times = [(i, a, b, t if t is None else start + timedelta(hours=t), start + timedelta(hours=(t or 0) + late)) for i, a, b, t, late in log]
    for wave in (times[:120], times[100:252], times[240:]):  # some actions arrive twice
        frame = spark.createDataFrame(wave, schema)
        frame.write.mode("append").parquet(f"{tmp_dir}/landing")
        stream = streams.read_follow_stream(spark, f"{tmp_dir}/landing", frame.schema)
        streams.run_to_end(streams.follow_runs_stream(stream, f"{tmp_dir}/checkpoint", f"{tmp_dir}/table"))
    hours = [f"cast((unix_seconds({c}) - {int(start.timestamp())}) / 3600 as int)" for c in ("started_at", "ended_at")]
    for least in (1, 3):
        got = streams.FOLLOW_RUNS.bursts(spark, f"{tmp_dir}/table", least).selectExpr("id", *hours, "new_follows")
        assert rows(got) == [tuple(r) for r in runs if r[3] >= least]


def test_trees_are_tested_on_the_year_after(spark, data_root, tmp_dir):
    got = answers.answer_tree_backtest_job(spark, f"{data_root}/sf0.001").orderBy("year").collect()
    stats = spark.read.parquet(f"{data_root}/sf0.001/answer_stats.parquet")
    cut = got[2]["year"]
    stats.where(f"year(posted_at) <= {cut}").write.parquet(f"{tmp_dir}/answer_stats.parquet")
    assert answers.answer_tree_backtest_job(spark, tmp_dir).orderBy("year").collect() == got[:3]  # later answers change nothing
    assert all(a["trained"] + a["tested"] == b["trained"] for a, b in zip(got, got[1:]))
    assert sum(r["error_rate"] * r["tested"] for r in got) < 0.5 * sum(r["tested"] for r in got)
