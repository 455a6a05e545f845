import os

import pytest

from arcflow.plans import dump_jobs
from arcflow.sinks import text
from arcflow.sinks.text import read_text_lines, write_rank_state, write_rows
from arcflow.sources.dump import csv_fields, followee_tokens, multi_pair_edges, single_pair_edges
from arcflow.sources.labeled import parse_labeled
from arcflow.sources.rank_state import parse_rank_state, read_rank_state
from arcflow_rows import rows


def _lines(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "line_id long, line string")


# Dump lines in the shapes real exports take, including broken ones.
DUMP = ["1,2", "3,4\r", "", "   ", "a,", ",b", "a", "5,6,7", "0123,123", "8;9", "1,2"]


def test_single_pair_edges_and_quarantine(spark):
    parsed = single_pair_edges(_lines(spark, DUMP))
    assert rows(parsed.rows, "line_id", "src", "dst") == [
        (0, "1", "2"), (1, "3", "4"), (7, "5", "6"), (8, "0123", "123"), (10, "1", "2")]
    assert rows(parsed.quarantine, "line_id", "reason") == [
        (4, "empty_id"), (5, "empty_id"), (6, "missing_field"), (9, "missing_field")]


def test_multi_pair_edges(spark):
    lines = _lines(spark, ["1,2 3,4\t5,6", "", "7,8  9,", "  10,11  "])
    parsed = multi_pair_edges(lines)
    assert rows(parsed.rows, "line_id", "pos", "src", "dst") == [
        (0, 1, "1", "2"), (0, 2, "3", "4"), (0, 3, "5", "6"), (2, 1, "7", "8"), (3, 1, "10", "11")]
    assert rows(parsed.quarantine, "line_id", "pos", "reason") == [(2, 2, "empty_id")]


def test_followee_tokens_keep_text_and_drop_trailing_empty_fields(spark):
    lines = _lines(spark, ["1,2", "a,b c,d", "x,", "y", "1,22a,,"])
    parsed = followee_tokens(lines, multi=False)
    assert rows(parsed.rows, "line_id", "id") == [(0, "2"), (1, "b c"), (4, "22a")]
    multi = followee_tokens(lines, multi=True)
    assert rows(multi.rows, "line_id", "id") == [(0, "2"), (1, "b"), (1, "d"), (4, "22a")]


def test_csv_fields_are_raw_strings(spark):
    got = rows(csv_fields(_lines(spark, ["1,2", " a , b ,c,d", "", "x"])), "line_id", "_c0", "_c1", "_c2")
    assert got == [(0, "1", "2", None), (1, " a ", " b ", "c"), (3, "x", None, None)]


def test_rank_state_round_trip(spark, tmp_dir):
    text = ["7 1.0 8 9 8", "8 0.6387499999999999 ", "9 1.5E-7 7", "", "bad", "10 x 1"]
    parsed = parse_rank_state(_lines(spark, text))
    assert rows(parsed.rows, "id", "score", "links") == [
        ("7", 1.0, ["8", "9", "8"]), ("8", 0.6387499999999999, []), ("9", 1.5e-07, ["7"])]
    assert rows(parsed.quarantine, "line_id", "reason") == [(4, "missing_field"), (5, "bad_score")]
    write_rank_state(parsed.rows, f"{tmp_dir}/state")
    lines = sorted(r["line"] for r in read_text_lines(spark, f"{tmp_dir}/state").collect())
    assert "8 0.6387499999999999 " in lines
    again = read_rank_state(spark, f"{tmp_dir}/state").rows
    assert rows(again, "id", "score", "links") == rows(parsed.rows, "id", "score", "links")


def test_labeled_parse(spark):
    text = ["485,2,-3 52 4 232 562", "1,0.0,1 2 3 4 5.5", "2,3,1 2 3 4 5", "3,1,1 2 3 4",
            "4,1,1 2  3 4 5", "x,1,1 2 3 4 5", "5,1", ""]
    parsed = parse_labeled(_lines(spark, text))
    assert rows(parsed.rows, "id", "label", "features") == [
        (1, 0.0, [1.0, 2.0, 3.0, 4.0, 5.5]), (485, 2.0, [-3.0, 52.0, 4.0, 232.0, 562.0])]
    assert rows(parsed.quarantine, "line_id", "reason") == [
        (2, "bad_label"), (3, "feature_count"), (4, "feature_count"), (5, "bad_id"),
        (6, "field_count"), (7, "field_count")]


def test_sinks_tsv_sorted_as_text_tuple_and_csv(spark, tmp_dir):
    counts = spark.createDataFrame([(33, 4), (22, 3), (12852, 1), (6, 1)], "id long, n long")
    write_rows(counts.coalesce(1), f"{tmp_dir}/tsv", "id", "n", "tsv")
    assert [r["line"] for r in read_text_lines(spark, f"{tmp_dir}/tsv").collect()] == [
        "12852\t1", "22\t3", "33\t4", "6\t1"]
    write_rows(counts, f"{tmp_dir}/tuple", "id", "n", "tuple")
    assert sorted(r["line"] for r in read_text_lines(spark, f"{tmp_dir}/tuple").collect()) == [
        "(12852,1)", "(22,3)", "(33,4)", "(6,1)"]
    write_rows(counts, f"{tmp_dir}/csv", "id", "n", "csv")
    assert sorted(r["line"] for r in read_text_lines(spark, f"{tmp_dir}/csv").collect()) == [
        "12852,1", "22,3", "33,4", "6,1"]


def test_edge_text_round_trip_keeps_repeats_and_text_ids(spark, tmp_dir):
    from arcflow.sinks.text import write_edges
    from arcflow.sources.dump import read_edges

    edges = spark.createDataFrame([("1", "2"), ("1", "2"), ("0123", "22a"), ("7", "7")],
                                  "src string, dst string")
    write_edges(edges, f"{tmp_dir}/edges")
    back = read_edges(spark, f"{tmp_dir}/edges")
    assert rows(back.rows, "src", "dst") == rows(edges, "src", "dst")
    assert back.quarantine.count() == 0


def test_labeled_round_trip(spark, tmp_dir):
    from arcflow.sinks.text import write_labeled
    from arcflow.sources.labeled import read_labeled

    parsed = parse_labeled(_lines(spark, ["485,2,-3 52 4 232 562", "1,0.0,1 2 3 4 5.5",
                                          "7,1,1E-7 0.1 2.5e3 4 5", "7,1,1E-7 0.1 2.5e3 4 5"]))
    write_labeled(parsed.rows, f"{tmp_dir}/examples")
    back = read_labeled(spark, f"{tmp_dir}/examples")
    assert rows(back.rows, "id", "label", "features") == rows(parsed.rows, "id", "label", "features")
    assert back.quarantine.count() == 0


@pytest.mark.parametrize("style", ["tsv", "tuple", "csv"])
def test_written_rows_read_back(spark, tmp_dir, style):
    from arcflow.sinks.text import read_rows

    counts = spark.createDataFrame([("a,b", 2), ("x\ty", 1), ("(z)", 3), ("22a", 10)],
                                   "id string, n long")
    write_rows(counts, f"{tmp_dir}/{style}", "id", "n", style)
    back = read_rows(spark, f"{tmp_dir}/{style}", "id", "n", style)
    assert rows(back, "id", "n") == [(k, str(v)) for k, v in rows(counts, "id", "n")]


def test_follower_counts_keep_ids_exactly_and_set_bad_lines_aside(spark, tmp_dir):
    # Ids with characters that some readers take for line ends, made up for the test.
    ids = ["7\u20281", "8\u00852", "0123", "\uff11"]
    lines = [f"1,{i}" for i in ids] + ["2,0123", "nothing", "a,"]
    frame = spark.createDataFrame([(n, "made-up", n, line) for n, line in enumerate(lines)], "line_id long, file string, line_no long, line string")
    frame.write.parquet(f"{tmp_dir}/follow_dump_lines.parquet")
    for name in ("follower_count_tsv_job", "follower_count_tuple_job"):
        counts = getattr(dump_jobs, name)(spark, tmp_dir, f"{tmp_dir}/{name}")
        assert {r["id"]: r["followers"] for r in counts.collect()} == {i: 1 + (i == "0123") for i in ids}
        aside = spark.read.parquet(f"{tmp_dir}/{name}/quarantine")
        assert sorted(r["line_id"] for r in aside.collect()) == [5, 6]
