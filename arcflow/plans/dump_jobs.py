"""Jobs over raw follower dump lines and their text outputs.

Dump ids are exact text.  Jobs that quarantine input write the quarantine as
parquet under their work folder (``<work>/quarantine``) and keep going; jobs
that produce files write them under the same folder and return what was
written, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcflow.operators import graph as g
from arcflow.operators import paths as p
from arcflow.operators import triangles as t
from arcflow.session import new_work_dir
from arcflow.sinks.text import (
    read_text_lines,
    write_edges,
    write_labeled,
    write_paths,
    write_rows,
    write_scalar,
)
from arcflow.sources.dump import (
    Parsed,
    cap_text_ids,
    csv_fields,
    followee_tokens,
    multi_pair_edges,
    read_edges,
    single_pair_edges,
)
from arcflow.sources.labeled import parse_labeled, read_labeled
from arcflow.sources.paths import read_paths
from arcflow.sources.rank_state import parse_rank_state, read_rank_state
from arcflow.sources.tables import follow_edges, follows, table
from arcflow.sinks.text import write_rank_state


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "follow_dump_lines")


def _quarantine(parsed: Parsed, folder: str) -> None:
    parsed.quarantine.write.parquet(f"{folder}/quarantine")


def _usable(parsed: Parsed, name: str) -> DataFrame:
    """The parsed rows, after the unusable ones are written to a quarantine table."""
    _quarantine(parsed, new_work_dir(parsed.rows.sparkSession, name))
    return parsed.rows


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump lines as headerless CSV string columns ``_c0 .. _c2``."""
    return csv_fields(_lines(spark, data_dir).select("line_id", "line"))


def csv_preview_job(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` non-blank dump lines, by ``line_id``, as CSV columns."""
    return csv_scan(spark, data_dir).orderBy("line_id").limit(n)


def edges_from_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """One text edge per usable one-pair line."""
    return _usable(single_pair_edges(_lines(spark, data_dir)), "edges-from-dump")


def edges_from_dump_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    """One text edge per usable pair token, with its position in the line."""
    return _usable(multi_pair_edges(_lines(spark, data_dir)), "edges-from-dump-multi")


def dump_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank dump lines that yield no edge under the one-pair reading."""
    return single_pair_edges(_lines(spark, data_dir)).quarantine


def _count_followers(spark: SparkSession, data_dir: str, multi: bool, style: str, folder: str) -> DataFrame:
    """Followers per followee of the dump, stored as a table, which is returned, and written as lines."""
    parsed = followee_tokens(_lines(spark, data_dir), multi=multi)
    _quarantine(parsed, folder)
    counts = parsed.rows.groupBy("id").agg(F.count("*").alias("followers"))
    counts.write.parquet(f"{folder}/table")  # ids are exact text, which lines cannot always give back
    counts = spark.read.parquet(f"{folder}/table")
    write_rows(counts, f"{folder}/counts", "id", "followers", style=style)
    return counts


def follower_count_tsv_job(spark: SparkSession, data_dir: str,
                           work_dir: str | None = None) -> DataFrame:
    """Followers per followee over all pair tokens of the dump, written as
    ``id<TAB>followers`` files each sorted by id text."""
    return _count_followers(spark, data_dir, True, "tsv", work_dir or new_work_dir(spark, "follower-count-tsv"))


def follower_count_tuple_job(spark: SparkSession, data_dir: str,
                             work_dir: str | None = None) -> DataFrame:
    """Followers per followee with one pair per line, written as
    ``(id,followers)`` lines."""
    return _count_followers(spark, data_dir, False, "tuple", work_dir or new_work_dir(spark, "follower-count-tuple"))


def _sink(spark: SparkSession, data_dir: str, style: str, work_dir: str | None) -> DataFrame:
    folder = work_dir or new_work_dir(spark, f"sink-{style}")
    counts = g.follower_count(follow_edges(follows(spark, data_dir)))
    write_rows(counts, f"{folder}/counts", "id", "followers", style=style)
    return read_text_lines(spark, f"{folder}/counts")


def sink_tsv(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Follower counts written as sorted ``id<TAB>count`` files, read back."""
    return _sink(spark, data_dir, "tsv", work_dir)


def sink_tuple(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Follower counts written as ``(id,count)`` lines, read back."""
    return _sink(spark, data_dir, "tuple", work_dir)


def sink_csv(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Follower counts written as headerless ``id,count`` CSV, read back."""
    return _sink(spark, data_dir, "csv", work_dir)


def _dump_edges(spark: SparkSession, data_dir: str, folder: str, max_id: int | None = None,
                inclusive: bool = True) -> DataFrame:
    parsed = cap_text_ids(single_pair_edges(_lines(spark, data_dir)), max_id, inclusive)
    quarantine = parsed.quarantine
    if max_id is None:
        quarantine = quarantine.select("line_id", F.col("line").alias("text"), "reason")
    quarantine.write.parquet(f"{folder}/quarantine")
    return parsed.rows.select("src", "dst")


def two_hop_count_job(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Number of length-two walks of the dump graph, from degrees; the total
    is also written as one text line."""
    folder = work_dir or new_work_dir(spark, "two-hop-count")
    value = p.two_hop_count(_dump_edges(spark, data_dir, folder)).first()[0]
    write_scalar(spark, {"two_hop_paths": value}, f"{folder}/total")
    return spark.createDataFrame([(value,)], "two_hop_paths long")


def two_hop_listing_job(spark: SparkSession, data_dir: str, max_id: int | None = None,
                        work_dir: str | None = None) -> DataFrame:
    """Every two-hop path ``a != c`` of the dump graph, stored as CSV and
    returned as read back from the folder."""
    folder = work_dir or new_work_dir(spark, "two-hop-listing")
    edges = _dump_edges(spark, data_dir, folder, max_id, inclusive=True)
    write_paths(p.two_hop_paths(edges), f"{folder}/paths")
    return read_paths(spark, f"{folder}/paths", id_type="string")


def triangle_count_two_stage_job(spark: SparkSession, data_dir: str, max_id: int | None = None,
                                 work_dir: str | None = None) -> DataFrame:
    """Stage one stores every open two-hop path; stage two reads them back
    and counts those that some closing edge ``c -> a`` completes."""
    folder = work_dir or new_work_dir(spark, "triangles-two-stage")
    edges = _dump_edges(spark, data_dir, folder, max_id, inclusive=True)
    write_paths(p.two_hop_paths(edges), f"{folder}/paths")
    stored = read_paths(spark, f"{folder}/paths", id_type="string")
    closing = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")).distinct()
    closed = stored.join(closing, ["src", "dst"], "left_semi")
    return closed.agg(F.count(F.lit(1)).alias("closed_paths")).select(
        "closed_paths", F.expr("closed_paths div 3").alias("triangles"))


def _dump_triangles(spark: SparkSession, data_dir: str, mode: str, max_id: int | None,
                    inclusive: bool, name: str, work_dir: str | None) -> DataFrame:
    folder = work_dir or new_work_dir(spark, name)
    edges = _dump_edges(spark, data_dir, folder, max_id, inclusive)
    return t.triangle_count(edges, mode)


def triangle_count_probe_paths_job(spark: SparkSession, data_dir: str, max_id: int | None = None,
                                   work_dir: str | None = None) -> DataFrame:
    """``probe_paths`` triangle count of the dump graph (inclusive cap)."""
    return _dump_triangles(spark, data_dir, "probe_paths", max_id, True, "triangles-probe-paths",
                           work_dir)


def triangle_count_walks_job(spark: SparkSession, data_dir: str, max_id: int | None = None,
                             work_dir: str | None = None) -> DataFrame:
    """``walks`` triangle count of the dump graph (exclusive cap)."""
    return _dump_triangles(spark, data_dir, "walks", max_id, False, "triangles-walks", work_dir)


def triangle_count_probe_walks_job(spark: SparkSession, data_dir: str, max_id: int | None = None,
                                   work_dir: str | None = None) -> DataFrame:
    """``probe_walks`` triangle count of the dump graph (exclusive cap)."""
    return _dump_triangles(spark, data_dir, "probe_walks", max_id, False, "triangles-probe-walks",
                           work_dir)


def triangle_count_walks_capped_job(spark: SparkSession, data_dir: str, max_id: int = 1000,
                                    work_dir: str | None = None) -> DataFrame:
    """``walks`` triangle count under an exclusive id cap, 1000 by default."""
    return _dump_triangles(spark, data_dir, "walks", max_id, False, "triangles-walks-capped",
                           work_dir)


def rank_state_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rank-state lines parsed into page, score and ordered links."""
    return _usable(parse_rank_state(table(spark, data_dir, "rank_state_lines")), "rank-state-parse")


def rank_state_roundtrip(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Parsed rank state written back as text and parsed again."""
    folder = work_dir or new_work_dir(spark, "rank-state")
    state = rank_state_parse(spark, data_dir)
    write_rank_state(state, f"{folder}/state")
    return read_rank_state(spark, f"{folder}/state").rows.select("id", "score", "links")


def labeled_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled answer lines parsed into id, label and five features."""
    return _usable(parse_labeled(table(spark, data_dir, "answer_lines")), "labeled-parse")


def edges_text_roundtrip(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Follow rows written as ``follower,followee`` text and read back as text
    edges, one per row with repeats kept."""
    folder = work_dir or new_work_dir(spark, "edges-text")
    write_edges(follow_edges(follows(spark, data_dir)), f"{folder}/edges")
    return read_edges(spark, f"{folder}/edges").rows.select("src", "dst")


def labeled_roundtrip(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Parsed labelled answers written back as ``id,label,f1 f2 ...`` lines
    and parsed again unchanged."""
    folder = work_dir or new_work_dir(spark, "labeled-text")
    write_labeled(labeled_parse(spark, data_dir), f"{folder}/examples")
    return read_labeled(spark, f"{folder}/examples").rows.select("id", "label", "features")
