"""Shortest chains of edges between given pairs of vertices, searched from both ends."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcflow.operators.skew import grid_join
from arcflow.session import stored


def _next_level(levels: list[DataFrame], frontier: DataFrame, links: DataFrame) -> DataFrame:
    """``(root, id, parent)`` for vertices one link (``near``, ``far``) beyond the frontier and not reached before."""
    step = grid_join(frontier.select("root", F.col("id").alias("parent")), "parent", ["root"], links, "near", ["far"])
    reached = reduce(DataFrame.unionAll, [level.select("root", "id") for level in levels])
    fresh = step.groupBy("root", F.col("far").alias("id")).agg(F.min("parent").alias("parent"))
    return stored(fresh.join(reached, ["root", "id"], "left_anti"), "reached")


def shortest_chains(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """``(source, target, hops, path)`` for each distinct pair ``(source, target)``.

    ``path`` holds the vertices of a shortest chain along the edges, both ends
    included; ``hops`` and ``path`` are null if there is none.  A vertex reaches itself
    in no hops.  All sources and all targets are searched from at the same time, one
    step further in each pass on the side with fewer vertices at its edge; a pair is
    done when its two searches meet or one of them ends.  Vertices with very many links
    are split over tasks.
    """
    links = stored(edges.where("src <> dst").select("src", "dst").distinct(), "links")
    ways = {"source": links.toDF("near", "far"), "target": links.select(F.col("dst").alias("near"), F.col("src").alias("far"))}
    pairs = stored(pairs.select("source", "target").distinct(), "pairs")
    levels = {end: [pairs.select(F.col(end).alias("root"), F.col(end).alias("id")).distinct()] for end in ways}
    open_pairs, met = pairs, []
    while True:
        here = levels["source"][-1].select(F.col("root").alias("source"), "id")
        there = levels["target"][-1].select(F.col("root").alias("target"), "id")
        met.append(stored(open_pairs.join(here, "source").join(there, ["target", "id"])
                          .groupBy("source", "target").agg(F.min("id").alias("middle")), "met"))
        open_pairs = stored(open_pairs.join(met[-1], ["source", "target"], "left_anti")
                            .join(here, "source", "left_semi").join(there, "target", "left_semi"), "pairs")
        if open_pairs.isEmpty():
            break
        edge = {end: levels[end][-1].join(open_pairs.select(F.col(end).alias("root")), "root", "left_semi") for end in ways}
        end = min(ways, key=lambda side: edge[side].count())
        levels[end].append(_next_level(levels[end], edge[end], ways[end]))

    middle = F.col("middle")
    found = reduce(DataFrame.unionAll, met).select("source", "target", middle.alias("first"), middle.alias("last"), F.array(middle).alias("path"))
    for end, tip in (("source", "first"), ("target", "last")):
        for level in reversed(levels[end][1:]):
            parent = F.array("parent")
            longer = F.concat(parent, "path") if end == "source" else F.concat("path", parent)
            found = stored(found.join(level.toDF(end, tip, "parent"), [end, tip], "left").withColumns({
                "path": F.when(F.col("parent").isNull(), F.col("path")).otherwise(longer),
                tip: F.coalesce("parent", tip)}).select("source", "target", "first", "last", "path"), "chains")
    return pairs.join(found, ["source", "target"], "left").select(
        "source", "target", F.when(F.col("path").isNotNull(), F.size("path") - 1).alias("hops"), "path")
