"""Rank-state text: one line ``page score link1 link2 ...`` per page.

A page without links (dangling) ends with one blank after the score.  Page ids
stay text.  The state is the input and output of iterative PageRank jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcflow.sources.dump import Parsed, read_lines


def parse_rank_state(lines: DataFrame) -> Parsed:
    """Parse rank-state lines into ``(line_id, id, score, links)``.

    Empty lines are skipped.  Trailing blanks are removed and the rest is split
    at single blanks: field 0 is the page, field 1 the score as a double, the
    remaining fields the links in order, repeats kept.  A line with fewer than
    two fields or a score that is not a number is quarantined.
    """
    body = F.regexp_replace(F.col("line"), " +\\z", "")
    fields = F.split(body, " ", -1)
    score = F.expr("try_cast(get(_f, 1) AS DOUBLE)")
    parsed = (lines.where(F.col("line") != "")
              .select("line_id", "line", fields.alias("_f"))
              .select("line_id", "line", F.get("_f", 0).alias("id"),
                      score.alias("score"),
                      F.slice("_f", 3, F.greatest(F.size("_f") - 2, F.lit(0))).alias("links"),
                      F.size("_f").alias("_n")))
    reason = (F.when(F.col("_n") < 2, F.lit("missing_field"))
              .when(F.col("score").isNull(), F.lit("bad_score")))
    tagged = parsed.withColumn("reason", reason)
    rows = tagged.where(F.col("reason").isNull()).select("line_id", "id", "score", "links")
    quarantine = tagged.where(F.col("reason").isNotNull()).select("line_id", "line", "reason")
    return Parsed(rows, quarantine)


def read_rank_state(spark: SparkSession, path: str) -> Parsed:
    """Read and parse a rank-state folder or file written by
    :func:`arcflow.sinks.text.write_rank_state`."""
    return parse_rank_state(read_lines(spark, path))


def require_one_line_per_page(state: DataFrame) -> None:
    """Fail if any page appears on more than one line."""
    dup = state.groupBy("id").count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"rank state lists page {dup[0]['id']!r} on more than one line")
