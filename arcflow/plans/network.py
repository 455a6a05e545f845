"""Jobs on the structure of the follower graph: who belongs together, and who matters to whom.

Each function reads the tables it needs from ``data_dir``.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcflow.operators import audiences, cohesion
from arcflow.operators import pagerank as pr
from arcflow.operators.routes import shortest_chains
from arcflow.operators.triangles import timed_triangles
from arcflow.session import stored
from arcflow.sources.tables import account_ids, accounts, follow_edges, follows

_DAY = 86_400_000_000


def similar_audience_job(spark: SparkSession, data_dir: str, min_similarity: float = 0.5, min_audience: int = 3) -> DataFrame:
    """Pairs of accounts that are followed by largely the same people."""
    return audiences.similar_audiences(follow_edges(follows(spark, data_dir)), min_similarity, min_audience)


def audience_cover_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """``k`` accounts that together reach as many different followers as possible."""
    chosen = audiences.audience_cover(follow_edges(follows(spark, data_dir)), k)
    return spark.createDataFrame(chosen, "position int, id bigint, new_followers bigint, reached bigint")


def follow_path_job(spark: SparkSession, data_dir: str, pairs: DataFrame | None = None) -> DataFrame:
    """The shortest chain of follows for each of ``pairs`` (``source``, ``target``).

    By default these are all pairs of the twenty accounts with the most followers.
    """
    edges = follow_edges(follows(spark, data_dir))
    if pairs is None:
        counts = edges.where("src <> dst").distinct().groupBy("dst").agg(F.count("*").alias("n"))
        top = [row["dst"] for row in counts.orderBy(F.desc("n"), "dst").limit(20).collect()]
        pairs = spark.createDataFrame(list(permutations(top, 2)), "source bigint, target bigint")
    return shortest_chains(edges, pairs)


def follow_core_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How deep each account sits in the densely connected core of the graph."""
    return cohesion.core_numbers(follow_edges(follows(spark, data_dir)))


def follow_truss_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How firmly shared neighbours hold each connection between two accounts together."""
    return cohesion.truss_numbers(follow_edges(follows(spark, data_dir)))


def strong_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Circles of accounts that can all reach each other by following follows."""
    return cohesion.strong_components(follow_edges(follows(spark, data_dir)))


def seeded_rank_job(spark: SparkSession, data_dir: str, seeds: DataFrame | None = None) -> DataFrame:
    """Ranks as seen from the accounts in ``seeds`` (``id``), by default the verified ones."""
    people = accounts(spark, data_dir)
    chosen = account_ids(people.where("verified")) if seeds is None else seeds.select("id").distinct()
    return pr.settled_ranks(follow_edges(follows(spark, data_dir)), account_ids(people), seeds=chosen)


def rank_update_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's rank before and after the follows that arrived on the last day.

    The ranks before are stored; the new ones go on from them.
    """
    log = follows(spark, data_dir)
    day = F.floor(F.unix_micros("ingested_at") / _DAY)
    last = log.agg(F.max(day)).first()[0]
    ids = account_ids(accounts(spark, data_dir)).unionAll(log.select("follower_id")).unionAll(log.select("followee_id")).distinct()
    ids = stored(ids, "vertices")
    before = pr.settled_ranks(follow_edges(log.where(day < last)), ids)
    after = pr.settled_ranks(follow_edges(log), ids, start=before)
    return before.withColumnRenamed("rank", "rank_before").join(after, "id")


def timed_triangles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, the follow triangles that closed in it and how long they took.

    ``within_week`` counts those that formed within seven days, ``mean_days`` is the mean
    time from the first of the three links to the last.
    """
    dated = follows(spark, data_dir).where("followed_at is not null and follower_id <> followee_id")
    links = (dated.groupBy(F.col("follower_id").alias("src"), F.col("followee_id").alias("dst"))
             .agg(F.min(F.unix_micros("followed_at")).alias("time")))
    took = F.col("last") - F.col("first")
    closed = F.date_from_unix_date(F.floor(F.col("last") / _DAY).cast("int"))  # in UTC, whatever the session's zone
    return (timed_triangles(links).groupBy(F.trunc(closed, "month").alias("month"))
            .agg(F.count("*").alias("triangles"), F.count_if(took <= 7 * _DAY).alias("within_week"), (F.avg(took) / _DAY).alias("mean_days")))
