"""Jobs over the follow log: counts, degrees, filters and validation.

Every job is a function ``(spark, data_dir)`` that reads the tables it needs
from ``data_dir`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcflow.operators import graph as g
from arcflow.operators import social
from arcflow.session import new_work_dir
from arcflow.sources.tables import account_ids, accounts, follow_edges, follows


def _edges(spark: SparkSession, data_dir: str, keep_id: bool = False) -> DataFrame:
    return follow_edges(follows(spark, data_dir), keep_id=keep_id)


def follower_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Followers of each followed account, counting every follow row."""
    return g.follower_count(_edges(spark, data_dir))


def follower_count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct followers per followee, ignoring repeats and self-follows."""
    return g.distinct_follower_count(_edges(spark, data_dir))


def approx_distinct_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based estimate of distinct followers per followee."""
    return g.approx_distinct_follower_count(_edges(spark, data_dir))


def degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """In- and out-degree of every vertex, repeats counted."""
    return g.degrees(_edges(spark, data_dir))


def cap_ids_exclusive(spark: SparkSession, data_dir: str, max_id: int = 1_000_002_000_000) -> DataFrame:
    """Follow edges whose two ids are both below ``max_id``."""
    return g.cap_ids(_edges(spark, data_dir, keep_id=True), max_id, inclusive=False)


def cap_ids_inclusive(spark: SparkSession, data_dir: str, max_id: int = 1_000_002_000_000) -> DataFrame:
    """Follow edges whose two ids are both at most ``max_id``."""
    return g.cap_ids(_edges(spark, data_dir, keep_id=True), max_id, inclusive=True)


def reverse_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow edges turned around: followee -> follower."""
    return g.reverse_edges(_edges(spark, data_dir, keep_id=True))


def distinct_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct follower-followee pairs."""
    return g.distinct_edges(_edges(spark, data_dir))


def adjacency_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct followees of each follower."""
    return g.adjacency(_edges(spark, data_dir), distinct=True)


def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted followees of each follower, repeats kept."""
    return g.adjacency(_edges(spark, data_dir), distinct=False)


def dangling_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts and graph vertices that follow nobody."""
    return g.dangling_vertices(_edges(spark, data_dir), account_ids(accounts(spark, data_dir)))


def isolated_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that neither follow nor are followed, with their handle."""
    acc = accounts(spark, data_dir).select(F.col("account_id").alias("id"), "handle")
    return (g.isolated_vertices(_edges(spark, data_dir), acc)
            .select(F.col("id").alias("account_id"), "handle"))


def mutual_follow_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of distinct accounts that follow each other."""
    return g.mutual_pairs(_edges(spark, data_dir))


def follower_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many accounts have each distinct-follower count, zero included."""
    counts = g.distinct_follower_count(_edges(spark, data_dir))
    return g.count_histogram(counts, account_ids(accounts(spark, data_dir)))


def top_followed_accounts(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` accounts with the most distinct followers, with handles."""
    counts = g.distinct_follower_count(_edges(spark, data_dir))
    best = g.top_k(counts, k, [F.col("followers").desc(), F.col("id").asc()])
    handles = accounts(spark, data_dir).select(F.col("account_id").alias("id"), "handle")
    named = handles.join(F.broadcast(best.select("id")), "id")
    return best.join(named, "id", "left").select("position", "id", "handle", "followers")


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = new_work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def follows_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per follow action, redelivered copies dropped; written as a table and read back."""
    return _stored(follows(spark, data_dir).dropDuplicates(["follow_id"]), "follows-dedup")


def follows_unknown_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow actions naming an account that is not in the account table."""
    acts = follows(spark, data_dir).select("follow_id", "follower_id", "followee_id") \
        .dropDuplicates(["follow_id"])
    ids = accounts(spark, data_dir).select("account_id")
    known_f = ids.select(F.col("account_id").alias("follower_id"), F.lit(True).alias("_kf"))
    known_e = ids.select(F.col("account_id").alias("followee_id"), F.lit(True).alias("_ke"))
    checked = acts.join(known_f, "follower_id", "left").join(known_e, "followee_id", "left")
    missing = (F.when(F.col("_kf").isNull() & F.col("_ke").isNull(), F.lit("both"))
               .when(F.col("_kf").isNull(), F.lit("follower"))
               .when(F.col("_ke").isNull(), F.lit("followee")))
    rejected = (checked.withColumn("missing", missing).where(F.col("missing").isNotNull())
                .select("follow_id", "follower_id", "followee_id", "missing"))
    return _stored(rejected, "follows-quarantine")


def who_to_follow_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten accounts that each account may want to follow next."""
    return social.recommend_follows(_edges(spark, data_dir), account_ids(accounts(spark, data_dir)))


def follow_communities_job(spark: SparkSession, data_dir: str, rounds: int = 10) -> DataFrame:
    """Communities of accounts that follow each other, with their sizes."""
    return social.communities(_edges(spark, data_dir), rounds)


def degrees_of_separation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many pairs of accounts are connected within one to ten follow steps."""
    return social.pairs_within(_edges(spark, data_dir))
