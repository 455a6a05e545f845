"""Parquet tables of a data folder and the edge views built from them.

A data folder holds one ``<name>.parquet`` per table.  Readers select only the
columns a job needs, so Catalyst prunes the scan to those columns and pushes
filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The follow log, one row per logged follow action."""
    return table(spark, data_dir, "follows")


def accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account (vertex) table."""
    return table(spark, data_dir, "accounts")


def follow_edges(follows_df: DataFrame, keep_id: bool = False) -> DataFrame:
    """Edges ``src -> dst`` = ``follower_id -> followee_id``, one per row.

    Redelivered rows and re-follows stay as parallel edges, self-follows as
    self-loops.  With ``keep_id`` the ``follow_id`` column is kept.
    """
    cols = [F.col("follower_id").alias("src"), F.col("followee_id").alias("dst")]
    if keep_id:
        cols = [F.col("follow_id")] + cols
    return follows_df.select(*cols)


def account_ids(accounts_df: DataFrame) -> DataFrame:
    """The account ids as a single ``id`` column."""
    return accounts_df.select(F.col("account_id").alias("id"))
