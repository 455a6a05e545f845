"""Global ordinal positions and the chain-graph generator.

Numbering rows ``1..n`` by a sort key is done without a single-partition
window: rows are range-partitioned and sorted, each partition's row count is
collected (one number per partition), and a row's position is its partition's
offset plus its index inside the partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ordinal_positions(df: DataFrame, key: str, partitions: int | None = None) -> tuple[DataFrame, int]:
    """``(key, position)`` with positions ``1..n`` by ascending ``key`` (unique
    keys), and ``n``.

    The sorted table is checkpointed once, so the per-partition counts and
    the positions come from the same materialized partitioning.
    """
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.select(key).repartitionByRange(partitions, key).sortWithinPartitions(key)
              .select(key, F.spark_partition_id().alias("_pid"),
                      F.monotonically_increasing_id().alias("_mid")))
    ranged = ranged.checkpoint(eager=True)
    counts = sorted((r["_pid"], r["count"]) for r in ranged.groupBy("_pid").count().collect())
    offsets, total = [], 0
    for pid, cnt in counts:
        offsets.append((pid, total))
        total += cnt
    if not offsets:
        return df.select(key).withColumn("position", F.lit(0).cast("long")).limit(0), 0
    off_df = spark.createDataFrame(offsets, "_pid int, _off long")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    pos = (ranged.join(F.broadcast(off_df), "_pid")
           .select(key, (F.col("_off") + local + 1).alias("position")))
    return pos, total


def chain_edges(ids: DataFrame, k: int, id_col: str = "id", sink: object | None = None) -> DataFrame:
    """Chains of ``k`` consecutive ids in ascending order.

    Position ``p`` links to ``p + 1`` unless ``p mod k == 0`` or ``p == n``;
    those chain ends have no edge, or, with ``sink`` given, an edge to the
    sink id.  Ids are used as given, never renumbered.
    """
    if k < 1:
        raise ValueError("k must be >= 1")
    pos, n = ordinal_positions(ids.select(F.col(id_col).alias("id")), "id")
    nxt = pos.select(F.col("id").alias("dst"), (F.col("position") - 1).alias("position"))
    links = pos.join(nxt, "position", "left")
    ends = (F.pmod(F.col("position"), F.lit(k)) == 0) | (F.col("position") == n)
    if sink is None:
        return links.where(~ends).select(F.col("id").alias("src"), "dst")
    return links.select(F.col("id").alias("src"),
                        F.when(ends, F.lit(sink)).otherwise(F.col("dst")).alias("dst"))
