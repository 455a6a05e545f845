"""Tables kept current while the follow log arrives as a stream.

The follow log arrives as parquet files in a landing folder.  Each job is a
streaming query with a checkpoint folder: restarting it with the same
checkpoint resumes after the last committed micro-batch, and a batch that runs
again rewrites what it wrote, so no action is lost or counted twice.

Redelivered rows (same ``follow_id``) are removed with streaming deduplication.
No watermark is set because late rows must still count; the state therefore
keeps one key per action (use the RocksDB state store for large logs).  What a
batch adds is summed up within the batch and merged into a bucketed table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from arcflow.streaming.merged import MergedTable

FOLLOWER_COUNTS = MergedTable("id bigint, followers bigint", ("id",), {"followers": F.sum})
DEGREES = MergedTable("id bigint, in_degree bigint, out_degree bigint", ("id",),
                      {"in_degree": F.sum, "out_degree": F.sum})
#: One row per follower-followee pair.
PAIRS = MergedTable("src bigint, dst bigint, first_followed_at timestamp, last_followed_at timestamp, "
                    "actions bigint, last_ingested_at timestamp", ("src", "dst"),
                    {"first_followed_at": F.min, "last_followed_at": F.max, "actions": F.sum,
                     "last_ingested_at": F.max})
MONTHLY_FOLLOWS = MergedTable("id bigint, month date, new_follows bigint", ("id", "month"), {"new_follows": F.sum})


@dataclass(frozen=True)
class RunTable(MergedTable):
    """Runs of actions per ``id``: each begins at most ``gap`` microseconds after the one before it.

    A row that falls between two runs joins them, whenever it arrives.
    """
    schema: str = "id bigint, started_at timestamp, ended_at timestamp, new_follows bigint"
    key: tuple[str, ...] = ("id",)
    rules: None = None
    gap: int = 24 * 3600 * 1_000_000

    def combined(self, rows: DataFrame) -> DataFrame:
        in_order = Window.partitionBy("bucket", "id").orderBy("started_at")
        before = F.max("ended_at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
        apart = F.coalesce(F.unix_micros("started_at") - F.unix_micros(before) > self.gap, F.lit(True))
        number = F.sum(F.col("apart").cast("int")).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
        return (rows.withColumn("apart", apart).withColumn("run", number).groupBy("bucket", "id", "run")
                .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                     F.sum("new_follows").alias("new_follows")).drop("run"))

    def bursts(self, spark: SparkSession, folder: str, min_follows: int = 3) -> DataFrame:
        """The runs of at least ``min_follows`` actions so far."""
        return self.read(spark, folder).where(F.col("new_follows") >= min_follows)


FOLLOW_RUNS = RunTable()

#: An action is late if it arrives more than so many microseconds after it happened.
LATE_AFTER = 7 * 24 * 3600 * 1_000_000


def read_follow_stream(spark: SparkSession, landing: str, schema: StructType,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the parquet files of ``landing`` (recursively), all new ones in one
    micro-batch unless a number is given."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def _each_action_once(stream: DataFrame, columns: list[str], checkpoint: str,
                      write: Callable[[DataFrame, int], None]) -> StreamingQuery:
    actions = stream.select("follow_id", *columns).dropDuplicates(["follow_id"])
    return (actions.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(write).trigger(availableNow=True).start())


def follower_counts_stream(stream: DataFrame, checkpoint: str, folder: str) -> StreamingQuery:
    """Start the follower counts: actions per followee, in :data:`FOLLOWER_COUNTS`."""
    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(F.col("followee_id").alias("id")).agg(F.count("*").alias("followers"))
        FOLLOWER_COUNTS.merge(counts, folder, batch_id)

    return _each_action_once(stream, ["followee_id"], checkpoint, write)


def degrees_stream(stream: DataFrame, checkpoint: str, folder: str) -> StreamingQuery:
    """Start the degrees: actions to and from each account, in :data:`DEGREES`."""
    def write(batch: DataFrame, batch_id: int) -> None:
        ends = batch.select(F.inline(F.array(
            F.struct(F.col("follower_id").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
            F.struct(F.col("followee_id").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")))))
        sums = ends.groupBy("id").agg(F.sum("i").alias("in_degree"), F.sum("o").alias("out_degree"))
        DEGREES.merge(sums, folder, batch_id)

    return _each_action_once(stream, ["follower_id", "followee_id"], checkpoint, write)


def pairs_stream(stream: DataFrame, checkpoint: str, folder: str) -> StreamingQuery:
    """Start the pair table: time range and actions of each follower-followee pair, in :data:`PAIRS`."""
    def write(batch: DataFrame, batch_id: int) -> None:
        pairs = (batch.groupBy(F.col("follower_id").alias("src"), F.col("followee_id").alias("dst"))
                 .agg(F.min("followed_at").alias("first_followed_at"), F.max("followed_at").alias("last_followed_at"),
                      F.count("*").alias("actions"), F.max("ingested_at").alias("last_ingested_at")))
        PAIRS.merge(pairs, folder, batch_id)

    return _each_action_once(stream, ["follower_id", "followee_id", "followed_at", "ingested_at"], checkpoint, write)


def monthly_follows_stream(stream: DataFrame, checkpoint: str, folder: str) -> StreamingQuery:
    """Start the monthly counts of new follows, in :data:`MONTHLY_FOLLOWS` under ``folder/counts``.

    Actions without a time and those that arrive more than a week late are not
    counted; they go to ``folder/undated`` and ``folder/late``, each once.
    """
    happened = F.unix_micros("followed_at")
    late = F.coalesce(F.unix_micros("ingested_at") - happened > LATE_AFTER, F.lit(False))
    day = F.date_from_unix_date(F.floor(happened / 86_400_000_000).cast("int"))  # in UTC, whatever the session's zone

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        dated = batch.where("followed_at is not null")
        for name, aside in (("undated", batch.where("followed_at is null")), ("late", dated.where(late))):
            aside.write.mode("overwrite").parquet(f"{folder}/{name}/batch_id={batch_id}")
        counts = (dated.where(~late).groupBy(F.col("followee_id").alias("id"), F.trunc(day, "month").alias("month"))
                  .agg(F.count("*").alias("new_follows")))
        MONTHLY_FOLLOWS.merge(counts, f"{folder}/counts", batch_id)
        batch.unpersist()

    return _each_action_once(stream, ["follower_id", "followee_id", "followed_at", "ingested_at"], checkpoint, write)


def follow_runs_stream(stream: DataFrame, checkpoint: str, folder: str, runs: RunTable = FOLLOW_RUNS) -> StreamingQuery:
    """Start the runs of new followers; actions without a time or more than a week late don't count.

    Actions in the same stretch of ``runs.gap`` always share a run, so a batch is summed up
    per stretch first and an account with very many followers costs a row for each.
    """
    happened = F.unix_micros("followed_at")

    def write(batch: DataFrame, batch_id: int) -> None:
        counted = batch.where(F.unix_micros("ingested_at") - happened <= LATE_AFTER)
        stretches = (counted.groupBy(F.col("followee_id").alias("id"), F.floor(happened / runs.gap).alias("stretch"))
                     .agg(F.min("followed_at").alias("started_at"), F.max("followed_at").alias("ended_at"),
                          F.count("*").alias("new_follows")).drop("stretch"))
        runs.merge(stretches, folder, batch_id)

    return _each_action_once(stream, ["followee_id", "followed_at", "ingested_at"], checkpoint, write)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish and surface its error."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")
