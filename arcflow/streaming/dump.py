"""Streaming parse of follower dump lines into an edge table and a quarantine.

Dump lines arrive as parquet files ``(line_id, line)``.  Each micro-batch is
parsed with :func:`arcflow.sources.dump.multi_pair_edges` and appended to two
tables under ``batch_id=<n>`` folders; a replayed batch rewrites its own
folders with the same rows, so every edge lands exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from arcflow.sources.dump import multi_pair_edges


def read_line_stream(spark: SparkSession, landing: str, schema: StructType) -> DataFrame:
    """Stream the parquet line files of ``landing``, all new ones in one micro-batch."""
    return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(landing)


def dump_edges_stream(lines: DataFrame, checkpoint: str, edges_dir: str,
                      quarantine_dir: str) -> StreamingQuery:
    """Start the parse query; edges go to ``edges_dir``, unusable tokens to
    ``quarantine_dir``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        parsed = multi_pair_edges(batch)
        parsed.rows.write.mode("overwrite").parquet(f"{edges_dir}/batch_id={batch_id}")
        parsed.quarantine.write.mode("overwrite").parquet(f"{quarantine_dir}/batch_id={batch_id}")
        batch.unpersist()

    return (lines.select("line_id", "line").writeStream
            .option("checkpointLocation", checkpoint)
            .foreachBatch(write)
            .trigger(availableNow=True).start())


def read_appended(spark: SparkSession, table_dir: str) -> DataFrame:
    """All rows appended to a batch-folder table, without the batch column."""
    return spark.read.parquet(table_dir).drop("batch_id")
