"""Tables that micro-batches merge into, rewritten only where a batch touches them.

Rows are dealt to buckets by a hash of their key.  Batch ``n`` merges its rows
with the buckets that they fall in and writes those under
``batch_id=<n>/bucket=<b>``; the table is the newest complete version of each
bucket.  A replayed batch reads only versions before its own and writes its
folder again, so merging it twice changes nothing.

Superseded bucket versions stay in the table folder, as running readers may
still use them; remove them when no reader is left.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class MergedTable:
    """``rules`` names the aggregate that merges each column outside ``key``.

    ``buckets`` must stay the same for the life of a table; choose it so that one
    bucket is a comfortable task.
    """
    schema: str
    key: tuple[str, ...]
    rules: dict[str, Callable[[str], Column]]
    buckets: int = 32

    def merge(self, update: DataFrame, folder: str, batch_id: int) -> None:
        """Merge the rows of a batch, of which several may share a key."""
        spark = update.sparkSession
        bucket = F.pmod(F.xxhash64(*self.key), F.lit(self.buckets))
        update = update.persist()
        touched = {row[0] for row in update.select(bucket).distinct().collect()}
        before = [path for b, path in self._newest(spark, folder, batch_id).items() if b in touched]
        rows = update
        if before:
            rows = rows.unionByName(spark.read.schema(self.schema).parquet(*before))
        merged = self.combined(rows.withColumn("bucket", bucket).repartition("bucket"))
        merged.write.mode("overwrite").partitionBy("bucket").parquet(f"{folder}/batch_id={batch_id}")
        update.unpersist()

    def combined(self, rows: DataFrame) -> DataFrame:
        """The rows of whole buckets, with their ``bucket``, merged to one per key."""
        return rows.groupBy("bucket", *self.key).agg(*[rule(name).alias(name) for name, rule in self.rules.items()])

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """The table after its last complete batch; empty before the first."""
        paths = self._newest(spark, folder).values()
        if not paths:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*paths)

    def _newest(self, spark: SparkSession, folder: str, below: int | None = None) -> dict[int, str]:
        """The folder of each bucket's newest version, of batches before ``below``."""
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        root = hadoop_path(folder)
        fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return {}
        batches = {}
        for status in fs.listStatus(root):
            name, _, number = status.getPath().getName().partition("=")
            if name == "batch_id" and (below is None or int(number) < below):
                batches[int(number)] = status.getPath()
        newest = {}
        for _, path in sorted(batches.items(), key=lambda item: item[0]):
            if fs.exists(hadoop_path(path, "_SUCCESS")):
                for status in fs.listStatus(path):
                    name, _, number = status.getPath().getName().partition("=")
                    if name == "bucket":
                        newest[int(number)] = status.getPath().toString()
        return newest
