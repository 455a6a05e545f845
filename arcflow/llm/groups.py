"""Links to groups: connected components, and comparison tiles of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from arcflow.session import new_work_dir


def written(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` stored once in the shared work folder and read from there."""
    path = new_work_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for each node of the links ``a, b``; component is the smallest node reached.

    Alternates two star operations until nothing changes: each node hands its
    neighbours over to the smallest one, first the larger neighbours, then the
    smaller ones.  This takes a number of rounds that grows with the logarithm of
    the longest path; a node with very many links costs one row per link.
    """
    def star(edges: DataFrame, larger: bool) -> DataFrame:
        sides = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        if larger:
            sides = sides.unionAll(sides.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = sides.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        moved = sides.join(lowest, "u")
        if larger:
            moved = moved.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        else:
            moved = moved.select(F.col("v").alias("a"), F.col("m").alias("b")).unionAll(
                lowest.select(F.col("u").alias("a"), F.col("m").alias("b")))
        return moved.where("a <> b").distinct()

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "links")
    before = state(edges)
    while True:
        edges = written(star(star(edges, True), False), "stars")
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def spanning_links(linked: np.ndarray) -> list[tuple[int, int]]:
    """Of the links of a tile (rows against columns), enough pairs to join the same groups."""
    rows, columns = linked.shape
    label, pairs = np.arange(rows + columns), []
    for i in np.flatnonzero(linked.any(axis=1)).tolist():
        own = np.flatnonzero(linked[i])
        groups, first = np.unique(label[rows + own], return_index=True)
        new = groups != label[i]
        pairs += [(i, j) for j in own[first[new]].tolist()]
        label[np.isin(label, groups[new])] = label[i]
    return pairs


def map_groups(frame: DataFrame, key: str, handle: Callable[[pa.Table], list[tuple]], schema: str) -> DataFrame:
    """Rows made by ``handle`` from the rows of each ``key``, which must be few enough for one task."""
    types = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def made(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True)) or [()] * len(types)
            return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, types, strict=True)],
                                              schema=types)

        waiting: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if waiting is None else pa.concat_tables([waiting, table])
            keys = table.column(key).to_numpy()
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist()]
            yield made([row for a, b in zip(cuts[:-1], cuts[1:], strict=True) for row in handle(table.slice(a, b - a))])
            waiting = table.slice(cuts[-1])
        if waiting is not None and waiting.num_rows:
            yield made(handle(waiting))

    return frame.repartition(key).sortWithinPartitions(key).mapInArrow(run, schema)
