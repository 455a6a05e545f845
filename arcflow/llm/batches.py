"""Arrow-batch plumbing shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType


#: Rows that are worked on together; smaller pieces than Spark's batches keep a task's memory low.
ROWS = 1000


def append_columns(frame: DataFrame, text_column: str, keep: list[str] | None, added: str,
                   prepare: Callable[[], Callable[[list[bytes | None]], list]]) -> DataFrame:
    """``frame`` with columns computed from the UTF-8 bytes of ``text_column``.

    ``prepare`` runs once per task and returns a function from one batch of texts
    (None for null) to one list or Arrow array per column of ``added``, a DDL
    string.  ``keep`` names the input columns to return, all by default.  An
    input column that shares a name with an added one is replaced.
    """
    fields = StructType.fromDDL(added)
    taken = {name.lower() for name in fields.names}
    kept = [f for f in frame.schema.fields
            if f.name.lower() not in taken and (keep is None or f.name in keep)]
    columns = [frame[f"`{f.name}`"] for f in kept]
    names = [f.name for f in kept]
    if text_column in names:
        text_at = names.index(text_column)
    else:
        text_at = len(columns)
        columns.append(frame[f"`{text_column}`"].alias("__text__"))
    names, width = names + fields.names, len(kept)
    arrow_types = [to_arrow_type(f.dataType) for f in fields.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in (whole.slice(i, ROWS) for whole in batches for i in range(0, whole.num_rows, ROWS)):
            new = compute(batch.column(text_at).cast(pa.binary()).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(i) for i in range(width)]
                + [c if isinstance(c, pa.Array) else pa.array(c, type=t)
                   for c, t in zip(new, arrow_types, strict=True)], names=names)

    return frame.select(*columns).mapInArrow(run, StructType(kept + fields.fields))
