"""Labelled-example text: ``id,label,f1 f2 f3 f4 f5``.

The label is a class number (``1`` or ``1.0``) and the features are decimal
numbers separated by single blanks.  Lines that do not follow that shape are
quarantined with a reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcflow.functions.text import DECIMAL_NUMBER_PATTERN
from arcflow.sources.dump import Parsed, read_lines

#: A decimal integer example id.
EXAMPLE_ID_PATTERN = r"^[+-]?[0-9]+\z"


def parse_labeled(lines: DataFrame, num_features: int = 5,
                  classes: tuple[int, ...] = (0, 1, 2)) -> Parsed:
    """Parse example lines into ``(line_id, id, label, features)``.

    A line is valid when it has exactly three comma fields: a decimal integer
    id, a numeric label equal to one of ``classes`` and exactly
    ``num_features`` decimal numbers separated by single blanks.  Repeated
    lines give repeated rows.  Everything else, empty lines included, goes to
    the quarantine with ``line_id``, the line and a reason.
    """
    parts = F.split(F.col("line"), ",", -1)
    feats = F.split(F.get(parts, 2), " ", -1)
    staged = lines.select(
        "line_id", "line", F.size(parts).alias("_n"),
        F.get(parts, 0).alias("_id"), F.get(parts, 1).alias("_label"),
        F.when(F.size(parts) == 3, feats).alias("_feats"))
    all_numeric = F.forall("_feats", lambda x: x.rlike(DECIMAL_NUMBER_PATTERN))
    label = F.when(F.col("_label").rlike(DECIMAL_NUMBER_PATTERN),
                   F.col("_label").cast("double"))
    reason = (F.when(F.col("_n") != 3, F.lit("field_count"))
              .when(~F.col("_id").rlike(EXAMPLE_ID_PATTERN)
                    | F.expr("try_cast(_id AS BIGINT)").isNull(), F.lit("bad_id"))
              .when(label.isNull() | ~label.isin([float(c) for c in classes]), F.lit("bad_label"))
              .when(F.size("_feats") != num_features, F.lit("feature_count"))
              .when(~all_numeric, F.lit("bad_feature")))
    tagged = staged.withColumn("reason", reason)
    rows = (tagged.where(F.col("reason").isNull())
            .select("line_id", F.col("_id").cast("long").alias("id"),
                    label.alias("label"),
                    F.transform("_feats", lambda x: x.cast("double")).alias("features")))
    quarantine = tagged.where(F.col("reason").isNotNull()).select("line_id", "line", "reason")
    return Parsed(rows, quarantine)


def read_labeled(spark: SparkSession, path: str, num_features: int = 5,
                 classes: tuple[int, ...] = (0, 1, 2)) -> Parsed:
    """Read labelled-example text files at ``path`` with :func:`parse_labeled`."""
    return parse_labeled(read_lines(spark, path), num_features, classes)
