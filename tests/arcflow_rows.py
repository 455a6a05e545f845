"""Small frames and sorted rows for the tests."""

from __future__ import annotations


def edges_df(spark, pairs, id_type="long"):
    """Edge DataFrame from ``[(src, dst), ...]``."""
    return spark.createDataFrame(list(pairs), f"src {id_type}, dst {id_type}")


def rows(df, *cols):
    cols = cols or df.columns
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
