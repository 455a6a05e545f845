"""Deterministic hash buckets for repeatable splits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_bucket(key: Column | str, seed: int = 42, buckets: int = 100) -> Column:
    """Bucket in ``[0, buckets)`` from the first 8 hex digits of an MD5.

    The digest is taken over ``"<seed>:<decimal key>"`` and its first 32 bits
    are read as an unsigned integer, so the bucket of a row depends on its key
    alone, never on partitioning or on other rows.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    prefix = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return F.pmod(prefix, F.lit(buckets))
