"""Accounts compared by their audience: the distinct others that follow them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arcflow.operators.skew import grid_join
from arcflow.session import stored

#: Parts in which followers of the same activity are ranked, so that no large audience is sorted by one task.
SLICES = 256
#: Guards comparisons of exact bounds against rounding; the final test is exact.
_SLACK = 1e-9


def _ranked_followers(links: DataFrame) -> DataFrame:
    """``(id, follower, size, place)``: each audience numbered from its least active follower on.

    An audience is ranked in parts: how many followers the parts before hold, and the
    place within the part.
    """
    activity = links.groupBy("follower").agg(F.count("*").alias("follows"))
    part = ["follows", "slice"]
    rows = links.join(activity, "follower").withColumn("slice", F.pmod(F.xxhash64("follower"), F.lit(SLICES)))
    whole = Window.partitionBy("id")
    parts = (rows.groupBy("id", *part).agg(F.count("*").alias("n"))
             .withColumn("size", F.sum("n").over(whole))
             .withColumn("before", F.sum("n").over(whole.orderBy(*part)) - F.col("n")).drop("n"))
    within = F.row_number().over(Window.partitionBy("id", *part).orderBy("follower"))
    return rows.withColumn("within", within).join(parts, ["id", *part]).select(
        "id", "follower", "size", (F.col("before") + F.col("within")).alias("place"))


def similar_audiences(edges: DataFrame, min_similarity: float = 0.5, min_audience: int = 3) -> DataFrame:
    """``(a, b, shared, similarity)``: every pair of accounts whose audiences overlap enough.

    ``similarity`` is ``shared`` over the number of accounts in either audience.  Only
    audiences of ``min_audience`` or more are compared.  No pair is missed: two audiences
    that are similar enough have a follower in common among the first of each, when all
    are put in the same order.  The least active followers come first, so few pairs meet
    by chance, and audiences of very different size are never compared.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    links = stored(edges.where("src <> dst").select(F.col("dst").alias("id"), F.col("src").alias("follower")).distinct(), "followers")
    first = F.col("size") - F.ceil(F.col("size") * min_similarity - _SLACK) + 1
    ranked = stored(_ranked_followers(links).where((F.col("size") >= min_audience) & (F.col("place") <= first)), "first-followers")
    a, b = (ranked.select(F.col("follower").alias(f"via_{x}"), F.col("id").alias(x), F.col("size").alias(f"n_{x}"),
                          F.col("place").alias(f"at_{x}")) for x in "ab")
    near = ((F.col("a") < F.col("b")) & (F.col("n_a") >= F.col("n_b") * min_similarity - _SLACK)
            & (F.col("n_b") >= F.col("n_a") * min_similarity - _SLACK))
    # Followers before the first common one are in one audience only, which bounds what both can share.
    most = 1 + F.least(F.col("n_a") - F.col("first.at_a"), F.col("n_b") - F.col("first.at_b"))
    pairs = (grid_join(a, "via_a", ["a"], b, "via_b", ["b"], condition=near)
             .groupBy("a", "b", "n_a", "n_b").agg(F.min(F.struct("at_a", "at_b")).alias("first"))
             .where(most * (1 + min_similarity) >= (F.col("n_a") + F.col("n_b")) * min_similarity - _SLACK))
    smaller = F.when(F.col("n_a") <= F.col("n_b"), F.col("a")).otherwise(F.col("b"))
    pairs = pairs.select("a", "b", "n_a", "n_b", smaller.alias("id"))
    larger = F.when(F.col("id") == F.col("a"), F.col("b")).otherwise(F.col("a"))
    shared = (pairs.join(links, "id").withColumn("id", larger).join(links, ["id", "follower"])
              .groupBy("a", "b", "n_a", "n_b").agg(F.count("*").alias("shared")))
    return (shared.withColumn("similarity", F.col("shared") / (F.col("n_a") + F.col("n_b") - F.col("shared")))
            .where(F.col("similarity") >= min_similarity).select("a", "b", "shared", "similarity"))


def audience_cover(edges: DataFrame, k: int = 10) -> list[tuple[int, int, int, int]]:
    """``(position, id, new_followers, reached)`` of at most ``k`` vertices that together have the most followers.

    They are chosen one by one: the next is who has the most followers that follow none
    chosen before, the lowest id of equals.  Self-follows and repeated edges don't count.
    Each pass works on the links of the followers not reached yet.
    """
    links, chosen, reached = stored(edges.where("src <> dst").select("src", "dst").distinct(), "links"), [], 0
    for position in range(1, k + 1):
        best = links.groupBy("dst").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "dst").first()
        if best is None:
            break
        reached += best["n"]
        chosen.append((position, best["dst"], best["n"], reached))
        links = stored(links.join(links.where(F.col("dst") == best["dst"]).select("src"), "src", "left_anti")
                       .select("src", "dst"), "links")
    return chosen
