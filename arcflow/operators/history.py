"""What was known about the author of an answer when it was posted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400_000_000  # microseconds
KINDS = ["followers", "following", "earlier_answers"]


def author_history(answers: DataFrame, follows: DataFrame) -> DataFrame:
    """``(answer_id, followers, following, earlier_answers)`` as of each answer's ``posted_at``.

    ``answers`` has one row per answer.  Followers and follows are distinct other
    accounts, from the first dated follow on and up to the very time of the
    answer; earlier answers are strictly earlier.  All are null without an author.

    Events are summed up per author and day; running sums over days and, within a
    day, over single events give the count at any time.  So no task holds all
    events of an author with very many followers.
    """
    first = (follows.where("followed_at is not null and follower_id <> followee_id")
             .groupBy("follower_id", "followee_id").agg(F.min(F.unix_micros("followed_at")).alias("t")))
    none, one = F.lit(0), F.lit(1)
    posted = answers.select("answer_id", F.col("answerer_id").alias("id"), F.unix_micros("posted_at").alias("t"))
    events = (posted.where("id is not null").select("answer_id", "id", "t", none.alias("followers"), none.alias("following"),
                                                    one.alias("earlier_answers"))
              .unionAll(first.select(F.lit(None), "followee_id", "t", one, none, none))
              .unionAll(first.select(F.lit(None), "follower_id", "t", none, one, none))
              .withColumn("day", F.floor(F.col("t") / DAY)))

    days = events.groupBy("id", "day").agg(*[F.sum(k).alias(k) for k in KINDS])
    past = Window.partitionBy("id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select("id", "day", *[F.coalesce(F.sum(k).over(past), none).alias(f"{k}_before") for k in KINDS])

    today = Window.partitionBy("id", "day").orderBy("t")
    until = {k: today.rangeBetween(Window.unboundedPreceding, -1 if k == "earlier_answers" else 0) for k in KINDS}
    within = events.select("answer_id", "id", "day", *[F.coalesce(F.sum(k).over(until[k]), none).alias(k) for k in KINDS])
    known = (within.where("answer_id is not null").join(before, ["id", "day"])
             .select("answer_id", *[(F.col(k) + F.col(f"{k}_before")).alias(k) for k in KINDS]))
    return known.unionByName(posted.where("id is null").select(
        "answer_id", *[F.lit(None).cast("long").alias(k) for k in KINDS]))
