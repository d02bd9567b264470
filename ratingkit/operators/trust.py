"""Trust among people, flowing along their friends lists until it settles.

Everyone has a base of trust and passes most of their trust on to the people they
name as friends, in equal shares. Those who name nobody pass it on to everyone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingkit.operators.ids import surrogate_keys
from ratingkit.session import materialize, run_folder

PASSED_ON = 0.85
SETTLED = 1e-6  # greatest relative change in a step; what all later steps can add is about six times as much


def reviewer_trust(profiles: DataFrame) -> DataFrame:
    """(user_id, n_named_by, trust) for the people of ``profiles`` (user_id, friends; one row each).

    Friends who are not people, the person themselves and repeated names are ignored. Trust
    averages 1. Every step is one join and one aggregation over the friendships, and its
    result is written to the shared folder.
    """
    spark = profiles.sparkSession
    folder = run_folder(spark, "trust")
    keys = surrogate_keys(profiles, "user_id", f"{folder}/keys")
    named = profiles.select("user_id", F.explode(F.array_distinct("friends")).alias("friend")).filter("friend != user_id")
    friends = materialize(named.join(keys.withColumnRenamed("key", "giver"), "user_id").join(
        keys.select(F.col("user_id").alias("friend"), F.col("key").alias("taker")), "friend").select("giver", "taker"),
        f"{folder}/friends")
    given = friends.groupBy(F.col("giver").alias("key")).agg(F.count("taker").alias("n_friends"))
    taken = friends.groupBy(F.col("taker").alias("key")).agg(F.count("giver").alias("n_named_by"))
    state = materialize(keys.join(given, "key", "left").join(taken, "key", "left").select(
        "key", "user_id", "n_friends", F.coalesce("n_named_by", F.lit(0)).alias("n_named_by"), F.lit(1.0).alias("trust"),
        F.lit(1.0).alias("change")), f"{folder}/step-0")
    step = 0
    while True:
        people, unshared, change = state.agg(
            F.count("key"), F.sum(F.when(F.col("n_friends").isNull(), F.col("trust"))), F.max("change")).first()
        if not people or change <= SETTLED:
            return state.select("user_id", "n_named_by", "trust")
        step += 1
        shares = state.select(F.col("key").alias("giver"), (F.col("trust") / F.col("n_friends")).alias("share"))
        received = friends.join(shares, "giver").groupBy(F.col("taker").alias("key")).agg(F.sum("share").alias("received"))
        trust = 1 - PASSED_ON + PASSED_ON * (F.coalesce("received", F.lit(0.0)) + (unshared or 0.0) / people)
        state = materialize(state.join(received, "key", "left").withColumn("change", F.abs(trust / F.col("trust") - 1))
                            .withColumn("trust", trust).drop("received"), f"{folder}/step-{step}")
