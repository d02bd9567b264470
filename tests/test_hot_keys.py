"""Joins on a business that holds most rows are split over several tasks."""

import pytest

from ratingkit.operators import cf, lsh, pairs, similarity, stats

SKEW = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def skewed(spark, scratch):
    before = {k: spark.conf.get(k) for k in SKEW}
    for key, value in SKEW.items():
        spark.conf.set(key, value)
    rows = spark.range(40_000).selectExpr(
        "concat('u', id) AS user_id", "if(id % 10 < 7, 'hot', concat('b', id % 997)) AS business_id",
        "cast(id % 5 + 1 AS double) AS stars")
    rows.write.parquet(f"{scratch}/train")
    yield spark.read.option("maxPartitionBytes", "64k").parquet(f"{scratch}/train").repartition(8)
    for key, value in before.items():
        spark.conf.set(key, value)


def no_partners(train):
    return train.sparkSession.createDataFrame([], "business_id string, partner_id string, jaccard double")


def with_twin(train):
    """``train`` with a second business that has the same raters as the hot one."""
    return train.union(train.filter("business_id = 'hot'").selectExpr("user_id", "'twin'", "stars"))


@pytest.mark.parametrize("job", [stats.leave_one_out_means, lambda t: pairs.cold_start_flags(t, t),
                                 lambda t: cf.predict_item_baseline(t, t),
                                 lambda t: lsh.predict_lsh_item_cf(t, t, no_partners(t)),
                                 lambda t: similarity.exact_similar_business_pairs(with_twin(t))])
def test_hot_business_is_split(skewed, job):
    result = job(skewed)
    result.collect()
    assert "skew=true" in result._jdf.queryExecution().executedPlan().toString()
