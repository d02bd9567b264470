"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingkit.session import materialize, run_folder


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b: BIGINT, never null).

    ``component`` is the same number for all nodes that links connect, and
    has no meaning beyond that. Each step joins every node to the smallest
    of its neighbours and itself, replaces links by links between the
    results and drops those within one. Nodes go by a mixed value (XXH64 of
    8 bytes is one-to-one), so that even long chains shrink by a constant
    factor a step. Every step is written to the shared folder; the Spark
    driver sees only whether links are left.
    """
    spark = links.sparkSession
    folder = run_folder(spark, "components")
    forward = links.select(F.xxhash64("a").alias("u"), F.xxhash64("b").alias("v")).filter("u != v")
    edges = materialize(forward.union(forward.select("v", "u")).distinct(), f"{folder}/edges-0")
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labels = nodes.withColumn("component", F.xxhash64("node"))
    step = 0
    while not edges.isEmpty():
        step += 1
        least = materialize(edges.groupBy("u").agg(F.least("u", F.min("v")).alias("to")),
                            f"{folder}/least-{step}")
        labels = (labels.join(least, labels["component"] == least["u"], "left")
                  .select("node", F.coalesce("to", "component").alias("component")))
        to_u = least.select("u", F.col("to").alias("new_u"))
        to_v = least.select(F.col("u").alias("v"), F.col("to").alias("new_v"))
        edges = materialize(
            edges.join(to_u, "u").join(to_v, "v").filter("new_u != new_v")
            .select(F.col("new_u").alias("u"), F.col("new_v").alias("v")).distinct(),
            f"{folder}/edges-{step}")
    return labels
