"""Connected components of links between 64-bit node ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialsense.functions.storage import new_work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b).

    The component is its smallest node id. Every round ties each node's
    neighbours to the smallest node around it, first those above the node, then
    those below, until only stars are left; chains shorten by half or more each
    time. Rounds are written to the shared checkpoint folder. A node with very
    many neighbours is first reduced to a minimum per task, not gathered.
    """
    spark = links.sparkSession
    path = new_work_dir(spark, "components")
    edges = links.select("a", "b").where("a != b").distinct()
    before, n = None, 0
    while True:
        edges.write.parquet(f"{path}/{n}")
        edges = spark.read.parquet(f"{path}/{n}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before, n = now, n + 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        above = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        down = above.where("a != b").distinct()
        # Now every link leads from a node down to a smaller one.
        lowest = down.groupBy("a").agg(F.min("b").alias("low"))
        edges = (down.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(lowest.select("a", F.col("low").alias("b")))
                 .where("a != b").distinct())
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")))
            .distinct())
