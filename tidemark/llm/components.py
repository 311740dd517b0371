"""Connected components of a graph that may be too large for any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (``a``, ``b``: long), the smallest node that it reaches: ``node, component``.

    Alternates two steps until nothing changes: every node hands its smallest neighbour to its larger
    neighbours, then to its smaller ones and itself. Links only ever move towards smaller nodes, so
    long chains shorten quickly. Each step's links are written to shared storage.
    """
    both = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    stars, before = saved(both, "links"), None
    while True:
        around = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = around.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        large = saved(large, "links")
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))).alias("link"))
        small = small.select("link.a", F.col("link.low").alias("b")).filter("a <> b").distinct()
        stars = saved(small, "links")
        # Unsigned sum of hashes: equal for equal sets of links.
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
