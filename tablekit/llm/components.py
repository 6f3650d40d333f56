"""Connected components of a link table, without gathering it in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.workspace import scratch_path


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id named in ``links`` (a, b); component is the smallest
    id reachable. Self-links and links with a null end are ignored.

    Every id is hooked to the smallest id next to it, first through larger and then
    through smaller neighbours, until only stars are left; this takes a number of steps
    that grows with the logarithm of the longest chain. Only minima are aggregated, so an
    id with very many links needs no task of its own. Each step is written to the shared
    folder.
    """
    spark = links.sparkSession
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    while True:
        # Done once every id hangs on one other that hangs on none.
        ends = edges.select(F.col("u").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down"))
        ends = ends.union(edges.select("v", F.lit(0), F.lit(1))).groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
        if ends.where("up > 1 or (up = 1 and down = 1)").isEmpty():
            break
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        path = scratch_path(spark, "components")
        smaller.union(lowest.select("u", F.col("m").alias("v"))).distinct().write.parquet(path)
        edges = spark.read.parquet(path)
    roots = edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(roots)
