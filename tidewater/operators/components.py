"""Connected components of a link table that never leaves the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import remove_tree, work_dir


def _hang(links: DataFrame, above: bool) -> DataFrame:
    """Hang each node's larger (or smaller) neighbours, and the node itself, on its smallest neighbour."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    joined = links.join(smallest, "a")
    if above:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return joined.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(smallest.select("a", "m"))


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Alternates two steps until nothing changes: hang every node's larger
    neighbours on its smallest one, then the smaller ones. The number of passes
    grows with the logarithm of the longest chain. Each pass is written to the
    shared checkpoint folder, so a lost executor repeats one pass at most.
    """
    spark = links.sparkSession
    current = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    path, before = None, None
    while True:
        written = work_dir(spark, "components")
        current.write.parquet(written)
        if path:
            remove_tree(spark, path)
        path, current = written, spark.read.parquet(written)
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if not state[0] or state == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        both = current.union(current.select("b", "a"))
        current = _hang(_hang(both, above=True).distinct(), above=False).where("a != b").distinct()
