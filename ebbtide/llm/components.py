"""Connected components of a graph that is only held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.session import work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Return `node` and `component`, the smallest node it is linked to over any path.

    `links` has two columns of nodes; its direction, repeats and links of a
    node to itself don't matter.  Nodes without a link to another are left out.
    Every round hangs each node's larger neighbours, and then the node itself
    with its smaller ones, below the smallest neighbour.  The rounds end when
    each component is a star, after about the logarithm of its size.  Each
    round is written to the shared folder, so a lost executor costs one round.
    """
    spark = links.sparkSession
    folder = work_dir(spark, "components")
    a, b = links.columns
    larger, smaller = F.greatest(a, b).alias("node"), F.least(a, b).alias("near")
    current, state = links.where(F.col(a) != F.col(b)).select(larger, smaller).distinct(), None
    turn = 0
    while True:
        current.write.parquet(f"{folder}/{turn}")
        current = spark.read.parquet(f"{folder}/{turn}")
        before, state = state, current.agg(
            F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))
        ).first()
        if state == before:
            return current.withColumnRenamed("near", "component")
        turn += 1
        both = current.unionByName(
            current.select(F.col("near").alias("node"), F.col("node").alias("near"))
        )
        least = both.groupBy("node").agg(F.min("near").alias("least"))
        hung = both.join(least, "node").where("near > node").select(
            F.col("near").alias("node"), F.least("node", "least").alias("near")
        )
        least = hung.groupBy("node").agg(F.min("near").alias("least"))
        current = (
            hung.join(least, "node")
            .select(F.when(F.col("near") == F.col("least"), F.col("node")).otherwise(F.col("near"))
                    .alias("node"), F.col("least").alias("near"))
            .unionByName(least.select("node", F.col("least").alias("near")))
            .distinct()
        )
