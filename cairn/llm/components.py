"""Connected components of a link table, computed with joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.session import materialize_at, remove_scratch


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Table ``(node, component)``: every linked node with the smallest node it can reach.

    Alternates two steps until the links stop changing: each node connects its
    larger neighbours, then itself and its smaller ones, to the smallest node
    around it.  Links never multiply, no neighbour list is ever gathered in one
    place, and each round's links are written to the shared scratch folder, so
    a lost executor repeats one round at most.  Links with a null end and loops
    are ignored.
    """
    spark = links.sparkSession
    pairs = (links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v"))).distinct())
    current, path = materialize_at(pairs, "links")
    state = None
    while True:
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.filter("v > u").join(nearest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .distinct())
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        moved = large.join(smallest, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        following = moved.unionByName(smallest.select("u", F.col("m").alias("v"))).distinct()
        table, new_path = materialize_at(following, "links")
        remove_scratch(spark, path)
        current, path = table, new_path
        seen = table.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
