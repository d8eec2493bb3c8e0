"""Groups of pages that can all reach each other by following links (strongly connected components).

Every page looks for the smallest page number that reaches it, and for the
smallest that it reaches.  If both are the same page, it is in that page's
group.  A link between pages whose answers differ joins no group and goes; the
search starts again on the links left, with the numbers in another order.  The
pages with the smallest number among those linked together always find their
group, and as the order is random, a few searches are enough for any graph.
One search takes as many rounds as the longest shortest path it follows.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cairn.operators.graph import LinkLayout, rounds_settings
from cairn.session import materialize, materialize_at, remove_scratch, session_settings

ROUNDS_PER_WRITE = 4


def _smallest_both_ways(edges: DataFrame, mask: int) -> DataFrame:
    """``(page, above, below)``: the smallest number, in the order that ``mask`` gives, that reaches a page or is reached by it."""
    spark = edges.sparkSession
    both = edges.withColumn("back", F.lit(False)).union(edges.select("dst", "src", F.lit(True)))
    graph = LinkLayout(both, None, keep_all=True)
    number = F.col("page").bitwiseXOR(F.lit(mask))
    found = graph.sources().select("page", number.alias("above"), number.alias("below"))
    previous, moved = None, True
    with session_settings(spark, rounds_settings(graph)):
        while moved:
            for _ in range(ROUNDS_PER_WRITE):
                sent = graph.edges.hint("merge").join(
                    graph.spread_ranks(found.select(F.col("page").alias("src"), "above", "below")), graph.keys)
                own = F.col("back").isNull()
                found = sent.groupBy(F.col("dst").alias("page")).agg(
                    F.min(F.when(own | ~F.col("back"), F.col("above"))).alias("above"),
                    F.min(F.when(own | F.col("back"), F.col("below"))).alias("below"),
                    F.max(F.when(own, F.col("above"))).alias("above_before"),
                    F.max(F.when(own, F.col("below"))).alias("below_before"))
            changes = Observation()
            changed = (F.col("above") != F.col("above_before")) | (F.col("below") != F.col("below_before"))
            found, path = materialize_at(found.observe(changes, F.count_if(changed).alias("n")), "smallest-pages")
            if previous:
                remove_scratch(spark, previous)
            previous, moved = path, bool(changes.get["n"])
    graph.release()
    return found.select("page", "above", "below")


def mutual_groups(links: DataFrame) -> DataFrame:
    """``(page, group_page, pages)`` per page of the ``src, dst`` links: its group's smallest page and size."""
    pages = links.select(F.col("src").alias("page")).union(links.select("dst")).distinct()
    # Numbers in hash order: small, and unrelated to how pages are linked.
    numbered = materialize(pages.repartition("page").sortWithinPartitions(F.xxhash64("page"))
                           .withColumn("id", F.monotonically_increasing_id()), "numbered-pages")
    source, target = (numbered.select(F.col("page").alias(end), F.col("id").alias(f"{end}_id")) for end in ("src", "dst"))
    edges = materialize(links.filter("src != dst").join(source, "src").join(target, "dst")
                        .select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst")).distinct(), "links-left")
    order = random.Random(0)
    settled = numbered.select("id", F.lit(-1).alias("search"), F.col("id").alias("number")).limit(0)
    search = 0
    while not edges.isEmpty():
        found = _smallest_both_ways(edges, order.getrandbits(62))
        settled = settled.union(found.filter("above = below").select("page", F.lit(search), "above"))
        ends = found.filter("above != below")
        left = (edges.join(ends.toDF("src", "above", "below"), "src")
                .join(ends.toDF("dst", "above_dst", "below_dst"), "dst")
                .filter("above = above_dst and below = below_dst").select("src", "dst"))
        edges, search = materialize(left, "links-left"), search + 1
    # A page that lost all its links is a group of its own.
    members = materialize(numbered.join(settled, "id", "left").select(
        "page", F.coalesce("search", F.lit(-1)).alias("search"), F.coalesce("number", "id").alias("number")), "group-members")
    sizes = members.groupBy("search", "number").agg(F.min("page").alias("group_page"), F.count("*").alias("pages"))
    return members.join(sizes, ["search", "number"]).select("page", "group_page", "pages")
