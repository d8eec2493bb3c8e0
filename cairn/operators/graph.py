"""Link-graph ranking.

Ranks pass along distinct links for a number of rounds: every ranked page
with out-links sends ``rank / out_degree`` to each link target, and a page's
new rank is ``(1 - damping) + damping * (sum received)``.  Two variants:

* ``keep_all=False``: only link sources start with rank 1.0, and a page that
  receives nothing in a round has no rank afterwards (it drops out).
* ``keep_all=True``: every page (source or target) starts at 1.0 and always
  keeps a rank, ``1 - damping`` when it receives nothing.

Execution: the weighted edge table is built once, hash-partitioned and sorted
by source and checkpointed with that layout.  For ``keep_all`` it also holds a
link of weight 0 from every page to itself, which keeps the page in each round.  Ranks produced by a round are already partitioned by page, so
each round has a single shuffle: the contributions, combined map-side and
aggregated by receiving page.  The partition count defaults to one per
million edges (at least one per core) and the rounds use it as their shuffle
partition count.  A source with very many out-links would put most edges in
one task, so sources whose out-degree exceeds an average partition are
*salted*: their edges are spread over as many sub-keys as average partitions
they would fill, and their rank row is replicated to each sub-key, which makes
less than two replicas per partition in all.  Every ``rounds_per_write``
rounds the ranks are written as a table in the shared scratch folder and
read back (the previous one is then removed), which keeps plans and lineage
short: a lost executor never recomputes more than those rounds.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cairn.operators.layout import partition_by_key, remove_layout
from cairn.session import materialize_at, remove_scratch, session_settings


def distinct_edges(links: DataFrame, src: str, dst: str) -> DataFrame:
    """Distinct ``src, dst`` pairs (exact strings); self-links stay."""
    return links.select(F.col(src).alias("src"), F.col(dst).alias("dst")).distinct()


def out_degrees(edges: DataFrame) -> DataFrame:
    """Distinct out-links per page as rows: ``src, dst, deg`` (adjacency without collecting arrays).

    A page's links stay separate rows, so a page with millions of links never
    becomes one huge value in one task.
    """
    degree = edges.groupBy("src").agg(F.count("*").alias("deg"))
    return edges.join(degree, "src")


# Edges per partition when the ranking sizes its own partition count.
EDGES_PER_PARTITION = 1_000_000


class LinkLayout:
    """Distinct links laid out by source for rounds that pass values along them; other columns of ``edges`` stay.

    With ``keep_all`` every page also has a link to itself with ``share`` 0.
    """

    def __init__(self, edges: DataFrame, num_partitions: int | None, keep_all: bool = False):
        # Held only while the layout is built: degrees and weights both read it.
        edges = edges.persist(StorageLevel.MEMORY_AND_DISK)
        degree, degree_path = materialize_at(edges.groupBy("src").agg(F.count("*").alias("deg")), "out-degrees")
        total = degree.agg(F.sum("deg")).first()[0] or 0
        cores = edges.sparkSession.sparkContext.defaultParallelism
        self.n = num_partitions = num_partitions or max(cores, -(-total // EDGES_PER_PARTITION))
        limit = max(1, total // num_partitions)
        # Sources heavier than an average partition, with the number of average partitions they fill.
        fan = F.ceil(F.col("deg") / limit).cast("int")
        self.hot = degree.filter(F.col("deg") > limit).select("src", fan.alias("fan"))
        self.salted = not self.hot.isEmpty()
        self.keys = ["src", "salt"] if self.salted else ["src"]
        salt = [F.coalesce(F.pmod(F.xxhash64("dst"), fan), F.lit(0)).cast("int").alias("salt")] if self.salted else []
        weighted = edges.join(degree, "src").select(*edges.columns, (F.lit(1.0) / F.col("deg")).alias("share"), *salt)
        if keep_all:
            pages = edges.select("src").union(edges.select("dst")).distinct().withColumn("dst", F.col("src"))
            weighted = weighted.unionByName(
                pages.join(degree, "src", "left").select("src", "dst", F.lit(0.0).alias("share"), *salt),
                allowMissingColumns=True)
        # The degree join is written first, planned adaptively (a hot source's join
        # partition can be split); the layout step below then only re-partitions.
        weighted, weighted_path = materialize_at(weighted, "weighted-edges")
        self.edges = partition_by_key(weighted, num_partitions, *self.keys)
        edges.unpersist()
        # The checkpointed layout now holds the edges.
        remove_scratch(edges.sparkSession, weighted_path)
        self.degree_path = degree_path

    def sources(self) -> DataFrame:
        return self.edges.select(F.col("src").alias("page")).distinct()

    def spread_ranks(self, ranks: DataFrame) -> DataFrame:
        """Rank rows of ``src``, one for each sub-key that holds edges of a hot source."""
        if not self.salted:
            return ranks
        last = F.coalesce("fan", F.lit(1)) - 1
        return ranks.join(self.hot, "src", "left").withColumn("salt", F.explode(F.sequence(F.lit(0), last))).drop("fan")

    def received(self, ranks: DataFrame, kept: list[str]) -> DataFrame:
        """Sum of contributions per receiving page, with the page's own ``kept`` columns: ``page, received, ...``."""
        r = self.spread_ranks(ranks.withColumnRenamed("page", "src"))
        # A merge join against the stored, partitioned and sorted edges: only the
        # rank table moves, and the large edge table is never broadcast.
        own = [F.when(F.col("share") == 0, F.col(c)).alias(c) for c in kept]
        contrib = self.edges.hint("merge").join(r, self.keys).select("dst", (F.col("rank") * F.col("share")).alias("c"), *own)
        return (contrib.groupBy("dst").agg(F.sum("c").alias("received"), *[F.max(c).alias(c) for c in kept])
                .withColumnRenamed("dst", "page"))

    def release(self) -> None:
        """Delete the tables that only the rounds read; the ranks are a table of their own."""
        remove_scratch(self.edges.sparkSession, self.degree_path)
        remove_layout(self.edges)


def _next(graph: LinkLayout, ranks: DataFrame, damping: float, kept: list[str] | None = None) -> DataFrame:
    """The ranks after one more round; ``kept`` columns of every page are handed on."""
    kept = kept or []
    rank = F.lit(1.0 - damping) + F.lit(damping) * F.col("received")
    return graph.received(ranks, kept).select("page", rank.alias("rank"), *kept)


def rounds_settings(graph: LinkLayout) -> dict:
    # Every shuffle of the rounds uses the layout's partition count, so the
    # rank table meets the edge table without re-partitioning.
    return {"spark.sql.shuffle.partitions": graph.n}


def page_rank(edges: DataFrame, iterations: int = 10, damping: float = 0.85, keep_all: bool = False,
              num_partitions: int | None = None, rounds_per_write: int = 5) -> DataFrame:
    """Ranks after ``iterations`` rounds over distinct ``src, dst`` edges: ``page, rank``.

    ``num_partitions`` defaults to one partition per million edges, and at
    least one per core; the rounds run with that shuffle partition count.
    """
    spark = edges.sparkSession
    graph = LinkLayout(edges, num_partitions, keep_all)
    ranks = graph.sources().withColumn("rank", F.lit(1.0))
    previous = None
    with session_settings(spark, rounds_settings(graph)):
        for k in range(1, iterations + 1):
            ranks = _next(graph, ranks, damping)
            if k % rounds_per_write == 0 or k == iterations:
                ranks, path = materialize_at(ranks, "ranks")
                if previous:
                    remove_scratch(spark, previous)
                previous = path
    graph.release()
    return ranks


def _extrapolation_weights(products: dict, rounds: int) -> list[float]:
    """Weights, adding up to 1, with which the changes of a block's rounds cancel out best.

    ``products`` holds the inner products of the changes, ``p<i>_<j>`` for ``i <= j``.
    """
    gram = np.array([[products[f"p{min(i, j)}_{max(i, j)}"] or 0.0 for j in range(rounds)] for i in range(rounds)])
    scale = np.sqrt(np.diag(gram))
    scale[scale == 0] = 1.0
    weights = np.linalg.lstsq(gram / np.outer(scale, scale), 1 / scale, rcond=1e-14)[0] / scale
    total = weights.sum()
    return (weights / total).tolist() if np.isfinite(total) and total else [0.0] * (rounds - 1) + [1.0]


def page_rank_converged(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-6,
                        max_iterations: int = 10_000, num_partitions: int | None = None,
                        rounds_per_block: int = 5) -> DataFrame:
    """Fixed point of the keep-all rule, each rank within relative error ``tolerance``.

    Rounds run in blocks.  Every page carries its ranks of a block's rounds, and
    the next block starts from the weighted sum of them whose change is smallest
    (reduced rank extrapolation), which takes half the rounds or fewer.  The
    weights follow from the inner products of the rounds' changes, a handful of
    numbers observed while the block is written.

    Stopping rule: with ``A`` the (non-negative) rank-passing matrix and the
    constant base ``b = (1 - damping)``, the error of an iterate is
    ``e = sum_j A^j r`` where ``r`` is the change the next round makes.  So
    ``|e| <= max|r| * (I - A)^-1 1 = max|r| * x* / (1 - damping)`` page by
    page: once the largest change is at most ``(1 - damping) * tolerance``,
    every rank is within relative error ``tolerance``.  This holds for any
    iterate, and as a round is an affine map, the change of a weighted sum is
    the weighted sum of the changes.  Ranks that have not settled after
    ``max_iterations`` rounds are an error.
    """
    spark = edges.sparkSession
    graph = LinkLayout(edges, num_partitions, keep_all=True)
    ranks = graph.sources().withColumn("rank", F.lit(1.0))
    rounds = range(rounds_per_block)
    changes = [F.col(f"r{i + 1}") - F.col(f"r{i}") for i in rounds]
    products = [F.sum(changes[i] * changes[j]).alias(f"p{i}_{j}") for i in rounds for j in rounds if i <= j]
    done, previous = 0, None
    with session_settings(spark, rounds_settings(graph)):
        while True:
            if done >= max_iterations:
                raise RuntimeError(f"ranks have not settled after {done} rounds")
            for i in rounds:
                ranks = _next(graph, ranks.withColumn(f"r{i}", F.col("rank")), damping, [f"r{k}" for k in range(i + 1)])
            observed = Observation()
            block, path = materialize_at(ranks.withColumnRenamed("rank", f"r{rounds_per_block}").observe(observed, *products),
                                         "ranks")
            if previous:
                remove_scratch(spark, previous)
            previous = path
            done += rounds_per_block
            weights = _extrapolation_weights(observed.get, rounds_per_block)
            combined = sum(weight * change for weight, change in zip(weights, changes))
            extrapolated, plain = (x or 0.0 for x in block.agg(F.max(F.abs(combined)), F.max(F.abs(changes[-1]))).first())
            if extrapolated > plain:
                weights = [0.0] * (rounds_per_block - 1) + [1.0]
            ranks = block.select("page", sum(weight * F.col(f"r{i + 1}") for i, weight in enumerate(weights)).alias("rank"))
            if min(extrapolated, plain) <= (1.0 - damping) * tolerance:
                break
    graph.release()
    return ranks


def link_depths(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """``(page, depth)``: the fewest links from any page of ``starts`` to every page that links lead to.

    Each round follows the links of the pages found last and keeps the new
    ones, so a page is expanded once and the rounds end with the graph's depth.
    """
    spark = edges.sparkSession
    found, path = materialize_at(starts.select("page").distinct().withColumn("depth", F.lit(0)), "depths")
    parts, depth = [path], 0
    while True:
        latest = found.filter(F.col("depth") == depth)
        reached = latest.join(edges, F.col("page") == F.col("src")).select(F.col("dst").alias("page")).distinct()
        fresh = reached.join(found, "page", "left_anti").withColumn("depth", F.lit(depth + 1))
        table, path = materialize_at(fresh, "depths")
        parts.append(path)
        found = spark.read.schema("page string, depth int").parquet(*parts)
        if table.isEmpty():
            return found
        depth += 1
