"""Near-duplicate embeddings through a robust-pruned neighbour graph.

Vectors of a label are dealt to the clusters they lie nearest to, with an
overlap.  Each cluster shard links its vectors to a few neighbours, pruned so
that links point in different directions; a vector's links from all its shards
are united.  Every vector is then looked up in its nearest shard: a greedy
search starts at the shard's medoid and at the vector's own node, and expands
through all links that stay within the similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.components import connected_components
from cairn.llm.storage import settle
from cairn.sources.tables import read_table

SIMILARITY = 0.98

# One cluster centre per this many vectors, but never many more than MAX_CENTRES, which every task holds.
SHARD_VECTORS = 1000
MAX_CENTRES = 8000

# A vector joins every cluster whose centre is at most this much farther (radians) than its nearest one.
OVERLAP = 0.1

DEGREE = 24
CANDIDATES = 48
PRUNING = 1.2
BEAM = 32

_BLOCK = 256
_PAIRS = 100_000


def pruned_neighbours(unit: np.ndarray, degree: int = DEGREE, seed: int = 0) -> np.ndarray:
    """Neighbour numbers per vector, -1 where there are fewer.

    Candidates are the nearest vectors and a few random ones.  Nearest first, a
    candidate stays unless a chosen neighbour is ``PRUNING`` times closer to it
    than the vector itself.
    """
    count = len(unit)
    near = min(CANDIDATES, count - 1)
    chosen = np.full((count, degree), -1)
    if near < 1:
        return chosen
    rng = np.random.default_rng(seed)
    for start in range(0, count, _BLOCK):
        rows = np.arange(start, min(start + _BLOCK, count))
        similar = unit[rows] @ unit.T
        similar[np.arange(len(rows)), rows] = -2
        options = np.argpartition(-similar, near - 1, axis=1)[:, :near]
        options = np.hstack([options, rng.integers(0, count, (len(rows), degree))])
        values = np.take_along_axis(similar, options, 1)
        order = np.argsort(-values, axis=1)
        options, values = np.take_along_axis(options, order, 1), np.take_along_axis(values, order, 1)
        between = 1 - np.einsum("bid,bjd->bij", unit[options], unit[options])
        distance, open_ = 1 - values, values > -2
        for slot in range(degree):
            first = open_.argmax(axis=1)
            some = open_[np.arange(len(rows)), first]
            chosen[rows[some], slot] = options[some, first[some]]
            open_ &= PRUNING * between[np.arange(len(rows)), first] > distance
            open_[np.arange(len(rows)), first] = False
            open_ &= options != options[np.arange(len(rows)), first][:, None]
    return chosen


def _unite(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of linked nodes; ``roots`` holds each node's smallest member."""
    while (roots[a] != roots[b]).any():
        np.minimum.at(roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b]))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def search_shard(unit: np.ndarray, neighbours: list[np.ndarray], copies: np.ndarray,
                 similarity: float = SIMILARITY) -> tuple[np.ndarray, np.ndarray]:
    """For every vector of a shard, how many others are linked to it, and the smallest node it is connected with."""
    count = len(unit)
    links, roots = np.zeros(count, np.int64), np.arange(count)
    degrees = np.array([len(others) for others in neighbours])
    firsts, table = np.cumsum(degrees) - degrees, np.concatenate(neighbours)
    single = unit.astype(np.float32)
    medoid = int((single @ single.mean(axis=0)).argmax())
    for start in range(0, count, _BLOCK):
        rows = np.arange(start, min(start + _BLOCK, count))
        seen = np.zeros((len(rows), count), bool)

        def visit(query: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """The unseen neighbours of some nodes, with their similarity to the queries."""
            sizes = degrees[node]
            place = np.arange(sizes.sum()) + np.repeat(firsts[node] - np.cumsum(sizes) + sizes, sizes)
            pair = np.unique(np.repeat(query, sizes) * count + table[place])
            pair = pair[~seen.ravel()[pair]]
            seen.ravel()[pair] = True
            query, node = pair // count, pair % count
            return query, node, np.einsum("pd,pd->p", single[rows[query]], single[node])

        # Greedy phase: of all nodes seen, the best ones not yet expanded lead on, until none of the best is left.
        scores = np.full((len(rows), count), -2, np.float32)
        seen[:, medoid] = True
        scores[:, medoid] = single[rows] @ single[medoid]
        own = np.arange(len(rows))
        seen[own, rows] = True
        scores[own, rows] = 1
        done = np.zeros_like(seen)
        while True:
            best = np.argpartition(-scores, min(BEAM, count) - 1, axis=1)[:, :min(BEAM, count)]
            ready = np.take_along_axis(seen & ~done, best, 1)
            query, slot = np.nonzero(ready)
            if not len(query):
                break
            node = best[query, slot]
            done[query, node] = True
            query, node, value = visit(query, node)
            scores[query, node] = value
        # Range phase: everything within the similarity is expanded, however much that is.
        close = similarity - 1e-3
        query, node = np.nonzero((scores >= close) & ~done)
        while len(query):
            done[query, node] = True
            further = [visit(query[i:i + _PAIRS], node[i:i + _PAIRS]) for i in range(0, len(query), _PAIRS)]
            query, node, value = (np.concatenate(part) for part in zip(*further))
            scores[query, node] = value
            query, node = query[value >= close], node[value >= close]
        query, node = np.nonzero(scores >= close)
        exact = np.concatenate([np.einsum("pd,pd->p", unit[rows[query[i:i + _PAIRS]]], unit[node[i:i + _PAIRS]])
                                for i in range(0, len(query), _PAIRS)])
        linked = (exact >= similarity) & (rows[query] != node)
        query, node = query[linked], node[linked]
        links[rows] = np.bincount(query, copies[node], len(rows)).astype(np.int64)
        _unite(roots, rows[query], node)
    return links, roots


def _matrix(vectors: pd.Series) -> np.ndarray:
    values = np.array(vectors.tolist(), np.float64)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _shards(vectors: DataFrame) -> DataFrame:
    """``(shard, id, vector, copies, home)``: each distinct vector once per cluster it joins; ``home`` marks the nearest."""
    total = max(vectors.count(), 1)
    rate = max(SHARD_VECTORS, total // MAX_CENTRES + 1)
    centres: dict[tuple, list] = {}
    for row in vectors.filter(F.pmod(F.xxhash64("id"), F.lit(rate)) == 0).select("label", "vector").collect():
        centres.setdefault((row["label"], len(row["vector"])), []).append(row["vector"])
    centres = {kind: _matrix(pd.Series(found)) for kind, found in centres.items()}

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (label, size), part in batch.groupby(["label", "size"]):
                unit, own = _matrix(part["vector"]), centres.get((label, size))
                angles = np.zeros((len(part), 1)) if own is None else np.arccos(np.clip(unit @ own.T, -1, 1))
                row, cluster = np.nonzero(angles <= angles.min(axis=1, keepdims=True) + OVERLAP)
                dealt = part.iloc[row]
                yield pd.DataFrame({"shard": [f"{label}/{size}/{c}" for c in cluster], "id": dealt["id"].values,
                                    "vector": dealt["vector"].values, "copies": dealt["copies"].values,
                                    "home": cluster == angles.argmin(axis=1)[row]})

    return vectors.withColumn("size", F.size("vector")).repartition("label", "size", F.pmod(F.xxhash64("id"), F.lit(64))).mapInPandas(
        deal, "shard string, id bigint, vector array<double>, copies bigint, home boolean")


def _link(shard: pd.DataFrame) -> pd.DataFrame:
    ids = shard["id"].to_numpy()
    neighbours = pruned_neighbours(_matrix(shard["vector"]).astype(np.float32))
    node, slot = np.nonzero(neighbours >= 0)
    other = neighbours[node, slot]
    # Links count both ways, so that a search can reach every vector.
    edges = np.unique(np.concatenate([node * len(ids) + other, other * len(ids) + node]))
    ends = np.searchsorted(edges, np.arange(1, len(ids)) * len(ids))
    return pd.DataFrame({"id": ids, "neighbours": [ids[part % len(ids)] for part in np.split(edges, ends)]})


def _search(shard: pd.DataFrame) -> pd.DataFrame:
    shard = shard.sort_values("id", ignore_index=True)
    ids = shard["id"].to_numpy()
    number = pd.Index(ids)
    own = [(found := number.get_indexer(others))[found >= 0] for others in shard["neighbours"]]
    links, roots = search_shard(_matrix(shard["vector"]), own, shard["copies"].to_numpy())
    return pd.DataFrame({"id": ids, "links": links, "root": ids[roots], "home": shard["home"]})


def linked_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """``(id, n_links, component_id)`` for every row.

    Only vectors of equal, non-null labels and equal size are compared.  Null
    and zero vectors and those with null or non-finite components have no
    links.  Equal vectors of a label are searched once and counted as often as
    they occur.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    distinct = settle(usable.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")
    members = settle(_shards(distinct), "shards")
    graph = (members.groupBy("shard").applyInPandas(_link, "id bigint, neighbours array<bigint>")
             .groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours")))
    found = settle(members.join(graph, "id").groupBy("shard").applyInPandas(
        _search, "id bigint, links bigint, root bigint, home boolean"), "links")
    same = usable.join(distinct.filter("copies > 1").withColumnRenamed("id", "first"), ["label", "vector"]).select("id", "first", "copies")
    components = connected_components(found.select("id", "root").unionByName(same.select("id", F.col("first").alias("root"))), "id", "root")
    counted = (found.filter("home").select("id", "links", F.col("id").alias("first"), F.lit(1).alias("copies"))
               .join(same.select("id").distinct(), "id", "left_anti").select("id", "links")
               .unionByName(same.join(found.filter("home").select(F.col("id").alias("first"), "links"), "first")
                            .select("id", (F.col("links") + F.col("copies") - 1).alias("links"))))
    return (rows.select("id").join(counted, "id", "left").join(components.withColumnRenamed("node", "id"), "id", "left")
            .select("id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id")))


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its number of near duplicates and its group; ``kept`` marks the one of each group that stays."""
    found = linked_vectors(read_table(spark, data_dir, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
