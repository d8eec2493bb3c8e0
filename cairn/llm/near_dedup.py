"""Near-duplicate documents by Order MinHash, verified by a banded alignment of word shingles.

Each of several sketches samples the two smallest five-word shingles of a
text under its own hash order and keeps them in text order, so two texts agree
on a sketch only if they share the shingles and their order.  Texts that agree
on any sketch are candidates.  Their similarity is the number of shingles that
align in order, divided by all shingles of both texts (an aligned one counts
once).  Candidates are compared in two steps: all that share a sketch with the
smallest and largest id among them, then all pairs not connected by that.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.components import connected_components
from cairn.llm.words import label_occurrences, mix, text_shingles
from cairn.llm.storage import settle
from cairn.sources.tables import read_table

SIMILARITY = 0.8

# Two texts of similarity s agree on a sketch with probability of about s squared: at 0.8, one of twelve fails to
# catch them with probability 0.36, all twelve with 5 in a million.
SKETCHES = 12

# Texts of one sketch are compared block against block; a task holds two blocks of about this size.
BLOCK_TEXTS = 512

# Shingles whose occurrences are multiplied at once.
_COLUMNS = 4096

# What a text's row says of its set of shingles.
BITS = [f"bits_{i}" for i in range(8)]
OUTLINE = ["shingles", *BITS]

_ORDERS = np.random.default_rng(7).integers(1, 2**63, SKETCHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def order_sketches(shingles: np.ndarray) -> list[int]:
    """One signed 64-bit value per sketch for the labelled shingles of a text; none for an empty text."""
    found = []
    for i, order in enumerate(_ORDERS if len(shingles) else []):
        ranks = shingles * order
        first = second = int(ranks.argmin())
        if len(ranks) > 1:
            ranks[first] = np.iinfo(np.uint64).max
            second = int(ranks.argmin())
        pair = shingles[[min(first, second), max(first, second)]]
        found.append(int(mix(pair[:1] * order + pair[1:] + np.uint64(i)).view(np.int64)[0]))
    return found


def outline(shingles: np.ndarray) -> np.ndarray:
    """A set of shingles as 512 bits in eight integers; every shingle sets one bit."""
    marked = np.zeros(64 * len(BITS), np.uint8)
    marked[shingles >> np.uint64(55)] = 1
    return np.packbits(marked).view(np.int64)


def may_be_similar(x: Column, y: Column, least: float = SIMILARITY) -> Column:
    """False only for texts that are surely less similar than ``least``.

    Each bit in which two outlines differ stands for a shingle that one text has
    and the other lacks, and similar texts have few of those.
    """
    unshared = sum(F.bit_count(x[bits].bitwiseXOR(y[bits])) for bits in BITS)
    return unshared * (1 + least) <= (x["shingles"] + y["shingles"]) * (1 - least) + 1e-6


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Similarity of two labelled shingle sequences, or 0 when it is below ``least``.

    The alignment stays in a band around the diagonal: texts this similar hold
    few unmatched shingles, and only those can push matches off it.
    """
    total = len(a) + len(b)
    common, left, right = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    if not len(common) or len(common) < least * (total - len(common)):
        return 0.0
    band = total * (1 - least) / (1 + least) + 1
    order = np.argsort(left)
    left, right = left[order], right[order]
    right = right[np.abs(left - right) <= band]
    chain = len(right)
    if not (np.diff(right) > 0).all():
        tails: list[int] = []
        for position in right.tolist():
            at = bisect_left(tails, position)
            tails[at:at + 1] = [position]
        chain = len(tails)
    similarity = chain / (total - chain)
    return similarity if similarity >= least else 0.0


def _key(shingles: bytes) -> bytes:
    return hashlib.blake2b(shingles, digest_size=16).digest()


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        keys, sketches, sizes, outlines = [], [], [], []
        for text in batch["text"]:
            shingles = label_occurrences(text_shingles(text))
            keys.append(_key(shingles.tobytes()))
            sketches.append(order_sketches(shingles))
            sizes.append(len(shingles))
            outlines.append(outline(shingles))
        bits = np.array(outlines, np.int64).reshape(-1, len(BITS))
        yield pd.DataFrame({"id": batch["id"], "key": keys, "sketches": sketches, "shingles": sizes, **dict(zip(BITS, bits.T))})


def _verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        last, shingles, kept = None, None, []
        for a, text_a, text_b in zip(batch["a"], batch["text_a"], batch["text_b"]):
            if a != last:
                last, shingles = a, label_occurrences(text_shingles(text_a))
            kept.append(aligned_similarity(shingles, label_occurrences(text_shingles(text_b))))
        yield batch[["a", "b"]].assign(similarity=kept)[np.array(kept) > 0]


def _compare(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose texts are similar enough."""
    compared = (pairs.join(rows.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
                .join(rows.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a"))
    return compared.mapInPandas(_verify, "a bigint, b bigint, similarity double").select("a", "b")


def shared_shingles(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each text of one list shares with each of another; no text repeats a shingle."""
    shared = np.intersect1d(np.concatenate(left), np.concatenate(right))
    counts = np.zeros((len(left), len(right)), np.float32)
    places = []
    for texts in (left, right):
        row, flat = np.repeat(np.arange(len(texts)), [len(text) for text in texts]), np.concatenate(texts)
        column = np.searchsorted(shared, flat)
        known = column < len(shared)
        known[known] = shared[column[known]] == flat[known]
        order = np.argsort(column[known], kind="stable")
        places.append((row[known][order], column[known][order]))
    for start in range(0, len(shared), _COLUMNS):
        width, tables = min(_COLUMNS, len(shared) - start), []
        for texts, (row, column) in zip((left, right), places):
            part = slice(*np.searchsorted(column, [start, start + width]))
            tables.append(np.zeros((len(texts), width), np.float32))
            tables[-1][row[part], column[part] - start] = 1
        counts += tables[0] @ tables[1].T
    return counts


def _link_blocks(texts: pd.DataFrame) -> pd.DataFrame:
    """Links that connect the components of two blocks of a sketch's texts; what is connected already is skipped."""
    left, right = texts[texts["asks"]], texts[~texts["asks"]]
    if left.empty or right.empty:
        return pd.DataFrame({"a": [], "b": []}, dtype="int64")
    a, b = ([np.frombuffer(x, np.uint64) for x in side["words"]] for side in (left, right))
    ids_a, ids_b = left["first"].to_numpy(), right["first"].to_numpy()
    common, total = shared_shingles(a, b), np.add.outer([len(x) for x in a], [len(x) for x in b])
    wanted = (common >= SIMILARITY * (total - common) - 1e-3) & np.not_equal.outer(left["component"].to_numpy(), right["component"].to_numpy())
    # Two texts that both ask meet twice, and texts that share several sketches meet in each: once is enough.
    wanted &= ~right["apart"].to_numpy() | np.less.outer(ids_a, ids_b)
    sketches_a, sketches_b = (np.array(side["sketches"].tolist()) for side in (left, right))
    for earlier in range(int(texts["sketch"].iloc[0])):
        wanted &= np.not_equal.outer(sketches_a[:, earlier], sketches_b[:, earlier])
    x, y = np.nonzero(wanted)
    order = np.argsort(-common[x, y] / total[x, y], kind="stable")
    roots: dict[int, int] = {}

    def root(component: int) -> int:
        while (above := roots.get(component, component)) != component:
            roots[component] = component = roots.get(above, above)
        return component

    links, parts_a, parts_b = [], left["component"].tolist(), right["component"].tolist()
    for i, j in zip(x[order].tolist(), y[order].tolist()):
        one, other = root(parts_a[i]), root(parts_b[j])
        if one != other and aligned_similarity(a[i], b[j]):
            roots[one] = other
            links.append((ids_a[i], ids_b[j]))
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _shingle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        words = [label_occurrences(text_shingles(text)).tobytes() for text in batch["text"]]
        yield pd.DataFrame({"first": batch["id"], "key": [_key(x) for x in words], "words": words})


def _remaining_links(members: DataFrame, components: DataFrame, texts: DataFrame, rows: DataFrame) -> DataFrame:
    """Links ``(a, b)`` between all components that similar texts of a common sketch connect.

    In every group, the texts outside its largest component ask all texts of
    the group, block against block.
    """
    group = ["sketch", "value"]
    placed = (members.filter((F.col("sketch") < SKETCHES) & (F.col("size") > 2)).select(*group, "first")
              .join(components.withColumnRenamed("node", "first"), "first", "left")
              .withColumn("component", F.coalesce("component", "first")))
    sizes = (placed.groupBy(*group, "component").count().groupBy(*group)
             .agg(F.max(F.struct("count", "component")).alias("main"), F.sum("count").alias("size")).filter("size > main.count"))
    blocks, asking = F.ceil(F.col("size") / BLOCK_TEXTS), F.ceil((F.col("size") - F.col("main.count")) / BLOCK_TEXTS)
    spread = placed.join(sizes, group).select(
        *group, "first", "component", (F.col("component") != F.col("main.component")).alias("apart"), blocks.alias("blocks"),
        asking.alias("asking"), F.pmod(F.xxhash64("first", "sketch"), blocks).alias("block"),
        F.pmod(F.xxhash64("first", "sketch"), asking).alias("asking_block"))
    spread = settle(spread, "apart")
    kept = [*group, "first", "component", "apart"]
    asked = spread.select(*kept, F.lit(False).alias("asks"), "block", F.explode(F.sequence(F.lit(0), F.col("asking") - 1)).alias("asking_block"))
    asks = spread.filter("apart").select(*kept, F.lit(True).alias("asks"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
                                         "asking_block")
    needed = rows.join(spread.select(F.col("first").alias("id")), "id", "left_semi").distinct()
    words = (needed.mapInPandas(_shingle, "first bigint, key binary, words binary")
             .join(texts.select("first", "key", "sketches"), ["first", "key"]).drop("key"))
    return (asked.unionByName(asks).join(words, "first").groupBy(*group, "block", "asking_block")
            .applyInPandas(_link_blocks, "a bigint, b bigint").distinct())


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Table ``(id, class_id)``: every id with the smallest id among its near duplicates.

    Texts equal but for case, punctuation and spacing are settled by their
    hash.  Of the others, all that agree on a sketch are compared with the
    smallest and the largest id among them, and links are followed across
    sketches.  Where texts of a sketch are in several components after that,
    those outside the largest one are compared with all others, so the classes
    are the same as if all pairs that share a sketch were compared.  Null texts
    and texts without words are alone in their class.  Rows with a null id are
    left out; rows that share an id share a class.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).filter("id is not null")
    fields = "id bigint, key binary, sketches array<bigint>, shingles int, " + ", ".join(f"{bits} bigint" for bits in BITS)
    sketched = settle(rows.mapInPandas(_sketch, fields), "sketches")
    texts = (sketched.filter(F.size("sketches") > 0).groupBy("key")
             .agg(F.min("id").alias("first"), *[F.any_value(c).alias(c) for c in ["sketches", *OUTLINE]]))
    # Two neighbouring sketches together make smaller groups, which are more alike.
    both = F.transform(F.sequence(F.lit(0), F.lit(SKETCHES - 1)), lambda i: F.xxhash64(
        F.get("sketches", i), F.get("sketches", (i + 1) % SKETCHES)))
    entries = texts.select("first", *OUTLINE, F.posexplode(F.concat("sketches", both)).alias("sketch", "value"))
    text = F.struct("first", *OUTLINE)
    groups = (entries.groupBy("sketch", "value")
              .agg(F.min(text).alias("low"), F.max(text).alias("high"), F.count("*").alias("size")).filter("low.first < high.first"))
    members = settle(entries.join(groups, ["sketch", "value"]).select(
        "sketch", "value", "size", text.alias("text"), "low", "high"), "members")
    pairs = members.select(F.col("low").alias("x"), F.col("text").alias("y")).unionByName(
        members.select(F.col("text").alias("x"), F.col("high").alias("y")))
    candidates = settle(pairs.filter((F.col("x.first") < F.col("y.first")) & may_be_similar(F.col("x"), F.col("y")))
                        .select(F.col("x.first").alias("a"), F.col("y.first").alias("b")).distinct(), "candidates")
    linked = connected_components(_compare(candidates, rows))
    others = _remaining_links(members.select("sketch", "value", "size", "text.first"), linked, texts, rows)
    links = linked.select(F.col("component").alias("a"), F.col("node").alias("b")).unionByName(others)
    same_text = (sketched.filter(F.size("sketches") > 0).join(texts.select("key", "first"), "key")
                 .filter("id != first").select(F.col("first").alias("a"), F.col("id").alias("b")))
    components = connected_components(links.unionByName(same_text))
    return (sketched.select("id").distinct().join(components.withColumnRenamed("node", "id"), "id", "left")
            .select("id", F.coalesce("component", "id").alias("class_id")))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its near-duplicate class; ``kept`` marks the one document of each class that stays."""
    classes = near_duplicate_classes(read_table(spark, data_dir, "documents"))
    return classes.select(F.col("id").alias("doc_id"), "class_id", (F.col("id") == F.col("class_id")).alias("kept"))
