"""Finding benchmark items inside documents, with a bounded number of character edits.

An item of n characters may differ in ``ERROR_SHARE`` of them.  Cut into one
piece more than that budget, at least one piece must occur unchanged, so an
automaton over all pieces finds every place worth a look; the bit-parallel edit
distance then decides.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.session import materialize
from cairn.sources.tables import read_table

ERROR_SHARE = 0.05

# Items shorter than this many characters are too ordinary to be evidence.
MIN_ITEM_CHARS = 40

# Characters of benchmark text searched for in one pass over the documents; a task holds their automaton.
BLOCK_CHARS = 5_000_000

_MATCHES = "array<struct<item_id:bigint,distance:int,start:int>>"


def canonical(text: str) -> str:
    """Lower case, with every white-space character as a plain space."""
    return text.lower().translate({9: 32, 10: 32, 11: 32, 12: 32, 13: 32, 160: 32})


def pieces(length: int, budget: int) -> list[tuple[int, int]]:
    """Cut ``length`` characters into ``budget + 1`` spans of nearly equal size."""
    cuts = [length * i // (budget + 1) for i in range(budget + 2)]
    return list(zip(cuts, cuts[1:]))


def best_substring_distance(pattern: str, text: str) -> tuple[int, int]:
    """Fewest edits that turn ``pattern`` into some substring of ``text``, and that substring's end.

    Myers' bit-parallel method: one machine integer holds a whole column of
    the alignment table, so each text character costs a few operations.
    """
    masks: dict[str, int] = {}
    for i, char in enumerate(pattern):
        masks[char] = masks.get(char, 0) | 1 << i
    full, top = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
    up, down, distance = full, 0, len(pattern)
    best, end = distance, 0
    for i, char in enumerate(text, 1):
        match = masks.get(char, 0)
        zero = ((match & up) + up ^ up) | match | down
        right, left = down | ~(zero | up) & full, up & zero
        distance += bool(right & top) - bool(left & top)
        right, left = right << 1 & full, left << 1 & full
        up, down = left | ~(zero | right) & full, right & zero
        if distance < best:
            best, end = distance, i
    return best, end


class ItemFinder:
    """Finds a set of ``(item_id, text)`` items in texts."""

    def __init__(self, items: list[tuple[int, str]], error_share: float = ERROR_SHARE):
        self.automaton = ahocorasick.Automaton()
        self.items = [(item_id, canonical(text)) for item_id, text in items]
        self.budget = [int(len(text) * error_share) for _, text in self.items]
        found: dict[str, list[tuple[int, int]]] = {}
        for number, (_, text) in enumerate(self.items):
            for start, end in pieces(len(text), self.budget[number]):
                found.setdefault(text[start:end], []).append((number, end))
        for piece, owners in found.items():
            self.automaton.add_word(piece, owners)
        self.automaton.make_automaton()

    def find(self, text: str | None) -> list[dict]:
        """The closest occurrence of every item that the text holds within its edit budget."""
        if not text or not self.items:
            return []
        text = canonical(text)
        places: dict[int, set[int]] = {}
        for last, owners in self.automaton.iter(text):
            for number, end in owners:
                places.setdefault(number, set()).add(last + 1 - end)
        matches = []
        for number, starts in places.items():
            (item_id, item), budget, best = self.items[number], self.budget[number], None
            # An item that lacks its first characters at the start of a text would start before it.
            seen_to = -len(item) - 1
            for start in sorted(starts):
                if best and best[0] == 0 or start <= seen_to:
                    continue
                if text.startswith(item, max(start, 0)):
                    best = (0, max(start, 0))
                    continue
                near = [s for s in starts if start <= s <= start + budget]
                seen_to = start + budget
                low = max(start - budget, 0)
                distance, end = best_substring_distance(item, text[low:max(near) + len(item) + budget])
                if distance <= budget and (best is None or distance < best[0]):
                    best = (distance, max(low + end - len(item), 0))
            if best:
                matches.append({"item_id": item_id, "distance": best[0], "start": best[1]})
        return sorted(matches, key=lambda m: m["item_id"])


def item_blocks(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> Iterator[list[tuple[int, str]]]:
    """The usable items in blocks of about ``BLOCK_CHARS`` characters, so that any number of them fits in memory."""
    usable = (items.select(F.col(id_col).cast("bigint").alias("id"), F.trim(F.col(text_col)).alias("text"))
              .filter(F.col("id").isNotNull() & (F.length("text") >= MIN_ITEM_CHARS)).distinct())
    total = usable.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = total // BLOCK_CHARS + 1
    for block in range(blocks if total else 0):
        rows = usable.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block)
        yield [(r["id"], r["text"]) for r in rows.collect()]


def _search(block: list[tuple[int, str]]) -> Callable[[Column], Column]:
    """A function on text columns that finds one block of items."""
    @F.pandas_udf(_MATCHES)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = ItemFinder(block)
        for texts in batches:
            yield pd.Series([finder.find(text) for text in texts], dtype=object)

    return search


def benchmark_matches(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, item_id, distance, start)`` for every item that a document holds.

    ``start`` is the approximate character offset.  Items that are null or
    shorter than ``MIN_ITEM_CHARS`` are never matched; an item id with several
    texts has a row for each one found.  Null texts hold nothing.  Documents
    aren't shuffled, but read once per block of items.
    """
    found = [docs.select(F.col(id_col).alias("id"), F.explode(_search(block)(F.col(text_col))).alias("m")).select("id", "m.*")
             for block in item_blocks(items)]
    nothing = docs.select(F.col(id_col).alias("id"), F.explode(F.array().cast(_MATCHES)).alias("m")).select("id", "m.*")
    return reduce(DataFrame.unionByName, found) if found else nothing


def without_benchmark_items(docs: DataFrame, items: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that hold no item, by the rules of :func:`benchmark_matches`; those with a null text stay."""
    for number, block in enumerate(item_blocks(items)):
        docs = (materialize(docs, "clean") if number else docs).filter(F.size(_search(block)(F.col(text_col))) == 0)
    return docs


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document and benchmark item found in it, with the edit distance and place."""
    found = benchmark_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")
