"""Detection of passages that repeat one phrase over and over, as crawled and generated texts do.

A run is a stretch of words with a period: every word equals the one ``period``
words further on.  The search uses an enhanced suffix array: all suffixes of a
text in sorted order, and how many words neighbours in that order share.  Two
suffixes that share exactly ``d`` words and start ``d`` words apart form a
square, a phrase written twice, that ends where its run ends.  They stand on
either side of a boundary where neighbours share ``d`` words, so for every
boundary the suffixes on its smaller side look up whether the ones ``d`` words
before and after them stand on the other side.  Moving a square to the left,
word by word, while it stays a square gives the start of its run.

Texts are searched many at a time within a task, whole, and never leave it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A run has at least this many words and this many repetitions of its phrase.
MIN_WORDS = 6
MIN_REPEATS = 4

# Texts are searched together until they have this many words; a longer text is searched alone.
WORDS_AT_ONCE = 1 << 17

# Suffixes looked up at a time.
LOOKUPS_AT_ONCE = 1 << 20


def sort_suffixes(words: np.ndarray, ends: np.ndarray, rare: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Order of all suffixes, and per level ``j`` their ranks by the first ``2**j`` words.

    ``words`` holds numbers that different texts don't share, ``ends`` where the
    text of each position ends.  Words that occur fewer than ``rare`` times
    count as different from all others.  Every level sorts only the suffixes
    that the one before left tied.
    """
    order = np.argsort(words)
    slots = np.arange(len(words))
    keys = words[order]
    ranks, levels = np.empty(len(words), np.int64), []
    while True:
        first = np.concatenate([[True], keys[1:] != keys[:-1]])
        heads = np.flatnonzero(first)
        sizes = np.repeat(np.diff(np.append(heads, len(keys))), np.diff(np.append(heads, len(keys))))
        tied = sizes >= (rare if not levels else 2)
        ranks = ranks.copy()
        ranks[order[slots]] = np.where(tied, np.repeat(slots[heads], np.diff(np.append(heads, len(keys)))), slots)
        levels.append(ranks)
        slots = slots[tied]
        if not len(slots):
            return order, levels
        suffixes = order[slots]
        following = suffixes + (1 << (len(levels) - 1))
        inside = following < ends[suffixes]
        keys = ranks[suffixes] * (len(words) + 1) + np.where(inside, ranks[np.where(inside, following, 0)] + 1, 0)
        sorting = np.argsort(keys)
        keys = keys[sorting]
        order[slots] = suffixes[sorting]


def shared_words(order: np.ndarray, levels: list[np.ndarray], ends: np.ndarray) -> np.ndarray:
    """How many words each suffix shares with the one before it in ``order``; 0 for the first."""
    shared = np.zeros(len(order), np.int64)
    alike = np.flatnonzero(levels[0][order[1:]] == levels[0][order[:-1]]) + 1
    one, other = order[alike - 1], order[alike]
    length = np.zeros(len(alike), np.int64)
    for j in range(len(levels) - 1, -1, -1):
        a, b = one + length, other + length
        inside = np.maximum(a, b) < np.minimum(ends[one], ends[other])
        same = inside & (levels[j][np.where(inside, a, 0)] == levels[j][np.where(inside, b, 0)])
        length += same << j
    shared[alike] = length
    return shared


def interval_sides(shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(boundary, left, right)``: the suffixes on either side that share as many words as the boundary's neighbours.

    Suffixes ``left`` to ``boundary - 1`` stand before it and ``boundary`` to
    ``right - 1`` after it.  Of equal boundaries the left one splits first.
    """
    depth = [*shared.tolist(), 0]
    left, right = [0] * len(depth), [0] * len(depth)
    boundaries = np.flatnonzero(shared)
    for k in boundaries.tolist():
        d, j = depth[k], k - 1
        while depth[j] > d:
            j = left[j]
        left[k] = j
    for k in boundaries[::-1].tolist():
        d, j = depth[k], k + 1
        while d <= depth[j]:
            j = right[j]
        right[k] = j
    return boundaries, np.array(left)[boundaries], np.array(right)[boundaries]


def branching_squares(words: np.ndarray, ends: np.ndarray, rare: int) -> tuple[np.ndarray, np.ndarray]:
    """``(start, period)`` of every phrase that stands twice in a row and can't be moved to the right."""
    order, levels = sort_suffixes(words, ends, rare)
    shared = shared_words(order, levels, ends)
    boundary, left, right = interval_sides(shared)
    slot_of = np.full(len(words) + 1, -1)
    slot_of[order] = np.arange(len(order))
    before = boundary - left <= right - boundary
    small_from, small_to = np.where(before, left, boundary), np.where(before, boundary, right)
    large_from, large_to = np.where(before, boundary, left), np.where(before, right, boundary)
    sizes = small_to - small_from
    parts = np.cumsum(sizes) // LOOKUPS_AT_ONCE
    starts, periods = [], []
    for part in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(parts)) + 1):
        size = sizes[part]
        interval = np.repeat(part, size)
        suffix = order[np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + small_from[interval]]
        depth = shared[boundary[interval]]
        for other, start in ((suffix + depth, suffix), (suffix - depth, suffix - depth)):
            slot = slot_of[np.where((other >= 0) & (other < len(words)), other, len(words))]
            hit = (slot >= large_from[interval]) & (slot < large_to[interval])
            starts.append(start[hit])
            periods.append(depth[hit])
    return np.concatenate(starts), np.concatenate(periods)


def run_start(words: np.ndarray, start: int, period: int, floor: int) -> int:
    """Where the run of the square at ``start`` begins: the last place before which words stop recurring."""
    step = 64
    while start > floor:
        low = max(floor, start - step)
        changes = np.flatnonzero(words[low:start] != words[low + period:start + period])
        if len(changes):
            return low + int(changes[-1]) + 1
        start, step = low, 2 * step
    return start


def find_runs(texts: list[list[bytes]], min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> list[list[tuple[int, int, int]]]:
    """Per text, its runs as ``(start, length, period)``, sorted by start and period."""
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    sizes = np.array([len(text) for text in texts], np.int64)
    if not sizes.sum():
        return runs
    flat = np.empty(int(sizes.sum()), object)
    flat[:] = [word for text in texts for word in text]
    numbers, known = pd.factorize(flat)
    text_of = np.repeat(np.arange(len(texts)), sizes)
    last = np.cumsum(sizes)
    words, ends, begins = text_of * len(known) + numbers, last[text_of], (last - sizes)[text_of]
    start, period = branching_squares(words, ends, min_repeats)
    # A run is long enough only if the words before the square recur as well.
    reach = start + 2 * period - np.maximum(min_repeats * period, min_words)
    able = reach >= begins[start]
    start, period, reach = start[able], period[able], reach[able]
    able = words[reach] == words[reach + period]
    start, period, reach = start[able], period[able], reach[able]
    found: dict[int, list[tuple[int, int]]] = {}
    for i in np.lexsort((period, start + 2 * period)).tolist():
        at, d = int(start[i]), int(period[i])
        same_end = found.setdefault(at + 2 * d, [])
        if any(d % q == 0 and begin <= at for begin, q in same_end):
            continue
        begin = run_start(words, at, d, int(begins[at]))
        if begin <= reach[i]:
            same_end.append((begin, d))
            text = int(text_of[at])
            runs[text].append((begin - int(begins[at]), at + 2 * d - begin, d))
    return [sorted(spans, key=lambda run: (run[0], run[2])) for spans in runs]


def without_repetitions(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words of a text with each run cut down to the first occurrence of its phrase."""
    if not runs:
        return words
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return [words[i] for i in np.flatnonzero(keep).tolist()]


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """``(id, n_words, runs, text)`` for every row of ``docs``.

    Words are separated by ASCII white space and compared as they are.  ``runs``
    lists every run of at least ``min_words`` words and ``min_repeats``
    repetitions as ``(start, length, period)``, ``start`` being a word number
    from 0 and ``period`` the smallest one; a run goes as far as its period
    holds.  ``text`` holds the words that remain, joined by one space, when
    each run keeps only its first ``period`` words.  A null text has no words.
    Memory grows with the longest text, at most about 200 bytes a word for one
    that repeats itself all over.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def search(ids: list, texts: list[list[bytes]]) -> pd.DataFrame:
        runs = find_runs(texts, min_words, min_repeats)
        return pd.DataFrame({
            "id": pd.Series(ids, dtype=object), "n_words": [len(words) for words in texts],
            "runs": [[{"start": a, "length": b, "period": c} for a, b, c in spans] for spans in runs],
            "text": [b" ".join(without_repetitions(words, spans)).decode() for words, spans in zip(texts, runs)]})

    def collapse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, texts, total = [], [], 0
            for id_, text in zip(batch["id"].astype(object), batch["text"]):
                ids.append(None if pd.isna(id_) else id_)
                texts.append((text or "").encode().split())
                total += len(texts[-1])
                if total >= WORDS_AT_ONCE:
                    yield search(ids, texts)
                    ids, texts, total = [], [], 0
            if ids:
                yield search(ids, texts)

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(collapse, f"id {id_type}, n_words long, runs array<struct<start:long,length:long,period:long>>, text string")


def run_digests(collapsed: DataFrame) -> DataFrame:
    """One row per text of :func:`collapse_runs`: its most repetitive run, and checksums of all runs and of the text left.

    The most repetitive run has the greatest ratio of length to period, then the
    smallest start and period; ``exponent_milli`` is that ratio in thousandths.
    All four are null without a run.
    """
    longer = lambda run, best: run["length"] * best["period"] > best["length"] * run["period"]
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(longer(run, best), run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    summed = collapsed.select("id", "runs", "text", best.alias("best"))
    return summed.select(
        "id", F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
