"""Removal of passages that earlier documents hold, located with automata of repeated phrases.

A window of thirteen words is filed under the smallest hash among its five-word
runs, so equal windows meet under the same fingerprint.  Fingerprints found in
one document only are dropped.  Around the others, documents are cut into short
segments and dealt to shards by fingerprint.  Each shard compiles an Aho-Corasick
automaton of the phrases that occur in several of its segments and streams all
its segments through it, which finds every occurrence, and who had it first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.words import NON_SPACE_BYTES, shingle_hashes, span_hashes, word_spans
from cairn.llm.storage import settle
from cairn.sources.tables import read_table

WINDOW_WORDS = 13

# Segments that one automaton is compiled from.
SHARD_SEGMENTS = 40_000

# Windows around a fingerprint that more documents than this share are dealt out one by one, by their content.
HOT_DOCUMENTS = 2_000

_GRAM_WORDS = 5


def window_fingerprints(text: str | None) -> np.ndarray:
    """One fingerprint for every window of the text, the smallest hash of its five-word runs."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    words = span_hashes(data, *word_spans(data, NON_SPACE_BYTES))
    if len(words) < WINDOW_WORDS:
        return np.zeros(0, np.int64)
    smallest, span = shingle_hashes(words, _GRAM_WORDS), 1
    while span < WINDOW_WORDS - _GRAM_WORDS + 1:
        step = min(span, WINDOW_WORDS - _GRAM_WORDS + 1 - span)
        smallest, span = np.minimum(smallest[:-step], smallest[step:]), span + step
    return smallest.view(np.int64)


def cut_segments(text: str, shared: np.ndarray, hot: np.ndarray) -> Iterator[tuple[int, int, str, bool]]:
    """Fingerprint, first word and text of every run of windows under one shared fingerprint, and whether it is hot."""
    marks = window_fingerprints(text)
    starts = np.flatnonzero(np.isin(marks, shared))
    if not len(starts):
        return
    crowded = np.isin(marks[starts], hot)
    fresh = np.concatenate([[True], (np.diff(starts) > 1) | (np.diff(marks[starts]) != 0) | crowded[1:]])
    firsts = starts[fresh]
    lasts = starts[np.concatenate([np.flatnonzero(fresh)[1:] - 1, [len(starts) - 1]])]
    words = text.encode("utf-8", "replace").split()
    for mark, first, last, many in zip(marks[firsts].tolist(), firsts.tolist(), lasts.tolist(), crowded[fresh].tolist()):
        yield mark, first, b" ".join(words[first:last + WINDOW_WORDS]).decode(), many


def first_owners(segments: list[str], owners: list[int]) -> list[list[int]]:
    """For each window of each segment, the smallest owner of a segment that holds the same words.

    Words become single characters, so that a window is a thirteen-character
    phrase whatever its words are.
    """
    letters: dict[str, str] = {}

    def letter(word: str) -> str:
        number = len(letters)
        return letters.setdefault(word, chr(number + 0x800 * (number >= 0xD800)))

    coded = ["".join([letters.get(word) or letter(word) for word in segment.split(" ")]) for segment in segments]
    smallest: dict[str, int] = {}
    repeated = ahocorasick.Automaton()
    for text, owner in zip(coded, owners):
        for i in range(len(text) - WINDOW_WORDS + 1):
            phrase = text[i:i + WINDOW_WORDS]
            known = smallest.get(phrase)
            if known is None:
                smallest[phrase] = owner
            else:
                smallest[phrase] = min(known, owner)
                repeated.add_word(phrase, min(known, owner))
    found = [[owner] * (len(text) - WINDOW_WORDS + 1) for text, owner in zip(coded, owners)]
    if len(repeated):
        repeated.make_automaton()
        for text, firsts in zip(coded, found):
            for end, owner in repeated.iter(text):
                firsts[end - WINDOW_WORDS + 1] = owner
    return found


def _fingerprints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"id": batch["id"], "key": batch["key"],
                            "marks": [np.unique(window_fingerprints(text)) for text in batch["text"]]})


def _segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), 500):
            part = batch.iloc[start:start + 500]
            rows = [(id_, *segment) for id_, text, shared, hot in zip(part["id"], part["text"], part["shared"], part["hot"])
                    for segment in cut_segments(text, shared, hot)]
            yield pd.DataFrame(rows, columns=["id", "mark", "first_word", "segment", "crowded"])


def _locate(shard: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"key": shard["key"], "firsts": first_owners(shard["segment"].tolist(), shard["owner"].tolist())})


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text, copy, starts in zip(batch["text"], batch["copy"], batch["starts"]):
            words = (text or "").encode("utf-8", "replace").split()
            kept = words
            if copy and len(words) >= WINDOW_WORDS:
                kept = []
            elif starts is not None and len(starts):
                edges = np.zeros(len(words) + 1, np.int64)
                np.add.at(edges, starts, 1)
                np.add.at(edges, np.asarray(starts) + WINDOW_WORDS, -1)
                kept = [word for word, covered in zip(words, np.cumsum(edges).tolist()) if not covered]
            rows.append((len(words), len(words) - len(kept), b" ".join(kept)))
        n_words, n_removed, kept = zip(*rows) if rows else ((), (), ())
        yield pd.DataFrame({"id": batch["id"], "n_words": n_words, "n_removed": n_removed,
                            "sha256": [hashlib.sha256(text).hexdigest() for text in kept],
                            "text": [text.decode() for text in kept]})


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_words, n_removed, sha256, text)``: each document without the words that earlier ones hold.

    A word goes if any window of thirteen consecutive words around it also
    occurs in a document with a smaller id.  Words are runs of characters other
    than ASCII white space; the kept ones are joined by single spaces.  A null
    text has no words.  Rows with a null id neither lose words nor cost others
    theirs; rows that share an id are not compared with each other.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    rows = rows.withColumn("key", F.when(F.col("id").isNotNull(), F.unhex(F.md5("text"))))
    marked = settle(rows.filter("key is not null").mapInPandas(_fingerprints, "id bigint, key binary, marks array<bigint>"), "marks")

    # Equal texts are settled at once: the first owner stands for all of them.
    owners = settle(marked.select("id", "key").join(marked.groupBy("key").agg(F.min("id").alias("owner")), "key").distinct(), "owners")
    marks = marked.select("id", F.explode("marks").alias("mark"))
    shared = marks.groupBy("mark").count().filter("count > 1").select("mark", (F.col("count") > HOT_DOCUMENTS).alias("crowded"))
    wanted = marks.join(shared, "mark").groupBy("id").agg(
        F.collect_list("mark").alias("shared"), F.collect_list(F.when(F.col("crowded"), F.col("mark"))).alias("hot"))
    wanted = settle(wanted.join(owners.filter("id = owner").select("id", "key"), "id"), "wanted")
    segments = settle(
        rows.join(wanted, ["id", "key"]).select("id", "text", "shared", "hot")
        .mapInPandas(_segments, "id bigint, mark bigint, first_word int, segment string, crowded boolean")
        .withColumn("key", F.unhex(F.md5("segment"))), "segments")

    shards = segments.count() // SHARD_SEGMENTS + 1
    place = F.pmod(F.when(F.col("crowded"), F.xxhash64("key")).otherwise(F.xxhash64("mark")), F.lit(shards))
    distinct = segments.groupBy("key", "segment", place.alias("shard")).agg(F.min("id").alias("owner"))
    firsts = settle(distinct.groupBy("shard").applyInPandas(_locate, "key binary, firsts array<bigint>"), "firsts")
    starts = F.transform(F.col("firsts"), lambda first, i: F.when(first < F.col("id"), F.col("first_word") + i))
    covered = (segments.select("id", "first_word", "key").join(firsts, "key")
               .select("id", F.filter(starts, lambda s: s.isNotNull()).alias("starts")).filter(F.size("starts") > 0)
               .groupBy("id").agg(F.flatten(F.collect_list("starts")).alias("starts")))
    verdicts = (owners.select("id", "key", (F.col("id") > F.col("owner")).alias("copy")).join(covered, "id", "left")
                .filter("copy or starts is not null"))
    return (rows.join(verdicts, ["id", "key"], "left").select("id", "text", F.coalesce("copy", F.lit(False)).alias("copy"), "starts")
            .mapInPandas(_cut, "id bigint, n_words bigint, n_removed bigint, sha256 string, text string"))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words, removed words and the digest of what is left for every document."""
    found = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.col("sha256").alias("kept_sha256"))
