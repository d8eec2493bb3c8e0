"""SentencePiece encoding and decoding with a lattice of vocabulary pieces.

Pieces never cross the start of a word, so every distinct word has one
encoding: the path of pieces from its first to its last character with the
highest sum of piece scores.  For the frequent words of a corpus the lattice is
a table: substrings of bounded length joined to the pieces, grouped by word and
folded into the best path.  That lexicon has a fixed size and travels to every
task; other words are encoded where they occur, by the same rule.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.storage import settle
from cairn.sources.tables import read_table

# Words in the lexicon that every task holds, and the longest word in it.
LEXICON_WORDS = 100_000
LEXICON_WORD_CHARS = 40

# Encodings of other words that a task remembers.
REMEMBERED_WORDS = 200_000

# Texts whose tokens a task holds before handing them on.
TEXTS_AT_ONCE = 100

WORD = r"\n| *[^ \n]+| +"

# Merge-based vocabularies state the rank of a piece, not its log-probability.  Probability is taken to fall with the
# rank, and every further piece on a path costs a factor of this size.
RANK_FACTOR = 1000

# A character without a piece costs this much more than the worst piece, and becomes its UTF-8 bytes.
_BYTES_PENALTY = 10.0


@dataclass(frozen=True)
class Pieces:
    """A vocabulary: text, score and id of its pieces, the ids of the 256 bytes, and the bytes of every id."""

    table: dict[str, tuple[float, int]]
    byte_ids: list[int]
    id_bytes: list[bytes]
    longest: int
    bytes_score: float

    @classmethod
    def load(cls, path: str) -> Pieces:
        """Read a model that falls back to bytes for characters without a piece."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        table, byte_ids, id_bytes = {}, [0] * 256, []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                byte_ids[int(piece[1:-1], 16)] = i
                id_bytes.append(bytes([int(piece[1:-1], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                id_bytes.append(b"")
            else:
                piece = piece.replace("▁", " ")
                table[piece] = (float(model.get_score(i)), i)
                id_bytes.append(piece.encode())
        if all(score == int(score) for score, _ in table.values()):
            table = {piece: (-math.log(RANK_FACTOR * (1 - score)), i) for piece, (score, i) in table.items()}
        worst = min(score for score, _ in table.values())
        return cls(table, byte_ids, id_bytes, max(map(len, table)), worst - _BYTES_PENALTY)

    @cached_property
    def beginnings(self) -> dict[str, tuple[float, int] | None]:
        """The pieces, and null for every other beginning of a piece: no piece starts like a text that isn't here."""
        starts = {piece[:end]: None for piece in self.table for end in range(1, len(piece))}
        return starts | self.table

    @cached_property
    def finder(self) -> ahocorasick.Automaton:
        """Finds all pieces within a word, by their end and then the longest first, as ``(characters, score, id)``."""
        automaton = ahocorasick.Automaton()
        for piece, (score, i) in self.table.items():
            automaton.add_word(piece, (len(piece), score, i))
        automaton.make_automaton()
        return automaton

    @cached_property
    def characters(self) -> set[str]:
        """The characters that are pieces."""
        return {piece for piece in self.table if len(piece) == 1}

    def encode_word(self, word: str) -> list[int]:
        """Ids on the best path through one word; of equal paths, the one whose last piece is longest."""
        if not self.characters.issuperset(word):
            return self._encode_with_bytes(word)
        # The last entry is also entry -1: the score before the first character.
        scores, arrivals = [-math.inf] * len(word) + [0.0], [None] * len(word)
        for end, piece in self.finder.iter(word):
            reached = scores[end - piece[0]] + piece[1]
            if reached > scores[end]:
                scores[end], arrivals[end] = reached, piece
        path, end = [], len(word) - 1
        while end >= 0:
            size, _, i = arrivals[end]
            path.append(i)
            end -= size
        return path[::-1]

    def _encode_with_bytes(self, word: str) -> list[int]:
        """:meth:`encode_word` for any word: characters without a piece become bytes."""
        lookup, size = self.beginnings.get, len(word)
        scores, arrivals = [0.0] + [None] * size, [(0, 0)] * (size + 1)
        for start in range(size):
            score = scores[start]
            for end in range(start + 1, size + 1):
                piece = lookup(word[start:end], 0)
                if piece:
                    reached = score + piece[0]
                    if scores[end] is None or reached > scores[end]:
                        scores[end], arrivals[end] = reached, (start, piece[1])
                elif piece == 0:
                    break
            if scores[start + 1] is None or score + self.bytes_score > scores[start + 1]:
                scores[start + 1], arrivals[start + 1] = score + self.bytes_score, (start, -1)
        path, end = [], size
        while end:
            start, piece = arrivals[end]
            path += [piece] if piece >= 0 else [self.byte_ids[b] for b in reversed(word[start].encode("utf-8", "replace"))]
            end = start
        return path[::-1]


def frequent_words(text: DataFrame, count: int = LEXICON_WORDS) -> DataFrame:
    """The ``count`` most frequent words of the single text column, each with the spaces before it."""
    words = text.select(F.explode(F.regexp_extract_all(F.concat(F.lit(" "), text[0]), F.lit(WORD), F.lit(0))).alias("word"))
    return (words.groupBy("word").count().filter(F.length("word") <= LEXICON_WORD_CHARS)
            .orderBy(F.desc("count"), "word").limit(count).select("word"))


def encode_words(words: DataFrame, pieces: Pieces) -> DataFrame:
    """``(word, ids)`` for a table of distinct words: join the lattice, group it by word, fold it into the best path."""
    spark = words.sparkSession
    rows = [(text, score, i) for text, (score, i) in pieces.table.items()]
    vocabulary = spark.createDataFrame(rows, "piece string, score double, id int")
    starts = words.select("word", F.explode(F.sequence(F.lit(0), F.length("word") - 1)).alias("start"))
    spans = starts.select("word", "start", F.explode(F.sequence(
        F.col("start") + 1, F.least(F.col("start") + pieces.longest, F.length("word")))).alias("end"))
    spans = spans.withColumn("piece", F.expr("substring(word, start + 1, end - start)"))
    known = (spans.join(F.broadcast(vocabulary), "piece")
             .select("word", F.struct("start", "end", F.lit(0).alias("last"), "score", F.array("id").alias("ids")).alias("edge")))
    byte_ids = F.array(*[F.lit(i) for i in pieces.byte_ids])
    bytes_of = F.transform(F.sequence(F.lit(1), F.octet_length("piece")), lambda i: F.get(
        byte_ids, F.conv(F.substring(F.hex("piece"), i * 2 - 1, F.lit(2)), 16, 10).cast("int")))
    spelled = (spans.filter(F.col("end") == F.col("start") + 1)
               .select("word", F.struct("start", "end", F.lit(1).alias("last"), F.lit(pieces.bytes_score).alias("score"),
                                        bytes_of.alias("ids")).alias("edge")))
    lattice = known.unionByName(spelled).groupBy("word").agg(F.collect_list("edge").alias("edges"))
    # Edges in order of their start: the best way to a position is settled before any edge leaves it.
    ordered = F.array_sort("edges", lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"])
                           .when(a["last"] != b["last"], a["last"] - b["last"]).otherwise(a["end"] - b["end"]))
    way = "struct<score:double,ids:array<int>>"
    nothing = F.lit(None).cast(way)
    begin = F.concat(F.array(F.struct(F.lit(0.0).alias("score"), F.array().cast("array<int>").alias("ids")).cast(way)),
                     F.array_repeat(nothing, F.length("word")))

    def follow(best: Column, edge: Column) -> Column:
        before = F.get(best, edge["start"])
        score = before["score"] + edge["score"]
        reached = F.struct(score.alias("score"), F.concat(before["ids"], edge["ids"]).alias("ids")).cast(way)
        return F.transform(best, lambda old, i: F.when(
            (i == edge["end"]) & (old.isNull() | (score > old["score"])), reached).otherwise(old))

    return lattice.select("word", F.aggregate(ordered, begin, follow, lambda best: F.element_at(best, -1)["ids"]).alias("ids"))


class Encoder:
    """Encodes whole texts with a lexicon of ready-made words, and the best path for every other word."""

    def __init__(self, pieces: Pieces, lexicon: dict[str, bytes]):
        self.pieces, self.lexicon, self.remembered = pieces, lexicon, {}
        self.split = re.compile(WORD).findall

    def _other(self, word: str) -> bytes:
        ids = self.remembered.get(word)
        if ids is None:
            if len(self.remembered) >= REMEMBERED_WORDS:
                self.remembered.clear()
            ids = array("i", self.pieces.encode_word(word)).tobytes()
            if len(word) <= LEXICON_WORD_CHARS:
                self.remembered[word] = ids
        return ids

    def encode(self, text: str | None) -> np.ndarray | None:
        """Token ids of a text; null for a null text."""
        if text is None:
            return None
        return np.frombuffer(b"".join([self.lexicon.get(word) or self._other(word) for word in self.split(" " + text)]), np.int32)


def decode_ids(pieces: Pieces, ids: np.ndarray | None) -> str | None:
    """The text of token ids, without the space that every encoding begins with."""
    if ids is None:
        return None
    return b"".join([pieces.id_bytes[i] for i in ids.tolist()])[1:].decode("utf-8", "replace")


def decode_tokens(tokens: Column, pieces: Pieces) -> Column:
    """The text of a token-id column."""
    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for column in batches:
            yield pd.Series([decode_ids(pieces, ids) for ids in column], dtype=object)

    return decode(tokens)


def default_model() -> str:
    """The piece model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def tokenize(docs: DataFrame, model_path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_tokens, tokens, exact)`` per document; ``exact`` says that decoding gives the text back.

    A null text has null tokens.  An empty text has one token, the space that
    every encoding begins with.  Tasks hand on a few texts at a time, as tokens
    take several times the room of the text.
    """
    pieces = Pieces.load(model_path or default_model())
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    words = encode_words(settle(frequent_words(rows.select("text")), "words"), pieces).collect()
    shared = docs.sparkSession.sparkContext.broadcast((pieces, {r["word"]: np.array(r["ids"], np.int32).tobytes() for r in words}))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(*shared.value)
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.iloc[start:start + TEXTS_AT_ONCE]
                tokens = [encoder.encode(text) for text in part["text"]]
                yield pd.DataFrame({
                    "doc_id": part["doc_id"], "n_tokens": pd.array([None if ids is None else len(ids) for ids in tokens], "Int32"),
                    "tokens": pd.Series(tokens, part.index, object),
                    "exact": [decode_ids(encoder.pieces, ids) == text for ids, text in zip(tokens, part["text"])]})

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(encode, f"doc_id {id_type}, n_tokens int, tokens array<int>, exact boolean")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document's whole text, checked by decoding them."""
    return tokenize(read_table(spark, data_dir, "documents"))
