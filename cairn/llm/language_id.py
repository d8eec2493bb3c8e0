"""Language identification with a string kernel, Nyström landmarks and kernel ridge regression.

A text is the set of its character n-grams (one to three characters, lower
case), hashed into a fixed number of bins.  The kernel of two texts is the
number of n-grams they share, normalised by both set sizes.  A few labelled
texts serve as landmarks; one ridge regressor per language works on the kernel
values with them, so a batch of texts is scored with two matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.sources.tables import read_table

BINS = 1 << 14
NGRAMS = 3
UNDETERMINED = "und"

# Bounds of the training sample: languages (the most common ones), texts per language, landmarks per language.
MAX_LANGUAGES = 200
TEXTS_PER_LANGUAGE = 400
LANDMARKS_PER_LANGUAGE = 16
RIDGE = 1e-3

_CHUNK = 1 << 20
_BATCH = 256
_FACTOR = np.uint32(0x9E3779B1)


def ngram_presence(text: str, out: np.ndarray) -> None:
    """Set ``out[bin]`` to 1 for every character n-gram of the whole text, chunk by chunk."""
    shift = np.uint32(32 - (BINS.bit_length() - 1))
    for start in range(0, len(text), _CHUNK):
        part = text[start:start + _CHUNK + NGRAMS - 1].lower()
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32) + np.uint32(1)
        grams = np.zeros(len(codes), np.uint32)
        for n in range(min(NGRAMS, len(codes))):
            grams = (grams[:len(codes) - n] + codes[n:]) * _FACTOR
            out[grams >> shift] = 1


@dataclass(frozen=True)
class LanguageModel:
    """Learned languages, normalised landmark sets (bins x landmarks) and ridge weights (landmarks + 1 x languages)."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, presence: np.ndarray) -> np.ndarray:
        """Scores of a batch of presence rows, one column per language, within 0 and 1."""
        sizes = np.sqrt(np.maximum(presence.sum(axis=1, keepdims=True), 1))
        kernel = (presence @ self.landmarks) / sizes
        return np.clip(kernel @ self.weights[:-1] + self.weights[-1], 0, 1)


def fit_language_model(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang") -> LanguageModel | None:
    """Fit on at most ``TEXTS_PER_LANGUAGE`` labelled texts of each of the ``MAX_LANGUAGES`` most common languages.

    The sample is picked by a hash of the id, so it doesn't depend on how the
    rows are stored: of each language, about twice the texts wanted, then the
    first ones of these.  Executors reduce each sampled text to its n-gram
    bins, 2 kB whatever its length; only those reach the driver.  Rows with a null
    text or language are ignored; without any usable row the result is None.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    usable = rows.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    common = usable.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MAX_LANGUAGES).collect()
    if not common:
        return None
    share = F.create_map(*[F.lit(x) for lang, count in common for x in (lang, min(1.0, 2 * TEXTS_PER_LANGUAGE / count))])
    order = F.pmod(F.xxhash64("id"), F.lit(1 << 40)) / (1 << 40)
    picked = usable.filter(order < F.element_at(share, F.col("lang")))

    def bins(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            packed = []
            for text in batch["text"]:
                row = np.zeros(BINS, np.uint8)
                ngram_presence(text, row)
                packed.append(np.packbits(row).tobytes())
            yield pd.DataFrame({"id": batch["id"], "lang": batch["lang"], "bins": packed})

    id_type = rows.schema["id"].dataType.simpleString()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(order, "id", "bins"))
    sample = (picked.mapInPandas(bins, f"id {id_type}, lang string, bins binary").withColumn("rank", rank)
              .filter(F.col("rank") <= TEXTS_PER_LANGUAGE).orderBy("lang", "rank").collect())
    if not sample:
        return None
    return _solve([r["lang"] for r in sample], np.array([np.frombuffer(r["bins"], np.uint8) for r in sample]))


def _presence(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Presence rows of packed n-gram bins, and the length of each row as a vector."""
    presence = np.unpackbits(bins, axis=1).astype(np.float32)
    return presence, np.sqrt(np.maximum(presence.sum(axis=1, keepdims=True, dtype=float), 1))


def _solve(labels: list[str], bins: np.ndarray) -> LanguageModel:
    """Nyström features from the landmarks' kernel matrix, then one-versus-rest ridge regression.

    The sample stays packed.  One batch at a time is unpacked and added to the
    sums that the regression needs, so the driver never holds more than the
    landmarks and a batch as full rows.
    """
    languages = sorted(set(labels))
    labels = np.array(labels)
    marks, lengths = _presence(bins[np.concatenate([np.flatnonzero(labels == lang)[:LANDMARKS_PER_LANGUAGE] for lang in languages])])
    values, vectors = np.linalg.eigh(marks @ marks.T / lengths / lengths.T)
    keep = values > 1e-6 * values.max()
    whiten = vectors[:, keep] / np.sqrt(values[keep])
    squares, products = np.zeros((whiten.shape[1] + 1,) * 2), np.zeros((whiten.shape[1] + 1, len(languages)))
    for start in range(0, len(bins), _BATCH):
        part = slice(start, start + _BATCH)
        presence, sizes = _presence(bins[part])
        features = np.column_stack([(presence @ marks.T / sizes / lengths.T) @ whiten, np.ones(len(presence))])
        squares += features.T @ features
        products += features.T @ (labels[part, None] == np.array(languages)[None, :])
    penalty = RIDGE * len(bins) * np.eye(len(squares))
    penalty[-1, -1] = 0
    solved = np.linalg.solve(squares + penalty, products)
    weights = np.vstack([whiten @ solved[:-1], solved[-1:]])
    marks *= (1 / lengths).astype(np.float32)
    return LanguageModel(languages, np.ascontiguousarray(marks.T), weights.astype(np.float32))


def predict_language(model: LanguageModel | None, text: Column) -> Column:
    """Struct of ``lang`` and ``score`` for a text; ``und`` with score 0 when it is null or has no letter."""
    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return nothing

    @F.pandas_udf("lang string, score double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = np.array(model.languages, object)
        for texts in batches:
            best, value = np.zeros(len(texts), int), np.zeros(len(texts))
            for start in range(0, len(texts), _BATCH):
                part = texts.iloc[start:start + _BATCH]
                presence = np.zeros((len(part), BINS), np.float32)
                for row, one in zip(presence, part):
                    ngram_presence(one or "", row)
                scores = model.scores(presence)
                best[start:start + len(part)] = scores.argmax(axis=1)
                value[start:start + len(part)] = scores.max(axis=1)
            yield pd.DataFrame({"lang": names[best], "score": value})

    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), score(text)).otherwise(nothing)


def lowest_score(model: LanguageModel, labelled: DataFrame, below: float = 0.0005, text_col: str = "text",
                 lang_col: str = "lang") -> float:
    """Score that all but a share ``below`` of the rightly recognised texts reach; 0 if none is.

    Use labelled texts that the model hasn't learned from.
    """
    found = predict_language(model, F.col(text_col))
    right = F.when(found["lang"] == F.col(lang_col), found["score"])
    return labelled.filter(F.col(lang_col).isNotNull()).agg(F.percentile_approx(right, below)).first()[0] or 0.0


def held_out(id_col: str = "doc_id") -> Column:
    """True for the quarter of documents that the classifier never learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language and score of every document, learned from the labels of those not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"), predict_language(model, F.col("text")).alias("p"))
            .select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score")))
