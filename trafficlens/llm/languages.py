"""Naming the language of a text by averaged subword embeddings and a linear softmax.

A text is the mean of the embeddings of its hashed runs of three bytes. The
embeddings and the softmax are trained together by stochastic gradient descent
on pieces of labelled texts. A temperature and a least confidence are then set
on labelled texts that training did not see; predictions below it are marked as
rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.hashing import LOWER, text_blocks

BUCKETS = 1 << 15
WIDTH = 16
PIECE = 400
TEXTS_MOST = 3000
UNKNOWN = "und"


def _grams(data: np.ndarray) -> np.ndarray:
    """Bucket of every run of three bytes, A-Z lower-cased."""
    data = LOWER[data].astype(np.uint32)
    runs = (data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:]
    return (runs * np.uint32(0x9E3779B1)) >> np.uint32(17)


@dataclass
class Model:
    languages: list[str]
    scores: np.ndarray  # of each bucket for each language: embedding times softmax weights
    temperature: float = 1.0
    least: float = 0.0

    def chances(self, texts: pa.Array) -> np.ndarray:
        """Chance of each language for each text; texts of under three bytes have equal chances."""
        means = np.zeros((len(texts), len(self.languages)))
        for row, data, offsets in text_blocks(texts):
            sums = np.zeros((len(data) + 1, len(self.languages)))
            if len(data) > 2:
                np.cumsum(self.scores[_grams(data)], axis=0, dtype=np.float64, out=sums[1:-2])
            counts = np.maximum(np.diff(offsets) - 2, 0)
            begins = offsets[:-1]
            means[row : row + len(counts)] = (sums[begins + counts] - sums[begins]) / np.maximum(counts, 1)[:, None]
        means *= self.temperature
        means = np.exp(means - means.max(axis=1, keepdims=True))
        return means / means.sum(axis=1, keepdims=True)


def train(texts: list[str], languages: list[str], epochs: int = 2, rate: float = 0.5) -> Model:
    """Fit a model to labelled texts; a tenth of them sets temperature and least confidence."""
    random = np.random.default_rng(0)
    names = sorted(set(languages))
    labels = np.searchsorted(names, languages)
    held = random.random(len(texts)) < 0.1
    pieces = []
    for text, label in zip((t for t, h in zip(texts, held, strict=True) if not h), labels[~held], strict=True):
        data = np.frombuffer(text.encode(), np.uint8)
        pieces += [(data[at : at + PIECE], label) for at in range(0, max(1, len(data) - PIECE // 4), PIECE)]
    embeddings = random.normal(0, 1 / WIDTH, (BUCKETS, WIDTH))
    weights = np.zeros((WIDTH, len(names)))
    steps = epochs * len(pieces)
    for step, at in enumerate(np.concatenate([random.permutation(len(pieces)) for _ in range(epochs)]).astype(int)):
        data, label = pieces[at]
        if len(data) < 3:
            continue
        grams = _grams(data)
        mean = embeddings[grams].mean(axis=0)
        chance = mean @ weights
        chance = np.exp(chance - chance.max())
        error = -chance / chance.sum()
        error[label] += 1
        pace = rate * (1 - step / steps)
        change = pace * (weights @ error)
        weights += pace * np.outer(mean, error)
        np.add.at(embeddings, grams, change / np.sqrt(len(grams)))
    model = Model(names, (embeddings @ weights).astype(np.float32))
    if held.any():
        checked, truth = pa.array([t for t, h in zip(texts, held, strict=True) if h]), labels[held]
        losses = {}
        for temperature in np.geomspace(0.25, 64, 17):
            model.temperature = temperature
            right = model.chances(checked)[np.arange(len(truth)), truth]
            losses[temperature] = -np.log(np.maximum(right, 1e-12)).mean()
        model.temperature = min(losses, key=losses.get)
        model.least = float(np.quantile(model.chances(checked).max(axis=1), 0.01))
    return model


def with_language(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, lang_pred, score, rejected) of every row of `docs(doc_id, text, ...)`.

    Texts that are null or have no letter are `und` with score 0, and rejected.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = batch.column("has_letter").to_numpy(zero_copy_only=False)
            chances = shared.value.chances(batch.column("text"))
            names = np.where(known, np.array(shared.value.languages, object)[chances.argmax(axis=1)], UNKNOWN)
            score = np.where(known, chances.max(axis=1), 0.0)
            columns = [pa.array(names, pa.string()), pa.array(score), pa.array(~known | (score < shared.value.least))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "lang_pred", "score", "rejected"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter")
    return docs.select("doc_id", "text", letters).mapInArrow(
        predict, f"doc_id {kind}, lang_pred string, score double, rejected boolean"
    )


def identified(docs: DataFrame, texts_most: int = TEXTS_MOST) -> DataFrame:
    """(doc_id, held_out, lang_pred, score, rejected) of every row of `docs(doc_id, text, lang)`.

    The third of the documents whose crc32(doc_id) leaves 1 is held out. The
    model learns from at most `texts_most` others that have a lang, chosen by
    hash. Without any, every text is `und`.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    known = docs.where(~held_out & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "text", "lang")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts_most).select("text", "lang").toArrow()
    if chosen.num_rows:
        found = with_language(docs, train(chosen["text"].to_pylist(), chosen["lang"].to_pylist()))
    else:
        found = docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def document_languages(spark, folder: str) -> DataFrame:
    """Predicted language of the whole documents table."""
    return identified(spark.read.parquet(f"{folder}/documents.parquet"))
