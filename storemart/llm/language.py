"""Identify the language of texts with a sparse multinomial logistic regression on TF-IDF character n-grams.

Trained with follow-the-regularised-leader and elastic-net penalties, then
calibrated with a temperature so that scores are honest probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 15
TRAINING_ROWS = 6_000  # documents the model learns from, drawn by the hash of their id and text
CALIBRATION_SHARE = 0.2  # of them kept back for the temperature

UNDETERMINED = "und"
_CHUNK = 1 << 20  # characters hashed at a time


def n_grams(text: str) -> np.ndarray:
    """Counts of the hashed 1- to 3-grams of a text's lower-case letters, runs of anything else read as one space."""
    counts = np.zeros(BUCKETS, np.int64)
    text = text.lower()
    for at in range(0, len(text), _CHUNK):
        codes = np.frombuffer(text[max(at - 2, 0) : at + _CHUNK].encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = np.where((codes >= 97) & (codes <= 122) | (codes >= 0xC0), codes, np.uint32(32))
        codes = codes[np.concatenate(([True], (codes[1:] != 32) | (codes[:-1] != 32)))]
        one = codes * np.uint32(0x9E3779B1)
        two = (one[:-1] ^ np.uint32(0x5BD1E995)) * np.uint32(0x85EBCA6B) + one[1:]
        three = (two[:-1] ^ np.uint32(0x2545F491)) * np.uint32(0xC2B2AE35) + one[2:]
        for grams in (one, two, three):
            mixed = (grams ^ (grams >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            counts += np.bincount(mixed >> np.uint32(17), minlength=BUCKETS)
    return counts


def has_letter(text: str | None) -> bool:
    return isinstance(text, str) and any(map(str.isalpha, text))


def weighted(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets in use and their TF-IDF values, scaled to unit length."""
    used = np.flatnonzero(counts)
    values = np.log1p(counts[used]) * idf[used]
    return used, (values / max(np.linalg.norm(values), 1e-9)).astype(np.float32)


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train_ftrl(
    rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int,
    rate: float = 0.5, l1: float = 0.02, l2: float = 0.1, epochs: int = 2,
) -> np.ndarray:
    """Weights (buckets x classes) by follow-the-regularised-leader with an elastic-net penalty, one row at a time."""
    z, n = np.zeros((BUCKETS, classes)), np.zeros((BUCKETS, classes))

    def weights(at=slice(None)) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((1 + np.sqrt(n[at])) / rate + l2)

    for _ in range(epochs):
        for (used, values), label in zip(rows, labels):
            w = weights(used)
            error = _softmax(values @ w)
            error[label] -= 1
            gradient = values[:, None] * error
            squares = gradient**2
            z[used] += gradient - (np.sqrt(n[used] + squares) - np.sqrt(n[used])) / rate * w
            n[used] += squares
    return weights().astype(np.float32)


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature that makes held-back labels most likely (1 without any)."""
    if not len(labels):
        return 1.0
    options = np.geomspace(0.02, 10, 120)
    losses = [-np.log(_softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in options]
    return float(options[int(np.argmin(losses))])


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    idf: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """Most likely language and its probability; ``und`` and 0 without a letter or without training data."""
        if not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0
        used, values = weighted(n_grams(text), self.idf)
        chances = _softmax(values @ self.weights[used] / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])

    def language(self, spark, text: str | Column) -> Column:
        """Struct of ``lang`` and ``score`` for a text column."""
        shared = spark.sparkContext.broadcast(self)

        @F.pandas_udf("lang string, score double")
        def identify(texts: pd.Series) -> pd.DataFrame:
            return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang", "score"])

        return identify(F.col(text) if isinstance(text, str) else text)


def fit_language_model(
    documents: DataFrame, id_column: str = "doc_id", text: str = "text", lang: str = "lang", training_rows: int = TRAINING_ROWS
) -> LanguageModel:
    """Learn from labelled documents; rows without a language or a letter are ignored.

    Document frequencies cover all of them; the weights come from about
    ``training_rows``. Repeated rows count repeatedly. Without labelled rows the
    model answers ``und``.
    """
    labelled = documents.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(text).alias("text"), F.col(lang).alias("lang"), F.xxhash64(F.col(id_column), F.col(text)).alias("draw")
    )

    def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, rows = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            for body in filter(has_letter, batch["text"]):
                total += n_grams(body) > 0
                rows += 1
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": [-1, *seen], "n": [rows, *total[seen]]})

    counted = labelled.select("text").mapInPandas(frequencies, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    found = {r["bucket"]: r["n"] for r in counted}
    rows = found.pop(-1, 0)
    idf = np.full(BUCKETS, np.log1p(rows))
    idf[list(found)] = np.log((1 + rows) / (1 + np.array(list(found.values()), float))) + 1

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kept = batch[batch["text"].map(has_letter)]
            pairs = [weighted(n_grams(t), idf) for t in kept["text"]]
            yield pd.DataFrame({
                "lang": kept["lang"], "draw": kept["draw"],
                "used": [u.astype(np.uint16).tobytes() for u, _ in pairs], "values": [v.astype(np.float16).tobytes() for _, v in pairs],
            })

    share = min(1.0, training_rows / max(rows, 1))
    drawn = labelled.where(F.abs(F.col("draw") % 1_000_000) < share * 1_000_000)
    sample = drawn.mapInPandas(features, "lang string, draw long, used binary, values binary").limit(2 * training_rows).collect()
    sample.sort(key=lambda r: (r["draw"], r["lang"]))
    languages = sorted({r["lang"] for r in sample})
    x = [(np.frombuffer(r["used"], np.uint16).astype(np.int64), np.frombuffer(r["values"], np.float16).astype(np.float32)) for r in sample]
    y = np.array([languages.index(r["lang"]) for r in sample], np.int64)
    cut = int(len(x) * (1 - CALIBRATION_SHARE)) if len(x) >= 50 else len(x)
    weights = train_ftrl(x[:cut], y[:cut], max(len(languages), 1))
    scores = np.array([v @ weights[u] for u, v in x[cut:]]).reshape(-1, max(len(languages), 1))
    return LanguageModel(languages, weights, idf, fit_temperature(scores, y[cut:]))
