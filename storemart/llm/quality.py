"""Rate the quality of texts without labels: heuristic labellers, a model of their accuracies, and a linear scorer.

Several rough labellers vote good or poor or abstain on every document.
Expectation maximisation over the counts of their vote patterns estimates how
each votes on good and on poor texts. The resulting probabilities are the
targets of a hashed linear scorer, which learns from the shape of the text
itself and so also rates documents on which the labellers are split.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storemart.llm.words import blocks, hash_words

GOOD, POOR, ABSTAIN = 0, 1, 2

# The scorer learns from about this many documents, drawn by the hash of their
# id and text; everything else covers every document.
TRAINING_ROWS = 4_000
BUCKETS = 2_048

# Measures a labeller looks at, with the value up to which it votes good and
# the value from which it votes poor; in between it abstains.
LABELLERS = {
    "symbols per character": (0.004, 0.02),
    "capitals per ASCII letter": (0.12, 0.30),
    "words that repeat the word before": (0.02, 0.15),
    "symbol pairs per word": (0.01, 0.08),
    "lone symbols per word": (0.01, 0.06),
    "characters per word": (14.0, 40.0),
    "words without sentence marks": (0.97, 0.995),
}


def _byte_classes() -> np.ndarray:
    """0 space, 1 small letter or non-ASCII, 2 capital, 3 digit, 4 prose punctuation, 5 line break, 6.. each other symbol."""
    classes = np.full(256, 1, np.uint8)
    classes[:128] = np.arange(6, 134) % 250
    classes[[9, 11, 12, 13, 32]] = 0
    classes[10] = 5
    classes[97:123], classes[65:91], classes[48:58] = 1, 2, 3
    classes[[ord(c) for c in ".,;:'\"-()?"]] = 4
    return classes


_CLASSES = _byte_classes()


def measure(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Labeller measures (texts x labellers) and hashed shape features (texts x BUCKETS, unit length)."""
    data = _CLASSES[np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)]
    ends = np.cumsum([len(t) + 1 for t in texts])
    starts = ends - [len(t) + 1 for t in texts]

    def count(flags: np.ndarray) -> np.ndarray:
        return np.add.reduceat(flags, starts, dtype=np.int64).astype(float)

    symbol, visible = data >= 6, (data != 0) & (data != 5)
    edge = ~visible
    begins = visible & np.concatenate(([True], edge[:-1]))
    lone = begins & symbol & np.concatenate((edge[1:], [True]))
    pair = symbol & np.concatenate((symbol[1:], [False]))
    marks = (data == 4) & np.concatenate((edge[1:], [True]))
    words, chars = np.maximum(count(begins), 1), np.maximum(count(visible), 1)
    hashes, first = hash_words(texts)
    same = np.concatenate(([0], np.cumsum(np.concatenate(([False], hashes[1:] == hashes[:-1]))[: len(hashes)])))
    doubled = same[first[1:]] - same[np.minimum(first[:-1] + 1, first[1:])]
    capital = count(data == 2)
    measures = np.column_stack([
        count(symbol) / chars,
        capital / np.maximum(capital + count(data == 1), 1),
        doubled / words,
        count(pair) / words,
        count(lone) / words,
        chars / words,
        np.where(words >= 20, 1 - count(marks) / words, 0.98),
    ])

    grams = data.astype(np.uint32)
    codes = grams[:-3] * np.uint32(0x9E3779B1) + grams[1:-2] * np.uint32(0x85EBCA77) + grams[2:-1] * np.uint32(0xC2B2AE3D) + grams[3:] * np.uint32(0x27D4EB2F) if len(grams) > 3 else np.zeros(0, np.uint32)
    codes = (codes ^ (codes >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(21)
    features = np.zeros((len(texts), BUCKETS), np.float32)
    for i, (start, end) in enumerate(zip(starts, ends - 4)):
        if end > start:
            features[i] = np.log1p(np.bincount(codes[start:end], minlength=BUCKETS))
    features[:, 0] = 10 * np.log1p(doubled)
    features /= np.maximum(np.linalg.norm(features, axis=1, keepdims=True), 1e-9)
    return measures, features


def vote(measures: np.ndarray) -> np.ndarray:
    """Votes of all labellers, texts x labellers."""
    good, poor = np.array(list(LABELLERS.values())).T
    return np.where(measures <= good, GOOD, np.where(measures >= poor, POOR, ABSTAIN))


def estimate_labellers(votes: np.ndarray, counts: np.ndarray, steps: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Expectation maximisation over distinct vote patterns.

    Faults come one at a time, so poor texts are a mixture: class 0 is good
    texts, and each labeller has a class of poor texts that starts as those
    it is the first to call poor. Returns each pattern's probability of a good
    text, and all vote probabilities (class x labeller x vote).
    """
    poor = votes == POOR
    start = np.where(poor.any(axis=1), 1 + poor.argmax(axis=1), 0)
    classes = 1 + votes.shape[1]
    member = 0.9 * np.eye(classes)[start] + 0.1 / classes
    onehot = np.eye(3)[votes]
    for _ in range(steps):
        weight = member * counts[:, None]
        tables = np.einsum("pk,plv->klv", weight, onehot) + 0.5
        tables /= tables.sum(axis=2, keepdims=True)
        prior = (weight.sum(axis=0) + 0.5) / (counts.sum() + 0.5 * classes)
        score = np.einsum("plv,klv->pk", onehot, np.log(tables)) + np.log(prior)
        member = np.exp(score - score.max(axis=1, keepdims=True))
        member /= member.sum(axis=1, keepdims=True)
    return member[:, 0], tables


def fit_scorer(features: np.ndarray, targets: np.ndarray, steps: int = 400, penalty: float = 1e-5) -> np.ndarray:
    """Logistic regression on soft targets by accelerated gradient descent; the last weight is the intercept."""
    x = np.column_stack([features, np.ones(len(features), np.float32)])
    weights = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps if len(x) else 0):
        error = 1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - targets
        after = ahead - 2.0 * (x.T @ error / len(x) + penalty * ahead)
        ahead, weights = after + step / (step + 3) * (after - weights), after
    return weights.astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """Weights of the scorer, and how each labeller votes on good texts and each kind of poor ones (class x labeller x vote)."""

    weights: np.ndarray
    labellers: np.ndarray

    def rate(self, texts) -> np.ndarray:
        """Probability that each text is good; 0 for null and blank texts."""
        out = np.zeros(len(texts))
        for first, block in blocks(texts):
            scores = measure(block)[1] @ self.weights[:-1] + self.weights[-1]
            filled = [bool(t.strip()) for t in block]
            out[first : first + len(block)] = np.where(filled, 1 / (1 + np.exp(-np.clip(scores, -30, 30))), 0)
        return out

    def score(self, text: str | Column) -> Column:
        """The rating of a text column as a double."""

        @F.pandas_udf("double")
        def rate(texts: pd.Series) -> pd.Series:
            return pd.Series(self.rate(texts))

        return rate(F.col(text) if isinstance(text, str) else text)


def fit_quality_model(documents: DataFrame, id_column: str = "doc_id", text: str = "text", training_rows: int = TRAINING_ROWS) -> QualityModel:
    """Estimate the labellers over all documents and train the scorer on about ``training_rows`` of them.

    Null and blank texts don't vote. With no other texts every rating is 0.5
    (blank ones: 0).
    """

    def patterns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places = 3 ** np.arange(len(LABELLERS))
        counts = np.zeros(3 ** len(LABELLERS), np.int64)
        for batch in batches:
            for _, block in blocks(t for t in batch["text"] if isinstance(t, str) and t.strip()):
                counts += np.bincount(vote(measure(block)[0]) @ places, minlength=len(counts))
        seen = np.flatnonzero(counts)
        yield pd.DataFrame({"pattern": seen, "n": counts[seen]})

    texts = documents.select(F.col(text).alias("text"), F.xxhash64(F.col(id_column), F.col(text)).alias("draw"))
    counted = texts.select("text").mapInPandas(patterns, "pattern long, n long").groupBy("pattern").agg(F.sum("n").alias("n")).collect()
    codes, counts = np.array([r["pattern"] for r in counted], np.int64), np.array([r["n"] for r in counted], float)
    votes = codes[:, None] // 3 ** np.arange(len(LABELLERS)) % 3
    good, tables = estimate_labellers(votes, counts)
    target = dict(zip(codes.tolist(), good.tolist()))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places = 3 ** np.arange(len(LABELLERS))
        for batch in batches:
            for _, block in blocks(batch["text"]):
                measures, found = measure(block)
                yield pd.DataFrame({"pattern": vote(measures) @ places, "features": [f.astype(np.float16).tobytes() for f in found]})

    share = min(1.0, training_rows / max(counts.sum(), 1))
    drawn = texts.where((F.length(F.trim("text")) > 0) & (F.abs(F.col("draw") % 1_000_000) < share * 1_000_000))
    rows = drawn.select("text").mapInPandas(features, "pattern long, features binary").limit(2 * training_rows).collect()
    x = np.array([np.frombuffer(r["features"], np.float16) for r in rows], np.float32).reshape(-1, BUCKETS)
    return QualityModel(fit_scorer(x, np.array([target.get(r["pattern"], 0.5) for r in rows], np.float32)), tables)
