"""Remove passages that repeat across a corpus, by hashing runs of sentences and of words.

Every run of several consecutive sentences is hashed. Runs of a fixed number of
words are hashed too, whatever sentences they lie in. Which of these are stored
depends on their own and their neighbours' words alone, so a passage gives the
same ones wherever it stands.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemart.llm.words import blocks, hash_words, scramble
from storemart.session import materialize

RUN_LENGTH = 3

# A longer sentence counts as several, so that passages of few, long sentences
# are found too.
SENTENCE_WORDS = 16

# Of so many neighbouring runs of words the one with the smallest hash is stored.
# A repeated passage of WORD_RUN + NEIGHBOURS - 1 words, 51, thus always shares one.
WORD_RUN = 32  # a power of two
NEIGHBOURS = 20

# Positions from here on count words, lower ones sentences.
_WORDS_FROM = 1 << 30

_BREAK = re.compile(r"(?<=[.!?])\s+|\s*\n\s*")
_LONG = re.compile(r"\S+(?:\s+\S+){0,%d}\s*" % (SENTENCE_WORDS - 1))
# A word as hash_words finds it, with the punctuation and space after it.
_WORD = re.compile(r"[A-Za-z0-9\x80-\U0010ffff]+[^A-Za-z0-9\x80-\U0010ffff\s]*\s*")


def sentences(text: str | None) -> list[tuple[int, int]]:
    """Start and end of every sentence in code points; together they cover all visible characters."""
    out, at = [], 0
    text = text if isinstance(text, str) else ""
    for m in [*_BREAK.finditer(text), None]:
        end = m.start() if m else len(text)
        if text[at:end].count(" ") < SENTENCE_WORDS:
            if text[at:end].strip():
                out.append((at, end))
        else:
            out += [p.span() for p in _LONG.finditer(text, at, end)]
        at = m.end() if m else end
    return out


def run_hashes(text: str | None, run_length: int) -> list[int]:
    """Hash of every run of consecutive sentences, without regard to case and spacing."""
    plain = [" ".join(text[a:b].lower().split()) for a, b in sentences(text)]
    runs = zip(*(plain[i:] for i in range(run_length)))
    return [xxhash.xxh3_64_intdigest("\n".join(r).encode("utf-8", "surrogatepass")) - (1 << 63) for r in runs]


def word_runs(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Index of the text, first word and hash of the stored runs of words, without regard to case and punctuation."""
    for at, block in blocks(t.lower() if isinstance(t, str) else None for t in texts):
        runs, first = hash_words(block)
        count = len(runs) - WORD_RUN - NEIGHBOURS + 2
        if count < 1:
            continue
        size = 1
        while size < WORD_RUN:
            runs = scramble(runs[:-size] * np.uint64(0x9E3779B97F4A7C15) + runs[size:])
            size *= 2
        least = np.minimum.reduce([runs[k : k + count] for k in range(NEIGHBOURS)])
        # Neighbours that reach into the next text store nothing.
        start = np.arange(count)
        least[np.searchsorted(first, start, "right") != np.searchsorted(first, start + WORD_RUN + NEIGHBOURS - 2, "right")] = 0
        padded = np.pad(least, NEIGHBOURS - 1)
        stored = np.flatnonzero(runs == np.maximum.reduce([padded[k : k + len(runs)] for k in range(NEIGHBOURS)]))
        text = np.searchsorted(first, stored, "right") - 1
        yield at + text, stored - first[text], runs[stored].view(np.int64)


def without(text: str, starts: list[int], run_length: int) -> tuple[int, int, str]:
    """Number of sentences, how many of them lost words, and the text without the runs that start at ``starts``."""
    parts = sentences(text)
    after = [a for a, _ in parts[1:]] + [len(text)]
    gone = [(parts[i][0], after[min(i + run_length, len(parts)) - 1]) for i in starts if i < _WORDS_FROM]
    if len(gone) < len(starts):
        words = [m.span() for m in _WORD.finditer(text)]
        gone += [(words[i - _WORDS_FROM][0], words[i - _WORDS_FROM + WORD_RUN - 1][1]) for i in starts if i >= _WORDS_FROM]
    kept, at, hit = [], 0, set()
    for a, b in sorted(gone):
        if b > at:
            kept.append(text[at:a])
            hit.update(range(bisect_right(after, max(a, at)), bisect_left(after, b) + 1))
            at = b
    return len(parts), len(hit), "".join([*kept, text[at:]])


def remove_repeated_passages(
    documents: DataFrame, run_length: int = RUN_LENGTH, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Keep the first occurrence of every run of ``run_length`` sentences and remove the sentences of all later ones.

    Passages of 51 words or more are found wherever sentences start and end;
    of these, up to 19 words may stay at either end. The order of occurrence is by id, then position. Returns ``doc_id``,
    ``n_sentences``, ``n_removed`` (sentences removed wholly or in part) and
    ``kept_text`` for every row. Null texts stay null; texts shorter than a run, and rows without an id, are
    returned unchanged. Rows with the same id and text count as one
    document; others that share an id are ordered by a hash.
    """
    docs = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text).alias("text"))
    docs = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))

    def spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch[at : at + 500]
                rows = [(d, k, i, h) for d, k, t in zip(part["doc_id"], part["row_key"], part["text"]) for i, h in enumerate(run_hashes(t, run_length))]
                types = {"doc_id": "int64", "row_key": "int64", "position": "int32", "run": "int64"}
                yield pd.DataFrame(rows, columns=list(types)).astype(types)
            ids, keys = batch["doc_id"].to_numpy("int64"), batch["row_key"].to_numpy("int64")
            for row, word, run in word_runs(batch["text"]):
                yield pd.DataFrame({"doc_id": ids[row], "row_key": keys[row], "position": (word + _WORDS_FROM).astype("int32"), "run": run})

    runs = materialize(docs.where("doc_id is not null").mapInPandas(spans, "doc_id long, row_key long, position int, run long"), "sentence-runs")
    place = F.struct("doc_id", "row_key", "position")
    repeated = materialize(
        runs.groupBy("run").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last").select("run", "first"),
        "repeated-runs",
    )
    later = (
        runs.join(repeated, "run")
        .where(place != F.col("first"))
        .groupBy("doc_id", "row_key")
        .agg(F.collect_set("position").alias("later"))
    )

    @F.pandas_udf("n_sentences int, n_removed int, kept_text string")
    def cut(texts: pd.Series, later: pd.Series) -> pd.DataFrame:
        rows = [
            without(body, starts, run_length) if starts is not None else (len(sentences(body)), 0, body)
            for body, starts in zip(texts, later)
        ]
        return pd.DataFrame(rows, columns=["n_sentences", "n_removed", "kept_text"])

    return docs.join(later, ["doc_id", "row_key"], "left").select("doc_id", cut("text", "later").alias("cut")).select("doc_id", "cut.*")
