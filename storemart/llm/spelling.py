"""Group spelling variants: words that differ by one letter from a much commoner one.

All words one edit away from a word could be generated and looked up, but most
don't exist. So every edit is first looked up in Bloom filters of the vocabulary,
one for each word length, which all tasks hold. Only edits found there are
shuffled and joined with the vocabulary, which removes the false ones.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import ceil, log, log2

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemart.llm.words import powers, scramble
from storemart.session import materialize

# Blocks of 64 bits in all filters together, at most (128 MB). Vocabularies of over
# 64 million words get fuller filters: more false edits are shuffled, results stay the same.
MAX_BLOCKS = 1 << 24
_WORDS_PER_BLOCK = 4

_BASE = 0xD6E8FEB86659FD93  # odd, so it has an inverse modulo 2**64
_PROBES = 250_000  # edits looked up together, about
_HELD_WORDS = 50_000  # different words counted before they are handed on


def count_words(documents: DataFrame, least_letters: int = 7, least_count: int = 2, text: str = "text") -> DataFrame:
    """Words of all texts and how often they occur: ``word``, ``n``.

    Words are maximal runs of A-Z, a-z and U+00C0 to U+00FF of at least
    ``least_letters`` letters; only A-Z are lower-cased. Those that occur less
    than ``least_count`` times are left out. Null texts have no words.
    """
    run = re.compile(f"[A-Za-zÀ-ÿ]{{{least_letters},}}")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter[str] = Counter()
        for batch in batches:
            for body in batch["text"]:
                if isinstance(body, str):
                    lower = body.lower() if body.isascii() else body.encode("utf-8", "replace").lower().decode("utf-8")
                    held.update(run.findall(lower))
                if len(held) >= _HELD_WORDS:
                    yield pd.DataFrame({"word": list(held), "n": list(held.values())})
                    held.clear()
        yield pd.DataFrame({"word": pd.Series(list(held), dtype=object), "n": pd.Series(list(held.values()), dtype="int64")})

    found = documents.select(F.col(text).alias("text")).mapInPandas(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indexes of the words of each length, and their code points, one row a word."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        points = "".join(words[i] for i in at).encode("utf-32-le", "surrogatepass")
        yield at, np.frombuffer(points, "<u4").reshape(len(at), length).astype(np.uint64)


def _sums(points: np.ndarray) -> np.ndarray:
    """For each row, the hashes of all its beginnings, the empty one first and the whole word last."""
    sums = np.zeros((len(points), points.shape[1] + 1), np.uint64)
    np.cumsum(points * powers(_BASE, points.shape[1]), axis=1, out=sums[:, 1:])
    return sums


def _places(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Block and bits of each hash in a filter of so many blocks."""
    mixed = scramble(hashes)
    six, one = np.uint64(63), np.uint64(1)
    bits = one << (mixed & six)
    for shift in (6, 12, 18):
        bits |= one << (mixed >> np.uint64(shift) & six)
    return ((mixed >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32), bits


def build_filters(vocabulary: DataFrame) -> dict[int, np.ndarray]:
    """A blocked Bloom filter for the words of each length; every word sets four bits of one block."""
    counts = {r["length"]: r["count"] for r in vocabulary.groupBy(F.length("word").alias("length")).count().collect()}
    share = min(1.0, MAX_BLOCKS * _WORDS_PER_BLOCK / max(sum(counts.values()), 1))
    blocks = {length: ceil(n * share / _WORDS_PER_BLOCK) for length, n in counts.items()}

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, points in _by_length(batch["word"].tolist()):
                length = points.shape[1]
                block, bits = _places(_sums(points)[:, -1], blocks[length])
                yield pd.DataFrame({"length": length, "block": block.view(np.int64), "bits": bits.view(np.int64)})

    placed = vocabulary.select("word").mapInPandas(place, "length int, block long, bits long")
    table = placed.groupBy("length", "block").agg(F.bit_or("bits").alias("bits")).toArrow()
    length, block, bits = (table[name].to_numpy() for name in ("length", "block", "bits"))
    filters = {n: np.zeros(size, np.uint64) for n, size in blocks.items()}
    for n, held in filters.items():
        held[block[length == n]] = bits[length == n].view(np.uint64)
    return filters


def _present(filters: dict[int, np.ndarray], length: int, hashes: np.ndarray) -> np.ndarray:
    held = filters.get(length)
    if held is None:
        return np.zeros(hashes.shape, bool)
    block, bits = _places(hashes, len(held))
    return held[block] & bits == bits


def likely_edits(words: list[str], letters: str, filters: dict[int, np.ndarray]) -> Iterator[tuple[int, str]]:
    """Edits of each word that the filters hold, as the word's index and the edit.

    One letter is deleted, or replaced by a later one of ``letters``. Insertions
    and replacements by earlier letters are the same edits seen from the other word.
    """
    choice = np.array([ord(c) for c in sorted(letters)], np.uint64)
    back = np.uint64(pow(_BASE, -1, 1 << 64))
    for index, points in _by_length(words):
        length = points.shape[1]
        up = powers(_BASE, length)
        step = max(1, _PROBES // max(len(choice), 1))
        for first in range(0, len(index), step):
            at, part = index[first : first + step], points[first : first + step]
            sums = _sums(part)
            whole = sums[:, -1]
            for i in range(length):
                shorter = sums[:, i] + (whole - sums[:, i + 1]) * back
                found = _present(filters, length - 1, shorter)
                if i:  # deleting either of two equal neighbours gives the same word
                    found &= part[:, i] != part[:, i - 1]
                for k in at[found]:
                    yield k, words[k][:i] + words[k][i + 1 :]
                replaced = whole[:, None] + (choice - part[:, i : i + 1]) * up[i]
                row, letter = np.nonzero(_present(filters, length, replaced) & (choice > part[:, i : i + 1]))
                for k, c in zip(at[row], choice[letter]):
                    yield k, words[k][:i] + chr(c) + words[k][i + 1 :]


def spelling_variants(words: DataFrame, dominance: int = 10, word: str = "word", n: str = "n") -> DataFrame:
    """Near words, form and root of every word of a vocabulary.

    ``words`` has one row per word with its number of occurrences; repeated rows
    are added up, null and empty words and words without a count left out. Two words are near if one letter
    inserted, deleted or replaced makes one the other. Returns ``word``, ``form``
    (the near word with the largest count, the first in code-point order of
    several, if it is at least ``dominance`` times the word's own; else null),
    ``root`` (the last word reached by following forms, the word itself without
    one), ``n``, ``n_near`` and ``form_n`` (count of the form). An empty
    vocabulary gives no rows.
    """
    if dominance < 2:
        raise ValueError("a form must be at least twice as frequent as its variants")
    vocabulary = materialize(
        words.select(F.col(word).cast("string").alias("word"), F.col(n).cast("long").alias("n"))
        .where("word != '' and n is not null").groupBy("word").agg(F.sum("n").alias("n")),
        "vocabulary",
    )
    filters = build_filters(vocabulary)
    letters = "".join(r["letter"] for r in vocabulary.select(F.explode(F.split("word", "")).alias("letter")).distinct().collect())
    shared = vocabulary.sparkSession.sparkContext.broadcast(filters)

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = list(likely_edits(batch["word"].tolist(), letters, shared.value))
            at = [k for k, _ in found]
            yield pd.DataFrame({"edit": pd.Series([e for _, e in found], dtype=object), "word": batch["word"].to_numpy()[at], "n": batch["n"].to_numpy()[at]})

    edits = vocabulary.mapInPandas(probe, "edit string, word string, n long")
    pairs = edits.join(vocabulary.select(F.col("word").alias("edit"), F.col("n").alias("edit_n")), "edit")
    side = lambda word, near, count: F.struct(F.col(word).alias("word"), F.struct((-F.col(count)).alias("less"), F.col(near).alias("form")).alias("near"))
    near = (
        pairs.select(F.explode(F.array(side("word", "edit", "edit_n"), side("edit", "word", "n"))).alias("side"))
        .groupBy("side.word").agg(F.count("*").alias("n_near"), F.min("side.near").alias("best"))
    )
    dominant = -F.col("best.less") >= dominance * F.col("n")
    formed = materialize(
        vocabulary.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(dominant, F.col("best.form")).alias("form"), F.when(dominant, -F.col("best.less")).alias("form_n"),
        ),
        "word-forms",
    )
    return formed.join(_roots(formed, dominance), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(formed: DataFrame, dominance: int) -> DataFrame:
    """The last word reached from every word that has a form.

    Counts grow by ``dominance`` from word to form, which bounds the length of
    every path; each step doubles the distance covered.
    """
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    longest = log(max(formed.agg(F.max("n")).first()[0] or 1, 1), dominance) + 1
    for _ in range(ceil(log2(longest))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("last"))
        roots = materialize(roots.join(further, "root", "left").select("word", F.coalesce("last", "root").alias("root")), "word-roots")
    return roots
