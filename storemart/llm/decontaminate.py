"""Find passages of benchmark items in documents, tolerating replaced words, by spaced-seed hashing.

Fixed masks select some of several consecutive words, so a replaced word that a
mask ignores doesn't hide the passage. Documents and items are joined by the
hashes of the selected words, and the texts of every pair that meets are
compared word by word around their common hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemart.llm.words import blocks, hash_words, powers, scramble
from storemart.session import materialize

# 1: the word counts, 0: it is ignored.
MASKS = ("1111011", "11011011", "1110001101")
MIN_WORDS = 13  # equal words an overlap needs, or all of a shorter item
SIMILARITY = 0.8  # share of equal words in an overlap

# Documents are compared in parts of at least so many words.
PART_WORDS = 4096

# Copies of each item's seeds, so that a seed found in very many documents is joined by several tasks.
SALTS = 8

# The Bloom filter of the benchmark's seeds: 8 MB whatever the size of the benchmark.
_FILTER_BITS = 26
_FILTER_FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)
_BITMAP_BYTES = 4096  # of one row of Spark's bitmap functions


def _seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """Hash of the selected words at every position where the whole mask fits."""
    n = len(words) - len(mask) + 1
    picked = [k for k, c in enumerate(mask) if c == "1"]
    total = np.zeros(max(n, 0), np.uint64)
    for k, factor in zip(picked, powers(0xD6E8FEB86659FD93, len(picked))):
        total += words[k : k + len(total)] * factor
    return scramble(total)


def longest_overlap(equal: np.ndarray, similarity: float) -> tuple[int, int]:
    """Start and end of the longest stretch in which at least ``similarity`` of the words are equal (0, 0: none)."""
    height = np.concatenate(([0.0], np.cumsum(equal - similarity)))
    lowest = np.minimum.accumulate(height)
    # For each end, the first start from which the height has not fallen.
    first = np.searchsorted(-lowest, -height - 1e-9)
    lengths = np.arange(len(height)) - first
    end = int(lengths.argmax())
    return (int(first[end]), end) if lengths[end] > 0 else (0, 0)


def best_overlap(words: np.ndarray, item: np.ndarray, similarity: float) -> tuple[int, int]:
    """Equal words and length of the overlap with most equal words, over all alignments that share a seed."""
    aligned = np.zeros(len(words) + len(item), bool)  # by the shift of the item against the words
    for mask in MASKS:
        seeds = _seeds(words, mask)
        order = np.argsort(seeds, kind="stable")
        own = _seeds(item, mask)
        low, high = np.searchsorted(seeds[order], own), np.searchsorted(seeds[order], own, "right")
        for at in np.flatnonzero(high > low):
            aligned[order[low[at] : high[at]] + (len(item) - at)] = True
    best = (0, 0)
    for shift in np.flatnonzero(aligned) - len(item):
        start, end = max(0, -shift), min(len(item), len(words) - shift)
        equal = item[start:end] == words[start + shift : end + shift]
        a, b = longest_overlap(equal, similarity)
        best = max(best, (int(equal[a:b].sum()), b - a))
    return best


def _filter_bits(seeds: np.ndarray, factor: int) -> np.ndarray:
    return (seeds * np.uint64(factor)) >> np.uint64(64 - _FILTER_BITS)


def _items(benchmark: DataFrame, item_id: str, item_text: str) -> DataFrame:
    """item (a key), item_id, n_words, words, seeds and the seeds' bits in the filter, for each distinct item."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at, block in blocks(batch["text"]):
                words, first = hash_words(block)
                rows = []
                for i in range(len(block)):
                    own = words[first[i] : first[i + 1]]
                    seeds = np.unique(np.concatenate([_seeds(own, mask) for mask in MASKS]))
                    bits = np.concatenate([_filter_bits(seeds, factor) for factor in _FILTER_FACTORS])
                    rows.append((batch["item"].iat[at + i], len(own), own.tobytes(), seeds.view(np.int64), bits.astype(np.int64)))
                yield pd.DataFrame(rows, columns=["item", "n_words", "item_words", "seeds", "bits"])

    items = benchmark.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text"))
    items = items.withColumn("item", F.xxhash64("item_id", "text")).dropDuplicates(["item"])
    texts = items.select("item", "text").where("text is not null")
    return texts.mapInPandas(hashed, "item long, n_words int, item_words binary, seeds array<long>, bits array<long>")


def _seed_filter(items: DataFrame) -> np.ndarray:
    """The Bloom filter of all items' seeds, put together by Spark."""
    bit = items.select(F.explode("bits").alias("bit")).select((F.col("bit") + 1).alias("bit"))  # Spark's bitmaps start at 1
    rows = bit.groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bitmap")
    )
    known = np.zeros((1 << _FILTER_BITS) // 8, np.uint8)
    for row in rows.toLocalIterator():
        start = (row["bucket"] - 1) * _BITMAP_BYTES
        known[start : start + _BITMAP_BYTES] = np.frombuffer(row["bitmap"], np.uint8)
    return known


def _known_seeds(words: np.ndarray, mask: str, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and seeds that pass the filter."""
    seeds = _seeds(words, mask)
    at = np.arange(len(seeds))
    for factor in _FILTER_FACTORS:
        bits = _filter_bits(seeds, factor)
        found = (known[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8)) & 1 == 1
        at, seeds = at[found], seeds[found]
    return at, seeds


def _parts(docs: DataFrame, known: np.ndarray, part_words: int) -> DataFrame:
    """id, words and known seeds of the parts of documents that hold any.

    A part has up to twice ``part_words`` words and starts ``part_words`` after
    the one before, so every stretch of ``part_words`` words lies in one part.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)
    size = part_words

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at, block in blocks(batch["text"]):
                words, first = hash_words(block)
                found = [_known_seeds(words, mask, shared.value) for mask in MASKS]
                place = np.concatenate([p for p, _ in found])
                seeds = np.concatenate([s for _, s in found])
                ends = np.concatenate([p + len(mask) for (p, _), mask in zip(found, MASKS)])
                text = np.searchsorted(first, place, "right") - 1
                whole = ends <= first[text + 1]
                place, seeds, ends, text = place[whole], seeds[whole], ends[whole], text[whole]
                order = np.argsort(text, kind="stable")
                texts, starts = np.unique(text[order], return_index=True)
                rows = []
                for t, hits in zip(texts, np.split(order, starts[1:])):
                    for start in range(first[t], max(first[t] + 1, first[t + 1] - size), size):
                        end = min(start + 2 * size, first[t + 1])
                        inside = hits[(place[hits] >= start) & (ends[hits] <= end)]
                        if len(inside):
                            rows.append((batch["id"].iat[at + t], words[start:end].tobytes(), np.unique(seeds[inside]).view(np.int64)))
                if rows:
                    yield pd.DataFrame(rows, columns=["id", "words", "seeds"])

    return docs.mapInPandas(search, "id string, words binary, seeds array<long>")


def benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    item_id: str = "item_id", item_text: str = "text", min_words: int = MIN_WORDS, similarity: float = SIMILARITY,
) -> DataFrame:
    """Which documents hold a passage of which benchmark items: id, benchmark_item, words, equal_words.

    A passage counts if at least ``similarity`` of its words are equal, at
    least ``min_words`` of them (all words of a shorter item); the one with most
    equal words is returned. Items too short for every mask can't tell a leak
    and never match. Null and empty texts and an empty table of either kind
    give no rows. Items with equal text all count. Rows that share an id count
    as one document. Texts of any length are compared whole, part by part.

    A filter of fixed size holds back the documents' seeds that no item has;
    the others are joined with the items' seeds.
    """
    items = materialize(_items(benchmark, item_id, item_text), "benchmark-items")
    longest = items.agg(F.max("n_words")).first()[0] or 0
    # As text, since pandas would turn whole numbers beside a null into rounded ones.
    texts = docs.select(F.col(id_column).cast("string").alias("id"), F.col(text_column).alias("text")).where("text is not null")
    parts = _parts(texts, _seed_filter(items), max(PART_WORDS, longest))
    parts = materialize(parts.withColumn("part", F.xxhash64("id", "words")), "benchmark-hits")

    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    item_seeds = items.select("item", F.explode("seeds").alias("seed")).select("item", "seed", salts.alias("salt"))
    part_seeds = parts.select("part", F.pmod("part", F.lit(SALTS)).cast("int").alias("salt"), F.explode("seeds").alias("seed"))
    pairs = part_seeds.join(item_seeds, ["seed", "salt"]).select("part", "item").distinct()

    @F.pandas_udf("struct<equal_words:int,words:int>")
    def compare(words: pd.Series, item_words: pd.Series) -> pd.DataFrame:
        found = [best_overlap(np.frombuffer(w, np.uint64), np.frombuffer(i, np.uint64), similarity) for w, i in zip(words, item_words)]
        return pd.DataFrame(found, columns=["equal_words", "words"])

    compared = pairs.join(parts.select("part", "id", "words"), "part").join(items.select("item", "n_words", "item_words"), "item")
    compared = compared.select("id", "item", "n_words", compare("words", "item_words").alias("found"))
    kept = compared.where(F.col("found.equal_words") >= F.least(F.lit(min_words), "n_words"))
    best = kept.groupBy("id", "item").agg(F.max("found").alias("found"))
    names = benchmark.select(F.xxhash64(item_id, item_text).alias("item"), F.col(item_id).cast("long").alias("item_id")).distinct()
    own_id = F.col("id").cast(docs.schema[id_column].dataType).alias(id_column)
    return best.join(names, "item").select(own_id, F.col("item_id").alias("benchmark_item"), "found.words", "found.equal_words")
