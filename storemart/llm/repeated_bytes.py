"""Remove every byte that lies in a long string which occurs more than once in a corpus.

Strings are compared with suffix arrays built by the difference-cover method
(Kärkkäinen and Sanders): sort triples at two of three positions, recurse on
their names, merge in the remaining suffixes, and compare neighbours.

No machine could hold the suffixes of a whole corpus, and most occur once. So
every string of the given length is first assigned to an anchor inside it, the
piece with the smallest hash. Equal strings have equal anchors, and only those
whose anchor occurs again in other surroundings need sorting. They meet in the
task of their anchor.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemart.llm.words import powers, scramble
from storemart.session import materialize

LENGTH = 200
ANCHOR = 32  # bytes of an anchor

# An anchor with more different surroundings than this is common wording; its
# strings are counted by hash, which spreads them over all tasks.
COMMON = 2_000
_SORTED_BYTES = 500_000  # sorted together, about


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of a sequence of non-negative integers, in order."""
    n = len(text)
    if n < 4:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), np.int64)
    padded = np.concatenate((text.astype(np.int64) + 1, np.zeros(3, np.int64)))
    # With the position n as a sampled one, the two halves never run into each other.
    sample = np.concatenate((np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)))
    triples = _joined(_joined(padded[sample], padded[sample + 1]), padded[np.minimum(sample + 2, n + 2)])
    order = np.argsort(triples, kind="stable")
    step = np.diff(triples[order]) != 0
    if not step.all():
        names = np.empty(len(sample), np.int64)
        names[order] = np.concatenate(([0], np.cumsum(step)))
        order = suffix_array(names)
    rank = np.zeros(n + 3, np.int64)
    rank[sample[order]] = np.arange(1, len(sample) + 1)
    sampled = sample[order]
    sampled = sampled[sampled < n]

    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(_joined(padded[rest], rank[rest + 1]), kind="stable")]
    # A remaining suffix compares with those at 3k+1 by one symbol and a rank, with those at 3k+2 by two and a rank.
    before = np.zeros(len(rest), np.int64)
    for width in (1, 2):
        both = np.concatenate((rest, sampled[sampled % 3 == width]))
        symbols = padded[both] if width == 1 else _joined(padded[both], padded[both + 1])
        keys = _joined(symbols, rank[both + width])
        before += np.searchsorted(keys[len(rest) :], keys[: len(rest)])
    out = np.empty(n, np.int64)
    place = before + np.arange(len(rest))
    taken = np.zeros(n, bool)
    taken[place] = True
    out[place], out[~taken] = rest, sampled
    return out


def _joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One number for every pair, in the order of the pairs."""
    bits = int(second.max()).bit_length()
    if int(first.max()).bit_length() + bits > 63:
        first = np.unique(first, return_inverse=True)[1].reshape(-1)
    return first << bits | second


def repeated_starts(data: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of the given positions start a string of ``length`` bytes that another of them starts too."""
    text = np.frombuffer(data, np.uint8)
    wanted = np.zeros(len(text), bool)
    wanted[starts] = True
    order = suffix_array(text)
    order = order[wanted[order]]
    same = np.arange(len(order) - 1)
    words = np.ndarray(max(len(text) - 7, 0), "<u8", data, strides=(1,))  # eight bytes from every position
    for at in range(0, length, 8):  # neighbours that still agree, eight bytes at a time
        at = min(at, length - 8)
        same = same[words[order[same] + at] == words[order[same + 1] + at]]
    repeated = np.zeros(len(text), bool)
    repeated[order[same]] = repeated[order[same + 1]] = True
    return repeated[starts]


def anchored_runs(texts: list[bytes], length: int) -> Iterator[tuple[int, int, int, int]]:
    """(text, first start, number of starts, anchor hash) of neighbouring strings that share their anchor."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    width, n = length - ANCHOR + 1, len(data) - length + 1
    if n <= 0:
        return
    # Hash of every piece: a polynomial of its bytes, shifted to a common power.
    up, down = powers(0xD1342543DE82EF95, len(data) + 1), powers(pow(0xD1342543DE82EF95, -1, 1 << 64), len(data) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * up[:-1], dtype=np.uint64)))
    pieces = scramble((sums[ANCHOR:] - sums[:-ANCHOR]) * down[: len(data) - ANCHOR + 1])
    keys = pieces >> np.uint64(24) << np.uint64(24) | np.arange(len(pieces), dtype=np.uint64)
    padded = np.concatenate((keys, np.full(-len(keys) % width + width, ~np.uint64(0)))).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(behind[:n], ahead[width - 1 : width - 1 + n]) & np.uint64((1 << 24) - 1)).astype(np.int64)
    text = np.searchsorted(ends, np.arange(n), "right")
    whole = np.arange(n) + length <= ends[np.minimum(text, len(ends) - 1)]
    change = np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | (whole[1:] != whole[:-1]), [True]))
    edges = np.flatnonzero(change)
    first, count = edges[:-1], np.diff(edges)
    kept = whole[first]
    first, count = first[kept], count[kept]
    offset = first - np.concatenate(([0], ends))[text[first]]
    yield from zip(text[first].tolist(), offset.tolist(), count.tolist(), pieces[anchor[first]].view(np.int64).tolist())


def _slices(data: bytes) -> list[bytes]:
    """A long text in overlapping parts, so that positions fit an anchor's key."""
    step = 4_000_000
    return [data[at : at + step + LENGTH - 1] for at in range(0, max(len(data), 1), step)]


def remove_repeated_strings(documents: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove all bytes covered by a string of 200 bytes that starts anywhere else too, also in the same text.

    Texts are UTF-8 bytes (null: empty); strings never cross texts and are
    judged on the input. Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (removed runs) and ``kept`` (the remaining bytes) for every row. Rows
    without an id and rows that share one are documents like any other.
    """
    docs = documents.select(
        F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("data")
    ).withColumn("row", F.xxhash64(F.coalesce("doc_id", F.lit(-1)), "data"))

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [(i, k * 4_000_000, part) for i, data in enumerate(batch["data"]) for k, part in enumerate(_slices(bytes(data)))]
            for first, block in blocks_of_bytes([p for _, _, p in parts]):
                rows = []
                for t, start, count, anchor in anchored_runs(block, LENGTH):
                    own = block[t][start : start + count + LENGTH - 1]
                    rows.append((parts[first + t][0], parts[first + t][1] + start, count, anchor, xxhash.xxh3_64_intdigest(own) - (1 << 63)))
                found = pd.DataFrame(rows, columns=["i", "start", "count", "anchor", "context"])
                found["row"] = batch["row"].to_numpy()[found.pop("i").to_numpy(np.int64)]
                yield found[["row", "start", "count", "anchor", "context"]].astype({"start": np.int64, "count": np.int32})

    runs = materialize(docs.select("row", "data").mapInPandas(anchors, "row long, start long, count int, anchor long, context long"), "anchored-runs")
    again = materialize(runs.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "repeated-anchors")
    # Stored before grouping, so that a join with very frequent anchors can be split over tasks.
    shared = materialize(runs.join(again, "anchor"), "shared-anchors")
    contexts = materialize(
        shared.groupBy("anchor", "context").agg(
            F.count("*").alias("n"), F.min(F.struct("row", "start", "count")).alias("one")
        ), "contexts",
    )
    # Equal surroundings: every string in them repeats. The others are sorted.
    variants = materialize(
        contexts.groupBy("anchor").agg(F.count("*").alias("variants"), F.min("n").alias("fewest")).where("variants > 1 and fewest = 1").select("anchor", "variants"),
        "varied-anchors",
    )
    open_ = contexts.join(variants, "anchor").select("anchor", "n", "one.*", (F.col("variants") > COMMON).alias("common"))
    wanted = open_.groupBy("row").agg(F.collect_list(F.struct("anchor", "start", "count", "n", "common")).alias("runs"))

    run = docs.join(wanted, "row").select("row", "data", F.explode("runs").alias("run"))
    own = F.substring("data", (F.col("run.start") + 1).cast("int"), F.col("run.count") + LENGTH - 1)
    texts = materialize(run.select("row", "run.*", own.alias("bytes")), "surroundings")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            last = rows["anchor"] == rows["anchor"].iloc[-1]  # may go on in the next batch
            held, rows = rows[last], rows[~last]
            # Whole anchors go together, up to the wanted size.
            place = rows["bytes"].map(len).cumsum().groupby(rows["anchor"]).transform("min") // _SORTED_BYTES
            for _, part in rows.groupby(place):
                yield _repeated_runs(part)
        if held is not None:
            yield _repeated_runs(held)

    found = "row long, start long, count int"
    sorted_ = texts.where("not common").repartition("anchor").sortWithinPartitions("anchor").mapInPandas(compare, found)
    spans = (
        shared.join(contexts.where("n > 1").select("anchor", "context"), ["anchor", "context"]).select("row", "start", "count")
        .unionByName(sorted_)
        .unionByName(_counted(texts.where("common")))
        .groupBy("row").agg(F.collect_list(F.struct("start", "count")).alias("spans"))
    )

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def remove(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for data, own in zip(texts, spans):
            kept, at, removed = [], 0, 0
            for start, end in merged([(s["start"], s["start"] + s["count"] + LENGTH - 1) for s in (own if own is not None else ())]):
                kept.append(data[at:start])
                at, removed = end, removed + 1
            left = b"".join([*kept, data[at:]])
            rows.append((len(data), len(data) - len(left), removed, left))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    return docs.join(spans, "row", "left").select("doc_id", remove("data", "spans").alias("cut")).select("doc_id", "cut.*")


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and adjacent spans as one, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def blocks_of_bytes(parts: list[bytes], limit: int = 1_000_000) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive parts in blocks of about ``limit`` bytes, with each block's first index."""
    first, size = 0, 0
    for i, part in enumerate(parts):
        size += len(part)
        if size >= limit or i + 1 == len(parts):
            yield first, parts[first : i + 1]
            first, size = i + 1, 0


def _repeated_runs(rows: pd.DataFrame) -> pd.DataFrame:
    """Starts of repeated strings, as runs, among the surroundings that occur once themselves."""
    offsets = np.concatenate(([0], np.cumsum(rows["bytes"].map(len).to_numpy(np.int64))))[:-1]
    counts = rows["count"].to_numpy(np.int64)
    owner = np.repeat(np.arange(len(rows)), counts)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    hit = repeated_starts(b"".join(rows["bytes"]), offsets[owner] + within, LENGTH) if len(rows) else np.zeros(0, bool)
    hit &= rows["n"].to_numpy()[owner] == 1 if len(rows) else True
    owner, within = owner[hit], within[hit]
    edge = np.flatnonzero(np.concatenate(([True], (owner[1:] != owner[:-1]) | (within[1:] != within[:-1] + 1)))) if len(owner) else np.zeros(0, int)
    size = np.diff(np.concatenate((edge, [len(owner)])))
    return pd.DataFrame({
        "row": rows["row"].to_numpy(np.int64)[owner[edge]], "start": rows["start"].to_numpy(np.int64)[owner[edge]] + within[edge], "count": size.astype(np.int32),
    })


def _counted(texts: DataFrame) -> DataFrame:
    """Repeated strings around common anchors: every string's hash is counted over the whole corpus."""

    def strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                hashes = [hashlib.blake2b(r.bytes[i : i + LENGTH], digest_size=16).digest() for i in range(r.count_)]
                yield pd.DataFrame({"row": r.row, "start": range(r.start, r.start + r.count_), "n": r.n, "string": hashes})

    each = materialize(
        texts.withColumnRenamed("count", "count_").mapInPandas(strings, "row long, start long, n long, string binary"), "common-strings"
    )
    repeated = materialize(each.groupBy("string").agg(F.sum("n").alias("total")).where("total > 1").select("string"), "repeated-strings")
    return each.join(repeated, "string").select("row", "start", F.lit(1).alias("count"))
