"""SimHash fingerprints of documents, and near-duplicate groups by generalised pigeonhole search.

Fingerprints within a few differing bits of each other are found by cutting
the 64 bits into parts. If the parts' thresholds add up to the distance minus
the number of parts plus one, any two close fingerprints are close enough in at
least one part, so it is enough to look up nearby values part by part and to
verify what is found (Qin et al., "GPH: Similarity Search in Hamming Space").
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemart.operators.components import connected_components
from storemart.session import materialize

BITS = 64
HASH_SEED = 42

# A part value shared by more distinct fingerprints than this is searched
# through one-bit neighbours, whose groups are small, and not pair by pair.
CROWDED = 64


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Majority bits of the XXH64 hashes of a text's word shingles, as a signed 64-bit number; 0 without words."""
    # bytes.lower and bytes.split know ASCII only: A-Z, and space with \t to \r.
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(HASH_SEED)), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 4096):
        block = hashes[i : i + 4096].astype(">u8").view(np.uint8)
        ones += np.unpackbits(block).reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def with_fingerprints(documents: DataFrame, shingle_words: int, text: str = "text", to: str = "fingerprint") -> DataFrame:
    """Add a long column ``to`` with each text's fingerprint (null and blank texts: 0)."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return documents.withColumn(to, fingerprints(F.col(text)))


def _bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how many of them have bits i and j both set (64 x 64)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        together, rows = np.zeros((BITS, BITS)), 0
        for batch in batches:
            bits = np.unpackbits(batch["fp"].to_numpy(np.int64).astype(">i8").view(np.uint8)).reshape(-1, BITS)
            together += bits.T.astype(np.float64) @ bits
            rows += len(bits)
        yield pd.DataFrame({"cell": range(-1, BITS * BITS), "n": [rows, *together.astype(np.int64).ravel()]})

    found = prints.select("fp").mapInPandas(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    cells = np.zeros(BITS * BITS + 1)
    for row in found:
        cells[row["cell"] + 1] = row["n"]
    return int(cells[0]), cells[1:].reshape(BITS, BITS)


def group_bits(rows: int, together: np.ndarray, parts: int) -> list[list[int]]:
    """Cut the bits into equal parts so that correlated bits share a part (greedily, strongest first)."""
    share = np.diag(together) / max(rows, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    tied = np.abs((together / max(rows, 1) - np.outer(share, share)) / np.outer(spread, spread))
    np.fill_diagonal(tied, 0)
    free, out = list(range(BITS)), []
    for k in range(parts):
        size = len(free) // (parts - k)
        part = [max(free, key=lambda b: (tied[b, free].sum(), -b))]
        free.remove(part[0])
        while len(part) < size:
            part.append(max(free, key=lambda b: (tied[b, part].sum(), -b)))
            free.remove(part[-1])
        out.append(sorted(part))
    return out


def allocate_thresholds(costs: list[list[float]], total: int) -> list[int]:
    """Thresholds (-1: part unused) that add up to ``total`` at the least cost; costs[part][threshold + 1]."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in costs:
        reached: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for threshold, extra in enumerate(part, start=-1):
                option = (cost + extra, [*chosen, threshold])
                if option < reached.get(spent + threshold, (float("inf"), [])):
                    reached[spent + threshold] = option
        best = reached
    return best[total][1]


def _estimated_costs(rows: int, together: np.ndarray, part: list[int], equal_pairs: float, distance: int) -> list[float]:
    """Expected lookups plus candidates of one part for the thresholds -1 .. ``distance``."""
    share = np.diag(together)[part] / max(rows, 1)
    differ = 2 * share * (1 - share)
    odds = np.zeros(distance + 1)  # weight of pairs with so many differing bits, relative to equal ones
    odds[0] = 1
    for d in differ / np.maximum(1 - differ, 1e-9):
        odds[1:] += odds[:-1] * d
    lookups = np.cumsum([len(list(combinations(part, t))) for t in range(distance + 1)])
    return [0.0, *(rows * lookups + equal_pairs * np.cumsum(odds))]


def _part_value(fp: str, part: list[int]):
    mask = sum(1 << (BITS - 1 - b) for b in part)
    return F.col(fp).bitwiseAND(F.lit(_signed(mask)))


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >= 1 << (BITS - 1) else x


def near_pairs(prints: DataFrame, distance: int, parts: int = 2) -> DataFrame:
    """Links between fingerprints with at most ``distance`` differing bits.

    ``prints`` has one row per distinct fingerprint: ``fp`` and ``node``, both
    long. Returns links ``a``, ``b`` between nodes. Every close pair is linked
    directly, or, inside crowded part values and for a distance of 2, through
    a third fingerprint of the result, so components are exact.
    """
    if distance != 2 and distance != 1:
        raise ValueError("near_pairs links fingerprints at a distance of 1 or 2 bits")
    rows, together = _bit_statistics(prints)
    groups = group_bits(rows, together, parts)
    index = materialize(
        prints.select(
            "node", "fp",
            F.explode(F.array(*[F.struct(F.lit(i).alias("part"), _part_value("fp", g).alias("value")) for i, g in enumerate(groups)])).alias("at"),
        ).select("node", "fp", "at.part", "at.value"),
        "fingerprint-parts",
    )
    sizes = materialize(index.groupBy("part", "value").agg(F.count("*").alias("size")), "part-sizes")
    squares = {r["part"]: float(r["pairs"]) for r in sizes.groupBy("part").agg(F.sum(F.col("size") * F.col("size")).alias("pairs")).collect()}
    costs = [_estimated_costs(rows, together, g, squares.get(i, 0.0), distance) for i, g in enumerate(groups)]
    thresholds = allocate_thresholds(costs, distance - parts + 1)

    flips = F.create_map(*[
        x
        for i, (g, t) in enumerate(zip(groups, thresholds))
        for x in (F.lit(i), F.array(*[
            F.lit(_signed(sum(1 << (BITS - 1 - b) for b in chosen))) for k in range(t + 1) for chosen in combinations(g, k)
        ]).cast("array<bigint>"))
    ])
    probes = index.select("node", "fp", "part", F.explode(flips[F.col("part")]).alias("flip"), "value").select(
        F.col("node").alias("a"), F.col("fp").alias("fp_a"), "part", F.col("value").bitwiseXOR(F.col("flip")).alias("value")
    )
    crowded = sizes.where(F.col("size") > CROWDED).select("part", "value")
    quiet = index.join(crowded, ["part", "value"], "left_anti")
    # Both sides hold many rows per fingerprint, which the sizes of the stored tables don't show: never broadcast one.
    direct = (
        probes.join(quiet.select(F.col("node").alias("b"), F.col("fp").alias("fp_b"), "part", "value").hint("merge"), ["part", "value"])
        .where((F.col("a") != F.col("b")) & (F.bit_count(F.col("fp_a").bitwiseXOR(F.col("fp_b"))) <= distance))
        .select("a", "b")
    )
    members = probes.join(crowded, ["part", "value"], "left_semi").select(F.col("a").alias("node"), F.col("fp_a").alias("fp")).distinct()
    return direct.unionByName(_links_by_neighbours(members, distance))


def _links_by_neighbours(members: DataFrame, distance: int) -> DataFrame:
    """Links through shared one-bit neighbours: two fingerprints share one exactly if they differ in at most two bits.

    At most 65 fingerprints exist around any value, so every group is small.
    For a distance of 1 only values that are fingerprints themselves link.
    """
    flips = F.array(F.lit(0).cast("long"), *[F.lit(_signed(1 << b)) for b in range(BITS)])
    around = members.select("node", F.explode(flips).alias("flip"), "fp").select(
        "node", F.col("fp").bitwiseXOR(F.col("flip")).alias("centre"), (F.col("flip") == 0).alias("own")
    )
    grouped = around.groupBy("centre").agg(
        F.min("node").alias("a"), F.max(F.when(F.col("own"), F.col("node"))).alias("own"), F.collect_list("node").alias("nodes")
    )
    if distance == 1:
        grouped = grouped.where("own is not null").withColumn("a", F.col("own"))
    return grouped.where(F.size("nodes") > 1).select("a", F.explode("nodes").alias("b")).where("a != b")


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, distance: int = 2, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Near-duplicate class of every document: ``doc_id``, ``fingerprint`` (long) and ``component_id``.

    ``component_id`` is the smallest id reachable over links between
    fingerprints with at most ``distance`` differing bits. Texts without words,
    null ones included, share fingerprint 0 and link like any other. Rows
    without an id come back with the class of their fingerprint. Repeated rows
    stay repeated. An empty table gives no rows.
    """
    prints = materialize(
        with_fingerprints(documents.select(F.col(id_column).alias("doc_id"), F.col(text).alias("text")), shingle_words)
        .select("doc_id", "fingerprint"),
        "fingerprints",
    )
    distinct = materialize(
        prints.groupBy(F.col("fingerprint").alias("fp")).agg(F.min("doc_id").alias("node")), "distinct-fingerprints"
    )
    linked = connected_components(near_pairs(distinct.where("node is not null"), distance))
    classes = materialize(
        distinct.join(linked, "node", "left").select(F.col("fp").alias("fingerprint"), F.coalesce("component", "node").alias("component_id")),
        "fingerprint-classes",
    )
    # A row per distinct text: as a broadcast it would grow with the documents and fill the driver.
    return prints.join(classes.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")
