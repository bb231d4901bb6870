"""Link near-duplicate embeddings within a label by cosine, comparing PCA-ordered dimensions tile by tile.

Vectors are rotated onto their principal axes, so that a few leading dimensions
carry most of a product and the norms of what follows bound the rest. The first
axis alone already separates most vectors: two of them can only be close if
their angles to it are. They are cut into cells by that angle, cells into tiles,
and only tiles of the same or the next cell are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemart.operators.components import connected_components
from storemart.session import materialize

TILE = 2048  # vectors in a tile, about
_STEP = 16  # dimensions added before the next bound
_SLACK = 1e-9  # for rounding in the bounds


def principal_axes(vectors: DataFrame, size: int) -> np.ndarray:
    """Orthogonal axes (columns) of unit vectors in ``unit``, those with the largest products first."""

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            x = np.frombuffer(b"".join(batch["unit"]), np.float64).reshape(-1, size)
            total += x.T @ x
        yield pd.DataFrame({"cell": range(size * size), "sum": total.ravel()})

    cells = vectors.select("unit").mapInPandas(products, "cell int, sum double").groupBy("cell").agg(F.sum("sum").alias("sum")).collect()
    total = np.zeros(size * size)
    for row in cells:
        total[row["cell"]] = row["sum"]
    return np.linalg.eigh(total.reshape(size, size))[1][:, ::-1].copy()


def close_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """Which rows of ``a`` and ``b`` (unit vectors on their principal axes) have a cosine of at least ``threshold``.

    Leading dimensions are summed first; the norms of the remaining ones bound
    what they can add, and pairs that can't reach the threshold are given up.
    """
    size = a.shape[1]
    cosine = a[:, :_STEP] @ b[:, :_STEP].T
    for done in range(_STEP, size, _STEP):
        rest = np.outer(np.linalg.norm(a[:, done:], axis=1), np.linalg.norm(b[:, done:], axis=1))
        i, j = np.nonzero(cosine + rest >= threshold - _SLACK)
        if len(i) * 16 < cosine.size:  # few are left: finish them one by one
            close = np.zeros(cosine.shape, bool)
            for at in range(0, len(i), 100_000):
                p, q = i[at : at + 100_000], j[at : at + 100_000]
                close[p, q] = np.einsum("ij,ij->i", a[p], b[q]) >= threshold
            return close
        cosine += a[:, done : done + _STEP] @ b[:, done : done + _STEP].T
    return cosine >= threshold


def spanning_roots(close: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every row and column of a bipartite link matrix the first row of its component (-1: no link)."""
    rows, columns = np.full(close.shape[0], -1), np.full(close.shape[1], -1)
    for root in np.flatnonzero(close.any(axis=1)):
        if rows[root] >= 0:
            continue
        rows[root], front = root, np.array([root])
        while len(front):
            reached = np.flatnonzero(close[front].any(axis=0) & (columns < 0))
            columns[reached] = root
            front = np.flatnonzero(close[:, reached].any(axis=1) & (rows < 0))
            rows[front] = root
    return rows, columns


def component_roots(close: np.ndarray) -> np.ndarray:
    """For every row of a symmetric link matrix the first row of its component (-1: no link)."""
    roots = np.full(len(close), -1)
    for root in np.flatnonzero(close.any(axis=1)):
        front = np.array([root]) if roots[root] < 0 else np.array([], int)
        while len(front):
            roots[front] = root
            front = np.flatnonzero(close[front].any(axis=0) & (roots < 0))
    return roots


def near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = 0.93, id_column: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """Links of every vector to others of its label: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    ``n_links`` counts the other rows with a cosine of at least ``threshold``,
    ``component_id`` is the smallest id reachable by links, and ``kept`` marks the
    rows with that id. Rows with a null label, or a vector that is null, empty,
    zero or has null or non-finite components, link with nothing; so do vectors
    of different lengths. Equal vectors are compared once. Rows without an id
    count as links of others and belong to their component. An empty table
    gives no rows.
    """
    rows = embeddings.select(
        F.col(id_column).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"), F.col(label).cast("string").alias("label")
    )

    @F.pandas_udf("binary")
    def unit(vectors: pd.Series) -> pd.Series:
        out = []
        for v in vectors:
            x = np.asarray(v if v is not None else [], np.float64)
            top = np.abs(x).max(initial=0)
            x = x / top if 0 < top < np.inf else x[:0]
            out.append((x / np.linalg.norm(x)).tobytes() if len(x) and np.isfinite(x).all() else None)
        return pd.Series(out, dtype=object)

    prepared = materialize(
        rows.select("vec_id", "label", unit(F.when(F.col("label").isNotNull(), F.col("vector"))).alias("unit")), "vectors"
    )
    distinct = materialize(
        prepared.where("unit is not null").groupBy("label", "unit").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")).where("node is not null"),
        "distinct-vectors",
    )
    found = None
    for (length,) in sorted(distinct.select(F.length("unit")).distinct().collect()):
        part = _compare(distinct.where(F.length("unit") == length), length // 8, threshold)
        found = part if found is None else found.unionByName(part)
    if found is None:
        return prepared.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = materialize(found, "vector-links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    classes = materialize(
        distinct.join(links, "node", "left").join(components, "node", "left").select(
            "label", "unit",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"),
        ),
        "vector-classes",
    )
    return prepared.join(classes, ["label", "unit"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(False)).alias("kept"),
    )


def _compare(distinct: DataFrame, size: int, threshold: float) -> DataFrame:
    """Number of linked copies (``links``) and a component's ``root`` for every node of each compared pair of tiles."""
    axes = principal_axes(distinct, size)
    width = acos(threshold) + _SLACK

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            turned = np.frombuffer(b"".join(batch["unit"]), np.float64).reshape(-1, size) @ axes
            cell = np.arccos(np.clip(turned[:, 0], -1, 1)) // width
            yield batch[["label", "node", "copies"]].assign(cell=cell.astype(np.int32), turned=[t.tobytes() for t in turned])

    placed = materialize(distinct.mapInPandas(place, "label string, node long, copies long, cell int, turned binary"), "placed-vectors")
    tiles = materialize(
        placed.groupBy("label", "cell").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles")), "vector-tiles"
    )
    shifted = lambda by, name: tiles.select("label", (F.col("cell") + by).alias("cell"), F.col("tiles").alias(name))
    around = materialize(
        tiles.join(shifted(1, "before"), ["label", "cell"], "left").join(shifted(-1, "after"), ["label", "cell"], "left"), "vector-tile-counts"
    )
    # A tile meets the tiles of its own cell, and as the right side those of the
    # cell before, as the left side those of the cell after.
    own = "transform(sequence(0, tiles - 1), t -> struct(cell as first, 0 as step, least(t, tile) as one, greatest(t, tile) as two, t < tile as right))"
    after = "transform(if(after is null, array(), sequence(0, after - 1)), t -> struct(cell as first, 1 as step, tile as one, t as two, false as right))"
    before = "transform(if(before is null, array(), sequence(0, before - 1)), t -> struct(cell - 1 as first, 1 as step, t as one, tile as two, true as right))"
    pairs = (
        placed.join(around, ["label", "cell"])
        .withColumn("tile", F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int"))
        .select("label", "node", "copies", "turned", F.explode(F.expr(f"concat({own}, {after}, {before})")).alias("pair"))
        .select("label", "node", "copies", "turned", "pair.*")
    )

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        itself = pdf["step"].iloc[0] == 0 and pdf["one"].iloc[0] == pdf["two"].iloc[0]
        left, right = (pdf, pdf) if itself else (pdf[~pdf["right"]], pdf[pdf["right"]])
        a, b = (np.frombuffer(b"".join(s["turned"]), np.float64).reshape(-1, size) for s in (left, right))
        close = close_pairs(a, b, threshold)
        if itself:
            np.fill_diagonal(close, False)
        if itself:
            sides = [(left, close, component_roots(close), right)]
        else:
            roots = spanning_roots(close)
            sides = [(left, close, roots[0], right), (right, close.T, roots[1], left)]
        nodes = left["node"].to_numpy()
        out = []
        for side, matrix, root, other in sides:
            linked = root >= 0
            out.append(pd.DataFrame({
                "node": side["node"].to_numpy()[linked], "links": (matrix @ other["copies"].to_numpy())[linked], "root": nodes[root[linked]],
            }))
        return pd.concat(out)

    return pairs.groupBy("label", "first", "step", "one", "two").applyInPandas(compare, "node long, links long, root long")
