"""Connected components of a large graph by repeated random contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemart.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (long columns ``a``, ``b``) with the smallest node it can reach.

    Each step maps every node to the neighbour (or itself) that comes first in
    a fresh random order and contracts the edges, which shrinks any graph, long
    chains included, by a constant factor. The steps' maps are then composed.
    All state lives in tables in the shared folder; nothing is collected.
    Self-links and repeated edges are ignored, rows with a null end too; no
    edges give no rows. Returns ``node``, ``component``.
    """
    live = materialize(
        edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges"
    )
    maps: list[DataFrame] = []
    while not live.isEmpty():
        order = F.lit(len(maps))
        ranked = lambda name: F.struct(F.xxhash64(F.col(name), order).alias("rank"), F.col(name).alias("node"))
        both = live.unionByName(live.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min(ranked("b")).alias("best"))
        step = materialize(
            first.select(F.col("a").alias("node"), F.least(ranked("a"), "best").getField("node").alias("target")),
            "contraction",
        )
        maps.append(step)
        live = materialize(
            live.join(step.select(F.col("node").alias("a"), F.col("target").alias("a2")), "a")
            .join(step.select(F.col("node").alias("b"), F.col("target").alias("b2")), "b")
            .where("a2 != b2")
            .select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b"))
            .distinct(),
            "edges",
        )
    if not maps:
        return live.select(F.col("a").alias("node"), F.col("b").alias("component"))
    labels = maps.pop()
    while maps:
        later = labels.select(F.col("node").alias("target"), F.col("target").alias("last"))
        labels = materialize(
            maps.pop().join(later, "target", "left").select("node", F.coalesce("last", "target").alias("target")), "labels"
        )
    smallest = materialize(labels.groupBy("target").agg(F.min("node").alias("component")), "components")
    return labels.join(smallest, "target").select("node", "component")
