"""Distributed ranking helpers: top-k with ties and exact order statistics."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SALT_BUCKETS = 32

# Value ranges that exact order statistics are counted in, for any cluster size.
VALUE_RANGES = 256


def top_k_with_ties(
    df: DataFrame, group_cols: list[str], order_col: str, k: int, spread_col: str, buckets: int = SALT_BUCKETS
) -> DataFrame:
    """Rows whose rank (1 + rows of the group with a strictly greater ``order_col``) is at most ``k``.

    A group is first split into ``buckets`` sub-groups by a hash of
    ``spread_col``; each keeps only its local top ``k`` (rank within a subset
    never exceeds the global rank, so no winner is lost). The final rank is
    taken among those few candidates, which is exact: every row that beats a
    winner is itself a candidate. No group is ever sorted whole in one task.
    """
    bucket = F.pmod(F.xxhash64(F.col(spread_col)), F.lit(buckets))
    local = Window.partitionBy(*group_cols, "_b").orderBy(F.col(order_col).desc())
    candidates = (
        df.withColumn("_b", bucket)
        .withColumn("_local", F.rank().over(local))
        .where(F.col("_local") <= k)
        .drop("_b", "_local")
    )
    final = Window.partitionBy(*group_cols).orderBy(F.col(order_col).desc())
    return candidates.withColumn("rank", F.rank().over(final).cast("int")).where(F.col("rank") <= k)


def rank_positions(n: int, fractions: list[float]) -> list[int]:
    """The 1-based positions ceil(f * n) of the requested fractions."""
    return [max(1, math.ceil(f * n - 1e-9)) for f in fractions]


def _bucket_of(metric_col: str, value_col: str, bounds: dict) -> Column:
    """Index of the value range a row falls in, from literal upper bounds per metric."""
    expr = None
    for metric, ups in bounds.items():
        below = F.filter(F.array(*map(F.lit, ups)), lambda up: up < F.col(value_col))
        per_metric = F.when(F.col(value_col).isNull(), F.lit(len(ups))).otherwise(F.size(below))
        cond = F.col(metric_col) == F.lit(metric)
        expr = F.when(cond, per_metric) if expr is None else expr.when(cond, per_metric)
    return expr


def kth_smallest(
    df: DataFrame,
    metric_col: str,
    value_col: str,
    positions: dict[str, list[int]] | None = None,
    fractions: list[float] | None = None,
) -> dict:
    """Exact k-th smallest values of several metrics at once.

    ``df`` holds (metric, value) rows. Values are counted per distinct value
    and cut into contiguous value ranges by approximate quantiles (a few
    literal bounds per metric, so every evaluation assigns a row to the same
    range). A running count inside each range plus the counts of all
    earlier ranges of the metric gives every distinct value its position;
    the answer for position k is the least value whose running count reaches
    k. No range holds more than a share of the distinct values, and only the
    requested values reach the driver.

    Give either ``positions`` (metric -> 1-based positions) or ``fractions``
    (positions ceil(f * n) of every metric, n being its row count, which is
    then taken in the same pass as the range bounds).
    """
    counts = df.groupBy(metric_col, value_col).agg(F.count(F.lit(1)).alias("_n"))
    cuts = [i / VALUE_RANGES for i in range(1, VALUE_RANGES)]
    bounds = {}
    sizes = {}
    summary = counts.groupBy(metric_col).agg(
        F.percentile_approx(value_col, cuts, 10_000).alias("b"), F.sum("_n").alias("n")
    )
    for r in summary.collect():
        bounds[r[metric_col]] = sorted(set(r["b"]))
        sizes[r[metric_col]] = int(r["n"])
    if positions is None:
        positions = {m: rank_positions(n, fractions or []) for m, n in sizes.items()}
    if not positions:
        return {}
    bucket = _bucket_of(metric_col, value_col, bounds) if bounds else F.lit(0)
    ranged = counts.withColumn("_p", bucket)
    part_totals = ranged.groupBy(metric_col, "_p").agg(F.sum("_n").alias("_pn"))
    before = Window.partitionBy(metric_col).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_totals.select(
        metric_col, "_p", F.coalesce(F.sum("_pn").over(before), F.lit(0)).alias("_offset")
    )
    within = Window.partitionBy(metric_col, "_p").orderBy(value_col).rowsBetween(Window.unboundedPreceding, 0)
    cum = ranged.join(F.broadcast(offsets), [metric_col, "_p"]).withColumn(
        "_cum", F.col("_offset") + F.sum("_n").over(within)
    )
    aggs: list[Column] = []
    names = []
    for metric, ks in positions.items():
        for i, k in enumerate(ks):
            name = f"{metric}__{i}"
            names.append((metric, i, name))
            aggs.append(F.min(F.when((F.col(metric_col) == metric) & (F.col("_cum") >= k), F.col(value_col))).alias(name))
    row = cum.agg(*aggs).first()
    out: dict[str, list] = {m: [None] * len(ks) for m, ks in positions.items()}
    for metric, i, name in names:
        out[metric][i] = row[name]
    return out
