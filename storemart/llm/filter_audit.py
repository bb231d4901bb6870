"""How filters interact: what each one removes in every order in which they could run.

Documents are counted by the set of filters that they fail, a mask. Such a mask
says at once in which step every order removes the document. So each mask stands
for a wide integer with one 64-bit field for every step of every order; sums of
these integers, weighted by the counts, hold all results of a part of the corpus.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELD_BYTES = 8  # no count of documents overflows a field

AUDIT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


@lru_cache(maxsize=8)
def wide_counters(filters: int) -> list[int]:
    """For every mask of failed filters, the integer with a 1 in the field of each (order, step) that removes it."""
    orders = list(permutations(range(filters)))
    counters = []
    for mask in range(1 << filters):
        fields = np.zeros((len(orders), filters), f"<u{FIELD_BYTES}")
        for i, order in enumerate(orders):
            step = next((s for s, f in enumerate(order) if mask >> f & 1), None)
            if step is not None:
                fields[i, step] = 1
        counters.append(int.from_bytes(fields.tobytes(), "little"))
    return counters


def unpack(total: int, filters: int) -> np.ndarray:
    """The fields of a sum of wide counters: one row for each order, one column for each step."""
    fields = len(list(permutations(range(filters)))) * filters
    return np.frombuffer(total.to_bytes(fields * FIELD_BYTES, "little"), f"<u{FIELD_BYTES}").reshape(-1, filters).astype(np.int64)


def filter_interactions(rows: DataFrame, filters: dict[str, str], part: str = "part", good: str = "good", toxic: str = "toxic") -> DataFrame:
    """What each filter removes in every order, for every part of the rows.

    ``filters`` maps one-letter names to boolean columns that are true where a
    row fails the filter (null: it passes); ``good`` and ``toxic`` are boolean
    columns too. Returns for every ``part`` (null: the empty string), every
    ``filter_order`` and ``step`` the rows ``kept`` after the step, ``removed``
    by it, ``redundant`` (they fail the filter but went earlier),
    ``unique_fails`` (they fail no other filter), ``good_lost`` and
    ``toxic_lost`` among the removed, and ``shapley``, the filter's removed rows
    summed over all orders. No rows give no parts.
    """
    if not 1 <= len(filters) <= 6 or any(len(name) != 1 for name in filters):
        raise ValueError("expected one to six filters with names of one letter")
    names = "".join(filters)
    n = len(names)
    mask = sum((F.when(F.col(column), 1 << i).otherwise(0) for i, column in enumerate(filters.values())), F.lit(0))
    flag = lambda name: F.coalesce(F.col(name), F.lit(False))
    # At most 4 rows for every mask and part are left, however many documents a part has.
    counted = rows.groupBy(
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), mask.alias("mask"), flag(good).alias("good"), flag(toxic).alias("toxic")
    ).agg(F.count("*").alias("n"))

    def audit(pdf: pd.DataFrame) -> pd.DataFrame:
        counters = wide_counters(n)

        def total(chosen: pd.DataFrame) -> np.ndarray:
            return unpack(sum(int(k) * counters[m] for k, m in zip(chosen["n"], chosen["mask"])), n)

        removed = total(pdf)
        orders = np.array(list(permutations(range(n))))
        by_filter = lambda values: np.array([values[orders == f].sum() for f in range(n)])
        failing = np.array([removed[orders[:, 0] == f, 0][0] for f in range(n)])  # the first filter removes all that fail it
        alone = np.array([removed[orders[:, -1] == f, -1][0] for f in range(n)])  # the last one those that fail no other
        return pd.DataFrame({
            "part": pdf["part"].iloc[0],
            "filter_order": np.repeat(["".join(names[f] for f in order) for order in orders], n),
            "step": np.tile(np.arange(1, n + 1), len(orders)),
            "kept": (pdf["n"].sum() - removed.cumsum(axis=1)).ravel(),
            "removed": removed.ravel(),
            "redundant": (failing[orders] - removed).ravel(),
            "unique_fails": alone[orders].ravel(),
            "good_lost": total(pdf[pdf["good"]]).ravel(),
            "toxic_lost": total(pdf[pdf["toxic"]]).ravel(),
            "shapley": by_filter(removed)[orders].ravel(),
        })

    return counted.groupBy("part").applyInPandas(audit, AUDIT)


_BLANKS = "[\\x20\\x09-\\x0D]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_failures(text: Column) -> dict[str, Column]:
    """Which simple rules a text fails (null texts count as empty).

    ``short``: under 50 words; ``repetitive``: under 65 % of the words differ;
    ``shouting``: over 5 % of the characters are A-Z; ``symbols``: it holds one of
    ``#$%&*|``. Words lie between blanks, and case counts.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, _BLANKS), "")
    capitals = F.length(text) - F.length(F.translate(text, _CAPITALS, ""))
    return {
        "short": F.size(words) < 50,
        "repetitive": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "shouting": 100 * capitals.cast("long") > 5 * F.length(text).cast("long"),
        "symbols": text.rlike("[#$%&*|]"),
    }


def with_failures(documents: DataFrame, id_column: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """``doc_id``, ``part`` and the failed rules of every document, ``copied`` among them.

    A document is ``copied`` if one with a smaller id has the same text; null
    texts count as empty. Documents without an id are no copies and have none.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rated = documents.select(
        F.col(id_column).alias("doc_id"), F.col(part).alias("part"), F.unhex(F.sha2(body, 256)).alias("_digest"),
        *[rule.alias(name) for name, rule in text_failures(F.col(text)).items()],
    )
    first = (
        documents.select(F.col(id_column).alias("_id"), F.unhex(F.sha2(body, 256)).alias("_digest"))
        .groupBy("_digest").agg(F.min("_id").alias("_first"), F.max("_id").alias("_last")).where("_first < _last").drop("_last")
    )
    copied = F.coalesce(F.col("doc_id") > F.col("_first"), F.lit(False))
    return rated.join(first, "_digest", "left").withColumn("copied", copied).drop("_digest", "_first")
