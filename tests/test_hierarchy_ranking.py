"""Hierarchy walks, top-k with ties and order statistics against brute-force versions."""

import math
import random
from decimal import Decimal

from storemart.operators import hierarchy, ranking
from storemart.schema import SALES_TEAM_SCHEMA


def _team(spark, edges):
    rows = [(i, f"n{i}", None, m, "N", None, None, None) for i, m in edges]
    return spark.createDataFrame(rows, SALES_TEAM_SCHEMA)


def _walk(edges, start):
    manager = dict(edges)
    path, seen, at = [], {start}, start
    while True:
        nxt = manager[at]
        if nxt is None:
            return at, path, False, False
        if nxt not in manager:
            return at, path, True, False
        if nxt in seen:
            return at, path, False, True
        path.append(nxt)
        seen.add(nxt)
        at = nxt


def test_chains_and_rollup_match_brute_force(spark):
    # 1 is the head; 9 names a missing manager; 20 <-> 21 form a cycle.
    edges = [(1, None), (2, 1), (3, 1), (4, 2), (5, 4), (6, 4), (7, 3), (8, 99), (9, 8), (20, 21), (21, 20), (22, 21)]
    got = {r.id: (r.top_id, r.depth, r.broken, r.cyclic) for r in hierarchy.management_chain(_team(spark, edges)).collect()}
    for i, _ in edges:
        top, path, broken, cyclic = _walk(edges, i)
        assert got[i] == (top, len(path), broken, cyclic), i
    own = spark.createDataFrame([(i, Decimal(i)) for i, _ in edges if i != 7], "sales_person_id bigint, own_sales decimal(18,2)")
    roll = {r.id: r for r in hierarchy.manager_rollup(_team(spark, edges), own).collect()}
    for i, _ in edges:
        reports = {m for m, _ in edges if m != i and i in _walk(edges, m)[1]}
        assert roll[i].n_reports == len(reports), i
        expected = (0 if i == 7 else i) + sum(0 if m == 7 else m for m in reports)
        assert roll[i].team_sales == Decimal(expected), i


def test_top_k_with_ties_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = [(g, i, rnd.choice([1, 2, 2, 3, 5, 5, 5, 8])) for g in range(3) for i in range(60)]
    df = spark.createDataFrame(rows, "g int, item int, v int")
    got = {(r.g, r.item, r.rank) for r in ranking.top_k_with_ties(df, ["g"], "v", 4, "item", buckets=5).collect()}
    want = set()
    for g in range(3):
        vals = [v for gg, _, v in rows if gg == g]
        for gg, item, v in rows:
            if gg == g:
                rank = 1 + sum(1 for x in vals if x > v)
                if rank <= 4:
                    want.add((g, item, rank))
    assert got == want


def test_kth_smallest_matches_sorting(spark):
    rnd = random.Random(3)
    values = {"a": [rnd.randint(0, 50) for _ in range(301)], "b": [Decimal(rnd.randint(0, 10_000)) / 100 for _ in range(97)]}
    rows = [(m, Decimal(v)) for m, vs in values.items() for v in vs]
    df = spark.createDataFrame(rows, "metric string, value decimal(38,2)")
    positions = {m: [max(1, math.ceil(len(vs) / 3)), max(1, math.ceil(2 * len(vs) / 3)), len(vs)] for m, vs in values.items()}
    got = ranking.kth_smallest(df, "metric", "value", positions)
    for m, vs in values.items():
        ordered = sorted(Decimal(v) for v in vs)
        assert [Decimal(x) for x in got[m]] == [ordered[k - 1] for k in positions[m]]
