"""SimHash groups, components and embedding links against plain all-pairs versions on small inputs."""

import random

import numpy as np
import pandas as pd
import pytest
import xxhash

from storemart.llm import embedding_links, simhash
from storemart.llm.embedding_links import near_duplicate_vectors
from storemart.llm.simhash import allocate_thresholds, fingerprint, near_duplicate_groups, near_pairs
from storemart.operators.components import connected_components


def components(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def test_fingerprint_counts_bits_of_all_shingles():
    text = "The  cat\tsat on\nthe CAT É"
    words = ["the", "cat", "sat", "on", "the", "cat", "É"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(5)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 5)
    assert fingerprint(text, 3) % (1 << 64) == expected
    assert fingerprint("One word", 3) % (1 << 64) == xxhash.xxh64_intdigest(b"one word", 42)
    assert fingerprint(None, 3) == fingerprint(" \n", 3) == 0


def test_thresholds_are_the_cheapest_that_add_up():
    assert allocate_thresholds([[0, 5, 50], [0, 9, 20]], 1) == [0, 1]
    assert allocate_thresholds([[0, 5, 10], [0, 9, 90]], 1) == [1, 0]


@pytest.mark.parametrize("crowded", [1, 64])
@pytest.mark.parametrize("distance", [1, 2])
def test_near_pairs_give_the_components_of_all_pairs(spark, monkeypatch, crowded, distance):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(40)} | {0, (1 << 64) - 1}
    for _ in range(160):
        prints.add(rng.choice(sorted(prints)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    prints = sorted(prints)
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    links = near_pairs(spark.createDataFrame(rows, "node long, fp long"), distance)
    found = {r.node: r.component for r in connected_components(links).collect()}
    expected = components(
        range(len(prints)), [(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= distance]
    )
    assert {i: found.get(i, i) for i in range(len(prints))} == expected


def test_the_lookups_of_fingerprint_parts_are_not_broadcast(spark):
    prints = spark.createDataFrame([(i, i << 20) for i in range(100)], "node long, fp long")
    plan = near_pairs(prints, 2)._jdf.queryExecution().executedPlan().toString()
    lookups = [line for line in plan.splitlines() if "Join [part#" in line and "Inner" in line]
    assert lookups and all("SortMergeJoin" in line for line in lookups)


def test_groups_of_odd_documents(spark):
    text = " ".join(f"word{i}" for i in range(300))
    docs = spark.createDataFrame(
        [(7, text, "x"), (3, text.upper(), None), (9, None, "x"), (8, "", "x"), (5, "quite another text", "x"), (5, "quite another text", "x"), (None, text, "x")],
        "doc_id long, text string, component_id string",
    )
    rows = near_duplicate_groups(docs).collect()
    assert sorted((r.doc_id or -1, r.component_id) for r in rows) == [(-1, 3), (3, 3), (5, 5), (5, 5), (7, 3), (8, 8), (9, 8)]
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 300)] + [(1000, i) for i in range(1001, 1200)] + [(5, 5), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 301)} | {i: 1000 for i in range(1000, 1200)}


@pytest.mark.parametrize("tile", [8, 2048])
def test_vector_links_equal_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(embedding_links, "TILE", tile)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 40))
    vectors = [centres[i % 12] + rng.normal(scale=0.25, size=40) for i in range(150)]
    vectors += [vectors[0], vectors[0] * 3, -vectors[1]]
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 40, 1), (902, [float("nan")] * 40, 1), (903, [None] * 40, 1), (904, rows[0][1], None), (905, [], 0), (906, [1.0, 2.0], 0)]
    found = near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).toPandas().set_index("vec_id")
    unit = np.array([np.array(v) / np.linalg.norm(v) for v in vectors])
    links = [(i, j) for i in range(len(rows)) for j in range(len(rows)) if i != j and i % 2 == j % 2 and unit[i] @ unit[j] >= 0.93]
    groups = components(range(len(rows)), links)
    assert len(links) > 500
    for i, _, _ in rows:
        assert found.n_links[i] == sum(a == i for a, _ in links)
        assert found.component_id[i] == groups[i]
        assert found.kept[i] == (groups[i] == i)
    assert all(found.n_links[i] == 0 and found.component_id[i] == i and found.kept[i] for i, _, _ in odd)
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


@pytest.mark.parametrize("tile", [4, 2048])
def test_sparse_vector_links_form_whole_groups(spark, monkeypatch, tile):
    """Pairs, chains and stars have no odd cycles; in the plane, vectors a few degrees apart make them."""
    monkeypatch.setattr(embedding_links, "TILE", tile)
    step = np.arccos(0.93) * 0.9
    place = lambda angle, axis=0: [0.0] * (2 * axis) + [float(np.cos(angle)), float(np.sin(angle))] + [0.0] * (8 - 2 * axis)
    vectors = [place(0), place(step)]  # an isolated pair
    vectors += [place(k * step, 1) for k in range(4)]  # a chain of four
    centre = np.zeros(10)
    centre[4] = 1.0
    vectors.append(centre.tolist())  # a star: its points are near the centre only
    for axis in (5, 6, 7, 8, 9):
        point = centre * np.cos(step)
        point[axis] = np.sin(step)
        vectors.append(point.tolist())
    rng = np.random.default_rng(5)
    vectors += [(rng.normal(size=10)).tolist() for _ in range(120)]
    order = rng.permutation(len(vectors))
    rows = [(int(i), vectors[k], 1) for i, k in enumerate(order)]
    unit = np.array([np.array(v) / np.linalg.norm(v) for _, v, _ in rows])
    links = [(i, j) for i, j in zip(*np.nonzero(unit @ unit.T >= 0.93)) if i != j]
    groups = components(range(len(rows)), links)
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {i: (sum(a == i for a, _ in links), groups[i]) for i in range(len(rows))}


def test_close_pairs_gives_up_only_on_distant_pairs():
    rng = np.random.default_rng(1)
    a = rng.normal(size=(60, 64)) * np.geomspace(3, 0.1, 64)
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    assert (embedding_links.close_pairs(a, a, 0.6) == (a @ a.T >= 0.6)).all()
    assert pd.Series((a @ a.T >= 0.6).sum(axis=1)).max() > 1
