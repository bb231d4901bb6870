"""Filter interactions against running every order of the filters one by one."""

import random
import re
from itertools import permutations

from storemart.llm.filter_audit import filter_interactions, unpack, wide_counters, with_failures

FILTERS = {"A": "short", "B": "repetitive", "C": "shouting", "D": "symbols", "E": "copied"}


def one_by_one(rows, names):
    """``rows``: (part, set of failed filters, good, toxic)."""
    out = {}
    for part in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == part]
        orders = list(permutations(names))
        for order in orders:
            left = own
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[1]]
                left = [r for r in left if name not in r[1]]
                failing = [r for r in own if name in r[1]]
                out[part, "".join(order), step] = [
                    len(left), len(gone), len(failing) - len(gone), sum(r[1] == {name} for r in own), sum(r[2] for r in gone), sum(r[3] for r in gone),
                ]
        for name in names:
            places = [(part, "".join(o), o.index(name) + 1) for o in orders]
            total = sum(out[p][1] for p in places)
            for p in places:
                out[p].append(total)
    return {k: tuple(v) for k, v in out.items()}


def found(frame):
    return {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in frame.collect()}


def test_all_orders(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["a", "b", ""]), {n for n in "ABCDE" if rng.random() < 0.3}, rng.random() < 0.5, rng.random() < 0.2) for _ in range(400)]
    flags = [(p or None, *[(n in f) or None for n in "ABCDE"], g, t or None) for p, f, g, t in rows]
    columns = [*FILTERS.values()]
    frame = spark.createDataFrame(flags, f"part string, {', '.join(c + ' boolean' for c in columns)}, good boolean, toxic boolean")
    result = found(filter_interactions(frame, FILTERS))
    assert len(result) == 3 * 600 and result == one_by_one(rows, "ABCDE")
    assert filter_interactions(frame.limit(0), FILTERS).count() == 0
    two = found(filter_interactions(frame, {"x": "short", "y": "copied"}))
    assert len(two) == 3 * 4


def test_large_counts_do_not_overflow():
    n = (1 << 62) + 5
    fields = unpack(n * wide_counters(3)[0b111] + 7 * wide_counters(3)[0b010], 3)
    assert fields[:, 0].tolist() == [n, n, n + 7, n + 7, n, n]
    assert sum(fields.ravel().tolist()) == 6 * n + 6 * 7


def test_rules(spark):
    words = [f"w{i}" for i in range(60)]
    long_text = " ".join(words)
    cases = [
        (1, long_text, set()), (2, long_text, {"copied"}), (2, long_text, {"copied"}), (None, long_text, set()),
        (3, " ".join(words[:49]), {"short"}), (4, "\t".join(words[:50]) + "\x0b", set()), (5, None, {"short"}), (6, "", {"short", "copied"}),
        (7, " ".join(words[:38] + words[:22]), {"repetitive"}), (8, " ".join(words[:39] + words[:21]), set()),
        (9, "ABCDEFGHIJKLMNOPQRST" + long_text, {"shouting"}), (10, "ÀÉÈABCD " + long_text, set()), (11, long_text + "|", {"symbols"}),
        (12, "a b " * 200, {"repetitive"}), (13, long_text + " " * 200_000, set()),
    ]
    docs = spark.createDataFrame([(i, t, "s", i) for i, t, _ in cases], "doc_id long, text string, source string, copied long")
    result = with_failures(docs)
    got = sorted((str(r.doc_id), tuple(sorted(c for c in FILTERS.values() if r[c]))) for r in result.collect())
    assert got == sorted((str(i), tuple(sorted(f))) for i, _, f in cases)
    for i, text, failed in cases:  # the expected rules, stated again in plain Python
        own = re.findall("[^\x20\x09-\x0d]+", text or "")
        assert (len(own) < 50) == ("short" in failed) and (100 * len(set(own)) < 65 * len(own)) == ("repetitive" in failed)
        assert (100 * len(re.findall("[A-Z]", text or "")) > 5 * len(text or "")) == ("shouting" in failed), i
