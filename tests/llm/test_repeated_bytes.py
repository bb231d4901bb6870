"""Suffix arrays against sorted suffixes, and removal of repeated strings against a count of all strings."""

import random
from collections import Counter

import numpy as np
import pytest

from storemart.llm import repeated_bytes
from storemart.llm.repeated_bytes import remove_repeated_strings, suffix_array


def test_suffix_array_equals_sorted_suffixes():
    rng = random.Random(1)
    for n in [*range(12), 50, 301, 302, 303]:
        for letters in (1, 2, 250):
            text = bytes(rng.randrange(letters) for _ in range(n)) + bytes(range(n % 3))
            expected = sorted(range(len(text)), key=lambda i: text[i:])
            assert suffix_array(np.frombuffer(text, np.uint8)).tolist() == expected


@pytest.mark.parametrize("common", [1, 2_000])
def test_removal_equals_a_count_of_all_strings(spark, monkeypatch, common):
    monkeypatch.setattr(repeated_bytes, "COMMON", common)
    rng = random.Random(2)
    make = lambda n: "".join(rng.choices("abcdé \n", k=n))
    shared, line = make(900), make(210)
    texts = [make(400) + shared + make(300), shared[100:700] + make(100), make(50) + shared[300:505], shared[:150], "ab" * 400, make(1500), make(1500), None, "", shared]
    texts += [make(90) + line + make(120) for _ in range(12)] + [texts[5], make(199)]
    texts += ["".join(c if rng.random() > 0.004 else "#" for c in shared) for _ in range(8)]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(70, texts[6], 1), (71, "twin" * 60, 1), (71, "twin" * 60, 1), (None, make(300), 1)]
    found = remove_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string, row int")).collect()
    data = [(i, (t or "").encode()) for i, t, _ in rows]
    seen = Counter(d[k : k + 200] for _, d in data for k in range(len(d) - 199))
    expected = []
    for i, d in data:
        gone = np.zeros(len(d) + 1, bool)
        for k in range(len(d) - 199):
            if seen[d[k : k + 200]] > 1:
                gone[k : k + 200] = True
        kept = bytes(b for b, g in zip(d, gone) if not g)
        expected.append((i, len(d), int(gone.sum()), int((gone[:-1] & ~np.concatenate(([False], gone[:-2]))).sum()) if len(d) else 0, kept))
    order = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found), key=order) == sorted(expected, key=order)


def test_empty_table(spark):
    assert remove_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).count() == 0
