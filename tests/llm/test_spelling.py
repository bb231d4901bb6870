"""Spelling variants against a comparison of every word with every other one."""

import random

import pytest

from storemart.llm import spelling
from storemart.llm.spelling import count_words, spelling_variants


def edits(word, letters):
    """Every string one inserted, deleted or replaced letter away."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    near = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
    return (near | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def expected(counts, dominance=10):
    letters = set("".join(counts))
    forms, out = {}, {}
    for word, n in counts.items():
        near = sorted((-counts[e], e) for e in edits(word, letters) if e in counts)
        form = near[0][1] if near and -near[0][0] >= dominance * n else None
        forms[word] = form
        out[word] = [form, None, n, len(near), counts[form] if form else None]
    for word, row in out.items():
        root = word
        while forms[root]:
            root = forms[root]
        row[1] = root
    return {w: tuple(r) for w, r in out.items()}


def found(frame):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in frame.collect()}


@pytest.mark.parametrize("blocks", [1, 1 << 24])
def test_variants_equal_all_comparisons(spark, monkeypatch, blocks):
    monkeypatch.setattr(spelling, "MAX_BLOCKS", blocks)
    rng = random.Random(6)
    counts = {"".join(rng.choices("abcé", k=rng.randint(1, 6))): int(10 ** rng.uniform(0, 6)) for _ in range(900)}
    counts |= {"wave": 100_000, "wavf": 9_000, "wagf": 800, "zagf": 70, "zagg": 3}  # a chain of forms
    rows = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(5)
    want = expected(counts)
    assert found(spelling_variants(rows)) == want
    assert want["zagg"][1] == "wave"


def test_odd_vocabularies(spark):
    schema = "label string, times int, word int"
    rows = [("harbour", 20, 1), ("harbour", 30, 1), ("harbor", 5, 2), (None, 9, 3), ("", 9, 3), ("alone", None, 3), ("lone", 1, None), ("", None, None)]
    result = spelling_variants(spark.createDataFrame(rows, schema), word="label", n="times")
    assert found(result) == {"harbour": (None, "harbour", 50, 1, None), "harbor": ("harbour", "harbour", 5, 1, 50), "lone": (None, "lone", 1, 0, None)}
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_words_are_counted_in_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "_HELD_WORDS", 2)
    texts = ["Harbours, HARBOURS; école-Écoleurs x" + "yz" * 5, "harbours\nÉcoleurs", None, "", "short words only", "far " * 300_000 + "writing writing"]
    rows = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    assert {(r.word, r.n) for r in count_words(rows).collect()} == {("harbours", 3), ("Écoleurs", 2), ("writing", 2)}
    assert ("xyzyzyzyzyz", 1) in {(r.word, r.n) for r in count_words(rows, least_count=1).collect()}
    assert count_words(rows.limit(0)).count() == 0
