"""Secrets, licences, benchmark leaks, repeated passages, quality and language on small texts."""

import base64
import json
import random
import re
import time

import numpy as np

from storemart.llm.decontaminate import MASKS, benchmark_passages, best_overlap, longest_overlap
from storemart.llm.language import fit_language_model
from storemart.llm.licences import TEMPLATES, find_licences, word_pairs
from storemart.llm.quality import fit_quality_model
from storemart.llm.secrets import find_secrets, redact_text, redacted, secret_spans
from storemart.llm.sentence_spans import remove_repeated_passages, sentences


def words(rng, n, letters="abcdefghij"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


def prose(rng, sentences_, letters="abcdefghij"):
    return " ".join(words(rng, rng.randint(5, 12), letters).capitalize() + "." for _ in range(sentences_))


def der(tag, body):
    size = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2, "big")
    return bytes([tag]) + size + body


# All credentials below are made up for these tests.
def test_secrets_by_pattern():
    text = 'é password = "abc123" API_KEY:xyz token=token:abcdef AKIA' + "Q7" * 8 + " " + "0a" * 12 + " secret=" + "f" * 24
    plain = [(k, text[s:e]) for k, s, e in find_secrets(text)]
    assert plain == [
        ("assign", 'password = "abc123'), ("access", "AKIA" + "Q7" * 8), ("hex", "0a" * 12), ("assign", "secret=" + "f" * 24), ("hex", "f" * 24),
    ]
    assert find_secrets(None) == find_secrets("") == []
    assert find_secrets("paſsword=abcdef") == []
    assert redact_text(text, "#").startswith('é #" API_KEY:xyz') and redact_text(None, "#") is None


def test_secrets_confirmed_by_structure():
    key = der(0x30, der(2, b"\0") + b"".join(der(2, bytes([i + 1]) * 40) for i in range(8)))
    encoded = base64.b64encode(key).decode()
    wrapped = "\n".join(encoded[i : i + 64] for i in range(0, len(encoded), 64))
    assert [k for k, _, _ in find_secrets(f"-----BEGIN RSA PRIVATE KEY-----\n{wrapped}\n-----END")] == ["der_key"]
    assert "der_key" in [k for k, _, _ in find_secrets(key.hex())]
    broken = base64.b64encode(key[:5] + b"\x90" + key[6:]).decode()
    assert find_secrets(f"x {broken} y") == []
    head = base64.urlsafe_b64encode(json.dumps({"alg": "HS256", "typ": "JWT"}).encode()).decode().rstrip("=")
    body = base64.urlsafe_b64encode(b'{"sub": "me"}').decode().rstrip("=")
    assert [k for k, _, _ in find_secrets(f"see {head}.{body}.c2ln now")] == ["signed_token"]
    assert find_secrets(f"see eyJhbGdvcml0aG0.{body}.c2ln now") == []
    field = lambda x: len(x).to_bytes(4, "big") + x
    ssh = b"openssh-key-v1\0" + field(b"none") + field(b"none") + field(b"") + (1).to_bytes(4, "big") + field(b"k" * 51)
    assert [k for k, _, _ in find_secrets(base64.b64encode(ssh).decode())] == ["openssh_key"]


def test_der_keys_of_every_length():
    starts = set()
    for size in [*range(16, 120), 300]:
        key = der(0x30, der(2, b"\1") + der(4, bytes(range(7, 7 + size)) if size < 200 else b"k" * size))
        encoded = base64.b64encode(key).decode()
        if len(encoded.rstrip("=")) >= 32:
            starts.add(encoded[:2])
            assert find_secrets(f"see {encoded} now") == [("der_key", 4, 4 + len(encoded))]
    assert starts == {"MB", "MC", "MD", "ME", "MF", "MG", "MH", "MI"}


def test_keys_in_strings_and_indented_blocks():
    key = base64.b64encode(der(0x30, der(2, b"\0") + b"".join(der(2, bytes([i + 1]) * 120) for i in range(9)))).decode()
    for line_break in ("\n", "\r\n", "\\n", "\\r\\n", "\\\\n", "\n    ", "\r\n\t", " \n  ", "\\n\\\n"):
        body = line_break.join(key[i : i + 64] for i in range(0, len(key), 64))
        for before, after in (("-----BEGIN RSA PRIVATE KEY-----" + line_break, line_break + "-----END RSA PRIVATE KEY-----"), ('{"pem": "', '"}')):
            assert find_secrets(before + body + after) == [("der_key", len(before), len(before + body))]
            assert redact_text(before + body + after, "#") == before + "#" + after


def test_secret_columns(spark):
    docs = spark.createDataFrame([(1, "token: abcdef!"), (2, None), (3, "")], "doc_id long, text string")
    rows = docs.select(secret_spans("text").alias("s"), redacted("text").alias("r")).collect()
    assert [[tuple(s) for s in r.s] for r in rows] == [[("assign", 0, 13)], [], []]
    assert [r.r for r in rows] == ["[secret]!", None, ""]


def test_licences(spark):
    rng = random.Random(1)
    docs = [
        (1, prose(rng, 5) + "\nlicensed under the APACHE license, version 2.0\n" + prose(rng, 3)),
        (2, "# Permission to use, copy, modify, and/or distribute this software for any purpose\n# with or without fee is hereby granted, provided that "
         "the above copyright notice\n# and this permission notice appear in all copies.\n\n" + prose(rng, 4)),
        (3, prose(rng, 30)), (4, None), (5, ""), (6, "Released under the MIT License.\nReleased under the MIT License."), (7, "the license of the driver was released"),
    ]
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, licence string")
    found = sorted((r.doc_id, r.licence) for r in find_licences(frame).collect())
    assert found == [(1, "Apache-2.0"), (2, "ISC"), (6, "MIT")]
    assert find_licences(frame.limit(0)).count() == 0
    plan = find_licences(frame)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow", plan)


def test_licences_beside_other_sentences(spark):
    rng = random.Random(5)
    docs = [
        (1, "Copyright (c) 2021 Acme Corp. Licensed under the MIT License."),
        (2, f"{prose(rng, 3)} Released under the MIT License. {prose(rng, 3)}"),
        (3, f"{prose(rng, 2)} This work is licensed under the GNU\nGeneral Public License, version 3. {prose(rng, 2)}"),
        (4, f"{prose(rng, 2)} {dict(TEMPLATES)['AGPL']} {prose(rng, 2)}"),
        (5, prose(rng, 9)),
    ]
    found = find_licences(spark.createDataFrame(docs, "doc_id long, text string"))
    assert sorted((r.doc_id, r.licence) for r in found.collect()) == [(1, "MIT"), (2, "MIT"), (3, "GPL"), (4, "AGPL")]


def test_licences_like_comparing_with_every_template(spark):
    rng = random.Random(2)
    passages = [" ".join(w for w in body.split() if rng.random() < keep) for keep in (0.95, 0.8, 0.7) for _, body in TEMPLATES]
    expected = []
    for i, passage in enumerate(passages):
        own = set(word_pairs(passage))
        rated = [(-2 * len(own & set(pairs)) / (len(own) + len(pairs)), name) for name, pairs in ((n, word_pairs(b)) for n, b in TEMPLATES)]
        if min(rated)[0] <= -0.7:
            expected.append((i, min(rated)[1]))
    found = find_licences(spark.createDataFrame(list(enumerate(passages)), "doc_id long, text string"))
    assert len(expected) > 20 and sorted((r.doc_id, r.licence) for r in found.collect()) == expected


def test_benchmark_leaks_survive_replaced_words(spark):
    rng = random.Random(4)
    items = [words(rng, 40) for _ in range(6)] + [items_short := "only four words here", None, ""]
    assert items_short
    changed = items[0].split()
    changed[4::5] = ["zzz"] * len(changed[4::5])
    half = items[1].split()[10:28]
    few = items[2].split()[:9]
    docs = [
        (1, words(rng, 60) + " " + " ".join(changed) + ". " + words(rng, 20)), (2, " ".join(half).upper()), (3, words(rng, 30) + " " + " ".join(few)),
        (4, words(rng, 500)), (5, None), (6, ""), (7, items[3] + "\n" + items[4]),
    ]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    rows = benchmark_passages(frame, benchmark).collect()
    assert sorted((r.doc_id, r.benchmark_item) for r in rows) == [(1, 0), (2, 1), (7, 3), (7, 4)]
    assert benchmark_passages(frame, benchmark.limit(0)).count() == 0
    assert benchmark_passages(frame.limit(0), benchmark).count() == 0


def brute_force_passages(docs, items, min_words=13, similarity=0.8):
    """Every pair of a text and an item, at every alignment that leaves some mask's words equal."""
    found = {}
    for d, text in docs:
        for i, item in items:
            a, b = text.split(), item.split()
            for shift in range(-len(b), len(a)):
                start = max(0, -shift)
                equal = [x == y for x, y in zip(b[start:], a[start + shift :])]
                seeded = any(
                    all(equal[p + k] for k, c in enumerate(mask) if c == "1")
                    for mask in MASKS for p in range(len(equal) - len(mask) + 1)
                )
                if seeded:
                    lo, hi = longest_overlap(np.array(equal), similarity)
                    if sum(equal[lo:hi]) >= min(min_words, len(b)):
                        found[d, i] = max(found.get((d, i), (0, 0)), (sum(equal[lo:hi]), hi - lo))
    return found


def test_benchmark_passages_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr("storemart.llm.decontaminate.PART_WORDS", 30)  # so that texts fall into several parts
    rng = random.Random(8)
    items = [(i, " ".join(rng.choice("abcdefgh") * 3 for _ in range(rng.choice([8, 14, 25])))) for i in range(12)]
    items += [(12, items[0][1]), (13, "same " * 20)]
    docs = []
    for d in range(70):
        text = [rng.choice("abcdefgh") * 3 for _ in range(rng.choice([5, 40, 130]))]
        passage = [w if rng.random() < 0.9 else "zzz" for w in rng.choice(items)[1].split()]
        at = rng.randrange(len(text))
        docs.append((d, " ".join(text[:at] + passage + text[at:])))
    docs.append((70, "same " * 90))
    found = benchmark_passages(
        spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, item string"),
        spark.createDataFrame([(*i, "x") for i in items + items[:1]], "item_id long, text string, doc_id string"),
    )
    rows = {(r.doc_id, r.benchmark_item): (r.equal_words, r.words) for r in found.collect()}
    assert len(rows) > 30 and rows == brute_force_passages(docs, items)


def test_repeated_words_are_compared_in_bounded_time():
    words = np.full(8_000, 7, np.uint64)
    started = time.monotonic()
    assert best_overlap(words, words[:1_000], 0.8) == (1_000, 1_000)
    assert time.monotonic() - started < 3


def test_benchmark_passages_keep_null_and_large_ids(spark):
    item = " ".join(f"w{i}" for i in range(20))
    big = 2**62 + 1
    docs = spark.createDataFrame([(None, item), (big, item), (3, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(None, item), (big, item)], "item_id long, text string")
    rows = benchmark_passages(docs, benchmark).collect()
    assert {(r.doc_id, r.benchmark_item) for r in rows} == {(a, b) for a in (None, big) for b in (None, big)}


def test_longest_overlap_is_the_longest():
    rng = np.random.default_rng(0)
    for _ in range(200):
        equal = rng.random(rng.integers(0, 30)) < 0.7
        best = max((b - a for a in range(len(equal)) for b in range(a + 1, len(equal) + 1) if equal[a:b].sum() >= 0.8 * (b - a) - 1e-9), default=0)
        a, b = longest_overlap(equal, 0.8)
        assert b - a == best


def test_repeated_passages_stay_once(spark):
    rng = random.Random(8)
    shared, own = prose(rng, 6), [prose(rng, 4) for _ in range(4)]
    long_sentence = words(rng, 70)
    docs = [
        (2, own[0] + "\n" + shared + "\n" + own[1]), (1, own[2] + " " + shared), (3, shared.upper()), (4, long_sentence), (5, "A start\n" + long_sentence),
        (6, None), (7, ""), (None, shared), (8, own[3]),
    ]
    rows = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert rows[1].kept_text == docs[1][1] and rows[8].kept_text == own[3] and rows[4].kept_text == long_sentence and rows[None].kept_text == shared
    assert rows[2].kept_text == own[0] + "\n" + own[1] and rows[2].n_removed == 6
    assert rows[3].kept_text == "" and rows[5].kept_text == "A start\n" and rows[6].kept_text is None
    assert [shared[a:b] for a, b in sentences(shared)] == re.split(r"(?<=\.) ", shared)


def test_repeated_words_in_sentences_that_start_differently(spark):
    rng = random.Random(9)
    docs = []
    for i in range(0, 60, 2):
        passage = words(rng, 51)
        docs += [(i, f"{words(rng, 20)} {passage} {words(rng, 9)}."), (i + 1, f"{words(rng, 21 + i % 7)} {passage.title()}, {words(rng, 30)}")]
    texts = dict(docs)
    rows = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    for i in range(0, 60, 2):
        assert rows[i].kept_text == texts[i] and rows[i].n_removed == 0
        before, after = texts[i + 1].split(), rows[i + 1].kept_text.split()
        assert 32 <= len(before) - len(after) <= 51 and rows[i + 1].n_removed >= 2
        assert after[: 21 + i % 7] == before[: 21 + i % 7] and after[-30:] == before[-30:]


def test_rows_that_share_an_id_are_cut_apart(spark):
    rng = random.Random(10)
    shared, own = prose(rng, 5), prose(rng, 12)
    docs = [(1, shared), (2, own), (2, prose(rng, 2) + " " + shared), (3, own), (3, own)]
    rows = remove_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_sentences, r.n_removed) for r in rows) == [(1, 5, 0), (2, 7, 5), (2, 12, 0), (3, 12, 12), (3, 12, 12)]


def test_quality_without_labels(spark):
    rng = random.Random(3)
    good = [prose(rng, rng.randint(4, 30)) for _ in range(400)]
    bad = []
    for k in range(80):
        w = words(rng, 80).split()
        bad.append([" ".join(x + "###" for x in w), " ".join(w).upper() + "!!", " ".join([w[0]] * 90), " | ".join(w)][k % 4])
    rows = [(i, t) for i, t in enumerate([*good, *bad, None, " "])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = docs.select("doc_id", fit_quality_model(docs).score("text").alias("s")).toPandas().set_index("doc_id").s
    assert (scores[:400] >= 0.5).mean() > 0.98 and (scores[400:480] < 0.5).mean() > 0.9 and (scores[480:] == 0).all()
    assert fit_quality_model(docs.limit(0)).rate(["text", None]).tolist() == [0.5, 0]


def test_language_of_held_out_texts(spark):
    rng = random.Random(6)
    alphabets = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "ijklmnéü"}
    rows = [(i, prose(rng, 5, alphabets[lang]), lang) for i, lang in enumerate(sorted(alphabets) * 100)] + [(900, None, "aa"), (901, "12 !", "bb"), (902, "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_language_model(docs.where("doc_id % 4 != 0"))
    found = docs.select("*", model.language(spark, "text").alias("f")).collect()
    held = [r for r in found if r.doc_id % 4 == 0 and r.doc_id < 900]
    assert np.mean([r.f.lang == r.lang for r in held]) > 0.97 and all(0 <= r.f.score <= 1 for r in found)
    assert [tuple(r.f) for r in found if r.doc_id in (900, 901)] == [("und", 0.0)] * 2
    assert fit_language_model(docs.limit(0)).predict("text") == ("und", 0.0)
