"""Packing: exact round trip of token ids, gapless sequences, best fit."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from storemart.llm.packing import best_fit_decreasing, encode, pack

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = [
    "One  two   three\n four \n\nfive ", " lead", "", "tab\t x \t y", "ünï cödé 漢字 a b   c", "x" * 3000, "it's we'll 12 345 !? #$",
    "<|endoftext|> and text", " ".join(f"word{i}" for i in range(4000)), "a\x1c b \x85 c", "end.\nNext line. ",
]


def test_encoder_gives_the_ids_of_the_tokenizer_file():
    plain = Tokenizer.from_file(PATH)
    for text in TEXTS * 2:
        assert np.frombuffer(encode(PATH, text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_encoder_on_random_texts():
    plain = Tokenizer.from_file(PATH)
    rng = random.Random(9)
    for _ in range(4000):
        text = "".join(rng.choices([" ", "\n", "a", "Bc", ".", ",", "'", "s", "1", "²", "é", "\t", "!", "\u0301", "漢", "-", "\x1c"], k=rng.randint(1, 14)))
        assert np.frombuffer(encode(PATH, text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("text", [" " * 2_000_000, "a" + "\n \t" * 400_000 + "b", "x" * 1_000_000])
def test_very_long_runs_are_encoded(text):
    expected = np.array(Tokenizer.from_file(PATH).encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    assert encode(PATH, text) == expected


def test_little_padding_with_five_documents_a_task(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(["alpha", "beta", "of", "the", "gamma."], k=rng.randint(1, 2500)))) for i in range(60)]
    packed = pack(spark.createDataFrame(spark.sparkContext.parallelize(rows, 12), "doc_id long, text string"), PATH).toPandas()
    used = (packed.ids.map(len) // 4).groupby(packed.sequence_id).sum()
    padding = sum(1024 - n for n in used if n & (n - 1))
    assert used.max() == 1024 and padding < 0.01 * used.sum()


def test_best_fit_takes_the_tightest_room():
    sequence, offset, used = best_fit_decreasing([6, 5, 4, 3, 2], 10)
    assert used == 2 and sequence == [0, 1, 0, 1, 1] and offset == [0, 0, 6, 5, 8]
    rng = random.Random(2)
    lengths = [rng.randint(1, 64) for _ in range(3000)]
    rooms, expected = [], 0
    for n in sorted(lengths, reverse=True):
        fits = [r for r in rooms if r >= n]
        rooms.remove(min(fits)) if fits else None
        expected += not fits
        rooms.append((min(fits) if fits else 64) - n)
    assert best_fit_decreasing(lengths, 64)[2] == expected


def test_every_token_lies_in_one_piece(spark):
    rows = [(i, t, 1) for i, t in enumerate(TEXTS)] + [(50, None, 1), (51, "twin", 1), (51, "twin", 1), (None, "no id", 1)]
    packed = pack(spark.createDataFrame(rows, "doc_id long, text string, start int"), PATH, capacity=128).toPandas()
    tokenizer = Tokenizer.from_file(PATH)
    for i, text in enumerate(TEXTS):
        own = packed[packed.doc_id == i].sort_values("start")
        ids = b"".join(own.ids)
        expected = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        assert [int.from_bytes(ids[k : k + 4], "little") for k in range(0, len(ids), 4)] == expected
        assert own.start.tolist() == [0, *(own.ids.map(len).cumsum() // 4)][:-1] and set(own.doc_tokens) == {len(expected)}
    packed["length"] = packed.ids.map(len) // 4
    twins, without_id = packed[packed.doc_id == 51], packed[packed.doc_id.isna()]
    assert packed.length[packed.doc_id == 50].sum() == 1
    assert twins.length.sum() == 2 * twins.doc_tokens.iloc[0] and without_id.length.sum() == without_id.doc_tokens.iloc[0]
    for _, own in packed.groupby("sequence_id"):
        own = own.sort_values("offset")
        ends = own.offset + own.ids.map(len) // 4
        assert own.offset.tolist() == [0, *ends][:-1] and ends.max() <= 128
    assert pack(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0
