"""Every stage of the corpus pipeline on documents made up for the test, and the whole run on a stored folder."""

import os

import pytest

import corpus_pipeline
from storemart.sources.tables import read_table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(topic: str, n: int = 120) -> str:
    return " ".join(f"{topic}{i % 37} of the {topic} and {i}" for i in range(n))


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "src", len(t or "")) for i, t in rows], SCHEMA)


def test_one_row_of_each_group_stays(spark):
    a, b, c = prose("apple"), prose("bridge"), prose("cloud")
    docs = documents(spark, [(3, a), (5, a), (5, b), (7, c), (7, c), (None, prose("dune")), (9, a + " end")])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    texts = [r.text for r in kept.collect()]
    assert len([t for t in texts if t.startswith("apple")]) == 1
    assert sorted(t[:5] for t in texts) == ["apple", "bridg", "cloud", "dune0"]
    assert corpus_pipeline.drop_near_duplicates(spark, docs.limit(0), "").count() == 0


def test_near_duplicate_removal_broadcasts_no_table_of_documents(spark):
    docs = documents(spark, [(1, prose("apple")), (2, prose("bridge")), (3, prose("bridge"))])
    plan = corpus_pipeline.drop_near_duplicates(spark, docs, "")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_poor_documents_go_and_good_ones_stay(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = read_table(spark, folder, "documents")
    kept = corpus_pipeline.drop_poor_quality(spark, docs, folder)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    labels = read_table(spark, folder, "labels").collect()
    good = [r.doc_id for r in labels if r.quality == 1]
    poor = [r.doc_id for r in labels if r.quality == 0]
    assert sum(i in ids for i in good) > 0.95 * len(good) and sum(i in ids for i in poor) < 0.2 * len(poor)


def test_benchmark_passages_go(spark, scratch):
    item = prose("question", 15)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = documents(spark, [(1, prose("apple") + " " + item), (2, prose("apple")), (3, None), (4, "")])
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3, 4]


def test_secrets_are_replaced(spark):
    key = "AKIA" + "QWERTYUIOP123456"  # made up for the test
    docs = documents(spark, [(1, f"use {key} here"), (2, "nothing here"), (3, None)])
    kept = corpus_pipeline.redact_secrets(spark, docs, "")
    rows = {r.doc_id: r for r in kept.collect()}
    assert kept.columns == docs.columns and len(rows) == 3
    assert key not in rows[1].text and rows[1].text.startswith("use ") and rows[1].text.endswith(" here")
    assert rows[1].n_chars == len(rows[1].text) and rows[2].text == "nothing here" and rows[3].text is None


def test_packed_sequences_hold_every_document(spark):
    docs = documents(spark, [(1, prose("apple")), (2, "short"), (3, None)])
    packed = corpus_pipeline.pack_sequences(spark, docs, "").toPandas()
    held = (packed.ids.map(len) // 4).groupby(packed.doc_id).sum()
    assert held.to_dict() == packed.groupby("doc_id").doc_tokens.first().to_dict() and set(held.index) == {1, 2, 3}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_the_whole_run(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    if not os.path.isdir(folder):
        pytest.skip("this folder of tables is optional")
    packed = corpus_pipeline.run(spark, folder)
    total = read_table(spark, folder, "documents").count()
    assert 0 < packed.select("doc_id").distinct().count() < total
