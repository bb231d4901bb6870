"""Ledger state, pending files, gate outcomes, reruns and a restart after a stopped run."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storemart.operators import ledger as ledger_ops
from storemart.plans import ingest
from storemart.schema import LEDGER_SCHEMA
from tests.builders import HEADER, landing

ROW = "1,121,rice,2023-03-03,1,50,2,100"


def _ledger(spark, rows):
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


def test_latest_state_and_pending(spark):
    t = dt.datetime(2023, 1, 1)
    led = _ledger(spark, [
        (1, "a.csv", "d/a.csv", t, None, "A"),
        (2, "a.csv", "d/a.csv", t + dt.timedelta(minutes=1), t, "C"),
        (3, "b.csv", "d/b.csv", t, None, "A"),
        (4, "b.csv", "d/b.csv", None, None, "C"),
        (5, "c.csv", "d/c.csv", t, None, "C"),
        (6, "c.csv", "d/c.csv", t, None, "A"),
        (7, "gone.csv", "old/gone.csv", t, None, "A"),
    ])
    state = {r.file_location: r for r in ledger_ops.latest_state(led).collect()}
    assert state["d/a.csv"].status == "C"
    assert state["d/b.csv"].status == "A"  # a NULL time is the earliest
    assert state["d/c.csv"].status == "A"  # a tie goes to the greater id
    assert state["d/b.csv"].n_events == 2
    land = landing(spark, {"d/a.csv": [HEADER], "d/b.csv": [HEADER], "d/c.csv": [HEADER], "r/a.csv": [HEADER]})
    pending = {r.file_path: r.previously_opened for r in ledger_ops.pending_files(land.files, led).collect()}
    assert pending == {"d/b.csv": True, "d/c.csv": True, "r/a.csv": False}
    unfinished = {r.file_path for r in ledger_ops.ledger_unfinished(land.files, led).collect()}
    assert unfinished == {"d/b.csv", "d/c.csv"}


def test_gate_outcomes(spark, scratch):
    empty = landing(spark, {})
    with pytest.raises(ledger_ops.BatchGateError, match="no_files"):
        ingest.ingest_batch(spark, empty, ingest.IngestState(scratch + "/1"))
    with pytest.raises(ledger_ops.BatchGateError, match="no_csv_files"):
        ingest.ingest_batch(spark, landing(spark, {"x.txt": ["a"]}), ingest.IngestState(scratch + "/2"))
    with pytest.raises(ledger_ops.BatchGateError, match="no_valid_csv_files"):
        ingest.ingest_batch(spark, landing(spark, {"x.csv": ["a,b"]}), ingest.IngestState(scratch + "/3"))


def test_rerun_adds_nothing_and_copies_load_again(spark, scratch):
    land = landing(spark, {
        "d/a.csv": [HEADER, ROW, ROW],
        "resend/d/a.csv": [HEADER, ROW, ROW],
        "d/bad.csv": [HEADER.replace("price", "cost")],
    })
    state = ingest.IngestState(scratch)
    first = ingest.ingest_batch(spark, land, state)
    assert (first.n_accepted, first.n_rejected, first.sales.count()) == (2, 1, 4)
    again = ingest.ingest_batch(spark, land, state)
    assert again.outcome == "nothing_pending" and again.sales.count() == 0
    assert ingest.read_sales(spark, state).count() == 4
    events = ingest.read_events(spark, state)
    latest = {r.file_location: r.status for r in ledger_ops.latest_state(events).collect()}
    assert latest == {"d/a.csv": "C", "resend/d/a.csv": "C", "d/bad.csv": "E"}
    assert events.select("id").distinct().count() == events.count()
    quarantined = spark.read.parquet(state.quarantine_dir).collect()
    assert {(r.file_path, r.reason) for r in quarantined} == {("d/bad.csv", "missing_columns")}


def test_restart_after_a_stopped_run_loads_each_file_once(spark, scratch):
    land = landing(spark, {f"d/f{i}.csv": [HEADER] + [ROW] * (i + 1) for i in range(6)})
    state = ingest.IngestState(scratch)
    at = dt.datetime(2024, 1, 1)
    plan, led, _ = ingest.prepare_run(spark, land, state, None, ingest._millis(at))
    ingest.register_run(spark, state, plan, led, at)
    ingest.load_run(land, state, plan.where(F.col("file_path").isin("d/f0.csv", "d/f3.csv")), ingest._millis(at))
    unfinished = ledger_ops.ledger_unfinished(land.files, ingest.read_events(spark, state))
    assert unfinished.count() == 6
    ingest.ingest_batch(spark, land, state, run_at=at + dt.timedelta(seconds=1))
    assert ingest.read_sales(spark, state).count() == sum(i + 1 for i in range(6))
    latest = ledger_ops.latest_state(ingest.read_events(spark, state)).where("status = 'C'")
    assert latest.count() == 6
