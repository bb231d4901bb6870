"""Recovery of rejected files, and the scheduled run against a database, with failures between two writes."""

import datetime as dt
import uuid
from decimal import Decimal

import pytest

from storemart.operators import ledger as ledger_ops
from storemart.plans import ingest, replay
from storemart.schema import CUSTOMER_MART_SCHEMA, LEDGER_SCHEMA
from tests.builders import HEADER, dims, landing

ROW = "1,121,pen,2023-03-05,1,10,2,20.00"


def test_only_names_are_repaired(spark, scratch):
    names = HEADER.split(",")
    files = {
        "d/good.csv": [HEADER, ROW],
        "d/case.csv": ["﻿" + HEADER.replace("customer_id", " Customer_ID ") + "\r", ROW + "\r"],
        "d/LOUD.CSV": [",".join(reversed(names)) + ",Gift Wrap", ",".join(reversed(ROW.split(","))) + ",red"],
        "d/short.csv": [HEADER.replace("store_id,", ""), "1,pen,2023-03-05,1,10,2,20.00"],
        "d/twice.csv": [HEADER + ",PRICE", ROW + ",9"],
        "d/note.txt": [HEADER, ROW],
        "d/done.CSV": [HEADER, ROW],
        "d/empty.CSV": [],
    }
    land, at = landing(spark, files), dt.datetime(2023, 5, 1)
    ledger = spark.createDataFrame([(1, "done.CSV", "d/done.CSV", at, at, "C"), (2, "case.csv", "d/case.csv", at, at, "E")], LEDGER_SCHEMA)
    state = ingest.IngestState(scratch)
    rows = {r.file_path: r for r in replay.replay_quarantine(spark, land, state, ledger).collect()}
    assert set(rows) == {"d/case.csv", "d/LOUD.CSV"}
    assert all((r.customer_id, r.store_id, r.total_cost, r.line_no) == (1, 121, Decimal("20.00"), 2) for r in rows.values())
    assert rows["d/LOUD.CSV"].additional_column == "red" and rows["d/case.csv"].additional_column is None
    assert ingest.read_sales(spark, state).count() == 2
    latest = {r.file_location: r.status for r in ledger_ops.latest_state(ingest.read_events(spark, state, ledger)).collect()}
    assert latest == {"d/done.CSV": "C", "d/case.csv": "C", "d/LOUD.CSV": "C"}
    assert replay.replay_quarantine(spark, land, state, ledger).count() == 0 and ingest.read_sales(spark, state).count() == 2


def test_a_stopped_replay_loads_files_once(spark, scratch, monkeypatch):
    land, state = landing(spark, {"d/LOUD.CSV": [HEADER, ROW, ROW]}), ingest.IngestState(scratch)

    def stop(*args, **kwargs):
        raise OSError("stopped")

    with monkeypatch.context() as m:
        m.setattr(ingest, "append_events", stop)
        with pytest.raises(OSError):
            replay.replay_quarantine(spark, land, state)
    assert replay.replay_quarantine(spark, land, state).count() == 2
    assert ingest.read_sales(spark, state).count() == 2


BEFORE = {(1, "2023-01-01"): 10, (2, "2023-03-01"): 5}
AFTER = BEFORE | {(1, "2023-03-01"): 20, (2, "None"): 7}
