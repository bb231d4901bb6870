"""The scheduled run publishes complete marts and an idle one leaves no trace; small faults that once lost data."""

import datetime as dt
import pathlib

import pytest

from storemart.functions.csv import strip_cr
from storemart.operators.ranking import kth_smallest
from storemart.plans import ingest, publish
from storemart.schema import LEDGER_SCHEMA
from storemart.sinks import files as file_sinks
from tests import builders
from tests.builders import HEADER


def _tree(path):
    return sorted(str(p) for p in pathlib.Path(path).rglob("*"))


def test_first_run_adds_sales_of_files_closed_earlier(spark, scratch):
    land = builders.landing(spark, {
        "sales_data/old.csv": [HEADER, "1,121,pen,2023-03-05,1,10,2,20"],
        "sales_data/older.csv": [HEADER, "1,121,pen,2023-01-05,1,10,1,10"],
        "sales_data/new.csv": [HEADER, "1,121,pen,2023-03-09,1,10,3,30"],
    })
    at = dt.datetime(2023, 3, 6)
    base = spark.createDataFrame(
        [(i, f"{n}.csv", f"sales_data/{n}.csv", at, at, "C") for i, n in enumerate(("old", "older"), 1)], LEDGER_SCHEMA
    )
    state = ingest.IngestState(f"{scratch}/state")
    run = lambda: publish.daily_sales_run(spark, land, builders.dims(spark), state, f"{scratch}/marts", base).first()
    first = run()
    assert (first.n_pending, first.rows_loaded, first.months_refreshed) == (1, 1, 1)
    expected = {(1, dt.date(2023, 1, 1), 10), (1, dt.date(2023, 3, 1), 50)}
    mart = publish.read_customer_mart(spark, f"{scratch}/marts/customer_mart")
    latest = file_sinks.read_snapshot(spark, f"{scratch}/marts/snapshots/customer_mart", publish.CUSTOMER_MART_SCHEMA)
    for rows in (mart, latest):
        assert {(r.customer_id, r.sales_date_month, int(r.total_sales)) for r in rows.collect()} == expected
    before = _tree(scratch)
    assert run().n_pending == 0
    assert _tree(scratch) == before


@pytest.mark.parametrize("pending", [True, False])
def test_all_months_are_built_after_a_failed_first_run(spark, scratch, monkeypatch, pending):
    files = {"sales_data/old.csv": [HEADER, "1,121,pen,2023-01-05,1,10,1,10"]}
    if pending:
        files["sales_data/new.csv"] = [HEADER, "1,121,pen,2023-03-09,1,10,3,30"]
    land, at = builders.landing(spark, files), dt.datetime(2023, 3, 6)
    base = spark.createDataFrame([(1, "old.csv", "sales_data/old.csv", at, at, "C")], LEDGER_SCHEMA)
    state = ingest.IngestState(f"{scratch}/state")
    run = lambda: publish.daily_sales_run(spark, land, builders.dims(spark), state, f"{scratch}/marts", base).first()

    def fail(*args):
        raise OSError("disk full")

    with monkeypatch.context() as m:
        m.setattr(publish, "refresh_sales_team_mart", fail)
        with pytest.raises(OSError):
            run()
    assert run().n_pending == pending
    expected = {"2023-01", "2023-03"} if pending else {"2023-01"}
    for name, read in (("customer_mart", publish.read_customer_mart), ("sales_team_mart", publish.read_sales_team_mart)):
        month = "sales_date_month" if name == "customer_mart" else "sales_month"
        for path in (f"{scratch}/marts/{name}", file_sinks.snapshot_path(f"{scratch}/marts/snapshots/{name}", max(file_sinks.list_snapshots(spark, f"{scratch}/marts/snapshots/{name}")))):
            assert {str(r[month])[:7] for r in read(spark, path).collect()} == expected


@pytest.mark.parametrize("partitions", ["8", "4000"])
def test_order_statistics_for_any_number_of_partitions(spark, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    rows = spark.createDataFrame([("m", v) for v in range(1, 2001)], "metric string, value long")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        assert kth_smallest(rows, "metric", "value", positions={"m": [667, 1334]}) == {"m": [667, 1334]}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_one_carriage_return_and_outer_spaces(spark, scratch):
    frame = spark.createDataFrame([("a\r\r",), (" b ",)], "line string")
    assert [r[0] for r in frame.select(strip_cr(frame.line)).collect()] == ["a\r", " b "]
    file_sinks.write_frame(frame.where("line = ' b '"), f"{scratch}/csv", "csv")
    assert file_sinks.read_frame(spark, f"{scratch}/csv", frame.schema, "csv").first().line == " b "


def test_the_history_is_judged_once(spark, scratch, monkeypatch):
    land = builders.landing(spark, {"d/old.csv": [HEADER, "1,121,pen,2023-03-05,1,10,2,20"]})
    at = dt.datetime(2023, 3, 6)
    base = spark.createDataFrame([(1, "old.csv", "d/old.csv", at, at, "C")], LEDGER_SCHEMA)
    state = ingest.IngestState(f"{scratch}/state")
    plans = []
    original = ingest.load_run
    monkeypatch.setattr(ingest, "load_run", lambda landing, state, plan, batch: (plans.append(plan), original(landing, state, plan, batch)))
    assert ingest.load_history(spark, land, state, base)
    assert plans[0].inputFiles() and ingest.read_sales(spark, state).count() == 1
