"""Compaction and redelivery correction of the sales store, also when a run stops midway; reads of pending files only."""

import datetime as dt
import pathlib
from decimal import Decimal

import pytest
from storemart.plans import ingest, maintenance, publish
from storemart.schema import LEDGER_SCHEMA
from tests.builders import HEADER, dims, landing
from tests.compare import bag

SALES = {
    "d/a.csv": ["1,121,pen,2023-03-05,1,10,2,20.00", "1,121,pen,2023-03-05,1,10,2,20.00", "2,122,ink,2023-01-31,2,5,1,5.00"],
    "d/b.csv": ["2,122,ink,2023-03-01,2,5,3,15.00", "2,122,ink,,2,5,3,"],
    "d/c.csv": ["1,121,pen,2023-01-09,3,10,1,10.00"],
}


def loaded(spark, root, files):
    """A sales store that loaded each file in a run of its own."""
    state = ingest.IngestState(root)
    land = landing(spark, {p: [HEADER, *rows] for p, rows in files.items()})
    for n, path in enumerate(files, 1):
        ingest.ingest_batch(spark, land.only([path]), state, run_at=dt.datetime(2024, 1, n))
    return land, state


def lineage(spark, state):
    """All sales with their source files, whatever batch holds them."""
    return bag(tuple(r) for r in ingest.read_sales(spark, state, with_lineage=True).drop("batch_id").collect())


def test_compaction_keeps_every_sale(spark, scratch):
    land, state = loaded(spark, scratch, SALES)
    before = lineage(spark, state)
    assert {r.sales_date_month: r.data_files for r in maintenance.stored_months(spark, state).collect()}[dt.date(2023, 3, 1)] == 2
    maintenance.compact_sales(spark, state)
    assert lineage(spark, state) == before and sum(before.values()) == 6
    months = {r.sales_date_month: (r.n_rows, r.total_cost, r.data_files) for r in maintenance.stored_months(spark, state).collect()}
    assert months == {
        dt.date(2023, 1, 1): (2, Decimal("15.00"), 1), dt.date(2023, 3, 1): (3, Decimal("55.00"), 1), None: (1, None, 1),
    }
    # Later runs neither reload old files nor lose new ones, and the store can be compacted again.
    assert ingest.ingest_batch(spark, land, state).outcome == "nothing_pending"
    more = landing(spark, {"d/z.csv": [HEADER, "1,121,pen,2023-03-30,1,10,2,7.00"]})
    ingest.ingest_batch(spark, more, state)
    maintenance.compact_sales(spark, state, file_bytes=1)
    after = lineage(spark, state)
    assert sum(after.values()) == 7 and not before - after


@pytest.mark.parametrize("step", ["write", "commit"])
def test_a_stopped_compaction_changes_nothing(spark, scratch, monkeypatch, step):
    _, state = loaded(spark, scratch, SALES)
    before = lineage(spark, state)

    def stop(*args):
        raise OSError("stopped")

    with monkeypatch.context() as m:
        if step == "write":
            m.setattr(maintenance, "_commit_rewrite", stop)
        else:  # the list is written but never committed
            original = maintenance._commit_rewrite
            def uncommitted(*args):
                original(*args)
                next(pathlib.Path(state.batch_files_dir).glob("rewrite=*/_SUCCESS")).unlink()
                raise OSError("stopped")
            m.setattr(maintenance, "_commit_rewrite", uncommitted)
        with pytest.raises(OSError):
            maintenance.compact_sales(spark, state)
    assert lineage(spark, state) == before
    maintenance.compact_sales(spark, state)
    assert lineage(spark, state) == before


def test_batches_loaded_during_a_compaction_stay(spark, scratch, monkeypatch):
    _, state = loaded(spark, scratch, SALES)
    original = maintenance._commit_rewrite
    late = landing(spark, {"d/late.csv": [HEADER, "2,121,pen,2023-03-30,1,10,2,7.00"]})

    def slow(*args):
        ingest.ingest_batch(spark, late, state, run_at=dt.datetime(2024, 1, 20))
        original(*args)

    monkeypatch.setattr(maintenance, "_commit_rewrite", slow)
    maintenance.compact_sales(spark, state)
    assert sum(lineage(spark, state).values()) == 7


def marts(spark, root):
    customers = {(r.customer_id, r.sales_date_month): r.total_sales for r in publish.read_customer_mart(spark, f"{root}/c").collect()}
    team = {(r.store_id, r.sales_person_id, r.sales_month): r.total_sales for r in publish.read_sales_team_mart(spark, f"{root}/t").collect()}
    return customers, team


@pytest.mark.parametrize("stopped", [False, True])
def test_redelivered_sales_are_taken_out(spark, scratch, monkeypatch, stopped):
    files = SALES | {"d/resend/a.csv": SALES["d/a.csv"], "d/resend/a2.csv": SALES["d/a.csv"]}
    land, state = loaded(spark, f"{scratch}/state", files)
    people = dims(spark)
    publish.publish_customer_mart(publish.customer_mart_rows(ingest.read_sales(spark, state), people), f"{scratch}/ct", f"{scratch}/c")
    publish.publish_sales_team_mart(publish.sales_team_mart_rows(ingest.read_sales(spark, state), people), f"{scratch}/tt", f"{scratch}/t")
    run = lambda: maintenance.correct_redeliveries(spark, land, people, state, f"{scratch}/c", f"{scratch}/t").collect()
    if stopped:
        def stop(*args):
            raise OSError("stopped")
        with monkeypatch.context() as m:
            m.setattr(publish, "refresh_sales_team_mart", stop)
            with pytest.raises(OSError):
                run()
    found = {(r.customer_id, r.sales_date_month): (r.removed_sales, r.old_total, r.new_total) for r in run()}
    march, january = dt.date(2023, 3, 1), dt.date(2023, 1, 1)
    assert found == {(1, march): (4, Decimal("120.00"), Decimal("40.00")), (2, january): (2, Decimal("15.00"), Decimal("5.00"))}
    assert sum(lineage(spark, state).values()) == 6
    customers, team = marts(spark, scratch)
    assert customers == {(1, march): 40, (1, january): 10, (2, march): 15, (2, january): 5, (2, None): None}
    assert team[(121, 1, "2023-03")] == 40 and team[(122, 2, "2023-01")] == 5 and len(team) == 5
    assert run() == [] and marts(spark, scratch) == (customers, team)


# ---------------------------------------------------------------- pending files


def closed_and_new(spark, root):
    """A landing folder with one file that an earlier run closed and one new file, and the ledger."""
    folder = pathlib.Path(root) / "landing"
    folder.mkdir()
    for name, row in {"old.csv": SALES["d/c.csv"][0], "new.csv": SALES["d/b.csv"][0]}.items():
        (folder / name).write_text(f"{HEADER}\n{row}\n")
    at = dt.datetime(2023, 1, 10)
    return folder, spark.createDataFrame([(1, "old.csv", "old.csv", at, at, "C")], LEDGER_SCHEMA)


def test_pending_files_reach_the_scan_of_stored_lines(spark, scratch):
    land = landing(spark, {f"d/{i}.csv": [HEADER, SALES["d/c.csv"][0]] for i in range(3)})
    land.lines.write.parquet(f"{scratch}/lines")
    stored_lines = type(land)(land.files, spark.read.parquet(f"{scratch}/lines"))
    scoped = ingest.only_files(stored_lines, land.files.where("file_path = 'd/1.csv'"))
    plan = scoped.lines._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(file_path, [d/1.csv])]" in plan or "EqualTo(file_path,d/1.csv)" in plan
    assert {r.file_path for r in scoped.lines.collect()} == {"d/1.csv"}


def test_very_many_files_are_not_named_in_a_filter(spark):
    land = landing(spark, {f"d/{i}.csv": [HEADER, SALES["d/c.csv"][0]] for i in range(3)})
    scoped = land.only(["d/1.csv", *(f"e/{i}.csv" for i in range(2_000))])
    for rows in (scoped.files, scoped.lines):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        assert "LeftSemi" in plan and " IN" not in plan
        assert {r.file_path for r in rows.collect()} == {"d/1.csv"}


def test_many_pending_files_are_joined(spark, scratch, monkeypatch):
    monkeypatch.setattr(ingest, "MAX_NAMED_FILES", 1)
    _, state = loaded(spark, scratch, SALES)
    assert sum(lineage(spark, state).values()) == 6
