"""Plan properties that matter at scale: no Python in the record path, no window in the mart,
pruned scans, partition filters on partitioned reads."""

import os
import re

from pyspark.sql import functions as F

from storemart.operators import analytics, enrich, marts, parse, validate
from storemart.plans import ingest, jobs, publish, reports
from storemart.schema import SALES_SCHEMA
from storemart.sources.tables import read_dimensions, read_landing, read_ledger
from tests.builders import HEADER, landing
from tests.builders import dims as people


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mart_and_parse_stay_on_the_jvm(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for name in ("union_batches", "customer_monthly_mart", "sales_incentive", "star_enrich"):
        plan = _plan(getattr(reports, name)(spark, folder))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name
    mart_plan = _plan(reports.customer_monthly_mart(spark, folder))
    assert "Window" not in mart_plan
    assert "HashAggregate" in mart_plan


def test_scans_read_only_the_needed_columns(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    dims_plan = _plan(reports.customer_monthly_mart(spark, folder))
    assert "ReadSchema: struct<id:bigint>" in dims_plan  # store and staff keys only
    assert "customer_joining_date" not in dims_plan and "reviews" not in dims_plan
    files_plan = _plan(reports.route_by_extension(spark, folder))
    assert "ReadSchema: struct<file_path:string>" in files_plan


def test_partitioned_mart_read_prunes_partitions(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    jobs.sales_team_mart_job(spark, folder, root=scratch)
    mart = publish.read_sales_team_mart(spark, f"{scratch}/sales_team_mart")
    df = mart.where(F.col("sales_month") == "2023-03")
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(sales_month" in plan
    assert df.count() == [r["sales_month"] for r in mart.collect()].count("2023-03") > 0


def test_building_a_mart_starts_no_job(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    landing, dims = read_landing(spark, folder), read_dimensions(spark, folder)
    spark.sparkContext.setJobGroup("mart-build", "building, not running")
    try:
        catalog = validate.file_catalog(landing, with_counts=False)
        marts.customer_monthly_mart(parse.union_batches(parse.conform_schema(landing, catalog)), dims)
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("mart-build")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_reading_one_month_of_sales_reads_no_other(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    state = ingest.IngestState(scratch)
    ingest.ingest_batch(spark, read_landing(spark, folder), state, read_ledger(spark, folder))
    days = [r["sales_date"] for r in ingest.read_sales(spark, state).collect()]
    months = [d.replace(day=1) for d in days if d is not None]
    month = max(months)
    assert min(months) < month
    found = ingest.read_sales(spark, state, months=[month])
    assert re.search(r"PartitionFilters: \[[^\]]*sales_month", _plan(found))
    assert found.count() == months.count(month)


def test_sales_meet_many_customers_before_they_grow_wide(spark, monkeypatch):
    keep = lambda df, bound=None: df.hint("merge") if "phone_number" in df.columns else F.broadcast(df)
    monkeypatch.setattr(enrich, "broadcast_if_small", keep)
    plan = _plan(enrich.star_enrich(spark.createDataFrame([], SALES_SCHEMA), people(spark)))
    joins = re.findall(r"(\w+Join) \[(\w+)#\d+L?\], \[\w+#\d+L?\], (\w+)", plan)
    assert joins == [
        ("BroadcastHashJoin", "sales_person_id", "Inner"), ("BroadcastHashJoin", "store_id", "Inner"),
        ("SortMergeJoin", "customer_id", "Inner"),
        ("BroadcastHashJoin", "sales_person_id", "LeftSemi"), ("BroadcastHashJoin", "store_id", "LeftSemi"),
    ]


def test_customer_days_and_stores_are_counted_without_multiplying_rows(spark):
    files = {"d/a.csv": [HEADER, "1,121,pen,2023-03-05,1,10,2,20.00", "1,122,pen,2023-03-05,1,10,2,20.00", "1,121,pen,,1,10,2,"]}
    land = landing(spark, files)
    sales = parse.union_batches(parse.conform_schema(land, validate.file_catalog(land)))
    summary = analytics.customer_lifetime_summary(sales, people(spark))
    assert "Expand" not in summary._jdf.queryExecution().optimizedPlan().toString()
    assert [(r.n_sales, r.n_days, r.n_stores) for r in summary.collect()] == [(3, 1, 2)]
