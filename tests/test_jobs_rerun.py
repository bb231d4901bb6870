"""Publishing jobs replace instead of appending; an immediate rerun of the daily run changes nothing."""

import os

from storemart.plans import jobs, publish
from storemart.sinks import files as file_sinks
from tests.compare import bag


def _tables(data_root):
    return os.path.join(data_root, "sf0.001")


def test_mart_jobs_replace_on_rerun(spark, data_root, scratch):
    folder = _tables(data_root)
    first = jobs.customer_mart_job(spark, folder, root=scratch).collect()
    again = jobs.customer_mart_job(spark, folder, root=scratch).collect()
    assert bag(first) == bag(again)
    assert bag(publish.read_customer_mart(spark, f"{scratch}/customer_mart").collect()) == bag(first)
    team = jobs.sales_team_mart_job(spark, folder, root=scratch).collect()
    team_again = jobs.sales_team_mart_job(spark, folder, root=scratch).collect()
    assert bag(team) == bag(team_again)
    assert bag(publish.read_sales_team_mart(spark, f"{scratch}/sales_team_mart").collect()) == bag(team)


def test_daily_run_rerun_changes_nothing(spark, data_root, scratch):
    folder = _tables(data_root)
    first = jobs.daily_sales_run(spark, folder, root=scratch).first()
    assert first.n_pending > 0 and first.rows_loaded > 0
    marts_root = f"{scratch}/marts"
    mart = bag(publish.read_customer_mart(spark, f"{marts_root}/customer_mart").collect())
    snapshots = file_sinks.list_snapshots(spark, f"{marts_root}/snapshots/customer_mart")
    second = jobs.daily_sales_run(spark, folder, root=scratch).first()
    assert (second.n_pending, second.n_accepted, second.rows_loaded, second.months_refreshed) == (0, 0, 0, 0)
    assert bag(publish.read_customer_mart(spark, f"{marts_root}/customer_mart").collect()) == mart
    assert file_sinks.list_snapshots(spark, f"{marts_root}/snapshots/customer_mart") == snapshots
    latest = file_sinks.read_snapshot(spark, f"{marts_root}/snapshots/customer_mart", publish.CUSTOMER_MART_SCHEMA)
    assert bag(latest.collect()) == mart
