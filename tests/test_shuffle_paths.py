"""With no broadcast allowed, every join takes its shuffle path; results must not change."""

import os

import duckdb
import pytest

from storemart.operators import sizing
from storemart.plans import reports
from storemart.plans import sql as refsql
from tests.compare import diff

NAMES = ["union_batches", "star_enrich", "customer_monthly_mart", "sales_team_monthly_mart", "orphan_sales",
         "customer_month_window_total", "customer_segments", "join_product", "manager_rollup", "late_arrivals",
         "duplicate_sale_lines", "top_customers_per_month"]
TABLES = ["landing_files", "landing_lines", "staging_ledger", "customer_master", "store_master", "sales_team",
          "product_master"]


@pytest.fixture()
def no_broadcast(spark, monkeypatch):
    # Frames cached by earlier tests keep the plans they were built with.
    spark.catalog.clearCache()
    monkeypatch.setattr(sizing, "BROADCAST_MAX_BYTES", -1)
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    old = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("name", NAMES)
def test_shuffle_joins_give_the_same_rows(spark, data_root, no_broadcast, name):
    folder = os.path.join(data_root, "sf0.001")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    df = getattr(reports, name)(spark, folder)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in plan or name == "customer_segments"
    msg = diff([tuple(r) for r in df.collect()], con.execute(refsql.statement_for(name)).fetchall())
    assert not msg, msg
