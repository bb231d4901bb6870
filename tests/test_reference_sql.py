"""The Spark reports equal the DuckDB reference statements over the stored tables."""

import os

import duckdb
import pytest

from storemart.plans import jobs, reports
from storemart.plans import sql as refsql
from tests.compare import diff

TABLES = ["landing_files", "landing_lines", "staging_ledger", "customer_master", "store_master", "sales_team",
          "product_master"]


def _folders(root):
    return [os.path.join(root, d) for d in ("sf0.001", "odd") if os.path.isdir(os.path.join(root, d))]


@pytest.fixture(scope="module")
def duck(data_root):
    cons = {}
    for folder in _folders(data_root):
        con = duckdb.connect()
        con.execute("SET TimeZone='UTC'")
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
        cons[folder] = con
    return cons


REPORTS = [n for n in refsql.names() if hasattr(reports, n)]
JOBS = ["distinct_rows", "ingest_batch", "ledger_register", "ledger_close", "quarantine_sink", "dimension_load", "daily_sales_run",
        "customer_mart_job", "incentive_payroll", "file_sink", "snapshot_publish", "sales_team_mart_job", "partitioned_sink"]


@pytest.mark.parametrize("name", REPORTS + JOBS)
def test_query_equals_reference(spark, duck, name):
    fn = getattr(reports, name, None) or getattr(jobs, name)
    for folder, con in duck.items():
        df = fn(spark, folder)
        cur = con.execute(refsql.statement_for(name))
        assert [c[0] for c in cur.description] == df.columns
        msg = diff([tuple(r) for r in df.collect()], cur.fetchall())
        assert not msg, f"{folder}: {msg}"
