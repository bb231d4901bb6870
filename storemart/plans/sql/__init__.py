"""Reference SQL (DuckDB dialect) stating what some reports return, over the raw tables.

Each ``<name>.sql`` file is one report's statement; the shared chain of CTEs
that parses the landed lines into sales lives in ``sales_ctes.sql`` and is
spliced in where a statement says ``/*SALES_CTES*/``. The tests compare the
Spark reports with these statements.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent
MARKER = "/*SALES_CTES*/"


def names() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if p.stem != "sales_ctes")


# Jobs whose result is stated by a statement of another name.
STATEMENT_OF = {
    "ingest_batch": "pending_sales",
    "ingest_restart": "pending_sales",
    "ledger_register": "register_events",
    "ledger_close": "close_events",
    "quarantine_sink": "quarantine_rows",
    "dimension_load": "dimension_keys",
    "daily_sales_run": "daily_run_summary",
    "customer_mart_job": "customer_monthly_mart",
    "distinct_rows": "customer_monthly_mart",
    "file_sink": "customer_monthly_mart",
    "snapshot_publish": "customer_monthly_mart",
    "snapshot_read_latest": "customer_monthly_mart",
    "customer_mart_refresh": "refreshed_customer_mart",
    "sales_team_mart_job": "sales_incentive",
    "partitioned_sink": "sales_incentive",
    "sales_team_mart_refresh": "refreshed_sales_incentive",
}


def statement_for(query: str) -> str:
    """The reference statement stating what the named query returns."""
    return reference_sql(STATEMENT_OF.get(query, query))


def reference_sql(name: str) -> str:
    text = (HERE / f"{name}.sql").read_text()
    return text.replace(MARKER, (HERE / "sales_ctes.sql").read_text())
