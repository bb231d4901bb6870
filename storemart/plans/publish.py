"""Mart publishing: full builds, month refreshes, and the scheduled daily run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storemart.functions.convert import month_start, month_text
from storemart.operators import marts
from storemart.plans import ingest
from storemart.schema import CUSTOMER_MART_SCHEMA, TOTAL
from storemart.sinks import files as file_sinks
from storemart.sources.tables import Dimensions, Landing

SALES_TEAM_MART_SCHEMA = T.StructType(
    [
        T.StructField("store_id", T.LongType()),
        T.StructField("sales_person_id", T.LongType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("sales_month", T.StringType()),
        T.StructField("total_sales", TOTAL),
        T.StructField("rank", T.IntegerType()),
        T.StructField("incentive", T.DecimalType(10, 2)),
    ]
)

CUSTOMER_PARTITIONS = ["sales_date_month"]
SALES_TEAM_PARTITIONS = ["sales_month", "store_id"]


def customer_mart_rows(sales: DataFrame, dims: Dimensions) -> DataFrame:
    return marts.customer_monthly_mart(sales, dims)


def sales_team_mart_rows(sales: DataFrame, dims: Dimensions) -> DataFrame:
    return marts.sales_incentive(marts.sales_team_monthly_mart(sales, dims))


def _stored(mart: DataFrame, table_path: str) -> DataFrame:
    """Replace the table with ``mart`` and read it back, so that the folder is written without computing the mart again."""
    mart.write.mode("overwrite").parquet(table_path)
    return mart.sparkSession.read.schema(mart.schema).parquet(table_path)


def _write_sales_team_folder(mart: DataFrame, folder_path: str) -> None:
    """A leaf holds the sellers of one store in one month."""
    file_sinks.write_partitioned(mart, folder_path, SALES_TEAM_PARTITIONS, small_leaves=True)


def publish_customer_mart(mart: DataFrame, table_path: str, folder_path: str) -> None:
    """Replace the mart table and the month-partitioned mart folder with ``mart``."""
    file_sinks.write_partitioned(_stored(mart, table_path), folder_path, CUSTOMER_PARTITIONS, replace_all=True)


def publish_sales_team_mart(mart: DataFrame, table_path: str, folder_path: str) -> None:
    """Replace the mart table; rewrite the (sales_month, store_id) partitions the mart covers."""
    _write_sales_team_folder(_stored(mart, table_path), folder_path)


def read_customer_mart(spark: SparkSession, path: str) -> DataFrame:
    return file_sinks.read_partitioned(spark, path, CUSTOMER_MART_SCHEMA)


def read_sales_team_mart(spark: SparkSession, path: str) -> DataFrame:
    return file_sinks.read_partitioned(spark, path, SALES_TEAM_MART_SCHEMA)


in_months = ingest.months_filter


def refresh_customer_mart(sales: DataFrame, dims: Dimensions, months: list, folder_path: str) -> None:
    """Recompute the customer mart for ``months`` over all sales and rewrite only those month partitions."""
    scoped = sales.where(in_months(month_start(F.col("sales_date")), months))
    file_sinks.write_partitioned(customer_mart_rows(scoped, dims), folder_path, CUSTOMER_PARTITIONS)


def refresh_sales_team_mart(sales: DataFrame, dims: Dimensions, months: list, folder_path: str) -> None:
    """Recompute totals, ranks and incentives for ``months`` and rewrite only their partitions."""
    texts = [m.strftime("%Y-%m") if m is not None else None for m in months]
    scoped = sales.where(in_months(month_text(F.col("sales_date")), texts))
    _write_sales_team_folder(sales_team_mart_rows(scoped, dims), folder_path)


SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField(n, T.LongType())
        for n in ("n_listed", "n_pending", "n_accepted", "n_rejected", "rows_loaded", "months_refreshed")
    ]
)


def daily_sales_run(
    spark: SparkSession,
    landing: Landing,
    dims: Dimensions,
    state: ingest.IngestState,
    marts_root: str,
    base_ledger: DataFrame | None = None,
    run_at: dt.datetime | None = None,
) -> DataFrame:
    """One scheduled run: ingest, refresh both marts for the affected months, publish snapshots.

    The marts are refreshed and snapshots published after the batch is
    written and before the closing ledger events, so a run that fails before
    closing is retried as a whole. Until a run has published complete marts,
    each run, also one with nothing pending, builds all months, with the files
    that ``base_ledger`` calls completed. Returns one summary row.
    """
    customer_dir = f"{marts_root.rstrip('/')}/customer_mart"
    team_dir = f"{marts_root.rstrip('/')}/sales_team_mart"
    complete_mark = f"{marts_root.rstrip('/')}/all_months_built"
    rows_loaded = [0]

    def refresh(result: ingest.RunResult) -> None:
        rows_loaded[0] = result.sales.count()
        publish_months(result.affected_months)

    def publish_months(months: list) -> None:
        loaded = ingest.load_history(spark, landing, state, base_ledger)
        complete = file_sinks.is_marked(spark, complete_mark)
        if loaded or not complete:
            months = ingest.sales_months(spark, state)
        all_sales = ingest.read_sales(spark, state, months=months)
        refresh_customer_mart(all_sales, dims, months, customer_dir)
        refresh_sales_team_mart(all_sales, dims, months, team_dir)
        version = file_sinks.epoch_millis()
        file_sinks.publish_snapshot(
            read_customer_mart(spark, customer_dir), f"{marts_root}/snapshots/customer_mart", version, CUSTOMER_PARTITIONS
        )
        file_sinks.publish_snapshot(
            read_sales_team_mart(spark, team_dir), f"{marts_root}/snapshots/sales_team_mart", version, SALES_TEAM_PARTITIONS
        )
        if not complete:
            file_sinks.set_mark(spark, complete_mark)

    result = ingest.ingest_batch(spark, landing, state, base_ledger, run_at, before_close=refresh)
    if result.outcome == "nothing_pending":
        if not file_sinks.is_marked(spark, complete_mark):
            publish_months([])
        row = (result.n_listed, result.n_pending, 0, 0, 0, 0)
    else:
        row = (
            result.n_listed,
            result.n_pending,
            result.n_accepted,
            result.n_rejected,
            rows_loaded[0],
            len(result.affected_months),
        )
    return spark.createDataFrame([row], SUMMARY_SCHEMA)
