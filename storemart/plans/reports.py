"""Read-only reports over a folder of tables, one function per report.

Each function takes a session and the folder holding the landing snapshot
(``landing_files``, ``landing_lines``), the ``staging_ledger`` and the
dimension tables, and returns the report as a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storemart.functions.convert import month_start
from storemart.operators import accounts, analytics, audit, enrich, hierarchy, marts, parse, repurchase, shopping, supply, validate
from storemart.operators import ledger as ledger_ops
from storemart.plans.context import TablesContext


def _ctx(spark: SparkSession, folder: str) -> TablesContext:
    return TablesContext(spark, folder)


# ----------------------------------------------------------- files and headers


def route_by_extension(spark: SparkSession, folder: str) -> DataFrame:
    return validate.route_by_extension(_ctx(spark, folder).landing.files)


def csv_header_scan(spark: SparkSession, folder: str) -> DataFrame:
    return validate.csv_header_scan(_ctx(spark, folder).landing)


def missing_columns(spark: SparkSession, folder: str) -> DataFrame:
    return validate.missing_columns(validate.csv_header_scan(_ctx(spark, folder).landing))


def extra_columns(spark: SparkSession, folder: str) -> DataFrame:
    return validate.extra_columns(validate.csv_header_scan(_ctx(spark, folder).landing))


def file_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    return validate.file_validation_report(_ctx(spark, folder).catalog)


def header_drift_summary(spark: SparkSession, folder: str) -> DataFrame:
    return validate.header_drift_summary(_ctx(spark, folder).header_catalog)


# ------------------------------------------------------------------ records


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    c = _ctx(spark, folder)
    return parse.csv_scan(c.landing, c.header_catalog)


def fold_extra_columns(spark: SparkSession, folder: str) -> DataFrame:
    c = _ctx(spark, folder)
    return parse.fold_extra_columns(c.landing, c.header_catalog)


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    return _ctx(spark, folder).conformed


def union_batches(spark: SparkSession, folder: str) -> DataFrame:
    return _ctx(spark, folder).sales


def cast_failure_report(spark: SparkSession, folder: str) -> DataFrame:
    c = _ctx(spark, folder)
    return parse.cast_failure_report(c.landing, c.header_catalog)


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    return parse.preview_rows(_ctx(spark, folder).sales)


def duplicate_sale_lines(spark: SparkSession, folder: str) -> DataFrame:
    c = _ctx(spark, folder)
    return audit.duplicate_sale_lines(c.landing, c.header_catalog)


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    return audit.redelivered_files(_ctx(spark, folder).landing)


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    c = _ctx(spark, folder)
    return audit.late_arrivals(c.conformed, c.header_catalog)


def total_cost_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.total_cost_mismatch(_ctx(spark, folder).sales)


# ------------------------------------------------------------------- ledger


def ledger_latest_state(spark: SparkSession, folder: str) -> DataFrame:
    return ledger_ops.latest_state(_ctx(spark, folder).ledger)


def pending_files(spark: SparkSession, folder: str) -> DataFrame:
    return _ctx(spark, folder).pending


def ledger_unfinished(spark: SparkSession, folder: str) -> DataFrame:
    c = _ctx(spark, folder)
    return ledger_ops.ledger_unfinished(c.landing.files, c.ledger)


def stale_pending_files(spark: SparkSession, folder: str) -> DataFrame:
    c = _ctx(spark, folder)
    return ledger_ops.stale_pending_files(c.landing.files, c.ledger, dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc))


def batch_gate(spark: SparkSession, folder: str) -> DataFrame:
    c = _ctx(spark, folder)
    return ledger_ops.batch_gate(c.landing.files, c.pending, c.catalog)


def pending_conformed(c: TablesContext) -> DataFrame:
    """Conformed records of the pending accepted files."""
    return c.conformed.join(c.pending.select("file_path"), "file_path", "left_semi")


def affected_months(spark: SparkSession, folder: str) -> DataFrame:
    c = _ctx(spark, folder)
    return (
        pending_conformed(c)
        .groupBy(month_start(F.col("sales_date")).alias("sales_date_month"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


# --------------------------------------------------------------- enrichment


def join_customer(spark: SparkSession, folder: str) -> DataFrame:
    c = _ctx(spark, folder)
    return enrich.join_customer(c.sales, c.dims.customer)


def join_store(spark: SparkSession, folder: str) -> DataFrame:
    c = _ctx(spark, folder)
    return enrich.join_store(c.sales, c.dims.store)


def join_sales_team(spark: SparkSession, folder: str) -> DataFrame:
    c = _ctx(spark, folder)
    return enrich.join_sales_team(c.sales, c.dims.sales_team)


def star_enrich(spark: SparkSession, folder: str) -> DataFrame:
    c = _ctx(spark, folder)
    return enrich.star_enrich(c.sales, c.dims)


def join_product(spark: SparkSession, folder: str) -> DataFrame:
    c = _ctx(spark, folder)
    return enrich.join_product(c.sales, c.dims.product)


def orphan_sales(spark: SparkSession, folder: str) -> DataFrame:
    c = _ctx(spark, folder)
    return enrich.orphan_sales(c.sales, c.dims)


def enrich_loss_summary(spark: SparkSession, folder: str) -> DataFrame:
    c = _ctx(spark, folder)
    return enrich.enrich_loss_summary(c.sales, c.dims)


def price_vs_catalog(spark: SparkSession, folder: str) -> DataFrame:
    c = _ctx(spark, folder)
    return enrich.price_vs_catalog(c.sales, c.dims.product)


# -------------------------------------------------------------------- marts


def customer_monthly_mart(spark: SparkSession, folder: str) -> DataFrame:
    c = _ctx(spark, folder)
    return marts.customer_monthly_mart(c.sales, c.dims)


def customer_month_window_total(spark: SparkSession, folder: str) -> DataFrame:
    c = _ctx(spark, folder)
    return marts.customer_month_window_total(
        enrich.star_enrich(c.sales, c.dims), marts.customer_monthly_mart(c.sales, c.dims)
    )


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    c = _ctx(spark, folder)
    return marts.distinct_rows(enrich.star_enrich(c.sales, c.dims), marts.customer_monthly_mart(c.sales, c.dims), c.dims)


def sales_team_monthly_mart(spark: SparkSession, folder: str) -> DataFrame:
    c = _ctx(spark, folder)
    return marts.sales_team_monthly_mart(c.sales, c.dims)


def sales_incentive(spark: SparkSession, folder: str) -> DataFrame:
    c = _ctx(spark, folder)
    return marts.sales_incentive(marts.sales_team_monthly_mart(c.sales, c.dims))


# ---------------------------------------------------------------- analytics


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    c = _ctx(spark, folder)
    return analytics.customer_segments(c.sales, c.dims)


def customer_segments_approx(spark: SparkSession, folder: str) -> DataFrame:
    c = _ctx(spark, folder)
    return analytics.customer_segments_approx(c.sales, c.dims)


def customer_lifetime_summary(spark: SparkSession, folder: str) -> DataFrame:
    c = _ctx(spark, folder)
    return analytics.customer_lifetime_summary(c.sales, c.dims)


def new_vs_returning_customers(spark: SparkSession, folder: str) -> DataFrame:
    c = _ctx(spark, folder)
    return analytics.new_vs_returning_customers(c.sales, c.dims)


def top_customers_per_month(spark: SparkSession, folder: str) -> DataFrame:
    c = _ctx(spark, folder)
    return analytics.top_customers_per_month(marts.customer_monthly_mart(c.sales, c.dims))


def top_products_per_store(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_products_per_store(_ctx(spark, folder).sales)


def store_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.store_daily_sales(_ctx(spark, folder).sales)


def product_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.product_monthly_sales(_ctx(spark, folder).sales)


def period_over_period_product(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.period_over_period(_ctx(spark, folder).sales, "product_name")


def period_over_period_store(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.period_over_period(_ctx(spark, folder).sales, "store_id")


def period_over_period_salesperson(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.period_over_period(_ctx(spark, folder).sales, "sales_person_id")


def year_over_year_store(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.year_over_year_store(_ctx(spark, folder).sales)


def distinct_customers_approx(spark: SparkSession, folder: str) -> DataFrame:
    c = _ctx(spark, folder)
    return analytics.distinct_customers_approx(c.sales, c.dims)


def customer_spend_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    c = _ctx(spark, folder)
    return analytics.customer_spend_quantiles_approx(marts.customer_monthly_mart(c.sales, c.dims))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    c = _ctx(spark, folder)
    return shopping.customer_cohort_retention(c.sales, c.dims)


def customer_basket_mix(spark: SparkSession, folder: str) -> DataFrame:
    c = _ctx(spark, folder)
    return shopping.customer_basket_mix(c.sales, c.dims)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    c = _ctx(spark, folder)
    return shopping.products_bought_together(c.sales, c.dims)


def catalogue_discounts(spark: SparkSession, folder: str) -> DataFrame:
    c = _ctx(spark, folder)
    return shopping.catalogue_discounts(c.sales, c.dims.product)


def repurchase_score(spark: SparkSession, folder: str) -> DataFrame:
    c = _ctx(spark, folder)
    return repurchase.repurchase_score(c.sales, c.dims, as_of=dt.date(2024, 6, 1))


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    c = _ctx(spark, folder)
    return shopping.product_recommendations(c.sales, c.dims, as_of=dt.date(2024, 6, 1))


def customer_account_merge(spark: SparkSession, folder: str) -> DataFrame:
    c = _ctx(spark, folder)
    return accounts.customer_account_merge(c.sales, c.dims)


def store_delivery_gaps(spark: SparkSession, folder: str) -> DataFrame:
    c = _ctx(spark, folder)
    return supply.store_delivery_gaps(c.sales, c.header_catalog, c.dims.store)


def store_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    c = _ctx(spark, folder)
    return supply.store_demand_forecast(c.sales, c.dims.store, as_of=dt.date(2024, 6, 1))


# ---------------------------------------------------------------- hierarchy


def management_chain(spark: SparkSession, folder: str) -> DataFrame:
    return hierarchy.management_chain(_ctx(spark, folder).dims.sales_team)


def manager_rollup(spark: SparkSession, folder: str) -> DataFrame:
    c = _ctx(spark, folder)
    own = enrich.enriched_rollup(c.sales, c.dims, ["sales_person_id"]).select(
        "sales_person_id", F.col("total_cost").alias("own_sales")
    )
    return hierarchy.manager_rollup(c.dims.sales_team, own)


def seller_store_assignment(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.seller_store_assignment(_ctx(spark, folder).sales)
