"""The two monthly marts and the sales incentive.

Both marts aggregate the enriched sales at their own grain with
:func:`storemart.operators.enrich.enriched_rollup`, so each mart's shuffle
carries partial sums instead of sale rows, and the dimension attributes are
attached after aggregation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storemart.functions.convert import full_name, month_start, month_text
from storemart.operators.enrich import enriched_rollup
from storemart.operators.sizing import broadcast_if_small
from storemart.schema import CUSTOMER_MART_COLUMNS, SALES_TEAM_MART_COLUMNS
from storemart.sources.tables import Dimensions


def customer_monthly_mart(sales: DataFrame, dims: Dimensions) -> DataFrame:
    """customer_id, full_name, address, phone_number, sales_date_month, total_sales."""
    keys = ["customer_id", month_start(F.col("sales_date")).alias("sales_date_month")]
    totals = enriched_rollup(sales, dims, keys, customer_filter=False).select(
        "customer_id", "sales_date_month", F.col("total_cost").try_cast("decimal(18,2)").alias("total_sales")
    )
    customers = broadcast_if_small(
        dims.customer.select(
            "customer_id",
            full_name(F.col("first_name"), F.col("last_name")).alias("full_name"),
            "address",
            "phone_number",
        ),
        bound=dims.customer,
    )
    return totals.join(customers, "customer_id").select(*CUSTOMER_MART_COLUMNS)


def customer_month_window_total(enriched: DataFrame, mart: DataFrame) -> DataFrame:
    """Every enriched sale with its customer's total for the month.

    The monthly totals are computed by aggregation and joined back on
    (customer, month), rather than by a window, so the hot walk-in customer
    never has to be sorted inside one task.
    """
    rows = enriched.select(
        "customer_id", "sales_date", "total_cost", month_start(F.col("sales_date")).alias("sales_date_month")
    )
    totals = mart.select(
        F.col("customer_id").alias("m_customer_id"),
        F.col("sales_date_month").alias("m_month"),
        "total_sales",
    )
    cond = (rows["customer_id"] == totals["m_customer_id"]) & rows["sales_date_month"].eqNullSafe(totals["m_month"])
    return rows.join(totals, cond).select("customer_id", "sales_date", "total_cost", "sales_date_month", "total_sales")


def distinct_rows(enriched: DataFrame, mart: DataFrame, dims: Dimensions) -> DataFrame:
    """The mart as de-duplicated per-sale rows: every enriched sale carries its customer's
    monthly total and contact columns, and removing repeated rows leaves one row per
    customer and month, the same rows as :func:`customer_monthly_mart`.

    The per-sale totals come from :func:`customer_month_window_total` (an
    aggregate joined back, not a window). A customer's sales of one month are
    equal in every column of the mart, so all but one are removed before that
    join: no task has to sort the many sales of the walk-in customer.
    """
    repeated = ["customer_id", "sales_date_month"]
    sales = enriched.withColumn("sales_date_month", month_start(F.col("sales_date"))).dropDuplicates(repeated)
    rows = customer_month_window_total(sales, mart)
    contacts = broadcast_if_small(
        dims.customer.select(
            "customer_id", full_name(F.col("first_name"), F.col("last_name")).alias("full_name"), "address",
            "phone_number",
        ),
        bound=dims.customer,
    )
    return rows.join(contacts, "customer_id").select(*CUSTOMER_MART_COLUMNS).distinct()


def sales_team_monthly_mart(sales: DataFrame, dims: Dimensions) -> DataFrame:
    """store_id, sales_person_id, full_name, sales_month ('yyyy-MM'), total_sales."""
    keys = ["store_id", "sales_person_id", month_text(F.col("sales_date")).alias("sales_month")]
    totals = enriched_rollup(sales, dims, keys).select(
        "store_id", "sales_person_id", "sales_month", F.col("total_cost").try_cast("decimal(18,2)").alias("total_sales")
    )
    sellers = broadcast_if_small(
        dims.sales_team.select(
            F.col("id").alias("sales_person_id"),
            full_name(F.col("first_name"), F.col("last_name")).alias("full_name"),
        ),
        bound=dims.sales_team,
    )
    return totals.join(sellers, "sales_person_id").select(
        "store_id", "sales_person_id", "full_name", "sales_month", "total_sales"
    )


def sales_incentive(mart: DataFrame, rate: Decimal = Decimal("0.01"), top_n: int = 1) -> DataFrame:
    """The sales-team mart with rank and incentive.

    Within each store and month, rank is 1 + the number of sellers with a
    strictly greater total (NULL totals last and tied). Sellers ranked up to
    ``top_n`` with a total earn round(total * rate, 2), half up; others 0.00. An
    incentive beyond the column's range is NULL.
    """
    w = Window.partitionBy("store_id", "sales_month").orderBy(F.col("total_sales").desc_nulls_last())
    ranked = mart.withColumn("rank", F.rank().over(w).cast("int"))
    pay = F.round(F.col("total_sales") * F.lit(Decimal(rate)), 2)
    earns = (F.col("rank") <= top_n) & F.col("total_sales").isNotNull()
    incentive = F.when(earns, pay).otherwise(F.lit(Decimal("0.00"))).try_cast("decimal(10,2)")
    return ranked.withColumn("incentive", incentive).select(*SALES_TEAM_MART_COLUMNS)
