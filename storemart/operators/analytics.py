"""Customer, product and store analytics over the sales and the enriched sales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storemart.functions.convert import month_start
from storemart.operators.enrich import enriched_daily, enriched_rollup
from storemart.operators.ranking import kth_smallest, top_k_with_ties
from storemart.session import materialize
from storemart.sources.tables import Dimensions

DEFAULT_AS_OF = dt.date(2024, 7, 1)
TERCILES = [1 / 3, 2 / 3]


# ---------------------------------------------------------------- customers


def customer_lifetime_summary(sales: DataFrame, dims: Dimensions) -> DataFrame:
    """First and last purchase, counts, spend and stores visited per customer.

    A customer's days and stores are few, so they are counted as sets: counting
    two columns' distinct values side by side would triple the rows to group.
    """
    daily = enriched_daily(sales, dims)
    n_distinct = lambda name: F.size(F.collect_set(name)).cast("bigint")
    return daily.groupBy("customer_id").agg(
        F.min("sales_date").alias("first_purchase"),
        F.max("sales_date").alias("last_purchase"),
        F.sum("n_rows").cast("bigint").alias("n_sales"),
        n_distinct("sales_date").alias("n_days"),
        F.sum("total_cost").try_cast("decimal(18,2)").alias("total_spend"),
        n_distinct("store_id").alias("n_stores"),
    )


def rfm_metrics(sales: DataFrame, dims: Dimensions, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """customer_id, recency_days, frequency, monetary over enriched sales with a date and a total."""
    daily = enriched_daily(sales, dims).where(F.col("sales_date").isNotNull() & (F.col("n_costed") > 0))
    return daily.groupBy("customer_id").agg(
        F.datediff(F.lit(as_of), F.max("sales_date")).cast("int").alias("recency_days"),
        F.count_distinct("sales_date").alias("frequency"),
        F.sum("total_cost").try_cast("decimal(18,2)").alias("monetary"),
    )


def _band(value, c1, c2):
    return F.when(value <= F.lit(c1), 1).when(value <= F.lit(c2), 2).otherwise(3)


def score_segments(metrics: DataFrame, cuts: dict) -> DataFrame:
    """Bands against the cut points (a value on a cut takes the lower band) and the segment."""
    r = (4 - _band(F.col("recency_days"), *cuts["recency_days"])).cast("int")
    f = _band(F.col("frequency"), *cuts["frequency"]).cast("int")
    m = _band(F.col("monetary"), *cuts["monetary"]).cast("int")
    scored = metrics.select("customer_id", "recency_days", "frequency", "monetary", r.alias("r_score"),
                            f.alias("f_score"), m.alias("m_score"))
    total = F.col("r_score") + F.col("f_score") + F.col("m_score")
    segment = F.when(total >= 8, F.lit("high")).when(total <= 4, F.lit("low")).otherwise(F.lit("mid"))
    return scored.withColumn("segment", segment)


def _stacked(metrics: DataFrame) -> DataFrame:
    cols = ["recency_days", "frequency", "monetary"]
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("decimal(38,2)").alias("value")) for c in cols])
    )
    return metrics.select(stacked.alias("s")).select("s.metric", "s.value")


def _typed_cuts(cuts: dict) -> dict:
    out = {}
    for metric, (c1, c2) in cuts.items():
        if metric == "monetary":
            out[metric] = (c1, c2)
        else:
            out[metric] = (int(c1) if c1 is not None else None, int(c2) if c2 is not None else None)
    return out


def customer_segments(sales: DataFrame, dims: Dimensions, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """RFM segments with exact tercile cut points (distributed order statistics).

    The per-customer metrics are read three times (count, cut points,
    scores), so they are written once as a table in the shared folder.
    """
    metrics = materialize(rfm_metrics(sales, dims, as_of), "rfm-metrics")
    cuts = kth_smallest(_stacked(metrics), "metric", "value", fractions=TERCILES)
    if not cuts:
        return score_segments(metrics, {m: (0, 0) for m in ("recency_days", "frequency", "monetary")})
    return score_segments(metrics, _typed_cuts(cuts))


def customer_segments_approx(
    sales: DataFrame, dims: Dimensions, as_of: dt.date = DEFAULT_AS_OF, accuracy: int = 10_000
) -> DataFrame:
    """RFM segments with tercile cut points from mergeable quantile sketches (rank error n/accuracy)."""
    metrics = materialize(rfm_metrics(sales, dims, as_of), "rfm-metrics")
    row = metrics.agg(
        *[
            F.percentile_approx(F.col(c).cast("double") if c != "monetary" else F.col(c), TERCILES, accuracy).alias(c)
            for c in ("recency_days", "frequency", "monetary")
        ]
    ).first()
    if row["recency_days"] is None:
        return score_segments(metrics, {m: (0, 0) for m in ("recency_days", "frequency", "monetary")})
    cuts = {c: tuple(row[c]) for c in ("recency_days", "frequency", "monetary")}
    return score_segments(metrics, cuts)


def new_vs_returning_customers(sales: DataFrame, dims: Dimensions) -> DataFrame:
    dated = sales.where(F.col("sales_date").isNotNull())
    monthly = enriched_rollup(dated, dims, ["customer_id", month_start(F.col("sales_date")).alias("month")])
    first = Window.partitionBy("customer_id")
    flagged = monthly.withColumn("_new", F.col("month") == F.min("month").over(first))
    return flagged.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.count_if("_new").alias("n_new"),
        (F.count(F.lit(1)) - F.count_if("_new")).alias("n_returning"),
    )


def top_customers_per_month(mart: DataFrame, k: int = 10) -> DataFrame:
    rows = mart.where(F.col("sales_date_month").isNotNull() & F.col("total_sales").isNotNull())
    top = top_k_with_ties(rows, ["sales_date_month"], "total_sales", k, spread_col="customer_id")
    return top.select("sales_date_month", "customer_id", "rank", "full_name", "total_sales")


def distinct_customers_approx(sales: DataFrame, dims: Dimensions, rsd: float = 0.01) -> DataFrame:
    """Distinct buying customers per store and month by HyperLogLog++ (relative std. error ``rsd``)."""
    daily = enriched_daily(sales, dims).where(F.col("sales_date").isNotNull())
    return daily.groupBy("store_id", month_start(F.col("sales_date")).alias("sales_date_month")).agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.greatest(F.approx_count_distinct("customer_id", rsd), F.lit(1)).cast("bigint").alias("approx_customers"),
    )


def customer_spend_quantiles_approx(mart: DataFrame, accuracy: int = 10_000) -> DataFrame:
    rows = mart.where(F.col("sales_date_month").isNotNull() & F.col("total_sales").isNotNull())
    q = F.percentile_approx("total_sales", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("sales_date_month").agg(F.count(F.lit(1)).alias("n_customers"), q.alias("q")).select(
        "sales_date_month",
        "n_customers",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


# ------------------------------------------------------ products and stores


def store_daily_sales(sales: DataFrame) -> DataFrame:
    return (
        sales.where(F.col("store_id").isNotNull() & F.col("sales_date").isNotNull())
        .groupBy("store_id", "sales_date")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum("quantity").cast("bigint").alias("quantity"),
            F.sum("total_cost").try_cast("decimal(18,2)").alias("total_sales"),
        )
    )


def product_monthly_sales(sales: DataFrame) -> DataFrame:
    return (
        sales.where(F.col("product_name").isNotNull() & F.col("sales_date").isNotNull())
        .groupBy("product_name", month_start(F.col("sales_date")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum("quantity").cast("bigint").alias("quantity"),
            F.sum("total_cost").try_cast("decimal(18,2)").alias("total_sales"),
        )
    )


def top_products_per_store(sales: DataFrame, k: int = 5) -> DataFrame:
    totals = (
        sales.where(F.col("store_id").isNotNull() & F.col("product_name").isNotNull())
        .groupBy("store_id", "product_name")
        .agg(
            F.sum("total_cost").try_cast("decimal(18,2)").alias("total_sales"),
            F.sum("quantity").cast("bigint").alias("quantity"),
        )
        .where(F.col("total_sales").isNotNull())
    )
    top = top_k_with_ties(totals, ["store_id"], "total_sales", k, spread_col="product_name")
    return top.select("store_id", "product_name", "rank", "total_sales", "quantity")


def _monthly_totals(sales: DataFrame, key: str) -> DataFrame:
    return (
        sales.where(F.col(key).isNotNull() & F.col("sales_date").isNotNull())
        .groupBy(key, month_start(F.col("sales_date")).alias("month"))
        .agg(F.sum("total_cost").try_cast("decimal(18,2)").alias("total_sales"))
    )


def _ratio(total, base):
    return F.when(base.isNotNull() & (base != 0), total.cast("double") / base.cast("double"))


def period_over_period(sales: DataFrame, key: str) -> DataFrame:
    """Monthly totals per ``key`` with the previous calendar month's total, change and ratio.

    The previous row (lag) counts only when it is exactly one month earlier,
    so a gap month resets the comparison. Windows run over monthly totals,
    a few rows per key, never over sales.
    """
    totals = _monthly_totals(sales, key)
    w = Window.partitionBy(key).orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_total = F.lag("total_sales").over(w)
    adjacent = prev_month == F.add_months(F.col("month"), -1)
    df = totals.withColumn("previous_total", F.when(adjacent, prev_total).try_cast("decimal(18,2)"))
    return df.select(
        key,
        "month",
        "total_sales",
        "previous_total",
        (F.col("total_sales") - F.col("previous_total")).try_cast("decimal(18,2)").alias("change"),
        _ratio(F.col("total_sales"), F.col("previous_total")).alias("ratio"),
    )


def year_over_year_store(sales: DataFrame) -> DataFrame:
    totals = _monthly_totals(sales, "store_id")
    prior = totals.select(
        "store_id", F.add_months("month", 12).alias("month"), F.col("total_sales").alias("prior_year_total")
    )
    df = totals.join(prior, ["store_id", "month"], "left")
    return df.select(
        "store_id",
        "month",
        "total_sales",
        "prior_year_total",
        (F.col("total_sales") - F.col("prior_year_total")).try_cast("decimal(18,2)").alias("change"),
        _ratio(F.col("total_sales"), F.col("prior_year_total")).alias("ratio"),
    )


def seller_store_assignment(sales: DataFrame) -> DataFrame:
    """Where each seller actually sells: one row per (sales_person_id, store_id).

    The staff table has no store column, so a seller's store is only seen in
    the sales. n_sales and total_sales are the seller's records and exact
    total in that store; share is that store's part of the seller's records;
    is_primary marks the store with the most records (ties go to the smallest
    store id). Sellers and stores absent from the dimensions are kept.
    """
    per_store = (
        sales.where(F.col("sales_person_id").isNotNull() & F.col("store_id").isNotNull())
        .groupBy("sales_person_id", "store_id")
        .agg(
            F.count(F.lit(1)).alias("n_sales"),
            F.sum("total_cost").try_cast("decimal(18,2)").alias("total_sales"),
        )
    )
    seller = Window.partitionBy("sales_person_id")
    best = F.max(F.struct(F.col("n_sales"), (-F.col("store_id")).alias("neg_store"))).over(seller)
    return per_store.select(
        "sales_person_id",
        "store_id",
        "n_sales",
        "total_sales",
        (F.col("n_sales") / F.sum("n_sales").over(seller)).alias("share"),
        (F.col("store_id") == -best["neg_store"]).alias("is_primary"),
    )
