"""Star enrichment: inner joins of the sales to the customer, store and sales-staff dimensions.

Small dimensions (stores, staff, catalogue) are broadcast once their
size is checked; the customer dimension grows with the business, so its join
is a broadcast only when the size allows and otherwise a shuffle join whose
hot keys (the walk-in counter account) adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemart.operators.sizing import broadcast_if_small
from storemart.schema import SALES_COLUMNS
from storemart.sources.tables import Dimensions

SALE_KEYS = ["customer_id", "store_id", "sales_date", "sales_person_id", "total_cost"]
CUSTOMER_ATTRS = ["first_name", "last_name", "address", "pincode", "phone_number"]
STORE_ATTRS = ["store_address", "store_manager_name"]
SELLER_ATTRS = [
    "sales_person_first_name",
    "sales_person_last_name",
    "sales_person_address",
    "sales_person_pincode",
    "sales_person_joining_date",
    "manager_id",
    "is_manager",
]
ENRICHED_COLUMNS = SALE_KEYS + CUSTOMER_ATTRS + STORE_ATTRS + SELLER_ATTRS


def customer_side(customer: DataFrame) -> DataFrame:
    return customer.select("customer_id", *CUSTOMER_ATTRS)


def store_side(store: DataFrame) -> DataFrame:
    return store.select(
        F.col("id").alias("store_id"),
        F.col("address").alias("store_address"),
        "store_manager_name",
    )


def seller_side(team: DataFrame) -> DataFrame:
    return team.select(
        F.col("id").alias("sales_person_id"),
        F.col("first_name").alias("sales_person_first_name"),
        F.col("last_name").alias("sales_person_last_name"),
        F.col("address").alias("sales_person_address"),
        F.col("pincode").alias("sales_person_pincode"),
        F.col("joining_date").alias("sales_person_joining_date"),
        "manager_id",
        "is_manager",
    )


def join_customer(sales: DataFrame, customer: DataFrame) -> DataFrame:
    side = broadcast_if_small(customer_side(customer), bound=customer)
    return sales.select(*SALE_KEYS).join(side, "customer_id").select(*SALE_KEYS, *CUSTOMER_ATTRS)


def join_store(sales: DataFrame, store: DataFrame) -> DataFrame:
    side = broadcast_if_small(store_side(store), bound=store)
    return sales.select(*SALE_KEYS).join(side, "store_id").select(*SALE_KEYS, *STORE_ATTRS)


def join_sales_team(sales: DataFrame, team: DataFrame) -> DataFrame:
    side = broadcast_if_small(seller_side(team), bound=team)
    return sales.select(*SALE_KEYS).join(side, "sales_person_id").select(*SALE_KEYS, *SELLER_ATTRS)


def star_enrich(sales: DataFrame, dims: Dimensions) -> DataFrame:
    """The 19-column enriched sales: a sale survives only when all three dimensions match.

    The one join that may shuffle, with the customers, sees only sales whose
    store and seller exist, and without the attributes of either: these are
    broadcast and added last, so a task sorts short rows.
    """
    df = sales.select(*SALE_KEYS)
    df = df.join(broadcast_if_small(key_set(dims.store, "id", "store_id"), bound=dims.store), "store_id", "left_semi")
    sellers = key_set(dims.sales_team, "id", "sales_person_id")
    df = df.join(broadcast_if_small(sellers, bound=dims.sales_team), "sales_person_id", "left_semi")
    df = df.join(broadcast_if_small(customer_side(dims.customer), bound=dims.customer), "customer_id")
    df = df.join(broadcast_if_small(store_side(dims.store), bound=dims.store), "store_id")
    df = df.join(broadcast_if_small(seller_side(dims.sales_team), bound=dims.sales_team), "sales_person_id")
    return df.select(*ENRICHED_COLUMNS)


def key_set(df: DataFrame, key: str, alias: str, distinct: bool = False) -> DataFrame:
    """Non-NULL keys of a dimension, renamed for a join.

    A semi join needs no de-duplication (a repeated key never repeats a
    row); ``distinct=True`` is for outer joins, where it would.
    """
    keys = df.select(F.col(key).alias(alias)).where(F.col(alias).isNotNull())
    return keys.distinct() if distinct else keys


def enriched_daily(sales: DataFrame, dims: Dimensions) -> DataFrame:
    """Surviving sales totalled per (customer, store, seller, day).

    Columns: customer_id, store_id, sales_person_id, sales_date, n_rows,
    n_costed (rows with a total), total_cost (exact sum, NULL when none).
    Repeats and the hot walk-in customer collapse map-side; the customer
    analytics that need day-level detail (distinct days, distinct stores)
    start here.
    """
    return enriched_rollup(sales, dims, ["customer_id", "store_id", "sales_person_id", "sales_date"])


def enriched_rollup(sales: DataFrame, dims: Dimensions, keys: list, customer_filter: bool = True) -> DataFrame:
    """Surviving sales totalled by ``keys``: n_rows, n_costed, total_cost (exact sum, NULL when none).

    Semi joins drop the sales that miss a dimension before the aggregation, so
    with broadcast keys the only shuffle is the one at the caller's grain, after
    map-side partial aggregation. Customer keys too large for a broadcast meet
    the sales in a shuffle join whose skewed keys adaptive execution splits.
    ``customer_filter=False`` leaves the
    customer match to the caller (an inner join that adds customer columns).
    """
    df = sales.where(
        F.col("customer_id").isNotNull() & F.col("store_id").isNotNull() & F.col("sales_person_id").isNotNull()
    )
    df = df.join(broadcast_if_small(key_set(dims.store, "id", "store_id"), bound=dims.store), "store_id", "left_semi")
    sellers = key_set(dims.sales_team, "id", "sales_person_id")
    df = df.join(broadcast_if_small(sellers, bound=dims.sales_team), "sales_person_id", "left_semi")
    measures = [
        F.count(F.lit(1)).alias("n_rows"),
        F.count("total_cost").alias("n_costed"),
        F.sum("total_cost").alias("total_cost"),
    ]
    customers = key_set(dims.customer, "customer_id", "customer_id")
    if not customer_filter:
        return df.groupBy(*keys).agg(*measures)
    df = df.join(broadcast_if_small(customers), "customer_id", "left_semi")
    return df.groupBy(*keys).agg(*measures)


def orphan_flags(sales: DataFrame, dims: Dimensions) -> DataFrame:
    """The sales with ``reason``: the first dimension that fails to match, NULL for kept sales."""
    cust = key_set(dims.customer, "customer_id", "customer_id", distinct=True).withColumn("_c", F.lit(True))
    store = key_set(dims.store, "id", "store_id", distinct=True).withColumn("_s", F.lit(True))
    team = key_set(dims.sales_team, "id", "sales_person_id", distinct=True).withColumn("_t", F.lit(True))
    df = (
        sales.join(broadcast_if_small(store, bound=dims.store), "store_id", "left")
        .join(broadcast_if_small(team, bound=dims.sales_team), "sales_person_id", "left")
        .join(broadcast_if_small(cust, bound=dims.customer), "customer_id", "left")
    )
    reason = (
        F.when(F.col("_c").isNull(), F.lit("customer"))
        .when(F.col("_s").isNull(), F.lit("store"))
        .when(F.col("_t").isNull(), F.lit("sales_person"))
    )
    return df.select(*SALES_COLUMNS, reason.alias("reason"))


def orphan_sales(sales: DataFrame, dims: Dimensions) -> DataFrame:
    return orphan_flags(sales, dims).where(F.col("reason").isNotNull())


def enrich_loss_summary(sales: DataFrame, dims: Dimensions) -> DataFrame:
    """outcome ('kept' or the orphan reason), n_rows, total_cost."""
    return (
        orphan_flags(sales, dims)
        .groupBy(F.coalesce("reason", F.lit("kept")).alias("outcome"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("total_cost").try_cast("decimal(18,2)").alias("total_cost"))
    )


def latest_listing(product: DataFrame) -> DataFrame:
    """One catalogue listing per product name: the one with the highest id."""
    best = F.max(F.struct("id", "current_price", "old_price", "expiry_date")).alias("best")
    return (
        product.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(best)
        .select(
            F.col("name").alias("product_name"),
            F.col("best.current_price").alias("current_price"),
            F.col("best.old_price").alias("old_price"),
            F.col("best.expiry_date").alias("expiry_date"),
            F.lit(True).alias("_listed"),
        )
    )


def join_product_flagged(sales: DataFrame, product: DataFrame) -> DataFrame:
    listing = broadcast_if_small(latest_listing(product), bound=product)
    return sales.join(listing, "product_name", "left").select(
        *SALES_COLUMNS, "current_price", "old_price", "expiry_date", F.col("_listed").isNotNull().alias("matched")
    )


def join_product(sales: DataFrame, product: DataFrame) -> DataFrame:
    """The sales with the catalogue's current_price, old_price, expiry_date (left join by exact name)."""
    return join_product_flagged(sales, product).drop("matched")


def price_vs_catalog(sales: DataFrame, product: DataFrame) -> DataFrame:
    """(product_name, price) pairs sold at a price matching neither catalogue price."""
    df = join_product_flagged(sales, product).where(F.col("price").isNotNull())
    on_current = F.coalesce(F.col("price") == F.col("current_price"), F.lit(False))
    on_old = F.coalesce(F.col("price") == F.col("old_price"), F.lit(False))
    return (
        df.where(~F.col("matched") | ~(on_current | on_old))
        .groupBy("product_name", "price")
        .agg(
            F.first("matched").alias("matched"),
            F.first("current_price").alias("current_price"),
            F.first("old_price").alias("old_price"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )


def total_cost_mismatch(sales: DataFrame) -> DataFrame:
    """Sales whose stated total differs from price x quantity, with expected_total."""
    expected = F.col("price") * F.col("quantity")
    return sales.where(
        F.col("price").isNotNull()
        & F.col("quantity").isNotNull()
        & F.col("total_cost").isNotNull()
        & (F.col("total_cost") != expected)
    ).select(*SALES_COLUMNS, expected.try_cast("decimal(18,2)").alias("expected_total"))
