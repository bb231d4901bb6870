"""How customers shop: retention by cohort, product mix, baskets, offers, and discounts from the catalogue."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storemart.functions.convert import month_start
from storemart.operators.enrich import enriched_rollup
from storemart.operators.sizing import broadcast_if_small
from storemart.session import materialize
from storemart.sources.tables import Dimensions

WALK_IN_CUSTOMER = 1  # the counter account that anonymous purchases are booked on
EXACT = "decimal(38,2)"


def customer_cohort_retention(sales: DataFrame, dims: Dimensions) -> DataFrame:
    """Customers by the month of their first purchase: how many buy again in each later month, and for how much.

    One row per cohort and month with a purchase; ``retention`` is the share of
    the cohort that bought. Windows see months per customer and months per
    cohort, never sales.
    """
    monthly = enriched_rollup(
        sales.where(F.col("sales_date").isNotNull()), dims, ["customer_id", month_start(F.col("sales_date")).alias("month")]
    )
    cohorts = (
        monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
        .groupBy("cohort_month", "month")
        .agg(F.count("*").alias("n_customers"), F.sum("total_cost").try_cast(EXACT).alias("total_sales"))
    )
    first = F.when(F.col("month") == F.col("cohort_month"), F.col("n_customers"))
    size = F.max(first).over(Window.partitionBy("cohort_month"))
    since = F.months_between("month", "cohort_month").cast("int")
    return cohorts.withColumn("cohort_size", size).select(
        "cohort_month", "month", since.alias("months_since"), "cohort_size", "n_customers",
        (F.col("n_customers") / F.col("cohort_size")).alias("retention"), "total_sales",
    )


def _part(amount, whole):
    return F.when(whole != 0, amount.cast("double") / whole.cast("double"))


def customer_basket_mix(sales: DataFrame, dims: Dimensions) -> DataFrame:
    """How each customer's spend of a month divides over products, next to the mix of all named customers.

    Missing months and product names are groups of their own. The customers'
    totals are read twice, so they are stored once.
    """
    keys = [month_start(F.col("sales_date")).alias("sales_date_month"), "customer_id", "product_name"]
    spend = enriched_rollup(sales, dims, keys).select(
        "sales_date_month", "customer_id", "product_name", F.coalesce("total_cost", F.lit(0)).cast(EXACT).alias("spend")
    )
    spend = materialize(spend, "product-spend")
    named = F.when(F.col("customer_id") != WALK_IN_CUSTOMER, F.col("spend")).otherwise(0)
    products = spend.groupBy(F.col("sales_date_month").alias("m"), F.col("product_name").alias("p")).agg(F.sum(named).alias("named"))
    mix = products.select("m", "p", _part(F.col("named"), F.sum("named").over(Window.partitionBy("m"))).alias("named_share"))
    own = F.sum("spend").over(Window.partitionBy("sales_date_month", "customer_id"))
    shares = spend.withColumn("share", _part(F.col("spend"), own))
    same = F.col("sales_date_month").eqNullSafe(F.col("m")) & F.col("product_name").eqNullSafe(F.col("p"))
    return shares.join(mix, same).select("sales_date_month", "customer_id", "product_name", "spend", "share", "named_share")


def products_bought_together(sales: DataFrame, dims: Dimensions) -> DataFrame:
    """Pairs of products that customers buy on the same day, and how much more often than chance.

    A basket is what one named customer buys on one day, so it holds at most the
    catalogue. Names compare without case and surrounding spaces.
    """
    product = F.lower(F.trim("product_name"))
    bought = sales.where(F.col("sales_date").isNotNull() & (F.col("customer_id") != WALK_IN_CUSTOMER) & (product != ""))
    baskets = (
        enriched_rollup(bought, dims, ["customer_id", "sales_date", product.alias("product")])
        .groupBy("customer_id", "sales_date")
        .agg(F.array_sort(F.collect_set("product")).alias("products"))
        .select("products")
    )
    baskets = materialize(baskets, "baskets")
    n_all = baskets.count()
    after = lambda i: F.slice("products", i + 2, F.size("products"))
    pairs = F.flatten(F.transform("products", lambda a, i: F.transform(after(i), lambda b: F.struct(a.alias("product_a"), b.alias("product_b")))))
    both = baskets.select(F.explode(pairs).alias("pair")).groupBy("pair.product_a", "pair.product_b").agg(F.count("*").alias("n_baskets"))
    each = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count("*").alias("n"))
    counted = both.join(each.toDF("product_a", "n_a"), "product_a").join(each.toDF("product_b", "n_b"), "product_b")
    with_a = F.col("n_baskets") / F.col("n_a")
    return counted.select(
        "product_a", "product_b", "n_baskets", with_a.alias("confidence_ab"), (F.col("n_baskets") / F.col("n_b")).alias("confidence_ba"),
        (with_a / (F.col("n_b") / F.lit(n_all))).alias("lift"),
    )


def catalogue_discounts(sales: DataFrame, product: DataFrame) -> DataFrame:
    """Per store and month, the value of the sales at the catalogue prices of their days, and what was charged.

    A day's listing of a product is its newest one created by then; its old price
    holds until the day it was updated. Sales are totalled per store, product
    and day before they meet the catalogue.
    """
    value = (F.col("price") * F.col("quantity")).cast(EXACT)
    daily = (
        sales.where(F.col("store_id").isNotNull() & F.col("sales_date").isNotNull() & F.col("price").isNotNull() & F.col("quantity").isNotNull())
        .groupBy("store_id", "product_name", "sales_date")
        .agg(F.count("*").alias("n"), F.sum("quantity").alias("units"), F.sum(value).alias("sold"))
    )
    listings = product.groupBy(F.col("name").alias("product_name")).agg(
        F.collect_list(F.struct("created_date", "id", "updated_date", "old_price", "current_price")).alias("listings")
    )
    day = F.col("sales_date")
    known = F.filter("listings", lambda x: x["created_date"].isNull() | (F.to_date(x["created_date"]) <= day))
    priced = daily.join(broadcast_if_small(listings, bound=product), "product_name", "left").withColumn("listing", F.array_max(known))
    old = F.to_date("listing.updated_date") > day
    priced = priced.withColumn("list_price", F.when(old, F.col("listing.old_price")).otherwise(F.col("listing.current_price")))
    over_priced = lambda amount: F.coalesce(F.sum(F.when(F.col("list_price").isNotNull(), amount)), F.lit(0))
    totals = priced.groupBy("store_id", month_start(day).alias("month")).agg(
        F.sum("n").alias("n_rows"),
        over_priced(F.col("n")).alias("n_priced"),
        over_priced(F.col("list_price") * F.col("units")).cast(EXACT).alias("list_value"),
        over_priced(F.col("sold")).cast(EXACT).alias("sold_value"),
    )
    return totals.withColumn("discount", (F.col("list_value") - F.col("sold_value")).cast(EXACT))


def product_recommendations(sales: DataFrame, dims: Dimensions, as_of: dt.date, n: int = 5) -> DataFrame:
    """The ``n`` products with the most buyers that a customer has not bought yet, for every named customer.

    Only sales dated before ``as_of`` are read. A customer who bought k products
    finds n new ones among the k + n most popular, so each is compared with that
    many places of the list and not with the whole catalogue. Equally popular
    products come in the order of their names, which compare without case and
    surrounding spaces.
    """
    product = F.lower(F.trim("product_name"))
    past = sales.where((F.col("sales_date") < F.lit(as_of)) & (F.col("customer_id") != WALK_IN_CUSTOMER) & (product != ""))
    bought = enriched_rollup(past, dims, ["customer_id", product.alias("product_name")]).select("customer_id", "product_name")
    bought = materialize(bought, "bought-products")
    customers = bought.groupBy("customer_id").agg(F.count("*").cast("int").alias("k"))
    longest = customers.agg(F.max("k")).first()[0] or 0
    by_buyers = [F.desc("buyers"), F.asc("product_name")]
    popular = bought.groupBy("product_name").agg(F.count("*").alias("buyers")).orderBy(*by_buyers).limit(longest + n)
    # At most as many rows as one customer bought products, plus n.
    places = F.broadcast(popular.select("product_name", F.row_number().over(Window.orderBy(*by_buyers)).alias("place")))
    offers = customers.select("customer_id", F.explode(F.sequence(F.lit(1), F.col("k") + n)).alias("place")).join(places, "place")
    new = offers.join(bought, ["customer_id", "product_name"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy("place"))
    return new.withColumn("rank", rank).where(F.col("rank") <= n).select("customer_id", "rank", "product_name")
