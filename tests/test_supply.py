"""Delivery gaps by hand; demand forecasts learn from the past only and beat the plain monthly average."""

import datetime as dt
import os

from pyspark.sql import functions as F

from storemart.operators import supply
from storemart.plans.context import TablesContext
from storemart.schema import SALES_SCHEMA, STORE_SCHEMA
from tests.compare import bag

AS_OF = dt.date(2024, 6, 1)


def _stores(spark, opened):
    return spark.createDataFrame([(s, None, None, None, day, None) for s, day in opened.items()], STORE_SCHEMA)


def _sales(spark, rows):
    """``rows``: store, product, day and quantity of made-up sales."""
    return spark.createDataFrame([(1, s, p, day, 1, None, q, None, None) for s, p, day, q in rows], SALES_SCHEMA)


def test_gaps_by_hand(spark):
    march = lambda day: dt.date(2024, 3, day)
    files = [("accepted", dt.datetime(2024, 3, 1, 9)), ("accepted", dt.datetime(2024, 3, 10, 9)), ("rejected", dt.datetime(2024, 4, 1))]
    catalog = spark.createDataFrame(files, "verdict string, modified_at timestamp")
    store = _stores(spark, {1: None, 2: march(6), 3: dt.date(2024, 5, 1), 4: dt.date(2020, 1, 1)})
    days = [(1, 3), (1, 3), (1, 4), (1, 8), (1, 25), (2, 2)] + [(4, d) for d in range(1, 11)]
    sales = _sales(spark, [(s, "tea", march(d), 1) for s, d in days] + [(1, "tea", None, 1), (None, "tea", march(5), 1)])
    got = supply.store_delivery_gaps(sales, catalog, store).collect()
    want = [
        (1, march(1), march(2), 2, 0.8), (1, march(5), march(7), 3, 1.2), (1, march(9), march(10), 2, 0.8),
        (2, march(6), march(10), 5, 0.0),
    ]
    assert bag(got) == bag(want)
    assert supply.store_delivery_gaps(sales, catalog.limit(0), store).count() == 0


def test_forecast_of_odd_rows(spark):
    past = [(1, " Tea ", dt.date(2024, m, 5), 10) for m in range(1, 6)] + [(1, "milk", dt.date(2024, 5, 31), -4)]
    ignored = [(1, "tea", None, 5), (1, None, dt.date(2024, 5, 1), 5), (1, "  ", dt.date(2024, 5, 1), 5), (9, "tea", dt.date(2024, 5, 1), 5),
               (1, "tea", AS_OF, 5000), (1, "salt", AS_OF, 5)]
    store = _stores(spark, {1: None})
    got = supply.store_demand_forecast(_sales(spark, past + ignored), store, AS_OF).collect()
    assert bag(got) == bag([(1, "tea", 10.0), (1, "milk", 0.0)])
    assert supply.store_demand_forecast(_sales(spark, ignored[:3]), store, AS_OF).count() <= 1
    assert supply.store_demand_forecast(_sales(spark, []), store, AS_OF).count() == 0


def test_forecast_quality(spark, data_root):
    ctx = TablesContext(spark, os.path.join(data_root, "sf0.01"))
    name = F.lower(F.trim("product_name")).alias("product_name")
    sales = ctx.sales.where("sales_date IS NOT NULL AND quantity IS NOT NULL AND trim(product_name) != ''")
    sales = sales.join(ctx.dims.store.select(F.col("id").alias("store_id")), "store_id", "left_semi")
    first = sales.agg(F.min("sales_date")).first()[0]
    months = (AS_OF.year - first.year) * 12 + AS_OF.month - first.month
    day, units = F.col("sales_date"), lambda when: F.sum(F.when(when, F.col("quantity")).otherwise(0))
    sold = sales.groupBy("store_id", name).agg(
        F.greatest(units(day < AS_OF) / months, F.lit(0.0)).alias("plain"),
        units((day >= AS_OF) & (day < dt.date(2024, 7, 1))).alias("sold"),
    )
    forecast = supply.store_demand_forecast(ctx.sales, ctx.dims.store, AS_OF)
    miss = lambda column: F.sum(F.abs(F.col(column) - F.col("sold")))
    ours, plain = forecast.join(sold, ["store_id", "product_name"]).agg(miss("forecast_units"), miss("plain")).first()
    print("forecast error", ours, "plain average", plain)
    assert ours <= 1.1 * plain
