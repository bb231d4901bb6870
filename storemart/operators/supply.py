"""What stores fail to deliver, and what they will need: days without sales, and next month's demand."""

from __future__ import annotations

import datetime as dt
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storemart.operators.sizing import broadcast_if_small
from storemart.session import materialize


def store_delivery_gaps(sales: DataFrame, catalog: DataFrame, store: DataFrame) -> DataFrame:
    """Runs of days on which a store has no sales though files were landing, with the sales to expect on them.

    A store's period starts when the first accepted file landed, or when the
    store opened if that is later, and ends when the last one landed. Sales are
    counted per store and day first; the day before and the day after the period
    close the runs at its ends, so a run is the space between two neighbouring days.
    """
    landed = F.to_date("modified_at")
    first, last = catalog.where("verdict = 'accepted'").agg(F.min(landed), F.max(landed)).first()
    start, end = F.greatest(F.lit(first).cast("date"), "store_opening_date"), F.lit(last).cast("date")
    periods = store.select(F.col("id").alias("store_id"), start.alias("start"), end.alias("end")).where("start <= end")
    sold = sales.groupBy("store_id", F.col("sales_date").alias("day")).agg(F.count("*").alias("n"))
    inside = sold.join(broadcast_if_small(periods, bound=store), "store_id").where("day BETWEEN start AND end")
    bounds = F.explode(F.array(F.date_sub("start", 1), F.date_add("end", 1)))
    days = inside.unionByName(periods.select("*", bounds.alias("day"), F.lit(0).cast("bigint").alias("n")))
    of_store = Window.partitionBy("store_id")
    days = days.select(
        "store_id",
        "day",
        F.lag("day").over(of_store.orderBy("day")).alias("before"),
        (F.sum("n").over(of_store) / (F.datediff("end", "start") + 1)).alias("daily_sales"),
    )
    n_days = (F.datediff("day", "before") - 1).cast("bigint")
    return days.where(n_days > 0).select(
        "store_id",
        F.date_add("before", 1).alias("first_day"),
        F.date_sub("day", 1).alias("last_day"),
        n_days.alias("n_days"),
        (F.col("daily_sales") * n_days).alias("expected_sales"),
    )


# The forecasts that are tried: the average month of the last few months (and of all), or a part of it. Demand
# that comes in bursts is overstated by its average most of the time.
SPANS = (3, 6, 12, 24)
SHARES = (1.0, 0.9, 0.8, 0.7)
TRIAL_MONTHS = 3


def _units(after: int, until: int) -> Column:
    """Units sold in the months from ``after`` + 1 to ``until`` months before the forecast one."""
    months_ago = F.col("months_ago")
    return F.sum(F.when((months_ago > after) & (months_ago <= until), F.col("units")).otherwise(0))


def store_demand_forecast(sales: DataFrame, store: DataFrame, as_of: dt.date) -> DataFrame:
    """Units of each product that every store will sell in the month starting at ``as_of``.

    Every candidate forecast is made for each of the last few months from the
    months before it, and the one with the smallest total error is used. Only
    sales dated before ``as_of`` are read. They are totalled per store, product
    and month, once, before anything else; the driver sees one row of errors.
    Names compare without case and surrounding spaces.
    """
    name = F.lower(F.trim("product_name"))
    day = F.col("sales_date")
    months_ago = (as_of.year - F.year(day)) * 12 + as_of.month - F.month(day)
    past = sales.where((day < F.lit(as_of)) & F.col("quantity").isNotNull() & (name != ""))
    stores = store.select(F.col("id").alias("store_id"))
    monthly = (
        past.join(broadcast_if_small(stores, bound=store), "store_id", "left_semi")
        .groupBy("store_id", name.alias("product_name"), months_ago.alias("months_ago"))
        .agg(F.sum("quantity").alias("units"))
    )
    monthly = materialize(monthly, "monthly-units")
    longest = monthly.agg(F.max("months_ago")).first()[0] or 1
    series = monthly.groupBy("store_id", "product_name")

    def average(month: int, span: int | None) -> Column:
        months = max(min(span or longest, longest - month), 1)
        return F.greatest(_units(month, month + months) / months, F.lit(0.0))

    candidates = list(product((None, *SPANS), SHARES))
    trials = range(1, TRIAL_MONTHS + 1)
    tried = series.agg(
        *[_units(t - 1, t).alias(f"sold_{t}") for t in trials],
        *[average(t, span).alias(f"average_{span}_{t}") for t in trials for span in (None, *SPANS)],
    )
    error = lambda span, share: sum(F.abs(F.col(f"average_{span}_{t}") * share - F.col(f"sold_{t}")) for t in trials)
    errors = tried.agg(*[F.coalesce(F.sum(error(*c)), F.lit(0.0)) for c in candidates]).first()
    span, share = candidates[errors.index(min(errors))]
    return series.agg((average(0, span) * share).alias("forecast_units"))
