"""Monthly payrolls: each pays what the files landed by the month's end make due, less what was paid before."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storemart.functions.convert import month_start, month_text
from storemart.operators.enrich import enriched_rollup
from storemart.operators.sizing import broadcast_if_small
from storemart.session import materialize
from storemart.sinks.folders import committed_subfolders
from storemart.sources.tables import Dimensions

PAYROLL_SCHEMA = (
    "payroll_month date, store_id bigint, sales_person_id bigint, sales_month string, due decimal(18,2), payment decimal(18,2)"
)
SELLER_MONTH = ["store_id", "sales_person_id", "sales_month"]


def incentives_due(conformed: DataFrame, accepted: DataFrame, dims: Dimensions, rate: Decimal = Decimal("0.01")) -> DataFrame:
    """payroll_month, store_id, sales_person_id, sales_month, due: the incentives as each payroll knows them.

    The best sellers of a store and month are due ``rate`` of their total, the
    others 0. A store's month has rows only for payrolls before which files with
    sales of it landed, as nothing changes in the others. Sales are totalled by
    the month their file landed in before they are added up over payrolls.
    """
    landed = accepted.select("file_path", month_start(F.col("modified_at")).alias("landed"))
    sales = conformed.join(broadcast_if_small(landed, bound=accepted), "file_path")
    keys = ["landed", "store_id", "sales_person_id", month_text(F.col("sales_date")).alias("sales_month")]
    totals = materialize(enriched_rollup(sales, dims, keys), "landed-totals")
    changes = totals.groupBy(F.col("store_id").alias("s"), F.col("sales_month").alias("m")).agg(F.collect_set("landed").alias("changes"))
    same = (F.col("store_id") == F.col("s")) & F.col("sales_month").eqNullSafe(F.col("m"))
    later = F.filter("changes", lambda month: month >= F.col("landed"))
    known = (
        totals.join(changes, same)
        .select(*SELLER_MONTH, "total_cost", F.explode(later).alias("payroll_month"))
        .groupBy("payroll_month", *SELLER_MONTH)
        .agg(F.sum("total_cost").alias("total"))
    )
    best = F.max("total").over(Window.partitionBy("payroll_month", "store_id", "sales_month"))
    pay = F.round(F.col("total") * F.lit(rate), 2)
    ranked = known.withColumn("best", best)
    due = F.when(F.col("total") == F.col("best"), pay).otherwise(F.lit(Decimal("0.00"))).try_cast("decimal(18,2)")
    return ranked.select("payroll_month", *SELLER_MONTH, due.alias("due"))


def read_payrolls(spark: SparkSession, folder: str) -> DataFrame:
    """All payrolls stored in ``folder``."""
    paid = committed_subfolders(spark, folder, "month=")
    return spark.read.schema(PAYROLL_SCHEMA).parquet(*paid) if paid else spark.createDataFrame([], PAYROLL_SCHEMA)


def run_payrolls(
    spark: SparkSession, conformed: DataFrame, catalog: DataFrame, dims: Dimensions, folder: str, today: dt.date
) -> DataFrame:
    """Store the payrolls of all months that ended before ``today`` and have none yet; return all payrolls.

    There is one for every month in which an accepted file landed, in a folder
    of its own that later runs never touch. A payment is the difference from
    the amount that the stored payrolls last found due, so late sales settle
    themselves. Payrolls are stored in the order of their months, and a run
    that stopped midway is continued by the next one.
    """
    accepted = catalog.where("verdict = 'accepted'")
    landed = accepted.select(month_start(F.col("modified_at")).alias("month")).distinct()
    paid = [dt.date.fromisoformat(p.rsplit("=", 1)[1].split(".")[0]) for p in committed_subfolders(spark, folder, "month=")]
    last_paid = max(paid, default=dt.date.min)
    months = sorted(m for (m,) in landed.where(F.col("month") < F.lit(today.replace(day=1))).collect() if m > last_paid)
    if not months:
        return read_payrolls(spark, folder)
    before = read_payrolls(spark, folder).groupBy(*SELLER_MONTH).agg(
        F.max("payroll_month").alias("payroll_month"), F.max_by("due", "payroll_month").alias("due")
    )
    new = F.col("payroll_month").isin(months)
    dues = incentives_due(conformed, accepted, dims).where(new).unionByName(before)
    previous = F.lag("due", 1, Decimal("0.00")).over(Window.partitionBy(*SELLER_MONTH).orderBy("payroll_month"))
    payment = (F.col("due") - F.col("previous")).try_cast("decimal(18,2)").alias("payment")
    changed = dues.withColumn("previous", previous).where(new & (F.col("due") != F.col("previous")))
    payments = materialize(changed.select("payroll_month", *SELLER_MONTH, "due", payment), "payments")
    for month in months:
        payments.where(F.col("payroll_month") == F.lit(month)).write.parquet(f"{folder}/month={month}.{uuid.uuid4().hex}")
    return read_payrolls(spark, folder)
