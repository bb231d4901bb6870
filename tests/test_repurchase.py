"""The repurchase score: learned from the past only, and as good at ranking as counting purchases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storemart.operators.repurchase import purchase_history, repurchase_score
from storemart.plans.context import TablesContext
from tests.builders import dims

AS_OF = dt.date(2024, 6, 1)
SALE = "customer_id bigint, store_id bigint, sales_person_id bigint, sales_date date, total_cost decimal(18,2)"


def sales_of(spark, days):
    return spark.createDataFrame([(c, 121, 1, d, None) for c, d in days], SALE)


def ranking_quality(scores, bought):
    """Share of pairs of a buyer and a non-buyer in which the buyer has the higher score."""
    yes = [s for c, s in scores.items() if c in bought]
    no = [s for c, s in scores.items() if c not in bought]
    return sum((y > n) + 0.5 * (y == n) for y in yes for n in no) / (len(yes) * len(no))


def test_history_counts_days_before_each_month(spark):
    days = [(1, dt.date(2024, 5, 31)), (1, dt.date(2024, 5, 31)), (1, dt.date(2024, 4, 1)), (1, dt.date(2024, 1, 2)),
            (1, AS_OF), (2, AS_OF), (9, dt.date(2024, 5, 1)), (None, dt.date(2024, 5, 1)), (2, None)]
    rows = purchase_history(sales_of(spark, days), dims(spark), AS_OF, months=3).collect()
    assert sorted(map(tuple, rows)) == [
        (1, 0, 3, 2, 1, 0.0),
        (1, 1, 2, 1, 30, 1.0),
        (1, 2, 1, 1, 90, 1.0),
        (1, 3, 1, 1, 59, 0.0),
    ]


def test_regular_customers_score_higher(spark):
    months = [dt.date(2023, m, 5) for m in range(1, 13)] + [dt.date(2024, m, 5) for m in range(1, 6)]
    regular = [(c, d) for c in range(1, 21) for d in months]
    once = [(c, dt.date(2023, c % 12 + 1, 7)) for c in range(21, 41)]
    people = dims(spark, customers=range(1, 41))
    scores = dict(repurchase_score(sales_of(spark, regular + once), people, AS_OF).collect())
    assert set(scores) == set(range(1, 41))
    assert min(scores[c] for c in range(1, 21)) > 0.8 and max(scores[c] for c in range(21, 41)) < 0.4


@pytest.mark.parametrize("days", [
    [(1, dt.date(2024, 5, 20)), (2, dt.date(2024, 5, 20)), (2, dt.date(2024, 5, 21))],
    [],
])
def test_no_earlier_month_to_learn_from(spark, days):
    scores = dict(repurchase_score(sales_of(spark, days), dims(spark), AS_OF).collect())
    assert set(scores) == {c for c, _ in days}
    assert not days or 0 < scores[1] < scores[2] < 1


def test_later_sales_move_no_score_and_ranking_keeps_up_with_counting(spark, data_root):
    c = TablesContext(spark, f"{data_root}/sf0.01")
    sales = c.sales.where("sales_date is not null")
    scores = dict(repurchase_score(sales, c.dims, AS_OF).collect())
    later = F.col("sales_date") >= F.lit(AS_OF)
    changed = sales.where(~later).unionByName(sales.where(later & (F.col("customer_id") % 2 == 0)))
    assert dict(repurchase_score(changed, c.dims, AS_OF).collect()) == scores

    known = purchase_history(sales, c.dims, AS_OF, months=0)
    counts = {r["customer_id"]: r["days"] for r in known.collect()}
    next_month = purchase_history(sales, c.dims, dt.date(2024, 7, 1), months=1).where("months_ago = 1 and bought = 1")
    bought = {r["customer_id"] for r in next_month.collect()}
    assert set(scores) == set(counts)
    assert ranking_quality(scores, bought) >= ranking_quality(counts, bought) - 0.05
