"""A hand-computed case: duplicates count twice, orphans drop, ties share the incentive."""

import datetime as dt
from decimal import Decimal

from storemart.operators import marts, parse, validate
from tests.builders import HEADER, dims, landing

GOLDEN = [
    HEADER,
    "1,121,rice,2023-03-03,1,50,2,100",
    "1,121,rice,2023-03-03,1,50,2,100",
    "1,122,soap,2023-03-31,4,1.5,3,4.5",
    "1,121,salt,2023-04-01,2,20,1,20",
    "2,121,tea,2023-03-10,2,100,2,200",
    "2,121,jam,2023-03-15,3,40,1,40",
    "99,121,rice,2023-03-10,3,50,1,50",
    "2,999,rice,2023-03-10,1,50,1,50",
]


def _sales(spark):
    land = landing(spark, {"drop/golden.csv": GOLDEN})
    return parse.union_batches(parse.conform_schema(land, validate.file_catalog(land)))


def test_customer_mart(spark):
    rows = marts.customer_monthly_mart(_sales(spark), dims(spark)).collect()
    got = {(r.customer_id, r.sales_date_month, r.total_sales) for r in rows}
    assert got == {
        (1, dt.date(2023, 3, 1), Decimal("204.50")),
        (1, dt.date(2023, 4, 1), Decimal("20.00")),
        (2, dt.date(2023, 3, 1), Decimal("240.00")),
    }
    assert {r.full_name for r in rows} == {"First1 Last1", "First2 Last2"}


def test_sales_incentive(spark):
    mart = marts.sales_team_monthly_mart(_sales(spark), dims(spark))
    rows = marts.sales_incentive(mart).collect()
    got = {(r.store_id, r.sales_person_id, r.sales_month, r.total_sales, r.incentive) for r in rows}
    assert got == {
        (121, 1, "2023-03", Decimal("200.00"), Decimal("2.00")),
        (121, 2, "2023-03", Decimal("200.00"), Decimal("2.00")),
        (121, 2, "2023-04", Decimal("20.00"), Decimal("0.20")),
        (121, 3, "2023-03", Decimal("40.00"), Decimal("0.00")),
        (122, 4, "2023-03", Decimal("4.50"), Decimal("0.05")),
    }


def test_window_total_matches_mart(spark):
    from storemart.operators import enrich

    sales = _sales(spark)
    d = dims(spark)
    mart = marts.customer_monthly_mart(sales, d)
    rows = marts.customer_month_window_total(enrich.star_enrich(sales, d), mart)
    triples = {(r.customer_id, r.sales_date_month, r.total_sales) for r in rows.collect()}
    assert triples == {(r.customer_id, r.sales_date_month, r.total_sales) for r in mart.collect()}
    assert rows.count() == 6


def test_incentive_of_an_extreme_total(spark):
    rows = [(121, 1, "A", "2023-03", Decimal("9999999999999999.99")), (121, 2, "B", "2023-03", Decimal("5.00")), (122, 2, "B", "2023-03", Decimal("5.00"))]
    mart = spark.createDataFrame(rows, "store_id long, sales_person_id long, full_name string, sales_month string, total_sales decimal(18,2)")
    found = {(r.store_id, r.sales_person_id): (r["rank"], r.incentive) for r in marts.sales_incentive(mart).collect()}
    assert found == {(121, 1): (1, None), (121, 2): (2, Decimal("0.00")), (122, 2): (1, Decimal("0.05"))}
