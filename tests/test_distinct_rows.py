"""The customer mart as de-duplicated sales."""

from storemart.functions.convert import month_start
from storemart.operators import enrich, marts, parse, validate
from tests.builders import HEADER, dims, landing
from tests.compare import bag


def test_repeated_sales_are_removed_before_the_totals_are_joined(spark, monkeypatch):
    rows = [f"1,121,pen,2023-03-{day:02d},1,10,2,20.00" for day in range(1, 29)]
    land = landing(spark, {"d/a.csv": [HEADER, *rows, "1,121,pen,2023-04-01,1,10,2,5.00", "2,122,ink,,2,5,3,", "2,122,ink,,2,5,3,7.00"]})
    people = dims(spark)
    sales = parse.union_batches(parse.conform_schema(land, validate.file_catalog(land)))
    mart = marts.customer_monthly_mart(sales, people)
    joined = []
    original = marts.customer_month_window_total

    def spy(enriched, mart):
        joined.append(enriched.select("customer_id", month_start(enriched["sales_date"])).count())
        return original(enriched, mart)

    monkeypatch.setattr(marts, "customer_month_window_total", spy)
    found = marts.distinct_rows(enrich.star_enrich(sales, people), mart, people).collect()
    assert bag(found) == bag(mart.collect()) and len(found) == 3
    assert joined == [3]
