"""Customers are offered the most popular products that are new to them."""

import datetime as dt

from storemart.operators import shopping
from storemart.schema import SALES_SCHEMA
from tests.builders import dims
from tests.compare import bag

DAY, AS_OF = dt.date(2024, 5, 1), dt.date(2024, 6, 1)


def test_recommendations_by_hand(spark):
    rows = [
        (2, "Tea "), (2, "tea"), (3, "tea"), (4, "tea"), (2, "salt"), (3, "salt"), (3, "milk"), (4, "oil"), (1, "beer"), (9, "wine"), (2, None), (2, " "),
    ]
    sales = [(c, 121, p, DAY, 1, None, 1, None, None) for c, p in rows]
    sales += [(c, 121, "milk", AS_OF, 1, None, 1, None, None) for c in (2, 4, 5)] + [(2, 121, "oil", None, 1, None, 1, None, None)]
    d = dims(spark, customers=(1, 2, 3, 4, 5))
    got = shopping.product_recommendations(spark.createDataFrame(sales, SALES_SCHEMA), d, AS_OF, n=2)
    assert bag(got.collect()) == bag([(2, 1, "milk"), (2, 2, "oil"), (3, 1, "oil"), (4, 1, "salt"), (4, 2, "milk")])
    assert shopping.product_recommendations(spark.createDataFrame([], SALES_SCHEMA), d, AS_OF).count() == 0
