"""Small landing snapshots and dimensions built in memory for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from storemart.schema import CUSTOMER_SCHEMA, PRODUCT_SCHEMA, SALES_TEAM_SCHEMA, STORE_SCHEMA
from storemart.sources.tables import Dimensions, Landing

HEADER = "customer_id,store_id,product_name,sales_date,sales_person_id,price,quantity,total_cost"
T0 = dt.datetime(2023, 4, 2, 10, 0, 0)


def landing(spark: SparkSession, files: dict) -> Landing:
    """``files`` maps a path to its lines (a list of str) or to (modified_at, lines)."""
    file_rows, line_rows = [], []
    for i, (path, spec) in enumerate(files.items()):
        at, lines = spec if isinstance(spec, tuple) else (T0 + dt.timedelta(minutes=i), spec)
        size = sum(len(line.encode("utf-8")) + 1 for line in lines)
        file_rows.append((path, size, at))
        line_rows.extend((path, n, line) for n, line in enumerate(lines, start=1))
    return Landing(
        spark.createDataFrame(file_rows, "file_path string, size_bytes bigint, modified_at timestamp"),
        spark.createDataFrame(line_rows, "file_path string, line_no int, line string"),
    )


def dims(spark: SparkSession, customers=(1, 2), stores=(121, 122), sellers=(1, 2, 3, 4)) -> Dimensions:
    """Dimensions with made-up people and places; every address differs so mix-ups show."""
    cust = [
        (c, f"First{c}", f"Last{c}", f"Home {c}", f"56000{c}", f"91000000{c:02d}", dt.date(2020, 1, 1))
        for c in customers
    ]
    store = [(s, f"Shop street {s}", "560001", f"Manager {s}", dt.date(2019, 1, 1), "fine") for s in stores]
    team = [
        (p, f"Seller{p}", f"Surname{p}", None if p == sellers[0] else sellers[0], "N", f"Desk {p}", "560002",
         dt.date(2021, 1, 1))
        for p in sellers
    ]
    product = [(1, "rice", None, None, None, None, None)]
    return Dimensions(
        spark.createDataFrame(cust, CUSTOMER_SCHEMA),
        spark.createDataFrame(store, STORE_SCHEMA),
        spark.createDataFrame(team, SALES_TEAM_SCHEMA),
        spark.createDataFrame(product, PRODUCT_SCHEMA),
    )
