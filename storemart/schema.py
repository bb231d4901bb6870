"""Canonical column names and types shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight column names every sales file must carry, in their canonical order.
MANDATORY_COLUMNS = [
    "customer_id",
    "store_id",
    "product_name",
    "sales_date",
    "sales_person_id",
    "price",
    "quantity",
    "total_cost",
]

# The seven mandatory columns that are converted from text to a typed value.
CONVERTED_COLUMNS = [c for c in MANDATORY_COLUMNS if c != "product_name"]

MONEY = T.DecimalType(10, 2)
TOTAL = T.DecimalType(18, 2)

SALES_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("sales_date", T.DateType()),
        T.StructField("sales_person_id", T.LongType()),
        T.StructField("price", MONEY),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("total_cost", TOTAL),
        T.StructField("additional_column", T.StringType()),
    ]
)
SALES_COLUMNS = [f.name for f in SALES_SCHEMA.fields]

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("file_location", T.StringType()),
        T.StructField("created_date", T.TimestampType()),
        T.StructField("updated_date", T.TimestampType()),
        T.StructField("status", T.StringType()),
    ]
)

CUSTOMER_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("pincode", T.StringType()),
        T.StructField("phone_number", T.StringType()),
        T.StructField("customer_joining_date", T.DateType()),
    ]
)
STORE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("address", T.StringType()),
        T.StructField("store_pincode", T.StringType()),
        T.StructField("store_manager_name", T.StringType()),
        T.StructField("store_opening_date", T.DateType()),
        T.StructField("reviews", T.StringType()),
    ]
)
SALES_TEAM_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("manager_id", T.LongType()),
        T.StructField("is_manager", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("pincode", T.StringType()),
        T.StructField("joining_date", T.DateType()),
    ]
)
PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("current_price", MONEY),
        T.StructField("old_price", MONEY),
        T.StructField("created_date", T.TimestampType()),
        T.StructField("updated_date", T.TimestampType()),
        T.StructField("expiry_date", T.DateType()),
    ]
)

# Dimension name -> (declared schema, key column).
DIMENSIONS = {
    "customer_master": (CUSTOMER_SCHEMA, "customer_id"),
    "store_master": (STORE_SCHEMA, "id"),
    "sales_team": (SALES_TEAM_SCHEMA, "id"),
    "product_master": (PRODUCT_SCHEMA, "id"),
}

CUSTOMER_MART_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("phone_number", T.StringType()),
        T.StructField("sales_date_month", T.DateType()),
        T.StructField("total_sales", TOTAL),
    ]
)
CUSTOMER_MART_COLUMNS = [f.name for f in CUSTOMER_MART_SCHEMA.fields]

SALES_TEAM_MART_COLUMNS = [
    "store_id",
    "sales_person_id",
    "full_name",
    "sales_month",
    "total_sales",
    "rank",
    "incentive",
]
