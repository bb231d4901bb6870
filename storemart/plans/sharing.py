"""Share the customer mart with personal data encrypted under a passphrase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storemart.functions import crypto
from storemart.schema import CUSTOMER_MART_COLUMNS, CUSTOMER_MART_SCHEMA
from storemart.sinks import files as file_sinks

PERSONAL = ("full_name", "address", "phone_number")
OPEN = ("customer_id", "sales_date_month", "total_sales")


def protect_mart(mart: DataFrame, passphrase: str, salt: str) -> DataFrame:
    """The mart with ``full_name_enc``, ``address_enc`` and ``phone_number_enc`` in place of the clear values."""
    key = crypto.key_column(mart.sparkSession, crypto.derive_key(passphrase, salt))
    return mart.select(*OPEN, *[crypto.encrypt(F.col(c), key).alias(f"{c}_enc") for c in PERSONAL])


def publish_protected_mart(mart: DataFrame, path: str, passphrase: str, salt: str) -> DataFrame:
    """Write the protected mart by month to ``path`` and read it back, still encrypted."""
    protected = protect_mart(mart, passphrase, salt)
    file_sinks.write_partitioned(protected, path, ["sales_date_month"], replace_all=True)
    return file_sinks.read_partitioned(mart.sparkSession, path, protected.schema)


def read_protected_mart(spark: SparkSession, path: str, passphrase: str, salt: str) -> DataFrame:
    """The customer mart in clear. With another passphrase or salt the personal columns are NULL."""
    key = crypto.key_column(spark, crypto.derive_key(passphrase, salt))
    types = {f.name: f.dataType.simpleString() for f in CUSTOMER_MART_SCHEMA}
    stored = ", ".join([*(f"{c} {types[c]}" for c in OPEN), *(f"{c}_enc string" for c in PERSONAL)])
    clear = spark.read.schema(stored).parquet(path).select(*OPEN, *[crypto.decrypt(F.col(f"{c}_enc"), key).alias(c) for c in PERSONAL])
    return clear.select(*CUSTOMER_MART_COLUMNS)
