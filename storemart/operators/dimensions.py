"""Dimension loading with key checks, and column encryption of the customer table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemart.functions import crypto


def key_report(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """One row: table_name, n_rows, n_null_keys, n_duplicate_keys (a key present k > 1 times counts k)."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("k"))
    return per_key.agg(
        F.sum("k").alias("n_rows"),
        F.sum(F.when(F.col(key).isNull(), F.col("k")).otherwise(0)).alias("n_null_keys"),
        F.sum(F.when(F.col(key).isNotNull() & (F.col("k") > 1), F.col("k")).otherwise(0)).alias("n_duplicate_keys"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("n_null_keys", F.lit(0)).cast("bigint").alias("n_null_keys"),
        F.coalesce("n_duplicate_keys", F.lit(0)).cast("bigint").alias("n_duplicate_keys"),
    )


def key_reports(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    return reduce(DataFrame.unionByName, [key_report(df, name, key) for name, (df, key) in tables.items()])


def encrypt_customer_contacts(customer: DataFrame, key: bytes) -> DataFrame:
    """customer_id with phone_number_enc and address_enc."""
    secret = crypto.key_column(customer.sparkSession, key)
    return customer.select(
        "customer_id",
        crypto.encrypt(F.col("phone_number"), secret).alias("phone_number_enc"),
        crypto.encrypt(F.col("address"), secret).alias("address_enc"),
    )


def decrypt_customer_contacts(encrypted: DataFrame, key: bytes) -> DataFrame:
    """The encrypted columns with their clear values; NULL for a wrong key."""
    secret = crypto.key_column(encrypted.sparkSession, key)
    return encrypted.select(
        "customer_id",
        "phone_number_enc",
        "address_enc",
        crypto.decrypt(F.col("phone_number_enc"), secret).alias("phone_number_plain"),
        crypto.decrypt(F.col("address_enc"), secret).alias("address_plain"),
    )
