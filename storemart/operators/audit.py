"""Data-quality reports over the landed files and their records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemart.functions.convert import month_start
from storemart.functions.csv import strip_cr
from storemart.operators.sizing import broadcast_if_small
from storemart.sources.tables import Landing


def duplicate_sale_lines(landing: Landing, catalog: DataFrame) -> DataFrame:
    """file_path, line, occurrences, first_line_no for data lines repeated inside one accepted file."""
    accepted = broadcast_if_small(catalog.where(F.col("verdict") == "accepted").select("file_path"), bound=landing.files)
    return (
        landing.lines.where(F.col("line_no") > 1)
        .join(accepted, "file_path", "left_semi")
        .groupBy("file_path", strip_cr(F.col("line")).alias("line"))
        .agg(F.count(F.lit(1)).alias("occurrences"), F.min("line_no").cast("int").alias("first_line_no"))
        .where(F.col("occurrences") >= 2)
    )


def late_arrivals(conformed: DataFrame, catalog: DataFrame) -> DataFrame:
    """(drop_month, sales_date_month) pairs of records dated in a month before their file landed.

    Records are first totalled per (file, month) so the join with the file
    listing carries one row per file and month, not one per record.
    """
    per_file = (
        conformed.where(F.col("sales_date").isNotNull())
        .groupBy("file_path", month_start(F.col("sales_date")).alias("sales_date_month"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("total_cost").alias("total_cost"))
    )
    drops = broadcast_if_small(
        catalog.select("file_path", month_start(F.to_date("modified_at")).alias("drop_month"))
    )
    return (
        per_file.join(drops, "file_path")
        .where(F.col("sales_date_month") < F.col("drop_month"))
        .groupBy("drop_month", "sales_date_month")
        .agg(
            F.sum("n_rows").cast("bigint").alias("n_rows"),
            F.sum("total_cost").try_cast("decimal(18,2)").alias("total_cost"),
        )
    )


def content_fingerprints(landing: Landing) -> DataFrame:
    """file_path, modified_at and a content fingerprint for every non-empty listed file.

    The fingerprint combines the line count with two independent 64-bit
    hashes of (line_no, line) summed exactly and xor-ed over the file, so
    equal contents give equal fingerprints and a partial aggregate per file
    is all the work.
    """
    per_line = landing.lines.select(
        "file_path",
        F.xxhash64("line_no", "line").cast("decimal(38,0)").alias("h1"),
        F.xxhash64(F.concat(F.col("line"), F.lit("\u0000"), F.col("line_no").cast("string"))).alias("h2"),
    )
    prints = per_line.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("h1").alias("h1"), F.bit_xor("h2").alias("h2")
    )
    files = landing.files.where(F.col("size_bytes") > 0).select("file_path", "modified_at", "size_bytes")
    return files.join(prints, "file_path")


def redelivered_files(landing: Landing) -> DataFrame:
    """file_path, original_path, copies for every file whose exact content another file also holds."""
    prints = content_fingerprints(landing)
    key = ["size_bytes", "n_lines", "h1", "h2"]
    groups = (
        prints.groupBy(*key)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(F.struct("modified_at", "file_path")).alias("first"),
        )
        .where(F.col("copies") >= 2)
    )
    return prints.join(groups, key).select(
        "file_path", F.col("first.file_path").alias("original_path"), F.col("copies").cast("int")
    )
