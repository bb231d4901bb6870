"""Read the landing snapshot, the ledger and the dimensions from a folder of Parquet tables.

A landing snapshot is two frames: ``files`` (one row per landed file, from
the folder listing) and ``lines`` (one row per line of those files, with its
1-based line number). Every ingestion job consumes this pair, whether it was
read from stored tables, as here, or from a live folder
(:mod:`storemart.sources.landing`).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storemart.operators.sizing import spread
from storemart.schema import DIMENSIONS, LEDGER_SCHEMA


# Paths that a filter names one by one, so that it reaches the scan. Planning a
# filter of very many takes longer than the scan it saves; those are joined.
MAX_FILTERED_PATHS = 1_000


def of_files(rows: DataFrame, paths: list[str]) -> DataFrame:
    """The rows whose ``file_path`` is among ``paths``."""
    if len(paths) <= MAX_FILTERED_PATHS:
        return rows.where(F.col("file_path").isin(paths))
    named = rows.sparkSession.createDataFrame(pa.table({"file_path": pa.array(paths, pa.string())}))
    return rows.join(F.broadcast(named), "file_path", "left_semi")


@dataclass(frozen=True)
class Landing:
    """A landed-files snapshot: the listing and the lines of the listed files.

    ``read_files`` opens only the files with the given paths; without it their
    lines are picked from ``lines``, for a moderate number of files by a filter
    that reaches the scan.
    """

    files: DataFrame  # file_path, size_bytes, modified_at
    lines: DataFrame  # file_path, line_no, line
    read_files: Callable[[list[str]], DataFrame] | None = None

    def only(self, paths: list[str]) -> Landing:
        """The snapshot of some of its files, without any line of another file."""
        lines = of_files(self.lines, paths) if self.read_files is None else self.read_files(paths)
        return Landing(of_files(self.files, paths), lines)


@dataclass(frozen=True)
class Dimensions:
    customer: DataFrame
    store: DataFrame
    sales_team: DataFrame
    product: DataFrame


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def conform_to(df: DataFrame, schema) -> DataFrame:
    """Select a schema's columns by name, cast to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_landing(spark: SparkSession, folder: str) -> Landing:
    files = read_table(spark, folder, "landing_files").select(
        F.col("file_path").cast("string"),
        F.col("size_bytes").cast("bigint"),
        F.col("modified_at").cast("timestamp"),
    )
    lines = read_table(spark, folder, "landing_lines").select(
        F.col("file_path").cast("string"),
        F.col("line_no").cast("int"),
        F.col("line").cast("string"),
    )
    return Landing(files, spread(lines, "file_path", "line_no"))


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return conform_to(read_table(spark, folder, "staging_ledger"), LEDGER_SCHEMA)


def read_dimension(spark: SparkSession, folder: str, name: str) -> DataFrame:
    schema, _ = DIMENSIONS[name]
    return conform_to(read_table(spark, folder, name), schema)


def read_dimensions(spark: SparkSession, folder: str) -> Dimensions:
    return Dimensions(
        customer=read_dimension(spark, folder, "customer_master"),
        store=read_dimension(spark, folder, "store_master"),
        sales_team=read_dimension(spark, folder, "sales_team"),
        product=read_dimension(spark, folder, "product_master"),
    )
