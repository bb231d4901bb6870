"""Lazily built frames shared by the jobs of one tables folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storemart.operators import ledger as ledger_ops
from storemart.operators import parse, validate
from storemart.session import apply_job_conf
from storemart.sources import tables
from storemart.sources.tables import Dimensions, Landing


class TablesContext:
    """The landing snapshot, ledger and dimensions of one folder of tables, and what derives from them.

    Every attribute is a lazy DataFrame; nothing runs until a job acts on it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        apply_job_conf(spark)
        self.spark = spark
        self.folder = folder

    @cached_property
    def landing(self) -> Landing:
        return tables.read_landing(self.spark, self.folder)

    @cached_property
    def ledger(self) -> DataFrame:
        return tables.read_ledger(self.spark, self.folder)

    @cached_property
    def dims(self) -> Dimensions:
        return tables.read_dimensions(self.spark, self.folder)

    @cached_property
    def catalog(self) -> DataFrame:
        return validate.file_catalog(self.landing)

    @cached_property
    def header_catalog(self) -> DataFrame:
        """The catalog without data-line counts: all that record parsing needs."""
        return validate.file_catalog(self.landing, with_counts=False)

    @cached_property
    def conformed(self) -> DataFrame:
        return parse.conform_schema(self.landing, self.header_catalog)

    @cached_property
    def sales(self) -> DataFrame:
        return parse.union_batches(self.conformed)

    @cached_property
    def pending(self) -> DataFrame:
        return ledger_ops.pending_files(self.landing.files, self.ledger)

    def only_files(self, files: DataFrame) -> Landing:
        """The landing snapshot restricted to the given file paths."""
        keep = files.select("file_path")
        return Landing(
            self.landing.files.join(keep, "file_path", "left_semi"),
            self.landing.lines.join(keep, "file_path", "left_semi"),
        )

    @cached_property
    def closed_files(self) -> DataFrame:
        """Listed files whose latest ledger status is 'C'."""
        latest = ledger_ops.latest_state(self.ledger).where(F.col("status") == "C")
        return self.landing.files.join(
            latest.select(F.col("file_location").alias("file_path")), "file_path", "left_semi"
        )
