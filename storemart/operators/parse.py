"""Record-level work on accepted files: bind fields by header name, fold extras, type values.

The data lines of all accepted files flow through one plan: a join of the
lines with the small per-file catalog, then pure column expressions. Files
with different header orders or extras need no separate scans, and the whole
step stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemart.functions import convert
from storemart.functions.csv import nonempty, split_record, strip_cr
from storemart.operators.sizing import broadcast_if_small
from storemart.schema import CONVERTED_COLUMNS, MANDATORY_COLUMNS, SALES_COLUMNS
from storemart.sources.tables import Landing

RAW_PREFIX = "raw_"


def accepted_files(catalog: DataFrame) -> DataFrame:
    return catalog.where(F.col("verdict") == "accepted")


def _records(landing: Landing, catalog: DataFrame) -> DataFrame:
    """Data lines of accepted files with their parsed fields and the file's column positions."""
    acc = accepted_files(catalog).select("file_path", "positions", "extra_positions")
    acc = broadcast_if_small(acc, bound=landing.files)
    return (
        landing.lines.where(F.col("line_no") > 1)
        .join(acc, "file_path")
        .select(
            "file_path",
            "line_no",
            split_record(strip_cr(F.col("line"))).alias("fields"),
            "positions",
            "extra_positions",
        )
    )


def _field(position):
    return nonempty(F.try_element_at(F.col("fields"), position))


def _raw_columns():
    return [_field(F.col("positions")[c]).alias(c) for c in MANDATORY_COLUMNS]


def _additional_column():
    folded = F.concat_ws(", ", F.transform("extra_positions", lambda p: _field(p)))
    return F.when(F.size("extra_positions") > 0, folded)


def csv_scan(landing: Landing, catalog: DataFrame) -> DataFrame:
    """file_path, line_no and the eight mandatory columns as raw text, bound by header name."""
    return _records(landing, catalog).select("file_path", "line_no", *_raw_columns())


def fold_extra_columns(landing: Landing, catalog: DataFrame) -> DataFrame:
    """file_path, line_no, additional_column: extra values joined with ', ', NULLs skipped."""
    return _records(landing, catalog).select("file_path", "line_no", _additional_column().alias("additional_column"))


def _typed(raw_prefix: str = ""):
    def raw(c):
        return F.col(raw_prefix + c)

    return [
        convert.to_long(raw("customer_id")).alias("customer_id"),
        convert.to_long(raw("store_id")).alias("store_id"),
        raw("product_name").alias("product_name"),
        convert.to_sale_date(raw("sales_date")).alias("sales_date"),
        convert.to_long(raw("sales_person_id")).alias("sales_person_id"),
        convert.to_price(raw("price")).alias("price"),
        convert.to_int(raw("quantity")).alias("quantity"),
        convert.to_total(raw("total_cost")).alias("total_cost"),
    ]


def conformed_with_raw(landing: Landing, catalog: DataFrame) -> DataFrame:
    """Conformed rows that also keep the raw text of each converted column (``raw_<name>``)."""
    recs = _records(landing, catalog).select(
        "file_path",
        "line_no",
        *[_field(F.col("positions")[c]).alias(RAW_PREFIX + c) for c in MANDATORY_COLUMNS],
        _additional_column().alias("additional_column"),
    )
    return recs.select(
        "file_path",
        "line_no",
        *_typed(RAW_PREFIX),
        "additional_column",
        *[RAW_PREFIX + c for c in CONVERTED_COLUMNS],
    )


def conform_schema(landing: Landing, catalog: DataFrame) -> DataFrame:
    """file_path, line_no and the nine canonical typed columns of every accepted record."""
    recs = _records(landing, catalog).select(
        "file_path", "line_no", *_raw_columns(), _additional_column().alias("additional_column")
    )
    return recs.select("file_path", "line_no", *_typed(), "additional_column")


def union_batches(conformed: DataFrame) -> DataFrame:
    """The sales: every conformed record in the nine canonical columns, as a bag."""
    return conformed.select(*SALES_COLUMNS)


def cast_failure_report(landing: Landing, catalog: DataFrame) -> DataFrame:
    """file_path, column_name, failures: present values that did not convert.

    Failures are summed per file first (one partial aggregate), and only the
    per-file totals are unpivoted, so the record stream is never multiplied.
    """
    rows = conformed_with_raw(landing, catalog)
    sums = [
        F.sum((F.col(RAW_PREFIX + c).isNotNull() & F.col(c).isNull()).cast("bigint")).alias(c)
        for c in CONVERTED_COLUMNS
    ]
    per_file = rows.groupBy("file_path").agg(*sums)
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failures")) for c in CONVERTED_COLUMNS])
    )
    return (
        per_file.select("file_path", stacked.alias("s"))
        .select("file_path", "s.column_name", "s.failures")
        .where(F.col("failures") > 0)
    )


def preview_rows(sales: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` sales in ascending order of every column, NULLs first: a fixed page."""
    return sales.orderBy(*[F.col(c).asc_nulls_first() for c in SALES_COLUMNS]).limit(n)
