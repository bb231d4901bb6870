"""File-level validation: routing by extension, header reading and the per-file verdict.

A file is accepted or rejected as a whole, from its name and header alone;
row values never reject a file. All per-file facts are gathered into one
small catalog (one row per listed file) that later steps join to the lines.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storemart.functions.convert import base_name
from storemart.functions.csv import split_record, strip_bom, strip_cr
from storemart.schema import MANDATORY_COLUMNS
from storemart.sources.tables import Landing


def _mandatory() -> Column:
    return F.array(*[F.lit(c) for c in MANDATORY_COLUMNS])


def route_column(path: Column) -> Column:
    """'csv' for a name ending in exactly '.csv', else 'error'."""
    return F.when(path.endswith(".csv"), F.lit("csv")).otherwise(F.lit("error"))


def route_by_extension(files: DataFrame) -> DataFrame:
    """file_path, route: split listed files into CSV files and error files."""
    return files.select("file_path", route_column(F.col("file_path")).alias("route"))


def header_lines(lines: DataFrame) -> DataFrame:
    """file_path, header: the names on line 1, BOM and trailing CR removed, split as a CSV record."""
    return lines.where(F.col("line_no") == 1).select(
        "file_path", split_record(strip_cr(strip_bom(F.col("line")))).alias("header")
    )


def csv_header_scan(landing: Landing) -> DataFrame:
    """file_path, header for every file routed 'csv'; a zero-byte file gives an empty array."""
    csv_files = route_by_extension(landing.files).where(F.col("route") == "csv").select("file_path")
    return csv_files.join(header_lines(landing.lines), "file_path", "left").select(
        "file_path", F.coalesce(F.col("header"), F.array().cast("array<string>")).alias("header")
    )


def missing_of(header: Column) -> Column:
    """Mandatory names absent from the header, in mandatory order (exact matching)."""
    return F.filter(_mandatory(), lambda name: ~F.array_contains(header, name))


def extras_of(header: Column) -> Column:
    """Distinct non-mandatory header names, sorted by code point."""
    return F.array_sort(
        F.array_distinct(F.filter(header, lambda name: ~F.array_contains(_mandatory(), name)))
    )


def missing_columns(headers: DataFrame) -> DataFrame:
    missing = missing_of(F.col("header"))
    return headers.select("file_path", missing.alias("missing"), (F.size(missing) > 0).alias("rejected"))


def extra_columns(headers: DataFrame) -> DataFrame:
    return headers.select("file_path", extras_of(F.col("header")).alias("extras"))


def data_line_counts(lines: DataFrame) -> DataFrame:
    """file_path, data_lines: lines after line 1 of each file (partial aggregation per file)."""
    return lines.where(F.col("line_no") > 1).groupBy("file_path").agg(F.count(F.lit(1)).alias("data_lines"))


def repaired_names(header: Column) -> Column:
    """Header names without outer spaces and with A-Z in lower case."""
    return F.transform(header, lambda name: F.translate(F.trim(name), ascii_uppercase, ascii_lowercase))


def file_catalog(landing: Landing, with_counts: bool = True, repaired: bool = False) -> DataFrame:
    """One row per listed file with everything ingestion decides about it.

    Columns: file_path, file_name, size_bytes, modified_at, route, header,
    missing, extras, reason, verdict, missing_count, data_lines, and for the
    parser ``positions`` (1-based index of each mandatory name in the header)
    and ``extra_positions`` (indexes of the sorted extra names).

    The verdict needs only line 1 of each file; ``with_counts=False`` skips
    the pass over all lines that counts data lines (``data_lines`` is then
    NULL), which is what record parsing uses. ``repaired=True`` judges the
    files by their repaired header names, and takes '.csv' in any case.
    """
    files = landing.files
    headers = header_lines(landing.lines)
    if repaired:
        headers = headers.withColumn("header", repaired_names(F.col("header")))
    df = files.join(headers, "file_path", "left")
    if with_counts:
        df = df.join(data_line_counts(landing.lines), "file_path", "left")
    else:
        df = df.withColumn("data_lines", F.lit(None).cast("bigint"))
    df = (
        df.withColumn("route", route_column(F.lower("file_path") if repaired else F.col("file_path")))
        .withColumn(
            "header",
            F.when(F.col("route") == "csv", F.coalesce("header", F.array().cast("array<string>"))),
        )
        .withColumn("missing", missing_of(F.col("header")))
        .withColumn("extras", extras_of(F.col("header")))
    )
    reason = (
        F.when(F.col("route") == "error", F.lit("not_csv"))
        .when(F.size("missing") > 0, F.lit("missing_columns"))
        .when(F.size(F.array_distinct("header")) < F.size("header"), F.lit("duplicate_columns"))
    )
    positions = F.struct(*[F.array_position("header", F.lit(c)).cast("int").alias(c) for c in MANDATORY_COLUMNS])
    extra_positions = F.transform("extras", lambda name: F.array_position(F.col("header"), name).cast("int"))
    return df.select(
        "file_path",
        base_name(F.col("file_path")).alias("file_name"),
        "size_bytes",
        "modified_at",
        "route",
        "header",
        "missing",
        "extras",
        reason.alias("reason"),
        F.when(reason.isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("verdict"),
        F.when(F.col("route") == "error", F.lit(0)).otherwise(F.size("missing")).cast("int").alias("missing_count"),
        (F.coalesce(F.col("data_lines"), F.lit(0)) if with_counts else F.col("data_lines")).cast("bigint").alias("data_lines"),
        positions.alias("positions"),
        extra_positions.alias("extra_positions"),
    )


def file_validation_report(catalog: DataFrame) -> DataFrame:
    """file_path, verdict, reason, missing_count, data_lines for every listed file."""
    return catalog.select("file_path", "verdict", "reason", "missing_count", "data_lines")


def header_drift_summary(catalog: DataFrame) -> DataFrame:
    """One row per distinct header text of non-empty CSV files: usage span and acceptance."""
    return (
        catalog.where((F.col("route") == "csv") & (F.col("size_bytes") > 0))
        .groupBy(F.array_join("header", ",").alias("header_text"))
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.min("modified_at").alias("first_seen"),
            F.max("modified_at").alias("last_seen"),
            F.bool_and(F.col("verdict") == "accepted").alias("accepted"),
        )
    )
