"""The file ledger: append-only events, each file's latest state, and what a run must process.

Events are rows (id, file_name, file_location, created_date, updated_date,
status) with status 'A' (run started), 'C' (completed) or 'E' (rejected).
Nothing is ever updated in place; the latest event of a location wins, by
greatest created_date (NULL earliest), then greatest id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storemart.functions.convert import base_name

CLOSED = ("C", "E")


def _order_key() -> Column:
    return F.struct(
        F.col("created_date").isNotNull().alias("dated"),
        F.col("created_date").alias("created_date"),
        F.col("id").alias("id"),
        F.col("status").alias("status"),
    )


def latest_state(ledger: DataFrame) -> DataFrame:
    """file_location, status, last_event_at, first_event_at, n_events: one row per location.

    A grouped max over an ordering struct replaces a window, so partial
    aggregation keeps even a location with very many events cheap.
    """
    return (
        ledger.groupBy("file_location")
        .agg(
            F.max(_order_key()).alias("latest"),
            F.min("created_date").alias("first_event_at"),
            F.count(F.lit(1)).alias("n_events"),
        )
        .select(
            "file_location",
            F.col("latest.status").alias("status"),
            F.col("latest.created_date").alias("last_event_at"),
            "first_event_at",
            "n_events",
        )
    )


def is_open(status: Column) -> Column:
    """True for a latest status that is neither 'C' nor 'E' (NULL included)."""
    return status.isNull() | ~status.isin(*CLOSED)


def _with_latest(files: DataFrame, ledger: DataFrame) -> DataFrame:
    latest = latest_state(ledger).where(F.col("file_location").isNotNull())
    return files.join(latest, files["file_path"] == latest["file_location"], "left")


def pending_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """file_path, modified_at, previously_opened: listed files without a closing latest event."""
    df = _with_latest(files, ledger)
    return df.where(F.col("file_location").isNull() | is_open(F.col("status"))).select(
        "file_path", "modified_at", F.col("file_location").isNotNull().alias("previously_opened")
    )


def stale_pending_files(files: DataFrame, ledger: DataFrame, as_of: dt.datetime, threshold: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """file_path, modified_at, waiting_hours, last_opened_at: pending files that landed more than ``threshold`` before ``as_of``.

    ``last_opened_at`` is NULL for files that no run ever picked up.
    """
    waited = F.unix_micros(F.lit(as_of)) - F.unix_micros("modified_at")
    df = _with_latest(files, ledger).where(F.col("file_location").isNull() | is_open(F.col("status")))
    return df.where(waited > threshold // dt.timedelta(microseconds=1)).select(
        "file_path", "modified_at", F.floor(waited / 3_600_000_000).alias("waiting_hours"), F.col("last_event_at").alias("last_opened_at")
    )


def ledger_unfinished(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """file_path, file_name, opened_at: listed files whose latest event is still open."""
    df = _with_latest(files, ledger)
    return df.where(F.col("file_location").isNotNull() & is_open(F.col("status"))).select(
        "file_path", base_name(F.col("file_path")).alias("file_name"), F.col("last_event_at").alias("opened_at")
    )


def register_events(pending: DataFrame, catalog: DataFrame) -> DataFrame:
    """file_name, file_location, status 'A' for every accepted pending file."""
    acc = catalog.where(F.col("verdict") == "accepted").select("file_path")
    return pending.select("file_path").join(acc, "file_path").select(
        base_name(F.col("file_path")).alias("file_name"),
        F.col("file_path").alias("file_location"),
        F.lit("A").alias("status"),
    )


def close_events(pending: DataFrame, catalog: DataFrame) -> DataFrame:
    """file_name, file_location, status: 'C' for accepted and 'E' for rejected pending files."""
    verdicts = catalog.select("file_path", "verdict")
    return pending.select("file_path").join(verdicts, "file_path").select(
        base_name(F.col("file_path")).alias("file_name"),
        F.col("file_path").alias("file_location"),
        F.when(F.col("verdict") == "accepted", F.lit("C")).otherwise(F.lit("E")).alias("status"),
    )


def stamp_events(events: DataFrame, ledger: DataFrame, at, closing: bool) -> DataFrame:
    """Give new events ids above every id in ``ledger`` and the run time ``at``.

    Ids are unique (monotonically increasing within each task, offset by the
    ledger's maximum), not consecutive; the offset is a one-row aggregate.
    """
    max_id = ledger.agg(F.max("id")).first()[0] or 0
    ts = F.lit(at).cast("timestamp")
    return events.select(
        (F.lit(max_id + 1) + F.monotonically_increasing_id()).cast("bigint").alias("id"),
        "file_name",
        "file_location",
        ts.alias("created_date"),
        (ts if closing else F.lit(None).cast("timestamp")).alias("updated_date"),
        "status",
    )


def batch_gate(files: DataFrame, pending: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row: n_listed, n_pending, n_pending_csv, n_pending_accepted and the run's outcome."""
    flagged = pending.select("file_path", F.lit(True).alias("is_pending")).join(
        catalog.select("file_path", "route", "verdict"), "file_path"
    )
    pend = F.col("is_pending").isNotNull()
    row = files.select("file_path").join(flagged, "file_path", "left").agg(
        F.count(F.lit(1)).alias("n_listed"),
        F.count_if(pend).alias("n_pending"),
        F.count_if(pend & (F.col("route") == "csv")).alias("n_pending_csv"),
        F.count_if(pend & (F.col("verdict") == "accepted")).alias("n_pending_accepted"),
    )
    outcome = (
        F.when(F.col("n_listed") == 0, F.lit("no_files"))
        .when(F.col("n_pending") == 0, F.lit("nothing_pending"))
        .when(F.col("n_pending_csv") == 0, F.lit("no_csv_files"))
        .when(F.col("n_pending_accepted") == 0, F.lit("no_valid_csv_files"))
        .otherwise(F.lit("ok"))
    )
    return row.select(
        F.col("n_listed").cast("bigint"),
        F.col("n_pending").cast("bigint"),
        F.col("n_pending_csv").cast("bigint"),
        F.col("n_pending_accepted").cast("bigint"),
        outcome.alias("outcome"),
    )


FAILING_OUTCOMES = ("no_files", "no_csv_files", "no_valid_csv_files")


class BatchGateError(RuntimeError):
    """A run has no work it can do: no files, no CSV files or no valid CSV files."""
