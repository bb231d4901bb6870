"""Recover rejected files whose only fault is the case or spacing of their names or headers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storemart.operators import ledger as ledger_ops
from storemart.operators import parse, validate
from storemart.plans import ingest
from storemart.sources.tables import Landing


def recoverable_files(landing: Landing, ledger: DataFrame) -> DataFrame:
    """Catalog rows of rejected files that are accepted once their names are repaired.

    Files already completed are left alone.
    """
    rejected = validate.file_catalog(landing, with_counts=False).where(F.col("verdict") == "rejected").select("file_path")
    completed = ledger_ops.latest_state(ledger).where(F.col("status") == "C").select(F.col("file_location").alias("file_path"))
    candidates = ingest.only_files(landing, rejected.join(completed, "file_path", "left_anti"))
    return validate.file_catalog(candidates, with_counts=False, repaired=True).where(F.col("verdict") == "accepted")


def replay_quarantine(
    spark: SparkSession, landing: Landing, state: ingest.IngestState, base_ledger: DataFrame | None = None, run_at: dt.datetime | None = None
) -> DataFrame:
    """Load the recoverable files and close them as completed; returns their conformed records.

    The sales are committed as a batch before the closing events. A replay that
    stops in between leaves its files open to the next one, whose batch then
    takes the place of the first. All other rejected files stay in quarantine.
    """
    run_at = run_at or ingest.now_utc()
    batch_id = ingest._millis(run_at)
    ledger = ingest.read_events(spark, state, base_ledger)
    plan_path = f"{state.runs_dir}/replay={batch_id}/plan"
    recoverable_files(landing, ledger).drop("header", "missing", "extras").write.mode("overwrite").parquet(plan_path)
    plan = spark.read.parquet(plan_path)
    records = parse.conform_schema(ingest.only_files(landing, plan), plan)
    if not plan.isEmpty():
        ingest.write_batch(records, state, batch_id)
        events = ledger_ops.close_events(plan.select("file_path"), plan)
        ingest.append_events(spark, state, events, ledger, run_at, closing=True, tag="replay")
    return records
