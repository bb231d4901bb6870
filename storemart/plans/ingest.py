"""The ingestion job: list, route, validate, quarantine and register pending files, then load them once.

State lives in one folder per landing root:

* ``ledger/`` - events appended by runs, one committed sub-folder per append,
  read together with any earlier ledger table given to the job;
* ``sales/`` - one committed sub-folder per batch, partitioned by sales month,
  with each record's source file;
* ``batch_files/`` - the source files of each batch; it commits the batch, or a
  rewrite that replaces earlier batches;
* ``quarantine/`` - raw lines of rejected files, partitioned by reason.

A run appends 'A' events, writes its batch, quarantines rejects, and appends
'C' / 'E' events last. When a run stops midway its files stay open ('A') and
the next run loads them again into a new batch; readers keep, for every
source file, only its newest committed batch, so no record is lost or doubled.
Input files are never moved, changed or deleted.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storemart.functions.convert import month_start
from storemart.functions.csv import strip_cr
from storemart.operators import ledger as ledger_ops
from storemart.operators import parse, validate
from storemart.operators.sizing import broadcast_if_small
from storemart.schema import LEDGER_SCHEMA, SALES_COLUMNS, SALES_SCHEMA
from storemart.sinks import files as file_sinks
from storemart.sinks.folders import committed_subfolders
from storemart.sources.tables import Landing


@dataclass(frozen=True)
class IngestState:
    """Folders of the job's state under one root."""

    root: str

    @property
    def ledger_dir(self) -> str:
        return f"{self.root.rstrip('/')}/ledger"

    @property
    def sales_dir(self) -> str:
        return f"{self.root.rstrip('/')}/sales"

    @property
    def batch_files_dir(self) -> str:
        return f"{self.root.rstrip('/')}/batch_files"

    @property
    def quarantine_dir(self) -> str:
        return f"{self.root.rstrip('/')}/quarantine"

    @property
    def runs_dir(self) -> str:
        return f"{self.root.rstrip('/')}/runs"


def _millis(at: dt.datetime) -> int:
    """Epoch milliseconds of a UTC time (a naive time is taken as UTC)."""
    if at.tzinfo is None:
        at = at.replace(tzinfo=dt.timezone.utc)
    return int(at.timestamp() * 1000)


def now_utc() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


# ------------------------------------------------------------------- ledger


def read_events(spark: SparkSession, state: IngestState, base: DataFrame | None = None) -> DataFrame:
    """All ledger events: the given earlier ledger plus every committed append of the runs."""
    parts = committed_subfolders(spark, state.ledger_dir, "events=")
    frames = [base.select(*LEDGER_SCHEMA.fieldNames())] if base is not None else []
    if parts:
        frames.append(spark.read.schema(LEDGER_SCHEMA).parquet(*parts))
    if not frames:
        return spark.createDataFrame([], LEDGER_SCHEMA)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def append_events(
    spark: SparkSession, state: IngestState, events: DataFrame, ledger: DataFrame, at: dt.datetime, closing: bool, tag: str
) -> DataFrame:
    """Stamp ``events`` with ids and time ``at`` and append them as one committed sub-folder."""
    stamped = ledger_ops.stamp_events(events, ledger, at, closing)
    path = f"{state.ledger_dir}/events={_millis(at)}-{tag}"
    stamped.write.mode("overwrite").parquet(path)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


# -------------------------------------------------------------------- sales

STORED_SALES_SCHEMA = T.StructType(
    SALES_SCHEMA.fields
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("sales_month", T.DateType()),
    ]
)


BATCH_FILES_SCHEMA = "source_file string, batch_id bigint"


def months_filter(month, months: list):
    """Membership in a list of months where None stands for the NULL month."""
    dated = [m for m in months if m is not None]
    cond = month.isin(dated) if dated else F.lit(False)
    if any(m is None for m in months):
        cond = cond | month.isNull()
    return cond


def committed_batches(spark: SparkSession, state: IngestState) -> dict[int, str]:
    """Batch id -> its list of source files, for every committed batch and rewrite, replaced ones included."""
    lists = [p for prefix in ("batch=", "rewrite=") for p in committed_subfolders(spark, state.batch_files_dir, prefix)]
    return {int(p.rstrip("/").rsplit("=", 1)[-1]): p for p in lists}


def current_batches(spark: SparkSession, state: IngestState) -> dict[int, str]:
    """The committed batches without those that the newest rewrite replaced.

    A rewrite's list names the batches it replaces in rows without a source file.
    """
    batches = committed_batches(spark, state)
    rewrites = [b for b, path in batches.items() if "rewrite=" in path.rsplit("/", 1)[-1]]
    if not rewrites:
        return batches
    listed = spark.read.schema(BATCH_FILES_SCHEMA).parquet(batches[max(rewrites)])
    replaced = {r["batch_id"] for r in listed.where("source_file is null").collect()}
    return {b: path for b, path in batches.items() if b not in replaced}


def current_rows(spark: SparkSession, state: IngestState) -> DataFrame:
    """Every stored sale once, with its lineage and the ``data_file`` that holds it."""
    batches = current_batches(spark, state)
    if not batches:
        return spark.createDataFrame([], STORED_SALES_SCHEMA).withColumn("data_file", F.lit(None).cast("string"))
    stored = spark.read.schema(STORED_SALES_SCHEMA).option("basePath", state.sales_dir)
    rows = stored.parquet(*[f"{state.sales_dir}/batch={b}" for b in batches]).select(
        *STORED_SALES_SCHEMA.fieldNames(), F.col("_metadata.file_path").alias("data_file")
    )
    listed = spark.read.schema(BATCH_FILES_SCHEMA).parquet(*batches.values()).where("source_file is not null")
    newest = listed.groupBy("source_file").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(broadcast_if_small(newest), ["source_file", "batch_id"], "left_semi")


def read_sales(
    spark: SparkSession, state: IngestState, with_lineage: bool = False, months: list | None = None
) -> DataFrame:
    """The committed sales: for every source file, only the rows of its newest committed batch.

    ``months`` keeps only sales of those months (None for undated sales); the
    batches are partitioned by month, so no other month is read. Which batch is
    a file's newest comes from the small list of each batch's files.
    """
    rows = current_rows(spark, state)
    if months is not None:
        rows = rows.where(months_filter(F.col("sales_month"), months))
    return rows.select(*SALES_COLUMNS, *(["source_file", "batch_id", "sales_month"] if with_lineage else []))


def sales_months(spark: SparkSession, state: IngestState) -> list:
    """All months with committed sales (None: undated sales)."""
    return [r[0] for r in read_sales(spark, state, with_lineage=True).select("sales_month").distinct().collect()]


def write_batch(conformed: DataFrame, state: IngestState, batch_id: int) -> str:
    """Write one batch of conformed records by sales month, then the list of its source files.

    The batch counts once that list is committed.
    """
    path = f"{state.sales_dir}/batch={batch_id}"
    rows = conformed.select(
        *SALES_COLUMNS,
        F.col("file_path").alias("source_file"),
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        month_start(F.col("sales_date")).alias("sales_month"),
    )
    file_sinks.write_partitioned(rows, path, ["sales_month"], replace_all=True)
    stored = conformed.sparkSession.read.schema(STORED_SALES_SCHEMA).parquet(path)
    stored.select("source_file", "batch_id").distinct().write.mode("overwrite").parquet(f"{state.batch_files_dir}/batch={batch_id}")
    return path


# --------------------------------------------------------------- quarantine


def quarantine_rows(landing: Landing, rejected: DataFrame) -> DataFrame:
    """file_path, reason, line_no, line: every line of the rejected files (CR removed, BOM kept).

    A rejected zero-byte file gives one row with NULL line_no and line.
    """
    rej = broadcast_if_small(rejected.select("file_path", "reason"), bound=landing.files)
    lines = landing.lines.join(rej, "file_path").select(
        "file_path", "reason", "line_no", strip_cr(F.col("line")).alias("line")
    )
    empty = rejected.where(F.col("data_lines") == 0).join(
        landing.lines.select("file_path").distinct(), "file_path", "left_anti"
    ).select("file_path", "reason", F.lit(None).cast("int").alias("line_no"), F.lit(None).cast("string").alias("line"))
    return lines.unionByName(empty)


def write_quarantine(rows: DataFrame, path: str) -> None:
    """Write quarantined lines partitioned by reason.

    No shuffle precedes the write: one reason may hold most of the rejected
    lines, so every task writes its own rows into the reason folders.
    """
    rows.write.mode("overwrite").partitionBy("reason").parquet(path)


# ---------------------------------------------------------------------- run


@dataclass
class RunResult:
    outcome: str
    batch_id: int | None
    n_listed: int
    n_pending: int
    n_accepted: int
    n_rejected: int
    sales: DataFrame | None
    affected_months: list


def prepare_run(
    spark: SparkSession, landing: Landing, state: IngestState, base_ledger: DataFrame | None, batch_id: int
) -> tuple[DataFrame, DataFrame, dict]:
    """Decide the run's pending files and write them, with their verdicts, as the run's plan.

    The plan is materialised before any ledger event is appended, so later
    steps do not see the run's own writes. Only the lines of pending files are
    read. With nothing pending no line is read and nothing is written; the
    plan is then None. Returns (plan, ledger, gate row).
    """
    ledger = read_events(spark, state, base_ledger)
    pending = ledger_ops.pending_files(landing.files, ledger).select("file_path")
    if pending.isEmpty():
        listed = landing.files.count()
        outcome = "nothing_pending" if listed else "no_files"
        return None, ledger, {"n_listed": listed, "n_pending": 0, "n_pending_csv": 0, "n_pending_accepted": 0, "outcome": outcome}
    plan_path = f"{state.runs_dir}/run={batch_id}/plan"
    catalog = validate.file_catalog(only_files(landing, pending))
    catalog.drop("header", "missing", "extras").write.mode("overwrite").parquet(plan_path)
    plan = spark.read.parquet(plan_path)
    return plan, ledger, ledger_ops.batch_gate(landing.files, plan, plan).first().asDict()


# Files that a run names one by one to open no others. Beyond that, as in a first
# load of a long history, all lines are read and joined with the files.
MAX_NAMED_FILES = 100_000


def only_files(landing: Landing, files: DataFrame) -> Landing:
    """The landing snapshot restricted to the given file paths."""
    paths = files.select("file_path").limit(MAX_NAMED_FILES + 1).toArrow()["file_path"].to_pylist()
    if len(paths) <= MAX_NAMED_FILES:
        return landing.only(paths)
    keep = broadcast_if_small(files.select("file_path"), bound=landing.files)
    return Landing(landing.files.join(keep, "file_path", "left_semi"), landing.lines.join(keep, "file_path", "left_semi"))


# The batch that holds the sales of files closed before this sales store existed.
HISTORY_BATCH = 1


def load_history(spark: SparkSession, landing: Landing, state: IngestState, base_ledger: DataFrame | None) -> bool:
    """Load the listed files that ``base_ledger`` calls completed, once per sales store; whether it did.

    Earlier runs closed them without this store, so marts built from it would
    lack their sales.
    """
    path = f"{state.sales_dir}/batch={HISTORY_BATCH}"
    if base_ledger is None or path.rstrip("/").rsplit("/", 1)[-1] in {
        p.rstrip("/").rsplit("/", 1)[-1] for p in committed_subfolders(spark, state.batch_files_dir, "batch=")
    }:
        return False
    completed = ledger_ops.latest_state(base_ledger).where(F.col("status") == "C")
    closed = only_files(landing, completed.select(F.col("file_location").alias("file_path")).distinct())
    # Stored, because the load uses the verdicts twice and each needs a pass over the lines.
    plan_path = f"{state.runs_dir}/history/plan"
    validate.file_catalog(closed, with_counts=False).drop("header", "missing", "extras").write.mode("overwrite").parquet(plan_path)
    load_run(closed, state, spark.read.parquet(plan_path), HISTORY_BATCH)
    return True


def register_run(spark: SparkSession, state: IngestState, plan: DataFrame, ledger: DataFrame, at: dt.datetime):
    """Append an 'A' event for every accepted pending file."""
    events = ledger_ops.register_events(plan.select("file_path"), plan)
    return append_events(spark, state, events, ledger, at, closing=False, tag="A")


def load_run(landing: Landing, state: IngestState, plan: DataFrame, batch_id: int) -> str:
    """Conform the accepted pending files and write them as the run's batch."""
    accepted = plan.where(F.col("verdict") == "accepted")
    conformed = parse.conform_schema(only_files(landing, accepted), accepted)
    return write_batch(conformed, state, batch_id)


def quarantine_run(landing: Landing, state: IngestState, plan: DataFrame, batch_id: int) -> None:
    rejected = plan.where(F.col("verdict") == "rejected")
    rows = quarantine_rows(only_files(landing, rejected), rejected)
    write_quarantine(rows, f"{state.quarantine_dir}/batch={batch_id}")


def close_run(spark: SparkSession, state: IngestState, plan: DataFrame, base_ledger, at: dt.datetime) -> DataFrame:
    """Append 'C' for loaded and 'E' for rejected pending files, after the sales write succeeded."""
    ledger = read_events(spark, state, base_ledger)
    events = ledger_ops.close_events(plan.select("file_path"), plan)
    return append_events(spark, state, events, ledger, at, closing=True, tag="CE")


def batch_sales(spark: SparkSession, batch_path: str) -> DataFrame:
    return spark.read.schema(STORED_SALES_SCHEMA).parquet(batch_path).select(*SALES_COLUMNS)


def ingest_batch(
    spark: SparkSession,
    landing: Landing,
    state: IngestState,
    base_ledger: DataFrame | None = None,
    run_at: dt.datetime | None = None,
    before_close=None,
    enforce_gate: bool = True,
) -> RunResult:
    """Run one ingestion over the landing snapshot and return what it did.

    Raises :class:`storemart.operators.ledger.BatchGateError` when there is
    no file, no pending CSV file or no valid pending CSV file. With nothing
    pending the run succeeds and writes nothing. ``before_close`` is called
    with the run's result after the load and before the closing events, so a
    caller can publish marts inside the run. A stream passes
    ``enforce_gate=False``: its micro-batches never fail for lack of valid
    files, they only record and quarantine the rejects.
    """
    run_at = run_at or now_utc()
    batch_id = _millis(run_at)
    plan, ledger, gate = prepare_run(spark, landing, state, base_ledger, batch_id)
    outcome = gate["outcome"]
    if outcome in ledger_ops.FAILING_OUTCOMES and enforce_gate:
        raise ledger_ops.BatchGateError(outcome)
    accepted = gate["n_pending_accepted"]
    result = RunResult(outcome, None, gate["n_listed"], gate["n_pending"], accepted, gate["n_pending"] - accepted, None, [])
    if plan is None:
        result.sales = spark.createDataFrame([], SALES_SCHEMA)
        return result
    register_run(spark, state, plan, ledger, run_at)
    path = load_run(landing, state, plan, batch_id)
    quarantine_run(landing, state, plan, batch_id)
    result.batch_id = batch_id
    result.sales = batch_sales(spark, path)
    result.affected_months = [
        r[0] for r in spark.read.schema(STORED_SALES_SCHEMA).parquet(path).select("sales_month").distinct().collect()
    ]
    if before_close is not None:
        before_close(result)
    close_run(spark, state, plan, base_ledger, run_at + dt.timedelta(milliseconds=1))
    return result
