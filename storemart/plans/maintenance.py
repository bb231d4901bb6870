"""Upkeep of the sales store: compaction, and removal of sales that were delivered twice.

Both write a new batch and commit it with its list of source files. Until then
readers see the store as it was, so a job that stops midway changes nothing
and is simply run again. Replaced batches stay on disk for readers that still
use them; deleting them is left to the store's retention rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storemart.functions.convert import month_start
from storemart.operators import validate
from storemart.operators.audit import redelivered_files
from storemart.operators.enrich import enriched_rollup
from storemart.operators.sizing import broadcast_if_small
from storemart.plans import ingest, publish
from storemart.schema import SALES_COLUMNS
from storemart.sinks import files as file_sinks
from storemart.sources.tables import Dimensions, Landing

# Stored bytes, as they are before the rewrite, that go into one new file. Few large
# files compress better than many small ones, so new files are mostly smaller.
FILE_BYTES = 256 * 1024 * 1024


def _next_batch(spark: SparkSession, state: ingest.IngestState) -> int:
    """A batch id above all committed ones, so that the new batch takes precedence."""
    return max([ingest._millis(ingest.now_utc()), *(b + 1 for b in ingest.committed_batches(spark, state))])


def stored_months(spark: SparkSession, state: ingest.IngestState) -> DataFrame:
    """sales_date_month, n_rows, total_cost (exact sum, NULL when none), data_files for every month of the store."""
    per_file = ingest.current_rows(spark, state).groupBy("sales_month", "data_file").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("total_cost").alias("total_cost")
    )
    return per_file.groupBy(F.col("sales_month").alias("sales_date_month")).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("total_cost").cast("decimal(38,2)").alias("total_cost"),
        F.count(F.lit(1)).alias("data_files"),
    )


def compact_sales(spark: SparkSession, state: ingest.IngestState, file_bytes: int = FILE_BYTES) -> None:
    """Rewrite the whole sales store into few large files per sales month; every sale keeps its source file.

    The new version replaces the batches it was made from in one step, the
    commit of its list. Batches committed meanwhile stay as they are.
    """
    replaced = ingest.committed_batches(spark, state)
    if not replaced:
        return
    batch_id = _next_batch(spark, state)
    rows = ingest.current_rows(spark, state)
    stored = spark.read.schema(ingest.STORED_SALES_SCHEMA).option("basePath", state.sales_dir).parquet(
        *[f"{state.sales_dir}/batch={b}" for b in ingest.current_batches(spark, state)]
    )
    sizes = (
        stored.select("sales_month", "_metadata.file_path", "_metadata.file_size").distinct()
        .groupBy(F.col("sales_month").alias("month")).agg(F.ceil(F.sum("file_size") / file_bytes).alias("parts"))
    )
    # One row per month; repeated sales of one file are the only rows that can't be dealt apart.
    part = F.pmod(F.xxhash64("source_file", *SALES_COLUMNS), F.col("parts"))
    (
        rows.join(F.broadcast(sizes), F.col("sales_month").eqNullSafe(F.col("month")))
        .withColumn("part", part)
        .repartition("sales_month", "part")
        .select(*SALES_COLUMNS, "source_file", F.lit(batch_id).cast("bigint").alias("batch_id"), "sales_month")
        .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("sales_month")
        .parquet(f"{state.sales_dir}/batch={batch_id}")
    )
    _commit_rewrite(spark, state, batch_id, list(replaced))


def _commit_rewrite(spark: SparkSession, state: ingest.IngestState, batch_id: int, replaced: list[int]) -> None:
    written = spark.read.schema(ingest.STORED_SALES_SCHEMA).parquet(f"{state.sales_dir}/batch={batch_id}")
    gone = spark.createDataFrame([(None, b) for b in replaced], ingest.BATCH_FILES_SCHEMA)
    listed = written.select("source_file", "batch_id").distinct().unionByName(gone)
    listed.write.mode("overwrite").parquet(f"{state.batch_files_dir}/rewrite={batch_id}")


# ------------------------------------------------------------- redeliveries


def repeated_deliveries(landing: Landing) -> DataFrame:
    """source_file: accepted files whose exact content an earlier accepted file already delivered."""
    accepted = validate.file_catalog(landing, with_counts=False).where(F.col("verdict") == "accepted").select("file_path")
    keep = broadcast_if_small(accepted, bound=landing.files)
    scoped = Landing(*(df.join(keep, "file_path", "left_semi") for df in (landing.files, landing.lines)))
    found = redelivered_files(scoped).where(F.col("file_path") != F.col("original_path"))
    return found.select(F.col("file_path").alias("source_file"))


def mart_corrections(sales: DataFrame, dims: Dimensions) -> DataFrame:
    """Customer mart rows that lose sales: customer_id, sales_date_month, removed_sales, old_total, new_total.

    ``sales`` marks the sales to remove in the column ``removed``.
    """
    month = month_start(F.col("sales_date")).alias("sales_date_month")
    per_mark = enriched_rollup(sales, dims, ["customer_id", month, "removed"])
    total = lambda value: F.sum(value).try_cast("decimal(18,2)")
    return (
        per_mark.groupBy("customer_id", "sales_date_month")
        .agg(
            F.sum(F.when(F.col("removed"), F.col("n_rows"))).alias("removed_sales"),
            total(F.col("total_cost")).alias("old_total"),
            total(F.when(~F.col("removed"), F.col("total_cost"))).alias("new_total"),
        )
        .where("removed_sales > 0")
    )


def correct_redeliveries(
    spark: SparkSession, landing: Landing, dims: Dimensions, state: ingest.IngestState, customer_dir: str, team_dir: str
) -> DataFrame:
    """Take the sales of files delivered twice out of the store and correct both marts; return the corrections.

    Of files with the same content the earliest keeps its sales. The marts are
    rebuilt for the months concerned first, then the sales are removed in one
    step: a run that stops in between is repeated as a whole, and one that
    completed leaves nothing to correct.
    """
    batch_id = _next_batch(spark, state)
    work = f"{state.root.rstrip('/')}/corrections/batch={batch_id}"
    stored = ingest.read_sales(spark, state, with_lineage=True).select("source_file", "sales_month")
    doubled = stored.join(broadcast_if_small(repeated_deliveries(landing), bound=landing.files), "source_file", "left_semi")
    doubled.distinct().write.mode("overwrite").parquet(f"{work}/files")
    doubled = spark.read.schema("source_file string, sales_month date").parquet(f"{work}/files")
    months = [r["sales_month"] for r in doubled.select("sales_month").distinct().collect()]

    files = doubled.select("source_file").distinct().withColumn("_doubled", F.lit(True))
    marked = ingest.read_sales(spark, state, with_lineage=True, months=months).join(broadcast_if_small(files), "source_file", "left")
    marked = marked.withColumn("removed", F.coalesce("_doubled", F.lit(False)))
    mart_corrections(marked, dims).write.mode("overwrite").parquet(f"{work}/customer_mart")
    corrections = spark.read.parquet(f"{work}/customer_mart")
    if months:
        kept = marked.where(~F.col("removed")).select(*SALES_COLUMNS)
        publish.refresh_customer_mart(kept, dims, months, customer_dir)
        publish.refresh_sales_team_mart(kept, dims, months, team_dir)
        _retract_files(spark, state, files.select("source_file"), batch_id)
    return corrections


def _retract_files(spark: SparkSession, state: ingest.IngestState, files: DataFrame, batch_id: int) -> None:
    """Commit a batch that lists ``files`` but holds none of their sales, so that readers find none."""
    no_sales = spark.createDataFrame([], ingest.STORED_SALES_SCHEMA)
    file_sinks.write_partitioned(no_sales, f"{state.sales_dir}/batch={batch_id}", ["sales_month"], replace_all=True)
    files.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(f"{state.batch_files_dir}/batch={batch_id}")
