"""Stateful jobs over a folder of tables: ingestion, mart builds and refreshes, sinks, encryption.

Each function takes a session and the tables folder, and writes its state
and outputs under a fresh run folder inside the session's shared folder
(see :func:`storemart.session.new_run_dir`) unless one is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storemart.operators import dimensions as dim_ops
from storemart.operators import marts
from storemart.plans import ingest, payroll, publish, sharing
from storemart.plans.context import TablesContext
from storemart.schema import CUSTOMER_MART_SCHEMA, DIMENSIONS
from storemart.session import new_run_dir
from storemart.sinks import files as file_sinks
from storemart.sinks import jdbc as jdbc_sinks


def _root(spark: SparkSession, name: str, root: str | None) -> str:
    return root or new_run_dir(spark, name)


# ---------------------------------------------------------------- ingestion


def ingest_batch(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Run one ingestion of the landing snapshot against the ledger; return the loaded sales."""
    ctx = TablesContext(spark, folder)
    state = ingest.IngestState(_root(spark, "ingest", root))
    return ingest.ingest_batch(spark, ctx.landing, state, ctx.ledger).sales


def ledger_register(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Append the run's 'A' events for accepted pending files; return them without ids or times."""
    ctx = TablesContext(spark, folder)
    state = ingest.IngestState(_root(spark, "ledger", root))
    plan, ledger, _ = ingest.prepare_run(spark, ctx.landing, state, ctx.ledger, ingest._millis(ingest.now_utc()))
    if plan is None:
        return ledger.where(F.lit(False)).select("file_name", "file_location", "status")
    return ingest.register_run(spark, state, plan, ledger, ingest.now_utc()).select(
        "file_name", "file_location", "status"
    )


def ledger_close(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Run an ingestion and return the closing 'C' / 'E' events it appended, without ids or times."""
    ctx = TablesContext(spark, folder)
    state = ingest.IngestState(_root(spark, "ledger", root))
    result = ingest.ingest_batch(spark, ctx.landing, state, ctx.ledger)
    events = ingest.read_events(spark, state)
    if result.batch_id is None:
        return events.where(F.lit(False)).select("file_name", "file_location", "status")
    return events.where(F.col("status").isin("C", "E")).select("file_name", "file_location", "status")


def quarantine_sink(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write the raw lines of every rejected listed file, partitioned by reason; return them."""
    ctx = TablesContext(spark, folder)
    out = f"{_root(spark, 'quarantine', root)}/quarantine"
    rejected = ctx.catalog.where(F.col("verdict") == "rejected")
    ingest.write_quarantine(ingest.quarantine_rows(ctx.landing, rejected), out)
    return spark.read.parquet(out).select("file_path", "reason", "line_no", "line")


def daily_sales_run(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The scheduled run over the tables folder; returns its one-row summary."""
    ctx = TablesContext(spark, folder)
    base = _root(spark, "daily", root)
    state = ingest.IngestState(f"{base}/state")
    return publish.daily_sales_run(spark, ctx.landing, ctx.dims, state, f"{base}/marts", ctx.ledger)


# -------------------------------------------------------------------- marts


def customer_mart_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Build the customer mart from all accepted files; replace its table and month-partitioned folder."""
    ctx = TablesContext(spark, folder)
    out = _root(spark, "customer-mart", root)
    mart = publish.customer_mart_rows(ctx.sales, ctx.dims)
    publish.publish_customer_mart(mart, f"{out}/customers_data_mart", f"{out}/customer_mart")
    return spark.read.schema(CUSTOMER_MART_SCHEMA).parquet(f"{out}/customers_data_mart")


def sales_team_mart_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Build the sales-team mart with incentives; replace its table, rewrite its partitions."""
    ctx = TablesContext(spark, folder)
    out = _root(spark, "sales-team-mart", root)
    mart = publish.sales_team_mart_rows(ctx.sales, ctx.dims)
    publish.publish_sales_team_mart(mart, f"{out}/sales_team_data_mart", f"{out}/sales_team_mart")
    return spark.read.schema(publish.SALES_TEAM_MART_SCHEMA).parquet(f"{out}/sales_team_data_mart")


# -------------------------------------------------------------------- sinks


def file_sink(spark: SparkSession, folder: str, root: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Write the customer mart to a fresh folder (overwrite) and read it back."""
    ctx = TablesContext(spark, folder)
    out = f"{_root(spark, 'file-sink', root)}/customer_mart.{fmt}"
    file_sinks.write_frame(marts.customer_monthly_mart(ctx.sales, ctx.dims), out, fmt, "overwrite")
    return file_sinks.read_frame(spark, out, CUSTOMER_MART_SCHEMA, fmt)


def partitioned_sink(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write the sales-team mart partitioned by sales_month then store_id and read it back."""
    ctx = TablesContext(spark, folder)
    out = f"{_root(spark, 'partitioned-sink', root)}/sales_team_mart"
    file_sinks.write_partitioned(publish.sales_team_mart_rows(ctx.sales, ctx.dims), out, publish.SALES_TEAM_PARTITIONS)
    return publish.read_sales_team_mart(spark, out)


def snapshot_publish(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish the customer mart as a new snapshot version and read that version back."""
    ctx = TablesContext(spark, folder)
    snapshots = f"{_root(spark, 'snapshots', root)}/customer_mart"
    version = file_sinks.publish_snapshot(
        marts.customer_monthly_mart(ctx.sales, ctx.dims), snapshots, partition_cols=publish.CUSTOMER_PARTITIONS
    )
    return file_sinks.read_snapshot(spark, snapshots, CUSTOMER_MART_SCHEMA, version)


# ------------------------------------------------------- dimensions, crypto


def dimension_load(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write each dimension, unchanged and typed, as the job's table; report key problems."""
    ctx = TablesContext(spark, folder)
    out = _root(spark, "dimensions", root)
    frames = {
        "customer_master": ctx.dims.customer,
        "store_master": ctx.dims.store,
        "sales_team": ctx.dims.sales_team,
        "product_master": ctx.dims.product,
    }
    written = {}
    for name, df in frames.items():
        path = f"{out}/{name}"
        df.write.mode("overwrite").parquet(path)
        written[name] = (spark.read.schema(DIMENSIONS[name][0]).parquet(path), DIMENSIONS[name][1])
    return dim_ops.key_reports(written)


def column_encryption(spark: SparkSession, folder: str, key: bytes | None = None) -> DataFrame:
    """Encrypt customers' phone numbers and addresses, then decrypt them back.

    ``key`` is the caller's 256-bit key; without one a random key is drawn
    for this run.
    """
    ctx = TablesContext(spark, folder)
    key = key or os.urandom(32)
    enc = dim_ops.encrypt_customer_contacts(ctx.dims.customer, key)
    return dim_ops.decrypt_customer_contacts(enc, key)


def protected_customer_mart(
    spark: SparkSession, folder: str, root: str | None = None, passphrase: str = "lantern market 7", salt: str = "salt of june"
) -> DataFrame:
    """Publish the customer mart with names, addresses and phone numbers encrypted; return it as published.

    The passphrase and salt given here are examples; callers pass their own.
    """
    ctx = TablesContext(spark, folder)
    out = f"{_root(spark, 'protected-mart', root)}/customer_mart"
    return sharing.publish_protected_mart(publish.customer_mart_rows(ctx.sales, ctx.dims), out, passphrase, salt)


# --------------------------------------------------------------------- jdbc

def incentive_payroll(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Store a payroll for every month that is over and in which files landed; return all payments."""
    ctx = TablesContext(spark, folder)
    target = _root(spark, "payrolls", root)
    return payroll.run_payrolls(spark, ctx.conformed, ctx.header_catalog, ctx.dims, target, ingest.now_utc().date())


DERBY_DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def embedded_database_url(name: str) -> str:
    """An in-memory Derby database inside this JVM, visible only to this process."""
    return f"jdbc:derby:memory:{name};create=true"


def derby_properties() -> dict:
    return {"driver": DERBY_DRIVER, "pushDownPredicate": "false"}


def jdbc_append(spark: SparkSession, mart: DataFrame, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """Append ``mart`` to ``table`` and read the table back."""
    props = properties or derby_properties()
    jdbc_sinks.append_table(mart, url, table, props)
    return read_mart_table(spark, url, table, props)


def read_mart_table(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """Read a customer mart table back with the mart's column types."""
    df = jdbc_sinks.read_table(spark, url, table, properties or derby_properties())
    upper = {c.upper(): c for c in df.columns}
    return df.select(*[F.col(upper[f.name.upper()]).cast(f.dataType).alias(f.name) for f in CUSTOMER_MART_SCHEMA.fields])
