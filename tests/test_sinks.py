"""Round trips and laws of the folder, snapshot and database sinks, and of column encryption."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from storemart.operators import dimensions as dim_ops
from storemart.plans import publish
from storemart.schema import CUSTOMER_MART_SCHEMA, CUSTOMER_SCHEMA
from storemart.sinks import files as file_sinks
from tests.compare import bag


def _mart(spark):
    rows = [
        (1, 'Ann "Annie" Lee', "12, Main St", "9100000001", dt.date(2023, 3, 1), Decimal("204.50")),
        (2, "राम शर्मा", "Flat 3, Ring Rd", None, dt.date(2023, 3, 1), Decimal("240.00")),
        (3, None, None, "91-22", None, None),
    ]
    return spark.createDataFrame(rows, CUSTOMER_MART_SCHEMA)


@pytest.mark.parametrize("fmt", ["parquet", "csv", "json", "orc"])
def test_file_sink_laws(spark, scratch, fmt):
    mart = _mart(spark)
    path = f"{scratch}/out"
    file_sinks.write_frame(mart, path, fmt, "overwrite")
    assert bag(file_sinks.read_frame(spark, path, CUSTOMER_MART_SCHEMA, fmt).collect()) == bag(mart.collect())
    file_sinks.write_frame(mart, path, fmt, "append")
    assert file_sinks.read_frame(spark, path, CUSTOMER_MART_SCHEMA, fmt).count() == 6
    file_sinks.write_frame(mart, path, fmt, "overwrite")
    assert file_sinks.read_frame(spark, path, CUSTOMER_MART_SCHEMA, fmt).count() == 3
    with pytest.raises(Exception):
        file_sinks.write_frame(mart, path, fmt, "error")
    file_sinks.write_frame(mart.limit(1), path, fmt, "ignore")
    assert file_sinks.read_frame(spark, path, CUSTOMER_MART_SCHEMA, fmt).count() == 3


def test_partitioned_sink_replaces_only_written_partitions(spark, scratch):
    rows = [(121, 1, "A B", "2023-03", Decimal("10.00"), 1, Decimal("0.10")),
            (122, 2, "C D", "2023-03", Decimal("5.00"), 1, Decimal("0.05")),
            (121, 1, "A B", None, Decimal("1.00"), 1, Decimal("0.01"))]
    df = spark.createDataFrame(rows, publish.SALES_TEAM_MART_SCHEMA)
    path = f"{scratch}/team"
    file_sinks.write_partitioned(df, path, publish.SALES_TEAM_PARTITIONS)
    assert os.path.isdir(f"{path}/sales_month=2023-03/store_id=121")
    update = spark.createDataFrame([(121, 1, "A B", "2023-03", Decimal("99.00"), 1, Decimal("0.99"))],
                                   publish.SALES_TEAM_MART_SCHEMA)
    file_sinks.write_partitioned(update, path, publish.SALES_TEAM_PARTITIONS)
    got = {(r.store_id, r.sales_month, r.total_sales) for r in publish.read_sales_team_mart(spark, path).collect()}
    assert got == {(121, "2023-03", Decimal("99.00")), (122, "2023-03", Decimal("5.00")), (121, None, Decimal("1.00"))}


def test_snapshots_latest_named_and_incomplete(spark, scratch):
    root = f"{scratch}/snaps"
    a = file_sinks.publish_snapshot(_mart(spark).limit(1), root, 1000)
    b = file_sinks.publish_snapshot(_mart(spark), root, 1001)
    _mart(spark).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        file_sinks.snapshot_path(root, 5000))
    assert file_sinks.read_snapshot(spark, root, CUSTOMER_MART_SCHEMA).count() == 3
    assert file_sinks.read_snapshot(spark, root, CUSTOMER_MART_SCHEMA, a).count() == 1
    assert b == 1001
    with pytest.raises(file_sinks.SnapshotNotFound):
        file_sinks.read_snapshot(spark, root, CUSTOMER_MART_SCHEMA, 5000)
    with pytest.raises(Exception):
        file_sinks.publish_snapshot(_mart(spark), root, 1001)


def test_encryption_round_trip(spark):
    # Made-up contact data for the test.
    rows = [(1, "A", "B", "12, Main St", None, "+91 98-765", None), (2, "C", "D", None, None, "राम 42 ", None),
            (3, "E", "F", "same", None, "same", None)]
    customers = spark.createDataFrame(rows, CUSTOMER_SCHEMA)
    key = os.urandom(32)
    out = {r.customer_id: r for r in
           dim_ops.decrypt_customer_contacts(dim_ops.encrypt_customer_contacts(customers, key), key).collect()}
    assert out[1].phone_number_plain == "+91 98-765" and out[1].address_plain == "12, Main St"
    assert out[2].phone_number_plain == "राम 42 " and out[2].address_enc is None and out[2].address_plain is None
    assert out[3].phone_number_enc != out[3].address_enc
    assert "Main" not in out[1].address_enc
    wrong = dim_ops.decrypt_customer_contacts(dim_ops.encrypt_customer_contacts(customers, key), os.urandom(32))
    assert all(r.phone_number_plain is None for r in wrong.collect())


def test_csv_keeps_line_breaks_inside_values(spark, scratch):
    rows = [(1, "Ann", "12, Main St\nBack door", "1", None, None), (2, 'A "B"\n\nC', "\n", "2", None, None)]
    frame = spark.createDataFrame(rows, CUSTOMER_MART_SCHEMA)
    file_sinks.write_frame(frame, f"{scratch}/csv", "csv")
    assert bag(file_sinks.read_frame(spark, f"{scratch}/csv", CUSTOMER_MART_SCHEMA, "csv").collect()) == bag(frame.collect())


def test_a_mart_is_computed_once_for_table_and_folder(spark, scratch):
    mart = _mart(spark).withColumn("full_name", F.expr("uuid()"))  # differs whenever it is computed
    publish.publish_customer_mart(mart, f"{scratch}/table", f"{scratch}/folder")
    table = spark.read.parquet(f"{scratch}/table").select(*mart.columns)
    assert bag(table.collect()) == bag(publish.read_customer_mart(spark, f"{scratch}/folder").collect())


def test_small_leaves_are_written_by_several_tasks(spark, scratch):
    df = spark.range(40).select((F.col("id") % 20).alias("leaf"), "id")
    file_sinks.write_partitioned(df, scratch, ["leaf"], small_leaves=True)
    written = [(folder, f) for folder, _, found in os.walk(scratch) for f in found if f.startswith("part-")]
    assert len(written) == len({folder for folder, _ in written}) == 20
    assert len({f.split("-")[1] for _, f in written}) > 1
    assert spark.read.parquet(scratch).count() == 40
