"""Folder sinks: plain, partitioned and versioned snapshot writes, and their readers."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FORMATS = ("parquet", "csv", "json", "orc")
MODES = ("overwrite", "append", "error", "errorifexists", "ignore")
SUCCESS_MARKER = "_SUCCESS"


def _writer(df: DataFrame, fmt: str, mode: str):
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; expected one of {FORMATS}")
    if mode not in MODES:
        raise ValueError(f"unsupported save mode {mode!r}; expected one of {MODES}")
    w = df.write.format(fmt).mode(mode)
    if fmt == "csv":
        # A header line, RFC-4180 quoting (a quote inside a value is doubled), UTF-8, and outer spaces kept.
        w = w.option("header", True).option("escape", '"').option("encoding", "UTF-8")
        w = w.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    return w


def write_frame(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Write ``df`` to ``path`` in a format and save mode; a failed write raises."""
    _writer(df, fmt, mode).save(path)


def read_frame(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a folder written by :func:`write_frame` back with a known schema."""
    r = spark.read.format(fmt).schema(schema)
    if fmt == "csv":
        # Quoted values may hold line breaks, so a file can't be split between tasks.
        r = r.option("header", True).option("escape", '"').option("encoding", "UTF-8").option("multiLine", True)
    return r.load(path).select(*[f.name for f in schema.fields])


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_cols: list[str],
    fmt: str = "parquet",
    replace_all: bool = False,
    small_leaves: bool = False,
) -> None:
    """Write a folder tree, one level per partition column, replacing only the partitions written.

    Rows of a leaf folder are brought together first, and adaptive execution
    splits large leaves: small ones get one file, large ones are written by as
    many tasks as their size needs. ``replace_all`` replaces the whole tree.
    ``small_leaves`` is for trees of many leaves with few rows each, where most
    of the time goes into creating files: the leaves are dealt over all cores,
    however little data they hold, and each gets one file.
    """
    leaf = [F.col(c) for c in partition_cols]
    cores = df.sparkSession.sparkContext.defaultParallelism
    (
        (df.repartition(cores, *leaf) if small_leaves else df.hint("rebalance", *leaf))
        .write.format(fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "static" if replace_all else "dynamic")
        .partitionBy(*partition_cols)
        .save(path)
    )


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).schema(schema).load(path).select(*[f.name for f in schema.fields])


# ---------------------------------------------------------------- snapshots


def _fs(spark: SparkSession, path: str):
    jp = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jp, jp.getFileSystem(spark._jsc.hadoopConfiguration())


def set_mark(spark: SparkSession, path: str) -> None:
    """Leave an empty file at ``path``, which tells later runs that a step is complete."""
    jp, fs = _fs(spark, path)
    fs.create(jp, True).close()


def is_marked(spark: SparkSession, path: str) -> bool:
    jp, fs = _fs(spark, path)
    return bool(fs.exists(jp))


def epoch_millis(at: float | None = None) -> int:
    return int((time.time() if at is None else at) * 1000)


def snapshot_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/snapshot={int(version)}"


def publish_snapshot(
    df: DataFrame, root: str, version: int | None = None, partition_cols: list[str] | None = None
) -> int:
    """Write ``df`` as a new immutable version ``<root>/snapshot=<epoch ms>``; returns the version.

    The version folder must not exist yet. Spark's commit protocol writes the
    success marker only after every file is in place, so a failed run leaves
    no complete snapshot.
    """
    version = epoch_millis() if version is None else int(version)
    w = df.write.format("parquet").mode("errorifexists")
    if partition_cols:
        w = w.partitionBy(*partition_cols)
    w.save(snapshot_path(root, version))
    return version


def list_snapshots(spark: SparkSession, root: str) -> dict[int, bool]:
    """Version -> complete, for every snapshot folder under ``root`` (a metadata listing)."""
    jroot, fs = _fs(spark, root)
    if not fs.exists(jroot):
        return {}
    out = {}
    for status in fs.listStatus(jroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("snapshot="):
            version = int(name.split("=", 1)[1])
            marker = spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), SUCCESS_MARKER)
            out[version] = bool(fs.exists(marker))
    return out


class SnapshotNotFound(LookupError):
    """No complete snapshot matches the request."""


def read_snapshot(spark: SparkSession, root: str, schema: T.StructType, version: int | None = None) -> DataFrame:
    """The newest complete snapshot, or the named one (which must be complete)."""
    versions = list_snapshots(spark, root)
    if version is None:
        complete = [v for v, ok in versions.items() if ok]
        if not complete:
            raise SnapshotNotFound(f"no complete snapshot under {root}")
        version = max(complete)
    elif not versions.get(int(version), False):
        raise SnapshotNotFound(f"snapshot {version} under {root} is missing or incomplete")
    return spark.read.schema(schema).parquet(snapshot_path(root, version)).select(*[f.name for f in schema.fields])
