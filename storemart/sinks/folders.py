"""Committed sub-folders: a folder counts once Spark's commit marker is in it.

Runs write each unit of output (a sales batch, a set of ledger events) to a
new sub-folder; readers take only the committed ones, so a run that stopped
midway leaves nothing visible and never needs to be cleaned up.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def exact_path(path: str) -> str:
    """The path with the characters escaped that a reader takes for a pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def matching_paths(spark: SparkSession, root: str, pattern: str) -> list[str]:
    """Full paths under ``root`` that fit ``pattern``, in order."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{exact_path(root.rstrip('/'))}/{pattern}")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    if not found:
        return []
    return sorted(p.toString() for p in jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(found))


def committed_subfolders(spark: SparkSession, root: str, prefix: str) -> list[str]:
    """Full paths of the sub-folders of ``root`` named ``prefix``* that hold a commit marker."""
    return [p.rsplit("/", 1)[0] for p in matching_paths(spark, root, f"{prefix}*/{SUCCESS_MARKER}")]
