"""Clean a document corpus and pack it into training sequences, stage by stage.

Every stage takes the documents its predecessor kept and returns those it
keeps, with the columns of the input; the last one returns packed sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storemart.llm.decontaminate import benchmark_passages
from storemart.llm.packing import pack
from storemart.llm.quality import fit_quality_model
from storemart.llm.secrets import redacted
from storemart.llm.simhash import near_duplicate_groups
from storemart.session import materialize
from storemart.sources.tables import read_table


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects, null and blank texts among them."""
    return docs.where(fit_quality_model(docs).score("text") >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group.

    Rows are told apart by id and text, so rows that share an id but not their
    text are judged each on its own, and repeated rows leave one.
    """
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = near_duplicate_groups(keyed, id_column="_row")
    first = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("_row"))
    # The ids are as many as the documents kept, too many for a broadcast; removing repeated rows shuffles by them anyway.
    return keyed.join(first.hint("merge"), "_row", "left_semi").dropDuplicates(["_row", "doc_id", "text"]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item; rows that share an id are judged each on its own."""
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    leaks = benchmark_passages(keyed, read_table(spark, sf_dir, "benchmark"), id_column="_row").select("_row").distinct()
    # Stored first, so that Spark knows their size and leaves the documents in place when they are few.
    return keyed.join(materialize(leaks, "benchmark-leaks"), "_row", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark, and bring the stated lengths in line."""
    clean = docs.withColumn("text", redacted("text"))
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences; one row per piece, with its ids."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", drop_poor_quality),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret redaction", redact_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is stored before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
