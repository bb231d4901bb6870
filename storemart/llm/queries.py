"""The corpus operators applied to the tables of a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storemart.llm import secrets
from storemart.llm.decontaminate import benchmark_passages
from storemart.llm.embedding_links import near_duplicate_vectors
from storemart.llm.filter_audit import filter_interactions, with_failures
from storemart.llm.language import fit_language_model
from storemart.llm.licences import find_licences
from storemart.llm.packing import pack
from storemart.llm.quality import fit_quality_model
from storemart.llm.repeated_bytes import remove_repeated_strings
from storemart.llm.sentence_spans import remove_repeated_passages
from storemart.llm.simhash import near_duplicate_groups
from storemart.llm.url_filter import judge_urls
from storemart.sources.tables import read_table


def simhash_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate class of every document."""
    groups = near_duplicate_groups(read_table(spark, tables, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def repeated_string_removal(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document once strings of 200 bytes that occur more than once are removed."""
    cleaned = remove_repeated_strings(read_table(spark, tables, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def licence_notices(spark: SparkSession, tables: str) -> DataFrame:
    """Licence notices found in documents."""
    return find_licences(read_table(spark, tables, "documents"))


def passage_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document once repeated passages are removed."""
    cleaned = remove_repeated_passages(read_table(spark, tables, "documents"))
    return cleaned.select("doc_id", "n_sentences", "n_removed", F.length("kept_text").alias("n_chars_kept"), F.sha2("kept_text", 256).alias("kept_sha256"))


def secret_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of every document by kind and place."""
    spans = F.col("spans")
    plain = F.filter(spans, lambda s: s["kind"].isin("assign", "access", "hex"))
    listed = lambda found: F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return (
        read_table(spark, tables, "documents")
        .select("doc_id", secrets.secret_spans("text").alias("spans"))
        .select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(plain), 256).alias("base_sha256"), listed(spans).alias("spans"))
    )


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; the rest is held out."""
    docs = read_table(spark, tables, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = fit_language_model(docs.where(~F.col("held_out")))
    return docs.select("doc_id", "held_out", model.language(spark, "text").alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality rating of every document, and whether it is good enough to keep."""
    docs = read_table(spark, tables, "documents")
    rated = docs.select("doc_id", fit_quality_model(docs).score("text").alias("quality"))
    return rated.withColumn("kept", F.col("quality") >= 0.5)


def embedding_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate links and classes of all embeddings."""
    return near_duplicate_vectors(read_table(spark, tables, "embeddings"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = pack(read_table(spark, tables, "documents"), path)
    return packed.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the longest such passage."""
    found = benchmark_passages(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    return found.groupBy("doc_id").agg(
        F.array_join(F.array_sort(F.collect_set("benchmark_item")), ",").alias("benchmark_items"),
        F.max("equal_words").alias("equal_words"),
    )


# Sites, and parts of them, that are known to be wanted or not.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Which pages to crawl, by rules for known sites and by the look of the URL elsewhere."""
    judged = judge_urls(read_table(spark, tables, "pages"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")


def filter_audit(spark: SparkSession, tables: str) -> DataFrame:
    """What five text filters remove from each source, in every order in which they could run."""
    labels = read_table(spark, tables, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    rated = with_failures(read_table(spark, tables, "documents")).join(labels, "doc_id", "left")
    return filter_interactions(rated, {"A": "short", "B": "repetitive", "C": "shouting", "D": "symbols", "E": "copied"})
