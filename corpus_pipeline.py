"""Turns raw documents into packed training sequences.

``run`` reads a folder's documents table and applies ``STAGES`` in order. Each stage gets what
the one before it kept, as a written table, so a lost executor costs a reread and no more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.decontamination import contaminated_documents
from tablekit.llm.line_quality import keep_good_documents, train_line_model
from tablekit.llm.near_duplicates import near_duplicate_groups
from tablekit.llm.packing import pack_documents
from tablekit.llm.repeated_passages import without_repeated_passages
from tablekit.sources.tables import read_table
from tablekit.workspace import scratch_path


def reject_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model, learnt from the labels table, finds good."""
    return keep_good_documents(docs, train_line_model(docs, read_table(spark, folder, "labels")))


def row_key() -> Column:
    """Tells rows apart by doc_id and text, as a doc_id may come with several texts."""
    return F.xxhash64("doc_id", "text")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document from each group that shares most five-word shingles; of rows that repeat both
    doc_id and text, one."""
    groups = near_duplicate_groups(docs.select(row_key().alias("doc_id"), "text"), shingle_words=5)
    path = scratch_path(spark, "pipeline-groups")
    groups.select(F.col("doc_id").alias("_row"), "kept").write.parquet(path)
    groups = spark.read.parquet(path)
    kept = docs.withColumn("_row", row_key()).join(groups.where("not kept").select("_row").distinct(), "_row", "left_anti")
    repeated = groups.where("kept").groupBy("_row").count().where("count > 1").select("_row")
    if not repeated.isEmpty():
        once = kept.join(repeated, "_row", "left_semi").dropDuplicates(["_row"])
        kept = kept.join(repeated, "_row", "left_anti").unionByName(once)
    return kept.select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without passages that an earlier one holds; n_chars follows the text."""
    cut = without_repeated_passages(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that give away no item of the benchmark table."""
    found = contaminated_documents(docs.select(row_key().alias("doc_id"), "text"), read_table(spark, folder, "benchmark"))
    found = found.select(F.col("doc_id").alias("_row")).distinct()
    return docs.withColumn("_row", row_key()).join(found, "_row", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 2,048."""
    return pack_documents(docs)


STAGES = [
    ("quality", reject_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the documents table of ``folder``; returns what ``pack_documents`` describes."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"pipeline-{name.replace(' ', '-')}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
