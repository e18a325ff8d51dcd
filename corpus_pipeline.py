"""Prepares a corpus for training: good documents, cleaned, each once, free of benchmark passages, as token ids.

Every stage takes the documents that the one before kept and returns those
that it keeps, with the same columns; the last returns their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeforge.llm import bpe, decontaminate, jaccard, linequality, linerules
from routeforge.session import scratch_path
from routeforge.sources.tables import read_table


def quality_classifier(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents that the line field, fitted on the labelled documents, takes for good."""
    field = linequality.train_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    scored = linequality.score_quality(docs, field, keep=(F.struct(*docs.columns).alias("row"),))
    return scored.where("predicted = 1").select("row.*")


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take out lines that break a rule, and documents that are too short, repetitive or lose too much text."""
    judged = linerules.apply_line_rules(docs, keep=(F.struct(*docs.columns).alias("row"),))
    new = {"text": F.col("cleaned"), "n_chars": F.length("cleaned").cast("long")}
    return judged.where("kept").select(*(new.get(name, F.col(f"row.{name}")).alias(name) for name in docs.columns))


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that shares three quarters of its five-word runs."""
    return jaccard.keep_one(docs, scratch_path(spark, "pipeline-similar"))


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take out documents that hold a benchmark passage."""
    return decontaminate.drop_contaminated(docs, read_table(spark, root, "benchmark"))


def bpe_encoding(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode whole texts as token ids."""
    return bpe.encode_documents(docs, keep_ids=True)


STAGES = [
    ("quality_classifier", quality_classifier),
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("benchmark_decontamination", benchmark_decontamination),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply the stages to the documents under ``root``; each one's result is written and read again."""
    docs, folder = read_table(spark, root, "documents"), scratch_path(spark, "pipeline")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
