"""One runnable job per operator: each applies it to the whole table under ``root``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routeforge.llm import bpe, contextmix, decontaminate, jaccard, lexical, licenses, linededup, linequality, linerules, tokenstore
from routeforge.session import scratch_path
from routeforge.sources.tables import read_table


def scan_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Name the licence that a document is, and those that its lines state."""
    return licenses.scan_licenses(read_table(spark, root, "documents"), licenses.known_digests(spark))


def store_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents to a random-access token store, and read from it where each lies and its checksum."""
    path = scratch_path(spark, "tokens")
    tokenstore.write_tokens(read_table(spark, root, "documents"), path, bpe.default_tokenizer(), end_id=2)
    return tokenstore.read_documents(spark, path, {"ids_crc32": ("long", tokenstore.crc32)})


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode all documents with byte-pair encoding; returns counts and digests."""
    return bpe.encode_documents(read_table(spark, root, "documents"))


def clean_lines(spark: SparkSession, root: str) -> DataFrame:
    """Judge all documents by line rules; returns the counts that the rules use and the verdict."""
    return linerules.apply_line_rules(read_table(spark, root, "documents"), with_text=False)


def held_out(column: str, parts: int) -> Column:
    """Whether a row is kept from training: a share of the ids picked by their checksum."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % parts == 2, F.lit(False))


def classify_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents by a field fitted on three quarters of the labelled ones."""
    docs = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels").where(~held_out("doc_id", 4))
    field = linequality.train_quality(docs, labels)
    return linequality.score_quality(docs, field, keep=("doc_id", held_out("doc_id", 4).alias("held_out")))


def score_texts(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents by a language model learned from six sevenths of them."""
    return contextmix.score_texts(read_table(spark, root, "documents"), ~held_out("doc_id", 7), scratch_path(spark, "language-model"))


def find_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """List the benchmark items that documents hold, edited copies included."""
    return decontaminate.find_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def group_similar(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents that share three quarters of their five-word runs."""
    return jaccard.group_similar(read_table(spark, root, "documents"), scratch_path(spark, "similar"))


def rank_documents(spark: SparkSession, root: str) -> DataFrame:
    """Rank all documents for the text of each benchmark item, and return its twenty best."""
    return lexical.rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), scratch_path(spark, "ranked"))


def drop_shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """Take lines out of all documents that an earlier document holds; returns counts and a digest of what stays."""
    kept = linededup.drop_shared_lines(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
