"""Queries that run each operator on the tables in a corpus folder with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2, size

from ampcast.llm import (
    decontamination,
    embedding_dedup,
    jaccard_join,
    licenses,
    line_dedup,
    mixing,
    packing,
    suffix_dedup,
    toxicity,
)
from ampcast.llm.tables import read_table
from ampcast.llm.tokenizer import Tokenizer
from ampcast.runtime.workspace import create_scratch_folder

# Weights cycle through 3, 1, 2 over the sources in code point order. The mix is 1.5x their size.
MIX = {"weights": (3, 1, 2), "total_share": 1.5, "max_copies": 2}
LABEL_FOLDS = 5


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with exact and near-duplicates of earlier lines removed."""
    return line_dedup.dedup_lines(read_table(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses declared in each document."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's matches (cosine similarity >= 0.9) and cluster representative."""
    return embedding_dedup.near_duplicates(read_table(spark, folder, "embeddings"))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's matches (Jaccard similarity >= 0.8) and duplicate class."""
    return jaccard_join.near_duplicates(read_table(spark, folder, "documents"))


def packed_sequences(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the documents as packed token matrices, then read the sequences back."""
    return pack_and_read(read_table(spark, folder, "documents"), output)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain benchmark passages and report which passages matched."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs, benchmark)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out of training."""
    docs = read_table(spark, folder, "documents")
    scores = toxicity.fit_toxicity(docs, training_labels(spark, folder)).score(docs)
    return scores.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the mix."""
    return mixing.mix_sources(read_table(spark, folder, "documents"), **MIX)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate substrings of 400+ bytes; return per-document stats and a result digest."""
    return suffix_dedup.dedup_substrings(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training labels, excluding the fold held out for evaluation."""
    return read_table(spark, folder, "labels").where(~_is_held_out())


def pack_and_read(docs: DataFrame, output: str | None = None) -> DataFrame:
    """Pack ``docs`` with the default tokenizer and read the sequences back.

    Writes to ``output`` if given, otherwise to a scratch folder.
    """
    output = output or create_scratch_folder(docs.sparkSession, "packed")
    packing.write_packed(docs, output, Tokenizer.from_file())
    return packing.read_packed(docs.sparkSession, output)


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % LABEL_FOLDS == 0
