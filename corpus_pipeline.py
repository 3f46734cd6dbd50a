"""Pipeline that converts raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the corpus directory, which also
contains ``labels`` and ``benchmark``. All stages but the last return complete input rows, including
extra columns. They evaluate one row per ``doc_id`` and drop rows with a null ID (see
:func:`ampcast.llm.tables.deduplicate_by_id`). Null and empty texts pass the three filters but are
dropped during source mixing. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ampcast.llm import decontamination, jaccard_join, mixing, queries, toxicity
from ampcast.llm.tables import read_table, select_texts, exclude_documents
from ampcast.runtime.workspace import intermediates_scope, write_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a weakly supervised classifier on the documents and drop those it flags as toxic."""
    model = toxicity.fit_toxicity(docs, queries.training_labels(spark, sf_dir))
    return exclude_documents(
        docs, model.score(select_texts(docs)).where("predicted = 1")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster."""
    return exclude_documents(docs, jaccard_join.near_duplicates(docs).where("NOT kept"))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return exclude_documents(docs, decontamination.find_passages(docs, benchmark))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the source mix. Copies keep the original ``doc_id``."""
    return mixing.repeat_documents(docs, mixing.mix_sources(docs, **queries.MIX))


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into sequences of token IDs."""
    return queries.pack_and_read(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("source_mix", mix_sources),
    ("token_packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed sequences.

    Each stage's result is written as Parquet to ``<output>/<stage name>``, or to a scratch
    directory if ``output`` is not set, and read back by the next stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with intermediates_scope():
            docs = write_table(
                stage(spark, docs, sf_dir), output and f"{output}/{name}"
            )
    return docs
