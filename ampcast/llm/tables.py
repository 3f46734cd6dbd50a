"""Read corpus tables, handle null and duplicate ids, and materialize intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial, wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    isnotnull,
    lit,
    lower,
    max_by,
    regexp_extract_all,
    regexp_replace,
    struct,
    to_json,
    trim,
    xxhash64,
)

from ampcast.operators import joins
from ampcast.runtime.workspace import intermediates_scope, materialize

# Applied while a step is written. Spark deletes shuffle files when the step ends rather than at a
# later garbage collection, and keeps Arrow batches small so JVM and Python memory need not grow.
STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

# Most lookup tables here have only a few hash columns, so more rows fit in the broadcast limit.
lookup_join = partial(joins.lookup_join, broadcast_share=2)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a corpus folder."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Return one row per id, as input for the operators.

    Rows with a null id are dropped because results cannot be reported for them. For duplicate ids,
    the row with the greatest ``content`` is kept, with nulls ordered lowest. If there are no
    duplicates, only the id column is shuffled.
    """
    df = df.where(isnotnull(key))
    if not has_duplicate_keys(df, key):
        return df
    row_struct = struct("*")
    precedence = struct(col(content), xxhash64(to_json(row_struct)))
    keyed = df.select(
        col(key).alias("id"), row_struct.alias("row"), precedence.alias("precedence")
    )
    return (
        keyed.groupBy("id")
        .agg(max_by("row", "precedence").alias("row"))
        .select("row.*")
    )


def has_duplicate_keys(df: DataFrame, key: str) -> bool:
    """Return whether any value of ``key``, including null, occurs more than once."""
    counts = df.groupBy(col(key).alias("id")).count()
    return (counts.agg(F.max("count")).first()[0] or 0) > 1


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, one row per id, dropping other columns to avoid conflicts."""
    return deduplicate_by_id(docs.select("doc_id", col("text").cast("string"))).select(
        col("doc_id").cast("long"), "text"
    )


def sampled(ids: DataFrame, key: str, max_rows: int) -> Column:
    """Return a predicate on ``key`` that hash-samples up to ``max_rows`` of the distinct ``ids``.

    As a plain filter, it drops rows before any wide columns are shuffled.
    """
    key_hash = xxhash64(key)
    smallest_hashes = ids.select(key_hash.alias("draw")).orderBy("draw").limit(max_rows)
    return key_hash <= lit(smallest_hashes.agg(F.max("draw")).first()[0])


def extract_words(text: Column) -> Column:
    """Extract lowercase words (runs of letters, marks and digits) from ``text``."""
    return regexp_extract_all(lower(text), lit(r"[\p{javaLetterOrDigit}\p{M}]+"), 0)


def normalize_text(text: Column) -> Column:
    """Return the same words as :func:`extract_words`, space-separated, without building an array."""
    separator = r"[^\p{javaLetterOrDigit}\p{M}]"
    # Most separators are already a single space, so the pattern skips those.
    return trim(
        regexp_replace(lower(text), f"{separator}(?:{separator}++|(?<! ))", " ")
    )


def join_by_id(
    docs: DataFrame, annotations_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join documents to a materialized table that has one row per ``doc_id`` and thus no skew.

    The table is broadcast if its measured size is small enough, to avoid shuffling the text.
    """
    can_broadcast = joins.is_broadcastable(
        annotations_df, max_rows=joins.MAX_BROADCAST_BYTES / 32
    )
    return docs.join(
        broadcast(annotations_df) if can_broadcast else annotations_df, "doc_id", how
    )


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by ``doc_id`` and drop the ids in ``rejected``, keeping all columns."""
    rejected_ids = store(rejected.select("doc_id").distinct())
    deduped_docs = deduplicate_by_id(docs).select("doc_id", struct("*").alias("row"))
    return join_by_id(deduped_docs, rejected_ids, "left_anti").select("row.*")


def store(df: DataFrame) -> DataFrame:
    """Materialize an intermediate result to shared storage so it survives executor loss."""
    return _write(df, outlive_scope=False)


def stored[**P](compute: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a function to materialize its result and clean up its intermediate results."""

    @wraps(compute)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        with intermediates_scope():
            return _write(compute(*args, **kwargs), outlive_scope=True)

    return wrapper


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            spark.conf.set(name, value)


def _write(df: DataFrame, outlive_scope: bool) -> DataFrame:
    with session_settings(df.sparkSession, STEP_SETTINGS):
        return materialize(df, outlive_scope)
