"""Mix sources to target weights using Pareto order sampling (Rosén, 1997)."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    map_from_arrays,
    nanvl,
    regexp_count,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from ampcast.llm.tables import join_by_id, lookup_join, deduplicate_by_id, store, stored
from ampcast.operators.ranking import add_global_row_number

Weights = Mapping[str | None, float] | Sequence[float]

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Priorities are quantised on a log2 scale to bound the number of distinct values per source.
# These set the steps per doubling and the maximum absolute exponent.
_PRIORITY_STEPS = 16
_PRIORITY_DOUBLINGS = 40


@stored
def mix_sources(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_copies: int = 2,
    priority: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    A budget of ``total_share`` times the corpus word count is allocated to sources by weight. Each
    source is capped at ``max_copies`` times its size, and the excess is redistributed to the rest.

    Each document first gets one copy per full pass over its source that fits in the target. The
    remainder is filled by a sample with a fixed word count, where inclusion probability is
    proportional to priority and capped at 1. Documents are ranked by random odds divided by their
    inclusion odds, and the cutoff is placed as close to the target as possible, so a source misses
    its target by at most half a document. The result depends only on the rows and ``seed``.

    A null source is treated as a separate source. Null or empty text has size 0 and no copies.
    Invalid or duplicate ids are handled by :func:`~ampcast.llm.tables.deduplicate_by_id`. Rank ties
    are broken by ``doc_id``, other columns are ignored, and empty input returns no rows.

    Args:
        docs: Documents with ``doc_id``, ``text`` and ``source`` columns.
        weights: A mapping from source name to weight, defaulting to 0 for unlisted sources, or a
            list assigned cyclically to the sources in code point order, nulls last.
        total_share: Size of the mix relative to the corpus.
        max_copies: Maximum number of copies per document.
        priority: Name of a numeric column, such as a quality score. Defaults to document size.
            Null, NaN and non-positive values get the lowest priority.
        seed: Random seed for sampling.

    Returns:
        One row per document with ``doc_id``, ``size``, ``source_size``, the source's ``target``,
        the number of words ``taken``, and ``copies``.
    """
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or not all(
        0 <= x < math.inf for x in [*values, total_share, max_copies]
    ):
        raise ValueError(
            "Give weights, share and copies as finite numbers of 0 or more."
        )
    doc_stats = store(_compute_sizes_and_priorities(docs, priority))
    levels = store(
        doc_stats.groupBy("origin", "priority").agg(
            F.sum("size").alias("words"), count("*").alias("docs")
        )
    )
    sources = levels.groupBy("origin").agg(
        F.sum("words").alias("source_size"), ceil(sqrt(F.sum("docs"))).alias("bins")
    )
    targets = _with_targets(
        store(_with_weights(sources, weights)), total_share, max_copies
    )
    ranked = _with_sampling_rank(
        lookup_join(
            doc_stats, store(_build_sampling_plans(targets, levels)), ["origin"]
        ),
        seed,
    )
    copies = when(
        col("size") > 0, col("certain") + col("sampled").cast("int")
    ).otherwise(0)
    return _sample_to_target(ranked).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * col("size")).alias("taken"),
        copies.cast("int").alias("copies"),
    )


def repeat_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Repeat each row of ``docs`` by the number of copies assigned by :func:`mix_sources`."""
    rows = deduplicate_by_id(docs).select("doc_id", struct("*").alias("row"))
    selected = join_by_id(rows, mix.where("copies > 0").select("doc_id", "copies"))
    return selected.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def _compute_sizes_and_priorities(docs: DataFrame, priority: str | None) -> DataFrame:
    score = col(priority).try_cast("double") if priority else lit(None).cast("double")
    df = deduplicate_by_id(
        docs.select("doc_id", "text", "source", score.alias("given"))
    ).select(
        col("doc_id").cast("long"),
        # Wrap the source in a struct to make the join key null-safe.
        struct(col("source").cast("string").alias("source")).alias("origin"),
        zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("long").alias("size"),
        "given",
    )
    raw_priority = nanvl("given", lit(0.0)) if priority else col("size")
    limit = 2.0**_PRIORITY_DOUBLINGS
    log_priority = log2(least(greatest(raw_priority, lit(1 / limit)), lit(limit)))
    rounded = F.pow(2.0, F.round(log_priority * _PRIORITY_STEPS) / _PRIORITY_STEPS)
    return df.select("doc_id", "origin", "size", rounded.alias("priority"))


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    source = col("origin.source")
    if isinstance(weights, Mapping):
        by_name = {
            name: float(weight) for name, weight in weights.items() if name is not None
        }
        weight_map = map_from_arrays(lit(list(by_name)), lit(list(by_name.values())))
        named_weight = zeroifnull(
            try_element_at(weight_map.cast("map<string,double>"), source)
        )
        weight = when(source.isNull(), float(weights.get(None, 0))).otherwise(
            named_weight
        )
        return sources.withColumn("weight", weight)
    numbered = add_global_row_number(sources, [source.asc_nulls_last()], "number")
    weight_array = lit([float(weight) for weight in weights])
    weight_index = ((col("number") - 1) % len(weights)).cast("int")
    return numbered.withColumn("weight", get(weight_array, weight_index)).drop("number")


def _with_targets(sources: DataFrame, total_share: float, max_copies: int) -> DataFrame:
    """Add each source's ``target`` word count using water-filling.

    The words per unit of weight are increased until no additional source reaches its cap.
    """
    cap = col("source_size") * max_copies
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_level = (
            (total_share * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn(
                "target", least(cap.cast("double"), weight * level)
            )
        level = next_level


def _build_sampling_plans(targets: DataFrame, priority_levels: DataFrame) -> DataFrame:
    """Compute the sampling parameters for each source.

    Adds the guaranteed copies (``certain``), the remaining word budget (``left``) and the inclusion
    probability per unit of priority (``scale``).

    The expected sample size is concave and piecewise linear in ``scale``, with a breakpoint where
    each priority level reaches probability 1. The solution is therefore the maximum of the
    per-segment solutions.
    """
    full_copies = zeroifnull(floor(try_divide("target", "source_size")))
    plans = targets.withColumns(
        {
            "certain": full_copies,
            "left": col("target") - full_copies * col("source_size"),
        }
    )
    priority_window = Window.partitionBy("origin").orderBy("priority")
    words_above = col("source_size") - F.sum("words").over(priority_window)
    slope = F.sum(col("words") * col("priority")).over(priority_window)
    segments = priority_levels.join(plans, "origin").withColumn(
        "scale", zeroifnull(try_divide(col("left") - words_above, slope))
    )
    return segments.groupBy(*plans.columns).agg(F.max("scale").alias("scale"))


def _with_sampling_rank(df: DataFrame, seed: int) -> DataFrame:
    """Add the Pareto ``rank`` and its ``bin``. Documents with probability 1 get bin -1."""
    uniform = (shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 12) + 0.5) / 2.0**52
    prob = least(col("scale") * col("priority"), lit(1.0))
    rank = coalesce(
        try_divide(uniform / (1 - uniform) * (1 - prob), prob), lit(math.inf)
    )
    bin_index = floor((1 - 1 / (1 + col("rank"))) * col("bins"))
    return df.withColumn("rank", rank).withColumn(
        "bin", when(col("rank") == 0, -1).otherwise(bin_index)
    )


def _sample_to_target(ranked: DataFrame) -> DataFrame:
    """Add the ``sampled`` flag, sorting only the cutoff bin (about sqrt(n) rows per source)."""
    bins = ranked.groupBy("origin", "left", "bin").agg(F.sum("size").alias("words"))
    cumulative_words = F.sum("words").over(Window.partitionBy("origin").orderBy("bin"))
    cutoffs = (
        bins.withColumn("through", cumulative_words)
        .where("bin >= 0 AND through > left")
        .groupBy("origin")
        .agg(
            F.min("bin").alias("edge"),
            F.min(col("through") - col("words")).alias("before"),
        )
    )
    df = lookup_join(ranked, store(cutoffs), ["origin"], "left")
    at_cutoff = col("bin").eqNullSafe(col("edge"))
    other_bins = df.where(~at_cutoff).withColumn(
        "sampled", expr("edge IS NULL OR bin < edge")
    )
    return other_bins.unionByName(
        df.where(at_cutoff).withColumn("sampled", _is_midpoint_within_target())
    )


def _is_midpoint_within_target() -> Column:
    rank_window = Window.partitionBy("origin").orderBy("rank", "doc_id")
    return col("before") + F.sum("size").over(rank_window) - col("size") / 2 <= col(
        "left"
    )
