"""Forecast evaluation metrics over arbitrary grouping keys.

``labeled_df`` holds forecasts and their actual outcomes: ``plug_probability`` and ``plug_future``
(0 or 1) for the plug forecast, and ``predicted_energy_to_full`` and ``energy_to_full_future`` for
the energy forecast. Each metric ignores rows in which a value it needs is null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    concat,
    count_if,
    floor,
    inline,
    isnotnull,
    lit,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from ampcast.functions.battery import is_likely_plugged
from ampcast.functions.numeric import clamp, sum_or_zero
from ampcast.operators.distributions import cumulative_counts

# Confusion matrix cell -> (actual class, predicted class).
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
CALIBRATION_BINS = 10
_CLASSIFICATION_METRICS = ("precision", "recall", "f1")


def residual() -> Column:
    """Return actual minus predicted energy-to-full. Positive values mean underprediction."""
    return col("energy_to_full_future") - col("predicted_energy_to_full")


def plug_class() -> Column:
    """Return the predicted plug class as 0 or 1."""
    return is_likely_plugged(col("plug_probability")).cast("int")


def squared_plug_error() -> Column:
    """Return the squared error of the plug probability, whose mean is the Brier score."""
    error = col("plug_probability") - col("plug_future")
    return error * error


def mean_absolute_error() -> Column:
    """Return an aggregate expression for the MAE of the energy forecast."""
    return avg(F.abs(residual()))


def root_mean_squared_error() -> Column:
    """Return an aggregate expression for the RMSE of the energy forecast."""
    return sqrt(avg(residual() * residual()))


def compute_energy_errors(labeled_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the sample count, MAE and RMSE of the energy forecast."""
    return (
        labeled_df.where(residual().isNotNull())
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n"),
            mean_absolute_error().alias("mae"),
            root_mean_squared_error().alias("rmse"),
        )
    )


def compute_error_sums(labeled_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pre-aggregate counts and error sums of both forecasts for :func:`compute_mean_errors`."""
    return labeled_df.groupBy(*keys).agg(
        F.count(squared_plug_error()).alias("plug_n"),
        F.sum(squared_plug_error()).alias("plug_error"),
        F.count(residual()).alias("energy_n"),
        F.sum(F.abs(residual())).alias("energy_error"),
    )


def compute_mean_errors(sums_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up :func:`compute_error_sums` output into Brier score, MAE and their sample counts."""
    return sums_df.groupBy(*keys).agg(
        F.sum("plug_n").alias("plug_n"),
        try_divide(F.sum("plug_error"), F.sum("plug_n")).alias("brier"),
        F.sum("energy_n").alias("energy_n"),
        try_divide(F.sum("energy_error"), F.sum("energy_n")).alias("mae"),
    )


def roc_auc(labeled_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute exact ROC AUC, counting ties as 0.5. The AUC is null if either class is absent."""
    return _compute_rank_auc(_filter_plug_cases(labeled_df), keys, {})


def compute_auc_and_mae(labeled_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute plug ROC AUC, energy MAE and their sample counts in a single pass."""
    energy_aggs = {
        "energy_n": F.count(residual()),
        "energy_error": F.sum(F.abs(residual())),
    }
    return _compute_rank_auc(labeled_df, keys, energy_aggs).select(
        *keys,
        (col("positives") + col("negatives")).alias("plug_n"),
        "roc_auc",
        "energy_n",
        try_divide("energy_error", "energy_n").alias("mae"),
    )


def compute_confusion_counts(
    labeled_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return one row per key with ``tn``, ``fp``, ``fn`` and ``tp`` counts."""
    cells = [
        count_if((col("plug_future") == actual) & (plug_class() == predicted)).alias(
            name
        )
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    ]
    return _filter_plug_cases(labeled_df).groupBy(*keys).agg(*cells)


def compute_confusion_matrix(
    labeled_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return four rows per key, with the count ``n`` of each (``actual``, ``predicted``) pair."""
    cells = [
        struct(
            lit(actual).alias("actual"),
            lit(predicted).alias("predicted"),
            col(n).alias("n"),
        )
        for n, (actual, predicted) in CONFUSION_CELLS.items()
    ]
    return compute_confusion_counts(labeled_df, keys).select(
        *keys, inline(array(*cells))
    )


def classification_report(labeled_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, followed by summary rows.

    The summary rows are accuracy, macro average and weighted average. Classes absent from both
    labels and predictions are omitted. Undefined ratios are reported as zero.
    """
    tn, fp, fn, tp = (col(name) for name in CONFUSION_CELLS)
    correct = col("hits")
    support = col("support")
    predicted = col("claimed")

    def class_struct(name: str, *counts: Column) -> Column:
        fields = [
            count.alias(n) for count, n in zip(counts, ("hits", "support", "claimed"))
        ]
        return struct(lit(name).alias("row_name"), *fields)

    def summary_struct(name: str, values: Sequence[Column]) -> Column:
        fields = [
            value.alias(metric)
            for value, metric in zip(values, _CLASSIFICATION_METRICS)
        ]
        return struct(
            lit(name).alias("row_name"), *fields, F.sum(support).alias("support")
        )

    classes = array(
        class_struct("0", tn, tn + fp, tn + fn), class_struct("1", tp, tp + fn, tp + fp)
    )
    class_metrics = {
        "precision": zeroifnull(try_divide(correct, predicted)),
        "recall": zeroifnull(try_divide(correct, support)),
        "f1": 2 * correct / (support + predicted),
    }
    class_rows = sort_array(
        collect_list(struct("row_name", *_CLASSIFICATION_METRICS, "support"))
    )
    summary_rows = array(
        summary_struct(
            "accuracy", [F.sum(correct) / F.sum(support)] * len(_CLASSIFICATION_METRICS)
        ),
        summary_struct("macro avg", [avg(name) for name in _CLASSIFICATION_METRICS]),
        summary_struct(
            "weighted avg",
            [F.sum(support * col(m)) / F.sum(support) for m in _CLASSIFICATION_METRICS],
        ),
    )
    return (
        compute_confusion_counts(labeled_df, keys)
        .select(*keys, inline(classes))
        .where(support + predicted > 0)
        .withColumns(class_metrics)
        .groupBy(*keys)
        .agg(concat(class_rows, summary_rows).alias("report"))
        .select(*keys, inline("report"))
    )


def compute_calibration(labeled_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the count, mean prediction, observed plug rate and Brier score per probability bin.

    ``overall_brier`` is the Brier score across all bins for the same key.
    """
    scaled_probability = clamp(
        col("plug_probability") * CALIBRATION_BINS, 0, CALIBRATION_BINS - 1
    )
    window = Window.partitionBy(*keys)
    overall_brier = F.sum(col("brier") * col("n")).over(window) / F.sum("n").over(
        window
    )
    return (
        _filter_plug_cases(labeled_df)
        .groupBy(*keys, floor(scaled_probability).cast("int").alias("band"))
        .agg(
            F.count("*").alias("n"),
            avg("plug_probability").alias("mean_probability"),
            avg("plug_future").alias("plugged_share"),
            avg(squared_plug_error()).alias("brier"),
        )
        .withColumn("overall_brier", overall_brier)
    )


def _filter_plug_cases(labeled_df: DataFrame) -> DataFrame:
    return labeled_df.where(isnotnull("plug_probability") & isnotnull("plug_future"))


def _compute_rank_auc(
    labeled_df: DataFrame, keys: Sequence[str], aggs: Mapping[str, Column]
) -> DataFrame:
    """Compute ROC AUC from class counts per distinct score, plus any extra additive ``aggs``."""
    label = when(isnotnull("plug_probability"), col("plug_future"))
    aggs = {
        "positives": count_if(label == 1),
        "negatives": count_if(label == 0),
        **aggs,
    }
    per_score_df = labeled_df.groupBy(*keys, "plug_probability").agg(
        *[expr.alias(name) for name, expr in aggs.items()]
    )
    # Use doubles: the pair count overflows a 64-bit integer at a few billion rows.
    u_statistic = F.sum(
        col("positives") * (col("negatives_so_far") - col("negatives") / 2)
    )
    pair_count = F.sum("positives").cast("double") * F.sum("negatives")
    totals = [sum_or_zero(name).alias(name) for name in aggs]
    return (
        cumulative_counts(per_score_df, keys, "plug_probability", ["negatives"])
        .groupBy(*keys)
        .agg(*totals, try_divide(u_statistic, pair_count).alias("roc_auc"))
    )
