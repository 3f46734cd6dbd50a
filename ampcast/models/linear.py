"""Baseline forecasts for benchmarking the boosted models."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, lit

from ampcast.functions.battery import energy_to_full


def persistence_forecast(df: DataFrame) -> DataFrame:
    """Add naive forecasts that carry forward each row's current plug state and energy-to-full."""
    return df.withColumns(
        {
            "plug_probability": col("is_plugged_in").cast("double"),
            "predicted_energy_to_full": energy_to_full(col("soc")),
        }
    )


def logistic_forecast(train_df: DataFrame, df: DataFrame) -> DataFrame:
    """Fit an unpenalized logistic regression on ``train_df``; add ``plug_probability`` to ``df``."""
    model = LogisticRegression(labelCol="plug_future").fit(_with_features(train_df))
    return df.withColumn("plug_probability", 1 / (1 + exp(-_linear_predictor(model))))


def linear_forecast(train_df: DataFrame, df: DataFrame) -> DataFrame:
    """Fit least squares on ``train_df``; add ``predicted_energy_to_full`` to ``df``."""
    estimator = LinearRegression(labelCol="energy_to_full_future", solver="normal")
    model = estimator.fit(_with_features(train_df))
    return df.withColumn("predicted_energy_to_full", _linear_predictor(model))


def _regressors() -> list[Column]:
    """Return six regressors with the same linear span as the seven model inputs.

    ``soc_delta`` is ``soc`` minus ``soc_lag_1``, and the four SOC levels are nearly collinear. One
    level and three successive differences avoid this, so the solvers converge in few iterations.
    """
    return [
        *map(col, ("soc", "soc_delta", "hour", "day_of_week")),
        col("soc_lag_1") - col("soc_lag_2"),
        col("soc_lag_2") - col("soc_lag_3"),
    ]


def _with_features(train_df: DataFrame) -> DataFrame:
    if train_df.isEmpty():
        raise ValueError("There are no complete rows to train on.")
    return train_df.withColumn("features", array_to_vector(array(*_regressors())))


def _linear_predictor(model: LinearRegressionModel | LogisticRegressionModel) -> Column:
    """Build the linear predictor as a column expression, avoiding a costly vector per row."""
    terms = zip(model.coefficients.toArray().tolist(), _regressors(), strict=True)
    return sum(
        (weight * regressor for weight, regressor in terms), lit(model.intercept)
    )
