"""DuckDB reference queries for the accuracy jobs."""

from ampcast.plans.shared_sql import CASES


def rank_sum_auc(table: str, keys: str) -> str:
    """Build a query that computes ROC AUC per key from the mid-ranks of the positive examples."""
    return f"""
    SELECT {keys}, count(*) FILTER (label = 1) AS positives,
        count(*) FILTER (label = 0) AS negatives,
        (sum(mid_rank * label) - positives * (positives + 1) / 2)
            / nullif(positives * negatives, 0) AS roc_auc
    FROM (
        SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS mid_rank
        FROM {table} WHERE squared_error IS NOT NULL
        WINDOW w AS (PARTITION BY {keys} ORDER BY score))
    GROUP BY {keys}"""


_PLUG_CASES = f"""{CASES}, plug_cases AS (
    SELECT *, (score > 0.5)::INTEGER AS guess FROM cases WHERE squared_error IS NOT NULL)"""

ROC_AUC = f"WITH {CASES} {rank_sum_auc('cases', 'model_version')}"

CONFUSION_MATRIX = f"""WITH {_PLUG_CASES}
SELECT model_version, actual, predicted, count(*) FILTER (label = actual AND guess = predicted) AS n
FROM plug_cases, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cells(actual, predicted)
GROUP BY ALL"""

CLASSIFICATION_REPORT = f"""WITH {_PLUG_CASES}, classes AS (
    SELECT model_version, class::VARCHAR AS row_name,
        coalesce(avg((label = class)::INTEGER) FILTER (guess = class), 0) AS "precision",
        coalesce(avg((guess = class)::INTEGER) FILTER (label = class), 0) AS recall,
        coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
        count(*) FILTER (label = class) AS support
    FROM plug_cases, (VALUES (0), (1)) AS both_classes(class)
    WHERE class IN (label, guess) GROUP BY model_version, class)
SELECT * FROM classes
UNION ALL
SELECT model_version, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY 1
UNION ALL
SELECT model_version, 'weighted avg', weighted_avg("precision", support),
    weighted_avg(recall, support), weighted_avg(f1, support), sum(support)::BIGINT
FROM classes GROUP BY 1
UNION ALL
SELECT model_version, 'accuracy', avg((label = guess)::INTEGER) AS share, share, share, count(*)
FROM plug_cases GROUP BY 1"""

BRIER_CALIBRATION = f"""WITH {_PLUG_CASES}
SELECT model_version, least(greatest(floor(score * 10), 0), 9)::INTEGER AS band, count(*) AS n,
    avg(score) AS mean_probability, avg(label) AS plugged_share, avg(squared_error) AS brier,
    any_value(overall) AS version_brier
FROM (SELECT *, avg(squared_error) OVER (PARTITION BY model_version) AS overall FROM plug_cases)
GROUP BY 1, 2"""

ENERGY_ERRORS = f"""WITH {CASES}
SELECT model_version, count(*) AS n, avg(abs(residual)) AS mae, sqrt(avg(residual ** 2)) AS rmse
FROM cases WHERE residual IS NOT NULL GROUP BY 1"""

RESIDUALS = f"""WITH {CASES}
SELECT forecast_id, asset_id, reading_at, model_version, outcome_at,
    predicted_energy AS predicted_energy_to_full, actual_energy AS actual_energy_to_full, residual
FROM cases WHERE residual IS NOT NULL"""

ASSET_ACCURACY = f"""WITH {CASES}
SELECT model_version, asset_id, count(squared_error) AS plug_n, avg(squared_error) AS brier,
    count(residual) AS energy_n, avg(abs(residual)) AS mae,
    mae / nullif(any_value(overall), 0) AS mae_ratio
FROM (SELECT *, avg(abs(residual)) OVER (PARTITION BY model_version) AS overall FROM cases)
GROUP BY 1, 2"""

COMPARE_MODEL_VERSIONS = f"""WITH {CASES}, complete AS (
    SELECT * FROM cases WHERE squared_error IS NOT NULL AND residual IS NOT NULL)
SELECT a.model_version AS version_a, b.model_version AS version_b, count(*) AS n,
    avg(((a.score > 0.5) = (b.score > 0.5))::INTEGER) AS class_agreement,
    avg(a.squared_error) AS brier_a, avg(b.squared_error) AS brier_b,
    avg(abs(a.residual)) AS mae_a, avg(abs(b.residual)) AS mae_b
FROM complete a JOIN complete b USING (asset_id, reading_at)
WHERE a.model_version < b.model_version GROUP BY 1, 2"""
