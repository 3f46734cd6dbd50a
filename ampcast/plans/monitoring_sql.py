"""DuckDB reference queries for the monitoring jobs."""

from ampcast.plans.accuracy_sql import rank_sum_auc
from ampcast.plans.shared_sql import CASES, CLEAN, PREPARED


def _psi_sql(bin_expr: str, num_bins: int) -> str:
    return f"""WITH {CLEAN}, shares AS (
    SELECT week_start, any_cell, count(*) AS readings,
        greatest(avg((cell = any_cell)::INTEGER), 0.0001) AS share
    FROM range({num_bins}) AS all_cells(any_cell), (
        SELECT {bin_expr} AS cell,
            if(timestamp < '2025-03-17', NULL, date_trunc('week', timestamp)::DATE) AS week_start
        FROM clean)
    WHERE cell IS NOT NULL GROUP BY 1, 2)
SELECT w.week_start, w.readings, sum((w.share - b.share) * ln(w.share / b.share)) AS psi,
    coalesce(psi > 0.1, false) AS drifted
FROM shares w LEFT JOIN (SELECT * FROM shares WHERE week_start IS NULL) b USING (any_cell)
WHERE w.week_start IS NOT NULL GROUP BY 1, 2"""


ACCURACY_OVER_TIME = f"""WITH {CASES},
weekly AS (SELECT *, date_trunc('week', reading_at)::DATE AS week_start FROM cases)
SELECT model_version, week_start, count(squared_error) AS plug_n, any_value(roc_auc) AS roc_auc,
    count(residual) AS energy_n, avg(abs(residual)) AS mae
FROM weekly LEFT JOIN ({rank_sum_auc("weekly", "model_version, week_start")})
    USING (model_version, week_start)
GROUP BY 1, 2"""

SOC_DRIFT = _psi_sql(
    "CASE WHEN soc < 10 THEN 0 WHEN soc >= 90 THEN 9 ELSE floor(soc / 10) END", 10
)

PLUG_DRIFT = _psi_sql("hour(timestamp) + 24 * is_plugged_in", 48)

FEATURE_DRIFT = f"""WITH {PREPARED}, model_inputs(feature) AS (
    VALUES ('soc'), ('soc_delta'), ('hour'), ('day_of_week'), ('soc_lag_1'), ('soc_lag_2'),
        ('soc_lag_3'))
SELECT feature, coalesce(sum(old), 0)::BIGINT AS baseline_rows,
    coalesce(sum(1 - old), 0)::BIGINT AS recent_rows, max(distance) AS ks_distance
FROM model_inputs LEFT JOIN (
    SELECT feature, old, abs(
        sum(old) OVER up_to / nullif(sum(old) OVER everything, 0)
        - sum(1 - old) OVER up_to / nullif(sum(1 - old) OVER everything, 0)) AS distance
    FROM (
        UNPIVOT (SELECT *, (timestamp < '2025-03-17')::INTEGER AS old FROM prepared)
        ON soc, soc_delta, hour, day_of_week, soc_lag_1, soc_lag_2, soc_lag_3
        INTO NAME feature VALUE value)
    WINDOW everything AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY value))
USING (feature) GROUP BY feature"""

SEASONAL_CHANGE = f"""WITH {CLEAN}, known AS (
    SELECT timestamp::DATE AS day, hour(timestamp) AS hour, is_plugged_in
    FROM clean WHERE is_plugged_in IS NOT NULL)
SELECT reading_date, count(shift)::INTEGER AS hours_compared, avg(shift) AS rhythm_shift,
    hours_compared = 24 AND rhythm_shift > 0.1 AS changed
FROM (
    SELECT reading_date, abs(avg(is_plugged_in) FILTER (reading_date - day < 7)
        - avg(is_plugged_in) FILTER (reading_date - day >= 7)) AS shift
    FROM (SELECT DISTINCT day AS reading_date FROM known)
    JOIN known ON reading_date - day BETWEEN 0 AND 13
    GROUP BY reading_date, hour)
GROUP BY reading_date"""

RETRAINING_FLAGS = f"""
SELECT *, drift_exceeded OR below_sla OR season_changed AS retrain
FROM (
    SELECT model_version, week_start, roc_auc, mae,
        week_start IN (SELECT week_start FROM ({SOC_DRIFT}) WHERE drifted)
            OR week_start IN (SELECT week_start FROM ({PLUG_DRIFT}) WHERE drifted)
            AS drift_exceeded,
        coalesce(round(roc_auc, 9) < 0.8 OR round(mae, 9) > 2, false) AS below_sla,
        week_start IN (
            SELECT date_trunc('week', reading_date)::DATE FROM ({SEASONAL_CHANGE}) WHERE changed)
            AS season_changed
    FROM ({ACCURACY_OVER_TIME}))"""
