"""DuckDB reference queries for the data preparation jobs."""

from ampcast.plans.shared_sql import (
    CLEAN,
    CSV_LINES,
    PREPARED,
    READINGS,
    STEPS,
    features,
    minutes,
)


def _round_half_even(expr: str, decimals: int) -> str:
    """Return SQL that applies half-even rounding to a number's shortest decimal representation."""
    scaled = f"(({expr})::VARCHAR::DECIMAL(38, 24) * {10**decimals})"
    is_tie = f"{scaled} - floor({scaled}) = 0.5"
    rounded = (
        f"CASE WHEN {is_tie} THEN 2 * round({scaled} / 2) ELSE round({scaled}) END"
    )
    return f"({rounded})::DOUBLE / {10**decimals}"


PREPARE_DATASET = f"WITH {PREPARED} SELECT * FROM prepared"

PREPARE_CSV_DATASET = f"""WITH {CSV_LINES}
SELECT * FROM ({features("csv_lines", "file_id, line_number", 20)}) WHERE COLUMNS(*) IS NOT NULL"""

PREPROCESS_TELEMETRY = f"""WITH {READINGS}
SELECT seq, asset_id, timestamp, is_plugged_in, soc, time_diff_minutes, gap_flag
FROM ({features("readings", "seq", 20)})"""

ENGINEER_FEATURES = f"WITH {READINGS} {features('readings', 'seq', 1)}"

GAP_SAFE_FEATURES = f"""WITH {STEPS}
SELECT asset_id, timestamp, segment, soc, soc - lag(soc) OVER w AS soc_delta,
    lag(soc, 1) OVER w AS soc_lag_1, lag(soc, 2) OVER w AS soc_lag_2,
    lag(soc, 3) OVER w AS soc_lag_3, lead(is_plugged_in, 4) OVER w AS plug_future,
    100 - lead(soc, 4) OVER w AS energy_to_full_future
FROM (
    SELECT *, count(*) FILTER (step_minutes > 240)
        OVER (PARTITION BY asset_id ORDER BY timestamp) AS segment
    FROM steps)
WINDOW w AS (PARTITION BY asset_id, segment ORDER BY timestamp)"""

TARGETS_15_MINUTES = f"""WITH {CLEAN}
SELECT asset_id, timestamp, target_timestamp, plug_future, energy_to_full_future
FROM clean LEFT JOIN (
    SELECT a.asset_id, a.timestamp, b.timestamp AS target_timestamp,
        b.is_plugged_in AS plug_future, 100 - b.soc AS energy_to_full_future
    FROM clean a ASOF JOIN clean b
        ON a.asset_id = b.asset_id AND a.timestamp + INTERVAL 15 MINUTE <= b.timestamp
    WHERE b.timestamp <= a.timestamp + INTERVAL 25 MINUTE)
USING (asset_id, timestamp)"""

SOC_LEVEL_FEATURES = f"""WITH {READINGS}
SELECT seq, soc / 100 AS soc_normalized,
    (CASE WHEN soc < 10 THEN 0 WHEN soc >= 90 THEN 9 ELSE floor(soc / 10) END)::INTEGER AS soc_bin,
    100 - soc AS energy_to_full
FROM readings"""

CLAMP_SOC = f"""WITH {READINGS}
SELECT seq, {_round_half_even("limited", 2)} AS soc, coalesce(limited <> reported, false) AS was_clamped
FROM (
    SELECT seq, soc AS reported,
        CASE WHEN soc < 5 THEN 5 WHEN soc > 100 THEN 100 ELSE soc END AS limited
    FROM readings)"""

ANNOTATE_READINGS = f"""WITH {READINGS}
SELECT seq, asset_id, timestamp, gap_flag,
    CASE WHEN NOT gap_flag THEN {_round_half_even("change", 3)} END AS soc_delta
FROM (
    SELECT *, soc - lag(soc) OVER w AS change,
        coalesce({minutes("lag(timestamp) OVER w", "timestamp")} >= 240, false) AS gap_flag
    FROM readings WHERE asset_id IS NOT NULL AND timestamp IS NOT NULL
    WINDOW w AS (PARTITION BY asset_id ORDER BY timestamp, seq))"""
