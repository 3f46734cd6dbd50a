"""DuckDB reference queries for each streaming job's output after all input is processed."""

from ampcast.plans.shared_sql import (
    CASES,
    CLEAN,
    CSV_LINES,
    READINGS,
    SESSIONS_FROM_STEPS,
    STEPS_FROM_CLEAN,
    UPLOADS,
    features,
    deduplicate_readings,
    minutes,
)

_TIMELY = f"{READINGS}, clean AS ({deduplicate_readings('received_at <= timestamp + INTERVAL 48 HOUR')})"

STREAM_INGEST_MESSAGES = f"WITH {UPLOADS} SELECT * FROM uploads"

STREAM_LANDING_FILES = f"""WITH {CSV_LINES}
SELECT asset_id, timestamp, is_plugged_in, soc, file_id, line_number FROM csv_lines
QUALIFY row_number() OVER (
    PARTITION BY asset_id, timestamp ORDER BY file_id DESC, line_number DESC) = 1"""

STREAM_LATEST_STATE = f"""WITH {CLEAN}
SELECT asset_id, timestamp, is_plugged_in, soc, seq, 100 - soc AS energy_to_full,
    timestamp + INTERVAL 240 MINUTE < max(timestamp) OVER () AS is_silent
FROM clean QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY timestamp DESC) = 1"""

STREAM_FEATURES = f"""WITH {_TIMELY}
SELECT * EXCLUDE (seq, is_plugged_in, plug_future, soc_future, energy_to_full_future)
FROM ({features("clean", "seq", 1)})"""

STREAM_PLUG_SESSIONS = f"WITH {_TIMELY}, {STEPS_FROM_CLEAN} {SESSIONS_FROM_STEPS}"

STREAM_OUTAGE_ALERTS = f"""WITH {_TIMELY}
SELECT asset_id, timestamp AS last_seen, timestamp + INTERVAL 240 MINUTE AS alert_at,
    lead(timestamp) OVER (PARTITION BY asset_id ORDER BY timestamp) AS resumed_at,
    {minutes("last_seen", "resumed_at")} / 60 AS gap_hours
FROM clean QUALIFY coalesce(resumed_at, max(timestamp) OVER ()) > alert_at"""

STREAM_FLEET_WINDOWS = f"""WITH {_TIMELY}
SELECT time_bucket(INTERVAL 15 MINUTE, timestamp) AS window_start, count(*) AS readings,
    count(DISTINCT asset_id) AS assets, avg(is_plugged_in) AS plug_share, avg(soc) AS mean_soc
FROM clean GROUP BY 1"""

STREAM_ACCURACY = f"""WITH {CASES}
SELECT model_version, reading_at::DATE AS reading_date, count(squared_error) AS plug_n,
    avg(squared_error) AS brier, count(residual) AS energy_n, avg(abs(residual)) AS mae
FROM cases GROUP BY 1, 2"""
