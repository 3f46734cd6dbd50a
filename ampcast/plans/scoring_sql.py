"""DuckDB reference queries for the forecast jobs that have an exact expected result."""

from ampcast.plans.shared_sql import CLEAN

PLUG_ROLL_FORWARD = f"""WITH RECURSIVE {CLEAN},
known AS (SELECT * FROM clean WHERE is_plugged_in IS NOT NULL),
chances AS MATERIALIZED (
    SELECT hour(a.timestamp) AS hour,
        avg(b.is_plugged_in) FILTER (a.is_plugged_in = 1) AS stays,
        avg(b.is_plugged_in) FILTER (a.is_plugged_in = 0) AS arrives
    FROM known a ASOF JOIN known b
        ON a.asset_id = b.asset_id AND a.timestamp + INTERVAL 15 MINUTE <= b.timestamp
    WHERE b.timestamp <= a.timestamp + INTERVAL 25 MINUTE GROUP BY 1),
rolled AS (
    SELECT asset_id, 0 AS step, max(timestamp) AS origin_timestamp, max(timestamp) AS forecast_at,
        arg_max(is_plugged_in, timestamp)::DOUBLE AS plug_probability
    FROM known GROUP BY asset_id
    UNION ALL
    SELECT asset_id, step + 1, origin_timestamp, forecast_at + INTERVAL 15 MINUTE,
        plug_probability * coalesce(stays, 1) + (1 - plug_probability) * coalesce(arrives, 0)
    FROM rolled LEFT JOIN chances ON chances.hour = hour(forecast_at)
    WHERE step < 192)
SELECT * FROM rolled WHERE step > 0"""
