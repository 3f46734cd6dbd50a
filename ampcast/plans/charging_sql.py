"""DuckDB reference queries for the charging jobs."""

from ampcast.plans.shared_sql import (
    LATEST_FORECASTS,
    READINGS,
    SIGNALS,
    STEPS,
    finite_or_null,
    to_utc,
)

_NEEDS = f"""{LATEST_FORECASTS}, needs AS (
    SELECT asset_id, site_id, reading_at, plug_probability, plug_probability > 0.5 AS available,
        if(available, charger_kw, 0) AS max_power_kw,
        least(greatest(predicted_energy_to_full, 0), 100) / 100 * battery_kwh AS energy_kwh
    FROM newest_forecasts JOIN vehicles ON asset_id = vehicle_id
    WHERE battery_kwh > 0 AND isfinite(battery_kwh) AND charger_kw > 0 AND isfinite(charger_kw))"""

_CHARGES = f"""{STEPS}, {SIGNALS}, charges AS (
    SELECT asset_id, site_id, date_trunc('hour', timestamp) AS hour_start,
        soc_delta / 100 * battery_kwh AS energy
    FROM steps JOIN vehicles ON asset_id = vehicle_id
    WHERE is_plugged_in = 1 AND soc_delta > 0 AND step_minutes <= 240
        AND battery_kwh > 0 AND isfinite(battery_kwh))"""

OPTIMIZER_INPUTS = f"WITH {_NEEDS} SELECT * FROM needs"

CHARGE_WINDOWS = f"""WITH {SIGNALS}, measures AS (
    SELECT zone_code, hour_start, hour_start::DATE AS signal_date,
        unnest(['price', 'solar', 'congestion']) AS goal,
        unnest([price_per_kwh, solar_factor, congestion]) AS value
    FROM signals)
SELECT zone_code, signal_date, goal, a.hour_start AS window_start,
    round(avg(b.value), 6) AS mean_value
FROM measures a JOIN measures b USING (zone_code, signal_date, goal)
WHERE isfinite(b.value) AND b.hour_start BETWEEN a.hour_start AND a.hour_start + INTERVAL 3 HOUR
GROUP BY 1, 2, 3, 4 HAVING count(*) = 4
QUALIFY row_number() OVER (
    PARTITION BY zone_code, signal_date, goal
    ORDER BY if(goal = 'solar', -mean_value, mean_value), window_start) = 1"""

CHARGING_COST = f"""WITH {_CHARGES}
SELECT asset_id, sum(energy) AS energy_kwh,
    coalesce(sum(energy) FILTER (isfinite(price_per_kwh)), 0) AS priced_kwh,
    sum(energy * {finite_or_null("price_per_kwh")}) AS cost
FROM charges LEFT JOIN sites USING (site_id) LEFT JOIN signals USING (zone_code, hour_start)
GROUP BY asset_id"""

SITE_CHARGING_LOAD = f"""WITH {_CHARGES}
SELECT site_id, hour_start, count(DISTINCT asset_id) AS assets, sum(energy) AS energy_kwh,
    any_value({finite_or_null("pv_peak_kw")} * {finite_or_null("solar_factor")}) AS solar_kwh,
    if(solar_kwh > energy_kwh, 1, solar_kwh / energy_kwh) AS solar_share,
    energy_kwh / any_value(if(grid_limit_kw > 0, {finite_or_null("grid_limit_kw")}, NULL)) AS limit_use
FROM charges JOIN sites USING (site_id) LEFT JOIN signals USING (zone_code, hour_start)
GROUP BY site_id, hour_start"""

CHEAPEST_CHARGE_PLAN = f"""WITH {_NEEDS}, {SIGNALS}
SELECT asset_id, hour_start, price_per_kwh,
    least(max_power_kw, energy_kwh - max_power_kw * (row_number() OVER w - 1)) AS planned_kwh
FROM needs JOIN sites USING (site_id) JOIN signals USING (zone_code)
WHERE available AND isfinite(price_per_kwh)
    AND hour_start > reading_at AND hour_start <= reading_at + INTERVAL 48 HOUR
WINDOW w AS (PARTITION BY asset_id ORDER BY price_per_kwh, hour_start)
QUALIFY planned_kwh > 1e-9"""

FLEET_STATE_REPLAY = f"""WITH {READINGS}, seen AS (
    SELECT * FROM (
        SELECT *, unnest(generate_series(
            time_bucket(INTERVAL 15 MINUTE, timestamp), timestamp + INTERVAL 240 MINUTE,
            INTERVAL 15 MINUTE)) AS replan_at
        FROM readings WHERE asset_id IS NOT NULL)
    WHERE timestamp <= replan_at AND received_at <= replan_at
    QUALIFY row_number() OVER (PARTITION BY asset_id, replan_at, timestamp ORDER BY seq DESC) = 1),
states AS (
    SELECT asset_id, replan_at, timestamp, is_plugged_in, soc FROM seen
    WHERE is_plugged_in IS NOT NULL AND soc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY asset_id, replan_at ORDER BY timestamp DESC) = 1)
SELECT s.*, coalesce({finite_or_null("predicted_energy_to_full")}, 100 - soc) AS energy_to_full,
    CASE WHEN battery_kwh > 0 AND isfinite(battery_kwh)
        THEN least(greatest(energy_to_full, 0), 100) / 100 * battery_kwh END AS energy_kwh
FROM states s
LEFT JOIN forecast_log f ON f.asset_id = s.asset_id AND {to_utc("reading_at")} = timestamp
    AND {to_utc("scored_at")} <= replan_at
LEFT JOIN vehicles ON vehicle_id = s.asset_id
QUALIFY row_number() OVER (PARTITION BY s.asset_id, replan_at ORDER BY forecast_id DESC) = 1"""
