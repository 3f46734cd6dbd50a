"""DuckDB reference queries for the charging behavior jobs."""

from ampcast.plans.shared_sql import (
    CLEAN,
    SESSIONS_FROM_STEPS,
    STEPS,
    zero_if_negligible,
    minutes,
    summary,
)

_IS_CHARGING = "coalesce(is_plugged_in = 1 AND soc_delta > 0, false)"

PLUG_FREQUENCY = f"""WITH {CLEAN}
SELECT asset_id, count(is_plugged_in) AS readings, avg(is_plugged_in::DOUBLE) AS plug_frequency
FROM clean GROUP BY asset_id"""

PLUG_FREQUENCY_STATS = f"SELECT {summary('plug_frequency')} FROM ({PLUG_FREQUENCY})"

TOP_ASSETS = f"""
SELECT (row_number() OVER (ORDER BY plug_frequency DESC, asset_id))::INTEGER AS asset_rank,
    asset_id, plug_frequency
FROM ({PLUG_FREQUENCY}) WHERE readings > 0 QUALIFY asset_rank <= 5"""

HOURLY_PLUG_PROBABILITY = f"""WITH {CLEAN}
SELECT hour(timestamp)::INTEGER AS hour, count(*) AS readings,
    avg(is_plugged_in) AS plug_probability
FROM clean WHERE is_plugged_in IS NOT NULL GROUP BY 1"""

CHARGING_FLAG = f"""WITH {STEPS}
SELECT asset_id, timestamp, is_plugged_in, soc_delta, {_IS_CHARGING} AS is_charging FROM steps"""

HOURLY_CHARGE_PROBABILITY = f"""WITH {STEPS}
SELECT hour(timestamp)::INTEGER AS hour, count(*) AS readings,
    avg({_IS_CHARGING}::INTEGER) AS charge_probability
FROM steps GROUP BY 1"""

PLUG_SESSIONS = f"WITH {STEPS} {SESSIONS_FROM_STEPS}"

CHARGE_RATES = f"""WITH {STEPS}
SELECT asset_id, coalesce(sum(step_minutes) FILTER (state = 1) / 60, 0) AS plugged_hours,
    coalesce(sum(step_minutes) FILTER (state = 0) / 60, 0) AS unplugged_hours,
    {zero_if_negligible("sum(soc_delta) FILTER (state = 1) / plugged_hours")} AS charge_rate,
    {zero_if_negligible("sum(soc_delta) FILTER (state = 0) / unplugged_hours")} AS discharge_rate
FROM (
    SELECT *, CASE WHEN step_minutes <= 240 AND soc_delta IS NOT NULL
        AND previous_plug = is_plugged_in THEN is_plugged_in END AS state
    FROM steps)
GROUP BY asset_id"""

SESSION_START_PROBABILITY = f"""WITH {STEPS}
SELECT hour(timestamp)::INTEGER AS hour, count(*) AS interval_count,
    sum(is_plugged_in)::BIGINT AS start_count, start_count / interval_count AS start_probability
FROM steps WHERE step_minutes <= 240 AND previous_plug = 0 AND is_plugged_in IS NOT NULL
GROUP BY 1"""

PLUGGED_TIME_SHARE = f"""WITH {STEPS}, observed AS (
    SELECT *, greatest(previous_timestamp, date_trunc('day', timestamp)::TIMESTAMP) AS cut
    FROM steps WHERE step_minutes <= 240 AND previous_plug IS NOT NULL)
SELECT asset_id, reading_date, sum(length) AS observed_minutes,
    sum(length * previous_plug) AS plugged_minutes,
    plugged_minutes / observed_minutes AS plugged_share
FROM (
    SELECT asset_id, previous_plug, previous_timestamp::DATE AS reading_date,
        {minutes("previous_timestamp", "cut")} AS length
    FROM observed
    UNION ALL
    SELECT asset_id, previous_plug, timestamp::DATE, {minutes("cut", "timestamp")} FROM observed)
WHERE length > 0 GROUP BY asset_id, reading_date"""
