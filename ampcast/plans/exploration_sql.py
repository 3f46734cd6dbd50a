"""DuckDB reference queries for the exploration jobs."""

from ampcast.plans.shared_sql import CLEAN, READINGS, STEPS, zero_if_negligible, summary


def _histogram_sql(column: str, bins: int) -> str:
    return f"""WITH {STEPS}, bounds AS (
    SELECT min({column}) - pad AS low, max({column}) + pad AS high
    FROM steps, (SELECT if(min({column}) = max({column}), 0.5, 0) AS pad FROM steps)
    WHERE {column} IS NOT NULL GROUP BY pad)
SELECT bin::INTEGER AS bin, low + bin * (high - low) / {bins} AS bin_start,
    low + (bin + 1) * (high - low) / {bins} AS bin_end, coalesce(n, 0) AS n
FROM bounds, range({bins}) AS all_bins(bin)
LEFT JOIN (
    SELECT least(floor(({column} - low) / (high - low) * {bins})::BIGINT, {bins - 1}) AS bin,
        count(*) AS n
    FROM steps, bounds WHERE {column} IS NOT NULL GROUP BY 1)
USING (bin)"""


EXPLORE_FLEET = f"""WITH {STEPS}
SELECT raw_rows, unusable_rows, raw_rows - unusable_rows - clean_rows AS repeated_rows, kept.*
FROM (
    SELECT count(*) AS raw_rows,
        count(*) FILTER (asset_id IS NULL OR timestamp IS NULL) AS unusable_rows
    FROM readings), (
    SELECT count(*) AS clean_rows, count(DISTINCT asset_id) AS asset_count,
        min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp,
        count(*) FILTER (step_minutes > 240) AS gap_count, avg(soc) AS mean_soc,
        avg(is_plugged_in) AS plug_share
    FROM steps) AS kept"""

TELEMETRY_PREVIEW = f"""WITH {READINGS}
SELECT (row_number() OVER (ORDER BY asset_id NULLS LAST, timestamp NULLS LAST, seq))::INTEGER
    AS sort_position, * EXCLUDE (received_at)
FROM readings QUALIFY sort_position <= 10"""

DUPLICATE_ROWS = f"""WITH {READINGS}
SELECT * EXCLUDE (received_at), count(*) OVER (PARTITION BY asset_id, timestamp) AS copies
FROM readings QUALIFY copies > 1"""

DEDUPE_KEEP_LAST = f"""WITH {READINGS}
SELECT * EXCLUDE (received_at) FROM readings
QUALIFY row_number() OVER (PARTITION BY asset_id, timestamp ORDER BY seq DESC) = 1"""

NON_MONOTONIC_ASSETS = f"""WITH {READINGS}
SELECT asset_id, count(*) FILTER (timestamp < previous) AS backward_steps,
    count(*) FILTER (timestamp IS NULL) AS null_times
FROM (
    SELECT *, lag(timestamp) OVER (PARTITION BY asset_id ORDER BY seq) AS previous
    FROM readings WHERE asset_id IS NOT NULL)
GROUP BY asset_id HAVING backward_steps + null_times > 0"""

DESCRIBE_TELEMETRY = f"""WITH {CLEAN}
SELECT 'soc' AS column_name, {summary("soc")} FROM clean
UNION ALL
SELECT 'timestamp', * REPLACE (NULL AS std)
FROM (SELECT {summary("epoch_us(timestamp) / 1e6")} FROM clean)"""

ASSET_COUNT = f"WITH {CLEAN} SELECT count(DISTINCT asset_id) AS asset_count FROM clean"

ROWS_PER_ASSET = f"""WITH {CLEAN}
SELECT asset_id, count(*) AS readings,
    row_number() OVER (ORDER BY count(*) DESC, asset_id) AS asset_rank
FROM clean GROUP BY asset_id"""

TIME_COVERAGE = f"""WITH {CLEAN}
SELECT asset_id, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM clean GROUP BY asset_id"""

SAMPLING_INTERVAL_STATS = f"""WITH {STEPS}
SELECT asset_id, {summary("step_minutes")} FROM steps GROUP BY asset_id"""

BUSIEST_ASSET_TRACE = f"""WITH {CLEAN}
SELECT asset_id, timestamp, soc FROM clean
WHERE asset_id = (SELECT asset_id FROM clean GROUP BY 1 ORDER BY count(*) DESC, asset_id LIMIT 1)"""

LONG_GAPS = f"""WITH {STEPS}
SELECT asset_id, timestamp, is_plugged_in, soc, step_minutes AS time_diff_minutes
FROM steps WHERE step_minutes > 240"""

GAP_EVENTS = f"""WITH {STEPS}
SELECT asset_id, previous_timestamp AS timestamp_before, timestamp AS timestamp_after,
    step_minutes / 60 AS gap_hours, previous_soc AS soc_before_gap, soc AS soc_after_gap,
    soc_delta AS soc_drop
FROM steps WHERE step_minutes > 240"""

OUTAGE_PROFILE = f"""WITH {STEPS}
SELECT asset_id, count(step_minutes) AS interval_count,
    count(*) FILTER (step_minutes > 240) AS gap_count,
    gap_count / nullif(interval_count, 0) AS gap_share,
    avg(step_minutes / 60) FILTER (step_minutes > 240) AS mean_gap_hours,
    max(step_minutes / 60) FILTER (step_minutes > 240) AS longest_gap_hours,
    {zero_if_negligible("avg(soc_delta) FILTER (step_minutes > 240)")} AS mean_soc_drift
FROM steps GROUP BY asset_id"""

SOC_BY_PLUG_STATE = f"""WITH {CLEAN}
SELECT is_plugged_in, {summary("soc")} FROM clean WHERE is_plugged_in IS NOT NULL GROUP BY 1"""

SOC_HISTOGRAM = _histogram_sql("soc", 50)

SOC_DELTA_HISTOGRAM = _histogram_sql("soc_delta", 200)

SOC_DELTA_DENSITY = f"""WITH {STEPS}, grid AS (
    SELECT i::INTEGER AS grid_index, low + i * (high - low) / 199 AS x, n, bandwidth,
        (high - low) / 200 AS bin_width
    FROM range(200) AS points(i), (
        SELECT min(soc_delta) AS low, max(soc_delta) AS high, count(soc_delta) AS n,
            stddev_samp(soc_delta) * pow(n, -0.2) AS bandwidth
        FROM steps HAVING low < high))
SELECT grid_index, x, if(estimate < 1e-15, 0, estimate) AS density,
    density * n * bin_width AS scaled_count
FROM (
    SELECT grid.*,
        avg(exp(-0.5 * ((x - soc_delta) / bandwidth) ** 2) / bandwidth) / sqrt(2 * pi()) AS estimate
    FROM grid, steps GROUP BY ALL)"""
