"""Shared SQL expressions and CTEs for the DuckDB reference queries.

The queries read views named after the fleet tables, use default job settings, and return
timezone-naive UTC timestamps. They favor readability over performance.
"""


def to_utc(column: str) -> str:
    """Return SQL that converts a timestamp to timezone-naive UTC."""
    return f"make_timestamp(epoch_us({column}))"


def finite_or_null(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def minutes(start: str, end: str) -> str:
    """Return SQL for the fractional minutes between two timestamps."""
    return f"((epoch_us({end}) - epoch_us({start})) / 6e7)"


def zero_if_negligible(expr: str) -> str:
    """Return SQL that replaces values with magnitude below 1e-9 with zero."""
    return f"CASE WHEN abs({expr}) < 1e-9 THEN 0 ELSE {expr} END"


def null_if_missing(expr: str) -> str:
    """Return SQL that trims a string and replaces missing-value markers with null."""
    return f"CASE WHEN trim({expr}, ' ') NOT IN ('', 'NaN', 'n/a') THEN trim({expr}, ' ') END"


def parse_plug_state(expr: str) -> str:
    """Return SQL that parses a string as a plug state (0 or 1), or null if invalid."""
    return (
        f"CASE WHEN lower({expr}) IN ('true', '1') THEN 1"
        f" WHEN lower({expr}) IN ('false', '0') THEN 0 END"
    )


def parse_decimal(expr: str) -> str:
    """Return SQL that parses a decimal string as a finite double, or null if invalid."""
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    cast_expr = finite_or_null(f"try_cast({expr} AS DOUBLE)")
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {cast_expr} END"


def parse_iso_timestamp(expr: str) -> str:
    """Return SQL that parses an ISO 8601 datetime string as a timezone-naive UTC timestamp."""
    pattern = (
        r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?"
    )
    return rf"""CASE WHEN regexp_full_match({expr}, '{pattern}') THEN
        try_cast(left({expr}, 19) AS TIMESTAMP)
        + to_microseconds(rpad(regexp_extract({expr}, '\.(\d+)', 1), 6, '0')::BIGINT)
        - to_minutes(coalesce(
            try_cast(regexp_extract({expr}, '([+-])\d\d:\d\d$', 1) || '1' AS INTEGER)
            * (60 * try_cast(regexp_extract({expr}, '[+-](\d\d):\d\d$', 1) AS INTEGER)
               + try_cast(right({expr}, 2) AS INTEGER)), 0))
    END"""


def summary(expr: str) -> str:
    """Return a SELECT list of summary statistics with exact quantiles."""
    return f"""count({expr}) AS n, avg({expr}) AS mean, stddev_samp({expr}) AS std,
        min({expr}) AS min_value, quantile_cont({expr}, 0.25) AS q25,
        quantile_cont({expr}, 0.5) AS median, quantile_cont({expr}, 0.75) AS q75,
        max({expr}) AS max_value"""


def features(table: str, seq_columns: str, min_points: int) -> str:
    """Return a query for features and targets of vehicles with at least ``min_points`` rows."""
    return f"""
    SELECT {seq_columns}, asset_id, timestamp, is_plugged_in, soc,
        {minutes("lag(timestamp) OVER w", "timestamp")} AS time_diff_minutes,
        coalesce(time_diff_minutes > 240, false) AS gap_flag,
        CASE WHEN NOT gap_flag THEN soc - lag(soc) OVER w END AS soc_delta,
        hour(timestamp)::INTEGER AS hour, (isodow(timestamp) - 1)::INTEGER AS day_of_week,
        lag(soc, 1) OVER w AS soc_lag_1, lag(soc, 2) OVER w AS soc_lag_2,
        lag(soc, 3) OVER w AS soc_lag_3, lead(is_plugged_in, 4) OVER w AS plug_future,
        lead(soc, 4) OVER w AS soc_future, 100 - soc_future AS energy_to_full_future
    FROM {table}
    WHERE asset_id IN (SELECT asset_id FROM {table} GROUP BY 1 HAVING count(*) >= {min_points})
    WINDOW w AS (PARTITION BY asset_id ORDER BY timestamp NULLS LAST, {seq_columns})"""


def deduplicate_readings(condition: str = "true") -> str:
    """Return a query that keeps the latest reading by ``seq`` for each vehicle and timestamp.

    Only rows that have non-null keys and match ``condition`` are considered.
    """
    return f"""
    SELECT * FROM readings WHERE asset_id IS NOT NULL AND timestamp IS NOT NULL AND {condition}
    QUALIFY row_number() OVER (PARTITION BY asset_id, timestamp ORDER BY seq DESC) = 1"""


READINGS = f"""readings AS (
    SELECT seq, vehicle_id AS asset_id, {to_utc("interval_start_utc")} AS timestamp,
        plugged_in::INTEGER AS is_plugged_in, {finite_or_null("soc_percent")} AS soc,
        {to_utc("received_at")} AS received_at
    FROM telemetry)"""

CLEAN = f"{READINGS}, clean AS ({deduplicate_readings()})"

STEPS_FROM_CLEAN = f"""steps AS (
    SELECT *, lag(timestamp) OVER w AS previous_timestamp, lag(soc) OVER w AS previous_soc,
        lag(is_plugged_in) OVER w AS previous_plug, soc - previous_soc AS soc_delta,
        {minutes("previous_timestamp", "timestamp")} AS step_minutes
    FROM clean WINDOW w AS (PARTITION BY asset_id ORDER BY timestamp))"""

STEPS = f"{CLEAN}, {STEPS_FROM_CLEAN}"

PREPARED = f"""{READINGS}, prepared AS (
    SELECT * FROM ({features("readings", "seq", 20)}) WHERE COLUMNS(*) IS NOT NULL)"""

SESSIONS_FROM_STEPS = f"""
SELECT asset_id, min(timestamp) AS session_start, max(timestamp) AS session_end,
    {minutes("min(timestamp)", "max(timestamp)")} AS duration_minutes, count(*) AS readings,
    last(soc ORDER BY timestamp) - first(soc ORDER BY timestamp) AS soc_gained
FROM (
    SELECT *, sum(CASE WHEN previous_plug = 1 AND step_minutes <= 240 THEN 0 ELSE 1 END)
        OVER (PARTITION BY asset_id ORDER BY timestamp) AS session
    FROM steps)
WHERE is_plugged_in = 1 GROUP BY asset_id, session"""

CASES = f"""{CLEAN}, cases AS (
    SELECT *, actual_energy - predicted_energy AS residual, (score - label) ** 2 AS squared_error
    FROM (
        SELECT forecast_id, asset_id, {to_utc("reading_at")} AS reading_at, model_version,
            {finite_or_null("plug_probability")} AS score,
            {finite_or_null("predicted_energy_to_full")} AS predicted_energy
        FROM forecast_log
        QUALIFY row_number() OVER (
            PARTITION BY asset_id, reading_at, model_version ORDER BY forecast_id DESC) = 1)
    JOIN (
        SELECT asset_id, timestamp AS reading_at, lead(timestamp, 4) OVER w AS outcome_at,
            lead(is_plugged_in, 4) OVER w AS label, 100 - lead(soc, 4) OVER w AS actual_energy
        FROM clean WINDOW w AS (PARTITION BY asset_id ORDER BY timestamp))
    USING (asset_id, reading_at)
    WHERE outcome_at IS NOT NULL)"""

LATEST_FORECASTS = f"""newest_forecasts AS (
    SELECT asset_id, forecast_id, {to_utc("reading_at")} AS reading_at, model_version,
        plug_probability, predicted_energy_to_full, {to_utc("scored_at")} AS scored_at
    FROM forecast_log
    WHERE isfinite(plug_probability) AND isfinite(predicted_energy_to_full)
    QUALIFY row_number() OVER (
        PARTITION BY asset_id ORDER BY reading_at DESC, forecast_id DESC) = 1)"""

SIGNALS = f"""signals AS (
    SELECT zone_code, {to_utc("hour_start")} AS hour_start, signal_id, price_per_kwh, solar_factor,
        congestion, {to_utc("published_at")} AS published_at
    FROM grid_signals
    QUALIFY row_number() OVER (PARTITION BY zone_code, hour_start ORDER BY signal_id DESC) = 1)"""

_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'


def _field_by_header(standard_name: str, raw_name: str) -> str:
    position = f"coalesce(list_position(header, '{standard_name}'), list_position(header, '{raw_name}'))"
    return f"fields[{position}] AS {standard_name}"


CORE_FIELDS = f"""{_field_by_header("asset_id", "vehicle_id")},
    {_field_by_header("timestamp", "interval_start_utc")},
    {_field_by_header("is_plugged_in", "plugged_in")}, {_field_by_header("soc", "soc_percent")}"""

LINES_WITH_HEADER = f"""split_lines AS (
    SELECT file_id, line_number, line,
        CASE WHEN regexp_full_match(line, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN list_transform(
            regexp_extract_all(line || ',', '({_CSV_FIELD_PATTERN}),', 1),
            lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END)
        END AS fields
    FROM (
        SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number
        FROM (
            SELECT file_id, regexp_split_to_array(
                regexp_replace(csv_text, '^' || chr(65279), ''), '\\r?\\n|\\r$') AS lines
            FROM landing_files))
    WHERE line <> ''),
headed_lines AS (
    SELECT * FROM split_lines
    LEFT JOIN (SELECT file_id, fields AS header FROM split_lines WHERE line_number = 1)
    USING (file_id)
    WHERE line_number > 1)"""

CSV_LINES = f"""{LINES_WITH_HEADER},
bound_lines AS (
    SELECT file_id, line_number, {CORE_FIELDS} FROM headed_lines WHERE len(fields) = len(header)),
csv_lines AS (
    SELECT file_id, line_number, id AS asset_id, {parse_iso_timestamp("time_text")} AS timestamp,
        {parse_plug_state("plug_text")} AS is_plugged_in, {parse_decimal("soc_text")} AS soc
    FROM (
        SELECT file_id, line_number, {null_if_missing("asset_id")} AS id,
            {null_if_missing("timestamp")} AS time_text, {null_if_missing("is_plugged_in")} AS plug_text,
            {null_if_missing("soc")} AS soc_text
        FROM bound_lines WHERE COLUMNS(*) IS NOT NULL)
    WHERE id IS NOT NULL AND timestamp IS NOT NULL
        AND (plug_text IS NULL OR is_plugged_in IS NOT NULL)
        AND (soc_text IS NULL OR soc IS NOT NULL))"""

UPLOADS = f"""elements AS (
    SELECT message_id, received_at, document ->> 'vehicle_id' AS asset_id,
        unnest(document -> '$.readings[*]') AS element,
        generate_subscripts(document -> '$.readings[*]', 1) AS place
    FROM (
        SELECT message_id, {to_utc("received_at")} AS received_at,
            CASE WHEN json_valid(payload) THEN payload::JSON END AS document
        FROM edge_messages)
    WHERE json_type(document, 'vehicle_id') = 'VARCHAR' AND (document ->> 'vehicle_id') <> ''
        AND json_type(document, 'readings') = 'ARRAY'),
uploads AS (
    SELECT asset_id, {parse_iso_timestamp("(element ->> 'timestamp')")} AS timestamp,
        CASE WHEN json_type(element, 'plugged_in') = 'BOOLEAN'
            THEN ((element ->> 'plugged_in') = 'true')::INTEGER END AS is_plugged_in,
        CASE WHEN json_type(element, 'soc_percent') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN {finite_or_null("try_cast(element ->> 'soc_percent' AS DOUBLE)")} END AS soc,
        message_id, received_at
    FROM elements WHERE timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY asset_id, timestamp ORDER BY message_id DESC, place DESC) = 1)"""
