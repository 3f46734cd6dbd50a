"""DuckDB reference queries for the ingestion jobs."""

from ampcast.plans.shared_sql import (
    CORE_FIELDS,
    CSV_LINES,
    LINES_WITH_HEADER,
    READINGS,
    parse_decimal,
    parse_iso_timestamp,
    parse_plug_state,
    null_if_missing,
)

# strptime format -> regex that the input must match.
_ISO_FORMATS = {"%Y%m%dT%H%M%S": r"\d{8}T\d{6}", "%Y-%m-%d": r"\d{4}-\d\d-\d\d"}
_MIXED_FORMATS = {
    **_ISO_FORMATS,
    "%m/%d/%Y %H:%M:%S": r"\d\d/\d\d/\d{4} \d\d:\d\d:\d\d",
    "%Y/%m/%d %H:%M:%S": r"\d{4}/\d\d/\d\d \d\d:\d\d:\d\d",
    "%d %b %Y %H:%M:%S": r"\d\d [A-Za-z]{3} \d{4} \d\d:\d\d:\d\d",
}

_TEXT_READINGS = """
    SELECT seq, vehicle_id AS asset_id, trim(interval_start_utc, ' ') AS text FROM text_readings"""
_ALL_CSV_LINES = f"""
    SELECT * EXCLUDE (timestamp), trim(timestamp, ' ') AS text FROM (
        SELECT file_id, line_number, {CORE_FIELDS}, fields[list_position(header, 'note')] AS note,
            CASE WHEN fields IS NULL THEN line END AS unparsed_line
        FROM (
            SELECT * REPLACE (CASE WHEN len(fields) <= len(header) THEN fields END AS fields)
            FROM headed_lines))"""


def _parse_timestamp_sql(
    formats: dict[str, str], source_query: str = _TEXT_READINGS
) -> str:
    when_clauses = " ".join(
        f"WHEN regexp_full_match(text, '{pattern}') THEN try_strptime(text, '{fmt}')"
        for fmt, pattern in formats.items()
    )
    return f"""(
    SELECT *, CASE {when_clauses} ELSE {parse_iso_timestamp("text")} END AS timestamp
    FROM ({source_query}))"""


INGEST_CSV_FILES = f"WITH {CSV_LINES} SELECT * FROM csv_lines"

CONSOLIDATE_CSV_FILES = f"""WITH {LINES_WITH_HEADER}
SELECT *, row_number() OVER (
    ORDER BY asset_id NULLS LAST, timestamp NULLS LAST, file_id, line_number) AS sort_position
FROM (
    SELECT file_id, line_number, nullif(asset_id, '') AS asset_id, timestamp,
        {parse_plug_state(null_if_missing("is_plugged_in"))} AS is_plugged_in, {parse_decimal(null_if_missing("soc"))} AS soc,
        nullif(note, '') AS note, unparsed_line
    FROM {_parse_timestamp_sql(_ISO_FORMATS, _ALL_CSV_LINES)})"""

EXPORT_TELEMETRY_CSV = f"""WITH {READINGS}
SELECT nullif(asset_id, '') AS vehicle_id, timestamp, is_plugged_in = 1 AS plugged_in,
    soc AS soc_percent
FROM readings"""

VALIDATE_TELEMETRY = f"""WITH {READINGS}, checked AS (
    SELECT coalesce(trim(asset_id, ' '), '') = '' AS missing_id, timestamp IS NULL AS missing_time,
        timestamp > received_at AS future_time, is_plugged_in IS NULL AS missing_plug,
        soc IS NULL AS missing_soc, soc < 0 OR soc > 100 AS soc_out_of_range,
        missing_id OR missing_time OR future_time OR missing_plug OR missing_soc
            OR soc_out_of_range AS "any"
    FROM readings)
SELECT *, failed_rows / (SELECT nullif(count(*), 0) FROM readings) AS failed_share
FROM (
    UNPIVOT (SELECT count(nullif(COLUMNS(*), false)) FROM checked)
    ON COLUMNS(*) INTO NAME rule_name VALUE failed_rows)"""

STANDARDIZE_AND_CAST = f"""
SELECT seq, asset_id, timestamp, {parse_plug_state("plug_text")} AS is_plugged_in,
    {parse_decimal("soc_text")} AS soc,
    (plug_text IS NOT NULL AND is_plugged_in IS NULL)
        OR (soc_text IS NOT NULL AND soc IS NULL) AS cast_failed
FROM (
    SELECT seq, {null_if_missing("vehicle_id")} AS asset_id, {null_if_missing("interval_start_utc")} AS timestamp,
        {null_if_missing("plugged_in")} AS plug_text, {null_if_missing("soc_percent")} AS soc_text
    FROM text_readings)"""

PARSE_AND_SORT = f"""
SELECT seq, asset_id, timestamp,
    row_number() OVER (ORDER BY asset_id NULLS LAST, timestamp NULLS LAST, seq) AS sort_position
FROM {_parse_timestamp_sql(_ISO_FORMATS)}"""

PARSE_MIXED_TIMESTAMP = f"""
SELECT seq, timestamp,
    CASE WHEN timestamp IS NOT NULL THEN 'ok' WHEN text <> '' THEN 'bad' ELSE 'missing' END
        AS parse_status
FROM {_parse_timestamp_sql(_MIXED_FORMATS)}"""
