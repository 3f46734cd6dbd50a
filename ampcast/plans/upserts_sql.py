"""DuckDB SQL queries for the expected table contents after each upsert job."""

from ampcast.plans.shared_sql import CLEAN, LATEST_FORECASTS, PREPARED, SIGNALS, UPLOADS

MERGE_EDGE_UPLOADS = f"""WITH {CLEAN}, {UPLOADS}
SELECT asset_id, timestamp, is_plugged_in, soc, received_at,
    CASE WHEN is_stored THEN 'kept'
        WHEN count(*) OVER (PARTITION BY asset_id, timestamp) = 2 THEN 'replaced'
        ELSE 'inserted' END AS origin
FROM (
    SELECT *, true AS is_stored FROM clean
    UNION ALL BY NAME SELECT *, false AS is_stored FROM uploads)
QUALIFY row_number() OVER (
    PARTITION BY asset_id, timestamp ORDER BY received_at DESC, is_stored DESC) = 1"""

FEATURE_STORE_REFRESH = f"""WITH {PREPARED}
SELECT seq, timestamp::DATE AS reading_date, * EXCLUDE (seq) FROM prepared"""

LATEST_FORECAST_UPSERT = f"WITH {LATEST_FORECASTS} SELECT * FROM newest_forecasts"

GRID_SIGNAL_UPSERT = f"WITH {SIGNALS} SELECT * FROM signals"
