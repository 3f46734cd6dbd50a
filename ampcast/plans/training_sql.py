"""DuckDB SQL equivalents of the training jobs that do not fit a model."""

from ampcast.plans.shared_sql import PREPARED

PERSISTENCE_BASELINE = f"""WITH {PREPARED}
SELECT count(*) AS n, avg((is_plugged_in = plug_future)::INTEGER) AS plug_accuracy,
    avg(abs(soc - soc_future)) AS energy_mae, sqrt(avg((soc - soc_future) ** 2)) AS energy_rmse
FROM prepared"""
