"""Default dates for period comparisons and incremental loads. Each job can override them."""

from datetime import date, datetime, timezone

# Readings before this date form the drift baseline.
BASELINE_UNTIL = date(2025, 3, 17)
# End of the history used for training or for the initial load.
CUTOFF = datetime(2025, 3, 31, tzinfo=timezone.utc)
BACKTEST_WEEKS = (date(2025, 3, 17), date(2025, 3, 24), date(2025, 3, 31))
