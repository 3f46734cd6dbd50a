"""Incremental maintenance of the plug session table from daily partial sessions."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, date_add, explode, lit, sequence

from ampcast.incremental.history import ASSET_DAY, with_reading_date
from ampcast.incremental.stored_table import StoredTable
from ampcast.operators.joins import lookup_join
from ampcast.operators.sessions import merge_partial_sessions
from ampcast.runtime.workspace import materialize

_SESSION_KEY = [*ASSET_DAY, "session_start"]


def refresh_sessions(
    sessions: StoredTable,
    partials: StoredTable,
    changed_days: DataFrame,
    gap_threshold: float,
) -> None:
    """Rebuild the sessions that overlap vehicle-days whose partial sessions have changed.

    Sessions are partitioned by start date. A session that starts outside ``changed_days`` keeps
    its start, because its first partial session is unchanged.
    """
    if not sessions.exists():
        all_sessions = merge_partial_sessions(partials.read(), gap_threshold)
        sessions.overwrite(with_reading_date(all_sessions, "session_start"))
        return
    rebuilt = with_reading_date(
        _build_sessions_for_days(changed_days, partials, gap_threshold), "session_start"
    )
    stale = lookup_join(
        sessions.read_partitions_of(changed_days), changed_days, ASSET_DAY, "left_semi"
    )
    scope = rebuilt.select(*_SESSION_KEY).union(stale.select(*_SESSION_KEY)).distinct()
    sessions.replace(scope, rebuilt)


def _build_sessions_for_days(
    days: DataFrame, partials: StoredTable, gap_threshold: float
) -> DataFrame:
    """Build the sessions that overlap the given vehicle-days.

    A session can span any number of days, so the date range is widened until all are complete.
    """
    for radius in (4**step for step in count()):
        offset = col("offset")
        nearby_days = materialize(
            days.withColumn("offset", explode(sequence(lit(-radius), lit(radius))))
            .groupBy("asset_id", date_add("reading_date", offset).alias("reading_date"))
            .agg(bool_or(offset == 0).alias("is_wanted"))
        )
        partials_df = lookup_join(
            partials.read_partitions_of(nearby_days), nearby_days, ASSET_DAY
        )
        is_complete = (bool_or("opens") & bool_or("closes")).alias("is_whole")
        is_requested = bool_or("is_wanted").alias("is_wanted")
        merged_df = merge_partial_sessions(
            partials_df, gap_threshold, is_complete, is_requested
        )
        sessions_df = materialize(merged_df.where("is_wanted"))
        if sessions_df.where("NOT is_whole").isEmpty():
            return sessions_df.drop("is_whole", "is_wanted")
