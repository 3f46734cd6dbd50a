"""Tests for the shuffle cost of merging uploads into the stored telemetry."""

from ampcast.plans import upserts, upserts_sql
from tests.comparing import assert_same_rows, run_sql
from tests.plans import record_writes, get_shuffle_partitionings


def test_readings_are_shuffled_once_per_write(spark, awkward_fleet, monkeypatch):
    writes = record_writes(spark, monkeypatch)
    merged_df = upserts.merge_edge_uploads(spark, awkward_fleet)
    # The merge has one extra shuffle, which involves only the uploads.
    assert [
        len(get_shuffle_partitionings(plan))
        for columns, plan in writes
        if "origin" in columns
    ] == [1, 2]
    assert_same_rows(merged_df, run_sql(upserts_sql.MERGE_EDGE_UPLOADS, awkward_fleet))
