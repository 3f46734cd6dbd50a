"""A date-partitioned training table, updated incrementally with new, late or corrected readings."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, xxhash64, zeroifnull

from ampcast.incremental.file_ledger import FileLedger
from ampcast.incremental.history import ReadingHistory, with_reading_date
from ampcast.incremental.stored_table import StoredTable
from ampcast.operators.features import FeatureSpec, build_training_table
from ampcast.operators.series import raw_series
from ampcast.runtime import files
from ampcast.runtime.workspace import intermediates_scope, materialize


@dataclass(frozen=True)
class FeatureStore:
    """Maintains a training table identical to a full recompute, however readings were batched."""

    spark: SparkSession
    path: str
    spec: FeatureSpec = FeatureSpec()

    @property
    def features(self) -> StoredTable:
        """The training rows, partitioned by ``reading_date``.

        They are twice as wide as readings, so rebalancing is disabled to avoid a shuffle on write.
        """
        return StoredTable(
            self.spark, f"{self.path}/features", "reading_date", rebalance=False
        )

    @property
    def ledger(self) -> StoredTable:
        """The commit log, with one row per fully applied increment."""
        return StoredTable(self.spark, f"{self.path}/applied")

    @property
    def files(self) -> FileLedger:
        """The ledger of fully processed input files."""
        return FileLedger(self.spark, f"{self.path}/files")

    @intermediates_scope()
    def apply(self, increment: DataFrame) -> None:
        """Ingest readings with a ``received_at`` column, rewriting only the changed partitions.

        The ledger is written last, so recorded increments are skipped and any other increment can
        safely be retried after a partial failure.
        """
        self._pin_spec()
        ledger_entry = materialize(
            increment.agg(
                count("*").alias("rows"),
                zeroifnull(F.sum(xxhash64("*").cast("decimal(28)"))).alias("checksum"),
                F.min("received_at").alias("first_received_at"),
                F.max("received_at").alias("last_received_at"),
            )
        )
        if self.ledger.exists() and ledger_entry.subtract(self.ledger.read()).isEmpty():
            return
        history = ReadingHistory(self.spark, f"{self.path}/history")
        affected = history.add(increment.where(isnotnull("asset_id")))
        # This many rows on either side are enough to check whether a vehicle meets min_points.
        context_rows = self.spec.min_points - 1
        history.refresh(
            self.features,
            affected,
            self._derive,
            before=max(self.spec.rows_back, context_rows),
            after=max(self.spec.horizon_steps, context_rows),
        )
        self.ledger.upsert(ledger_entry, ["rows", "checksum"], ["last_received_at"])

    def _pin_spec(self) -> None:
        """Save the feature spec for a new store, or raise if it differs from the stored spec."""
        path = f"{self.path}/spec.json"
        spec = {**asdict(self.spec), "lags": list(self.spec.lags)}
        stored_spec = files.read_json(self.spark, path)
        if stored_spec is None:
            files.write_json(self.spark, path, spec)
        elif stored_spec != spec:
            raise ValueError(f"{self.path} was built with {stored_spec}, not {spec}.")

    def _derive(self, readings: DataFrame) -> DataFrame:
        seq_column, *other_columns = self.spec.columns
        # Keep repeated readings, but deduplicate rows that were written to the history twice.
        dedup_view = partial(raw_series, version="seq")
        training_df = with_reading_date(
            build_training_table(readings, self.spec, view=dedup_view)
        )
        return training_df.select(seq_column, "reading_date", *other_columns)
