"""Parquet tables that are updated in place without data loss if an update is interrupted."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, xxhash64
from pyspark.sql.types import StructType

from ampcast.operators.joins import lookup_join
from ampcast.operators.ranking import keep_latest
from ampcast.runtime import files
from ampcast.runtime.session import create_small_dataframe
from ampcast.runtime.workspace import materialize, save_table

# After this many appends to a partition, the next append compacts it.
MAX_APPENDS = 16
# Placeholder partition name for an unpartitioned table.
_WHOLE = ""

# Key rows are narrow, so more of them fit within the broadcast size limit.
_key_join = partial(lookup_join, broadcast_share=2)


@dataclass(frozen=True)
class StoredTable:
    """A single-writer Parquet table stored in ``<path>/data``.

    Each partition has two slots, ``slot=0`` and ``slot=1``, and a manifest records the active one.
    An update writes each changed partition once, to its inactive slot, and then commits a new
    manifest. Manifests also alternate between two files, so an update that is interrupted at any
    point leaves the table unchanged and can be retried.

    Attributes:
        spark: The Spark session.
        path: The table's root directory.
        partition_by: A non-null date column, or None for an unpartitioned table rewritten in full.
        rebalance: Whether to shuffle rows by date before writing; unnecessary if the input is
            already partitioned by date.
    """

    spark: SparkSession
    path: str
    partition_by: str | None = None
    rebalance: bool = True

    def exists(self) -> bool:
        """Return whether the initial write has been committed."""
        return self._manifest() is not None

    def partitions(self) -> list[str]:
        """Return the stored partitions as sorted ISO dates."""
        return sorted(self._stored()["slots"])

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Collect the partition values in ``rows``. The list grows with dates, not row count."""
        if not self.partition_by:
            return [_WHOLE]
        dates = rows.select(self.partition_by).distinct()
        return [
            row[0]
            for row in dates.select(col(self.partition_by).cast("string")).collect()
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table, or only the given ISO date partitions. Read again after an update."""
        manifest = self._stored()
        schema = StructType.fromJson(manifest["schema"])
        slots = manifest["slots"]
        selected = (
            slots.keys() if partitions is None else slots.keys() & set(partitions)
        )
        if not selected:
            return create_small_dataframe(self.spark, [], schema.toDDL())
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        paths = [self._folder(name, slots[name]) for name in sorted(selected)]
        return reader.parquet(*paths).select(*schema.names)

    def read_partitions_of(self, rows: DataFrame) -> DataFrame:
        """Read only the partitions whose values appear in ``rows``."""
        return self.read(self.partitions_of(rows))

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        if self.exists():
            self._rewrite(rows, {*self.partitions(), *self.partitions_of(rows)})
            return
        if set(files.list_child_names(self.spark, f"{self.path}/data")) - {"slot=0"}:
            raise FileExistsError(
                f"{self.path} holds data that no manifest accounts for."
            )
        slot_path = self._folder(_WHOLE, 0)
        save_table(rows, slot_path, self.partition_by, rebalance=self.rebalance)
        partitions = [_WHOLE]
        if self.partition_by:
            partitions = [
                name.partition("=")[2]
                for name in files.list_child_names(self.spark, slot_path)
            ]
        schema = rows.schema.jsonValue()
        slots = dict.fromkeys(partitions, 0)
        self._commit({"number": 0, "schema": schema, "slots": slots, "appends": {}})

    def append(self, rows: DataFrame) -> None:
        """Append ``rows``, compacting as needed. Unlike other updates, this is not idempotent."""
        if not self.exists():
            self.overwrite(rows)
            return
        self._check_columns(rows)
        manifest = self._stored()
        affected = self.partitions_of(rows)
        slots = manifest["slots"]
        appends = manifest["appends"]
        in_place = {
            p: slots[p]
            for p in affected
            if p in slots and appends.get(p, 0) < MAX_APPENDS
        }
        if in_place:
            self._write(rows, in_place, "append")
            appends.update({name: appends.get(name, 0) + 1 for name in in_place})
            self._commit(manifest)
        if to_rewrite := set(affected) - set(in_place):
            self._rewrite(self.read(to_rewrite).unionByName(rows), to_rewrite)

    def merge(
        self, changes: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite the partitions affected by ``changes`` with ``merge_fn(stored, changes)``."""
        affected = self.partitions_of(changes)
        self._rewrite(merge_fn(self.read(affected), changes), affected)

    def upsert(
        self, changes: DataFrame, keys: Sequence[str], precedence: Sequence[str]
    ) -> None:
        """Upsert ``changes``, keeping the row with the highest ``precedence`` values per key.

        The operation is idempotent and independent of how changes are ordered or batched. The keys
        must determine a row's partition.
        """
        deduplicate = partial(keep_latest, keys=keys, precedence=precedence)
        if self.exists():
            self.merge(
                changes, lambda stored, new: deduplicate(stored.unionByName(new))
            )
        else:
            self.overwrite(deduplicate(changes))

    def replace(self, scope: DataFrame, rows: DataFrame) -> None:
        """Replace the stored rows matching ``scope``, a DataFrame of distinct keys, with ``rows``.

        Rows outside the scope are ignored, except on the initial write, which stores them all.
        Unchanged partitions, detected with a 64-bit checksum per key, are not rewritten.
        """
        if not self.exists():
            self.overwrite(rows)
            return
        self._check_columns(rows)
        scope = materialize(scope)
        rows = materialize(rows)
        can_prune = self.partition_by in scope.columns
        stored = self.read_partitions_of(scope) if can_prune else self.read()
        keys = list(dict.fromkeys(filter(None, [*scope.columns, self.partition_by])))
        changed_keys = _find_changed_keys(stored, rows, keys).join(
            scope, scope.columns, "left_semi"
        )
        changed_keys = materialize(changed_keys)
        partitions = [] if changed_keys.isEmpty() else self.partitions_of(changed_keys)
        unchanged = _key_join(self.read(partitions), changed_keys, keys, "left_anti")
        self._rewrite(
            unchanged.unionByName(_key_join(rows, changed_keys, keys, "left_semi")),
            partitions,
        )

    def _rewrite(self, rows: DataFrame, partitions: Collection[str]) -> None:
        """Overwrite ``partitions`` with the matching ``rows`` and commit a new manifest."""
        if not partitions:
            return
        self._check_columns(rows)
        manifest = self._stored()
        inactive_slots = {
            name: 1 - manifest["slots"].get(name, 1) for name in partitions
        }

        def list_slot_files() -> dict[str, list[str]]:
            return {
                p: files.list_child_names(self.spark, self._folder(p, s))
                for p, s in inactive_slots.items()
            }

        files_before = list_slot_files()
        self._write(rows, inactive_slots, "overwrite")
        for name, file_names in list_slot_files().items():
            manifest["appends"].pop(name, None)
            manifest["slots"][name] = inactive_slots[name]
            # Dynamic overwrite skips a partition with no rows, so unchanged files mean it is empty.
            if file_names == files_before[name]:
                del manifest["slots"][name]
        self._commit(manifest)

    def _write(self, rows: DataFrame, slots: Mapping[str, int], mode: str) -> None:
        if not self.partition_by:
            rows.write.parquet(self._folder(_WHOLE, slots[_WHOLE]), mode=mode)
            return
        partition_value = col(self.partition_by).cast("string")
        slot = partition_value.isin([p for p in slots if slots[p]]).cast("int")
        rows = rows.where(partition_value.isin(list(slots)))
        if self.rebalance:
            # Rebalancing avoids small files while still splitting a large partition across tasks.
            rows = rows.hint("rebalance", self.partition_by)
        writer = rows.withColumn("slot", slot).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(
            f"{self.path}/data", mode=mode, partitionBy=["slot", self.partition_by]
        )

    def _folder(self, name: str, slot: int) -> str:
        return f"{self.path}/data/slot={slot}" + (
            name and f"/{self.partition_by}={name}"
        )

    def _manifest(self) -> dict[str, Any] | None:
        """Return the latest fully written manifest, or None if there is none."""
        manifests = (
            files.read_json(self.spark, f"{self.path}/manifest-{n}.json")
            for n in range(2)
        )
        return max(
            filter(None, manifests),
            key=lambda manifest: manifest["number"],
            default=None,
        )

    def _stored(self) -> dict[str, Any]:
        if (manifest := self._manifest()) is None:
            raise FileNotFoundError(f"No table has been written to {self.path}.")
        return manifest

    def _commit(self, manifest: dict[str, Any]) -> None:
        version = manifest["number"] + 1
        path = f"{self.path}/manifest-{version % 2}.json"
        files.write_json(self.spark, path, manifest | {"number": version})

    def _check_columns(self, rows: DataFrame) -> None:
        schema = StructType.fromJson(self._stored()["schema"])
        stored_dtypes = {field.name: field.dataType.simpleString() for field in schema}
        if dict(rows.dtypes) != stored_dtypes:
            raise ValueError(
                f"{self.path} has columns {stored_dtypes}, not {dict(rows.dtypes)}."
            )


def _find_changed_keys(
    old: DataFrame, new: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys whose rows differ between the DataFrames, shuffling checksums, not rows."""
    # xxhash64 skips nulls, so hash null flags too to distinguish which column holds a value.
    checksum = xxhash64(*new.columns, *map(isnull, new.columns)).cast("decimal(28)")
    deltas = new.select(*keys, checksum.alias("_sum")).union(
        old.select(*keys, -checksum)
    )
    return (
        deltas.groupBy(*keys)
        .agg(F.sum("_sum").alias("_sum"))
        .where("_sum != 0")
        .drop("_sum")
    )
