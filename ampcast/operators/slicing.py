"""Exact window functions over skewed groups of any size.

``Window.partitionBy("asset_id")`` sends a vehicle's whole history to one task, and a single
high-frequency logger can account for a large share of all rows. :func:`slice_groups` splits such a
group into slices of consecutive rows, so that windows can be partitioned by group *and* slice.

Slice boundaries come from a small sample. The sample is a subset of the input, so a range that
extends ``k`` samples past a boundary is guaranteed to contain at least ``k`` rows. That range is
replicated to the adjacent slice as overlap, which makes ``lag`` and ``lead`` exact for offsets up
to ``k`` after one shuffle::

    sampled rows   .  .  .  .  .  .  .  .  .  .  .  .
    slice 0        [---- owned ----)[ overlap )
    slice 1              [ overlap )[---- owned ----]

The sample affects only how balanced the slices are. Results never depend on it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    floor,
    get,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from ampcast.functions.numeric import holds

# Spark session config key for the target number of rows per slice.
SLICE_ROWS_SETTING = "spark.ampcast.sliceRows"
DEFAULT_SLICE_ROWS = 250_000
# For tables that fit in this many slices, sorting directly is faster than sampling.
MIN_SLICES = 8
# Past this limit, the slice size grows instead. This bounds the sample size and boundary count.
MAX_SLICES = 32_768
SAMPLES_PER_SLICE = 256

SLICE = "_slice"
_OWNED = "_owned"
_GROUP = "_group"
# Each boundary starts three ranges (replicated to the next slice, replicated to the previous
# slice, not replicated), and a heavily duplicated sort key starts one more.
_MAX_ZONES = 4 * MAX_SLICES


@dataclass(frozen=True)
class SlicedFrame:
    """A DataFrame sliced for window functions. Finish with :meth:`result` or :meth:`running_sums`.

    Attributes:
        rows: The input rows, plus the overlap rows replicated to adjacent slices.
        keys: The grouping columns.
        order: The sort columns within a group, ascending with nulls last.
        was_cut: A predicate that is true for every split group, or None if no group was split.
        helpers: Temporary columns used only for ordering and dropped from the result.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    was_cut: Column | None = None
    helpers: tuple[str, ...] = ()

    @property
    def window(self) -> WindowSpec:
        """The window for ``lag`` and ``lead``, up to the offsets passed to :func:`slice_groups`."""
        sort_cols = [asc_nulls_last(name) for name in self.order]
        return Window.partitionBy(*self.keys, SLICE).orderBy(*sort_cols)

    @property
    def slice_so_far(self) -> WindowSpec:
        """The window frame from the start of the slice to the current row."""
        return self.window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    @property
    def whole_slice(self) -> WindowSpec:
        """The window frame covering the entire slice."""
        return self.window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    def with_columns(self, columns: Mapping[str, Column]) -> SlicedFrame:
        """Add or replace columns, which may use :attr:`window`."""
        return replace(self, rows=self.rows.withColumns(dict(columns)))

    def where(self, condition: Column) -> SlicedFrame:
        """Filter rows by ``condition``, which may use :attr:`window`."""
        filtered_df = (
            self.rows.withColumn("_keep", condition).where("_keep").drop("_keep")
        )
        return replace(self, rows=filtered_df)

    def owned(self) -> DataFrame:
        """Drop overlap rows but keep the slice ID. Grouping by keys and slice adds no shuffle."""
        return self.rows.where(_OWNED).drop(_OWNED, *self.helpers)

    def result(self) -> DataFrame:
        """Return the DataFrame without overlap rows or internal columns."""
        return self.owned().drop(SLICE)

    def running_sums(self, *names: str) -> DataFrame:
        """Return the result with each group's running sum ``<name>_so_far`` and ``<name>_total``."""
        local_sums, offsets = {}, {}
        for name in names:
            local_sums[f"{name}_so_far"] = F.sum(name).over(self.slice_so_far)
            local_sums[f"{name}_total"] = F.sum(name).over(self.whole_slice)
            offsets[f"{name}_so_far"] = F.sum(name).over(_preceding_slices_window())
            offsets[f"{name}_total"] = F.sum(name).over(
                Window.partitionBy(_GROUP)
            ) - col(name)
        rows = self.owned().withColumns(local_sums)
        if self.was_cut is not None:
            slice_sums_df = self._per_cut_slice(
                *[F.sum(name).alias(name) for name in names]
            )
            offsets_struct = struct(
                *[value.alias(name) for name, value in offsets.items()]
            )
            rows = self._attach(rows, slice_sums_df, offsets_struct).withColumns(
                {name: col(name) + zeroifnull(f"_other.{name}") for name in local_sums}
            )
        return rows.drop(SLICE, "_other")

    def _per_cut_slice(self, *aggregates: Column) -> DataFrame:
        """Aggregate the split groups to one row per slice, at most two per range."""
        rows = self.owned().where(self.was_cut)
        return rows.groupBy(struct(*self.keys).alias(_GROUP), SLICE).agg(*aggregates)

    def _attach(
        self, rows: DataFrame, slice_aggs_df: DataFrame, value: Column
    ) -> DataFrame:
        """Broadcast join each slice's ``value`` as ``_other``, which is null for unsplit groups."""
        lookup_df = broadcast(
            slice_aggs_df.select(_GROUP, SLICE, value.alias("_other"))
        )
        keyed_df = rows.withColumn(_GROUP, struct(*self.keys))
        return keyed_df.join(lookup_df, [_GROUP, SLICE], "left").drop(_GROUP)


def get_target_slice_rows(spark: SparkSession) -> int:
    """Return the target number of rows per slice from the session config."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


def slice_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    before: int = 0,
    after: int = 0,
    required: Sequence[str] = (),
    version: str | None = None,
    min_rows: int = 1,
) -> SlicedFrame:
    """Prepare ``rows`` for windows over ``keys``, splitting groups too large for one task.

    The input is eagerly counted and, if large, sampled. It must be deterministic and should be
    cheap to scan, so materialize derived DataFrames first.

    Args:
        rows: The input DataFrame.
        keys: The grouping columns, compared with null-safe equality.
        order: The sort columns within a group, ascending with nulls last.
        before: The maximum number of preceding rows the caller's windows need.
        after: The maximum number of following rows the caller's windows need.
        required: Rows with a null in any of these columns are dropped.
        version: If given, deduplicate on ``keys`` and ``order``, keeping the row with the highest
            value in this column. ``before``, ``after`` and ``min_rows`` then count deduplicated
            rows.
        min_rows: Groups with fewer rows are dropped.
    """
    # Count before filtering so the result can come from Parquet footer metadata.
    row_count = rows.count()
    for name in required:
        rows = rows.where(isnotnull(name))

    rows_per_slice = max(
        get_target_slice_rows(rows.sparkSession), row_count // MAX_SLICES + 1
    )
    sort_cols = (*order, version) if version else tuple(order)
    single_slice_df = rows.withColumns({SLICE: lit(0), _OWNED: lit(True)})
    sliced = SlicedFrame(single_slice_df, tuple(keys), sort_cols)
    if row_count > MIN_SLICES * rows_per_slice:
        routing_cols = {
            _GROUP: struct(*keys),
            "_position": _position(keys, order),
            "_version": col(version) if version else lit(0),
        }
        ranges = _compute_range_bounds(
            rows, routing_cols, rows_per_slice, before, after, min_rows
        )
        if len(ranges):
            # Other groups may match this predicate through a hash collision, but are not split.
            hashes = ranges.field("_position").field("_hash").unique()
            is_split = xxhash64(*keys).isin(hashes.to_pylist())
            keyed_df = rows.withColumns(
                {name: when(is_split, expr) for name, expr in routing_cols.items()}
            )
            sliced = replace(
                sliced,
                rows=_assign_slices(keyed_df, ranges).drop(*routing_cols),
                was_cut=is_split,
            )

    if version:
        is_superseded = lead(version).over(sliced.window).isNotNull()
        for name in order:
            is_superseded &= lead(name).over(sliced.window).eqNullSafe(col(name))
        sliced = sliced.where(~is_superseded)
    if min_rows > 1:
        # No boundary falls within a group's first min_rows rows, so any later slice implies that
        # the group meets the minimum.
        has_min_rows = (col(SLICE) > 0) | (
            count("*").over(sliced.whole_slice) >= min_rows
        )
        sliced = sliced.with_columns({_OWNED: col(_OWNED) & has_min_rows})
    return sliced


def _position(keys: Sequence[str], order: Sequence[str]) -> Column:
    """Build a struct sort key that is cheap to compare: group hash, then the window ordering."""
    fields = [xxhash64(*keys).alias("_hash")]
    for name in order:
        fields += [isnull(name).alias(f"_no_{name}"), col(name)]
    return struct(*fields)


def _preceding_slices_window() -> WindowSpec:
    return (
        Window.partitionBy(_GROUP)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _slice_assignment(number: Column, owner_slice: Column) -> Column:
    return struct(number.alias(SLICE), (number == owner_slice).alias(_OWNED))


def _first_slice_assignment() -> Column:
    return array(_slice_assignment(lit(0), lit(0)))


def _compute_range_bounds(
    rows: DataFrame,
    routing_cols: Mapping[str, Column],
    rows_per_slice: int,
    before: int,
    after: int,
    min_rows: int,
) -> pa.StructArray:
    """Sample ``rows`` and divide large groups into sorted ranges that share slice assignments.

    A range extends from its sort key (``_position``) to the next range or the end of the group.
    ``placements`` lists the slices that receive its rows, and ``newest`` is the highest version
    sampled at its sort key.
    """
    samples_per_slice = min(SAMPLES_PER_SLICE, rows_per_slice)
    window = Window.partitionBy("_hash", _GROUP).orderBy("_position")
    preceding_samples = F.sum("weight").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    can_split = row_number().over(window) > max(before, min_rows, 1)
    owner_slice = (
        when(can_split, floor(preceding_samples / samples_per_slice))
        .otherwise(0)
        .cast("int")
    )
    target_slices = sort_array(
        collect_set("owner").over(window.rowsBetween(-after, before))
    )
    previous_assignments = coalesce(
        lag("placements").over(window), _first_slice_assignment()
    )
    ranges_df = (
        rows.sample(samples_per_slice / rows_per_slice, seed=0)
        .withColumns(dict(routing_cols))
        .withColumn("_hash", col("_position._hash"))
        .repartition("_hash")
        .groupBy("_hash", _GROUP, "_position")
        .agg(count("*").alias("weight"), F.max("_version").alias("newest"))
        .withColumn("owner", owner_slice)
        .withColumn("nearby", target_slices)
        .withColumn(
            "placements",
            transform(
                "nearby", lambda slice_id: _slice_assignment(slice_id, col("owner"))
            ),
        )
        .withColumn("changes", col("placements") != previous_assignments)
        .where(col("changes") | (col("weight") >= samples_per_slice))
        # On a hash collision the groups' ranges would interleave, so only one group is split.
        .withColumn(
            "is_cut", col(_GROUP) == F.min(_GROUP).over(Window.partitionBy("_hash"))
        )
        .where("is_cut")
        .select(_GROUP, "_position", "newest", "placements")
        # Ranges past the limit merge into the preceding one. The slice grows; results are the same.
        .orderBy("_position")
        .limit(_MAX_ZONES)
    )
    return ranges_df.select(struct("*")).toArrow().column(0).combine_chunks()


def _assign_slices(keyed_df: DataFrame, ranges: pa.StructArray) -> DataFrame:
    """Look up each row's range by binary search, and emit the row once per assigned slice.

    Rows with a null sort key skip the search and go to the first slice.
    """
    lower_bounds = ranges.field("_position")
    depth = len(ranges).bit_length()
    levels = [
        lower_bounds[2**level - 1 :: 2 ** (level + 1)]
        for level in reversed(range(depth))
    ]
    ranges_array, *midpoints_by_level = _constant_arrays(
        keyed_df.sparkSession, [ranges, *levels]
    )
    sort_key = col("_position")
    search_index = col("_passed")
    matched_range = col("_zone")
    routed_df = keyed_df.withColumn("_passed", lit(0))
    for midpoints in midpoints_by_level:
        in_upper_half = holds(sort_key >= get(midpoints, search_index))
        routed_df = routed_df.withColumn(
            "_passed", search_index * 2 + in_upper_half.cast("int")
        )
    routed_df = routed_df.withColumn("_zone", get(ranges_array, search_index - 1))

    # Drop rows superseded by a sampled row here to avoid shuffling large numbers of duplicates.
    assignments = (
        when(~holds(col(_GROUP) == matched_range[_GROUP]), _first_slice_assignment())
        .when(
            (sort_key == matched_range["_position"])
            & (col("_version") < matched_range["newest"]),
            None,
        )
        .otherwise(matched_range["placements"])
    )
    return routed_df.select("*", inline(assignments)).drop("_passed", "_zone")


def _constant_arrays(spark: SparkSession, arrays: Sequence[pa.Array]) -> list[Column]:
    """Wrap the arrays in scalar subqueries, so they are stored once per task instead of per row."""
    list_arrays = [
        pa.ListArray.from_arrays([0, len(values)], values) for values in arrays
    ]
    single_row_df = spark.createDataFrame(
        pa.table(list_arrays, [f"array_{i}" for i in range(len(list_arrays))])
    )
    return [single_row_df.select(name).scalar() for name in single_row_df.columns]
