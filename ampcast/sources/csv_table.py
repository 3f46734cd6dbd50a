"""Read CSV files into a single table of strings, preserving every record and column.

Unlike :mod:`ampcast.sources.csv_ingest`, which validates landing files and rejects invalid lines,
this reader is permissive, so a job produces the same result on CSV as on Parquet.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_size,
    col,
    get,
    isnull,
    lit,
    nullif,
    transform,
    when,
)

from ampcast.schema import CORE_COLUMNS
from ampcast.sources.csv_ingest import LINE_KEY, MISSING_COLUMN, split_fields, unquote

# Distinct headers are collected to the driver to name the columns. Exceeding this limit suggests
# that the first lines are not real headers.
MAX_HEADERS = 10_000
_RESERVED_COLUMNS = (*LINE_KEY, *CORE_COLUMNS, "unparsed_line", "sort_position")


def build_text_table(lines: DataFrame, require_core: bool = False) -> DataFrame:
    """Return one row per non-empty data line, with every field as a raw string.

    Core columns get their standard names. Extra columns keep their header names (``unnamed`` if
    empty), with a numeric suffix on collision. Empty or missing fields are null. Lines with
    malformed quoting or too many fields are preserved in ``unparsed_line``.

    Args:
        lines: Numbered lines, as returned by :func:`~ampcast.sources.csv_ingest.read_lines`.
        require_core: Whether to raise if headers exist but none contains all core columns.
    """
    header_lines = lines.where("line_number = 1")
    layouts = [
        row.layout
        for row in header_lines.select("layout").distinct().take(MAX_HEADERS + 1)
    ]
    if len(layouts) > MAX_HEADERS:
        raise ValueError(f"The files have over {MAX_HEADERS} different headers.")
    header_errors = {layout.problem for layout in layouts}
    if require_core and MISSING_COLUMN in header_errors and None not in header_errors:
        raise ValueError(
            f"Missing required columns in every file; need {list(CORE_COLUMNS)}."
        )

    positions = {name: col(f"layout.{name}") for name in CORE_COLUMNS}
    positions |= _extra_column_positions(layouts)
    fits_header = array_size("fields") <= array_size("layout.names")
    values = {name: unquote(get("fields", pos)) for name, pos in positions.items()}
    return (
        lines.where("line_number > 1 AND line != ''")
        .withColumn("fields", split_fields(col("line")))
        .withColumn("fields", when(fits_header, col("fields")))
        .select(
            *LINE_KEY,
            *[nullif(value, lit("")).alias(name) for name, value in values.items()],
            when(isnull("fields"), col("line")).alias("unparsed_line"),
        )
    )


def _extra_column_positions(layouts: Sequence) -> dict[str, Column]:
    """Map each extra column's output name to its position in the header of the row's file."""
    extra_columns = set()
    for layout in layouts:
        names, core_positions = layout.names or [], {
            layout[name] for name in CORE_COLUMNS
        }
        extra_positions = [
            pos
            for pos in range(len(names))
            if pos not in core_positions and names != [""]
        ]
        extra_columns |= {
            (names[:pos].count(names[pos]), names[pos]) for pos in extra_positions
        }

    positions, used_names = {}, set(_RESERVED_COLUMNS)
    for occurrence, name in sorted(
        extra_columns, key=lambda column: (column[0], column[1].swapcase())
    ):
        candidates = (
            f"{name or 'unnamed'}{f'_{n}' if n > 1 else ''}" for n in count(1)
        )
        unique_name = next(
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
        used_names.add(unique_name.lower())
        positions[unique_name] = _header_position(name, occurrence)
    return positions


def _header_position(name: str, occurrence: int) -> Column:
    matching_positions = transform(
        "layout.names", lambda header_name, pos: when(header_name == name, pos)
    )
    pos = get(array_compact(matching_positions), occurrence)
    is_core = array_contains(
        array(*[f"layout.{core_col}" for core_col in CORE_COLUMNS]), pos
    )
    return when(is_core, None).otherwise(pos)
