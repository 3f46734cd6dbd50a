"""Parse typed readings from CSV files whose headers differ from file to file.

Spark's CSV reader applies one header to all files by position, drops line numbers and silently
repairs malformed quoting. This module parses each line against its own file's header and tags
invalid lines with a rejection ``reason``. Multiline records are not supported.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    count,
    exists,
    get,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    nullifzero,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    unix_millis,
    when,
    xxhash64,
)

from ampcast.functions import parsing
from ampcast.operators.ranking import add_global_row_number
from ampcast.runtime.session import create_small_dataframe
from ampcast.runtime.workspace import materialize
from ampcast.schema import CORE_COLUMNS, RAW_COLUMN_NAMES
from ampcast.sources.tables import (
    CSV_GLOB,
    is_csv_source,
    list_files,
    resolve_table_path,
    read_table,
    ensure_parallelism,
)

LINE_KEY = ("file_id", "line_number")
MISSING_COLUMN = "missing_column"
NO_HEADER = "no_header"
_TIE_BREAKERS = 1_000_000

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_RECORD = rf"(?:{_FIELD})(?:,(?:{_FIELD}))*+"


def read_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read numbered lines from a CSV file, a folder of CSV files or a ``landing_files`` table."""
    location = resolve_table_path(spark, source, "landing_files")
    if is_csv_source(spark, location):
        return lines_of_files(spark, location)
    return explode_file_lines(read_table(spark, source, "landing_files"))


def find_empty_files(spark: SparkSession, source: str) -> DataFrame:
    """Return zero-byte CSV files, which yield no lines, in the :func:`get_rejected_rows` schema."""
    location = resolve_table_path(spark, source, "landing_files")
    schema = "file_id bigint, line_number bigint, file_name string, reason string, line string"
    if not is_csv_source(spark, location):
        return create_small_dataframe(spark, [], schema)

    def strip_uri_scheme(uri_col: str) -> Column:
        return regexp_replace(uri_col, r"\A\w+:/+", "").alias("key")

    # inputFiles() includes empty files, but Spark produces no rows for them.
    listing = list_files(spark, location, CSV_GLOB)
    rows = [(None, 1, name, NO_HEADER, "") for name in listing.inputFiles()]
    all_files = create_small_dataframe(spark, rows, schema).select(
        "*", strip_uri_scheme("file_name")
    )
    return all_files.join(
        listing.select(strip_uri_scheme("uri")), "key", "left_anti"
    ).drop("key")


def explode_file_lines(files_df: DataFrame) -> DataFrame:
    """Explode a DataFrame with one file per row into numbered lines for :func:`parse_lines`."""
    header = regexp_replace(substring_index("csv_text", "\n", 1), "\\A\ufeff", "")
    default_parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    return (
        ensure_parallelism(files_df)
        .withColumn("header", split_fields(_strip_carriage_return(header)))
        .withColumn("layout", _parse_header(col("header")))
        .select("file_id", "file_name", "layout", posexplode(split("csv_text", "\n")))
        .select(
            "file_id",
            "file_name",
            (col("pos").cast("long") + 1).alias("line_number"),
            "layout",
            _strip_carriage_return(col("col")).alias("line"),
        )
        # Parsing costs far more than splitting, so spread a large file's lines across tasks.
        .repartition(
            max(default_parallelism, files_df.rdd.getNumPartitions()), *LINE_KEY
        )
    )


def lines_of_files(
    spark: SparkSession, location: str | Sequence[str], lasting_ids: bool = False
) -> DataFrame:
    """Read files from storage as numbered lines for :func:`parse_lines`.

    Large files are read in parallel blocks; a line's number is its position in its block plus the
    line count of all preceding blocks. Files are numbered by modification time, then by name. With
    ``lasting_ids``, ``file_id`` is instead derived from the modification time and a hash of the
    name, so IDs are stable and comparable across calls.
    """
    reader = spark.read.options(pathGlobFilter=CSV_GLOB, recursiveFileLookup=True)
    text_df = reader.text(location, lineSep="\n")
    lines = materialize(
        text_df.select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_modification_time").alias("landed_at"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("row_id"),
            _strip_carriage_return(col("value")).alias("line"),
        )
    )
    blocks = materialize(
        lines.groupBy("file_name", "landed_at", "block").agg(
            count("*").alias("lines"),
            F.min("row_id").alias("first_id"),
            min_by("line", "row_id").alias("first_line"),
        )
    )
    first_blocks = blocks.where("block = 0")
    if lasting_ids:
        tie_breaker = pmod(xxhash64("file_name"), _TIE_BREAKERS)
        file_id = unix_millis("landed_at") * _TIE_BREAKERS + tie_breaker
        first_blocks = first_blocks.withColumn("file_id", file_id)
    else:
        first_blocks = add_global_row_number(
            first_blocks, [col("landed_at"), col("file_name")], "file_id"
        )
    headers = first_blocks.select(
        "file_name",
        "file_id",
        _parse_header(split_fields(col("first_line"))).alias("layout"),
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    line_offset = cumulative_lines - col("lines") - col("first_id") + 1
    block_offsets = blocks.select(
        "file_name", "block", line_offset.alias("shift")
    ).join(headers, "file_name")
    line_number = (col("row_id") + col("shift")).alias("line_number")
    return lines.join(block_offsets, ["file_name", "block"]).select(
        "file_id", "file_name", line_number, "layout", "line"
    )


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"))
    unquoted_fields = when(~line.contains('"'), split(line, ","))
    return unquoted_fields.when(parsing.is_full_match(line, _RECORD), quoted_fields)


def parse_lines(
    lines: DataFrame, timestamp_formats: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse each record into typed columns, setting a rejection ``reason`` on invalid records.

    Empty lines and valid headers are skipped. All lines of a file with an invalid header are
    rejected, so its content is kept in quarantine. Materialize the result before splitting it with
    :func:`get_valid_readings` and :func:`get_rejected_rows` to avoid parsing the text repeatedly.
    """
    header_error = col("layout.problem")
    is_header = col("line_number") == 1
    text_cols = {name: col(f"{name}_text") for name in CORE_COLUMNS}

    def is_unparseable(name: str) -> Column:
        return text_cols[name].isNotNull() & isnull(name)

    reason = (
        when(header_error.isNotNull(), header_error)
        .when(isnull("fields"), "broken_quoting")
        .when(size("fields") != size("layout.names"), "wrong_field_count")
        .when(text_cols["asset_id"].isNull(), "missing_id")
        .when(text_cols["timestamp"].isNull(), "missing_time")
        .when(is_unparseable("timestamp"), "unreadable_time")
        .when(is_unparseable("is_plugged_in"), "unreadable_plug_state")
        .when(is_unparseable("soc"), "unreadable_soc")
    )
    return (
        lines.where(
            when(is_header, header_error.isNotNull()).otherwise(col("line") != "")
        )
        .withColumn("fields", split_fields(col("line")))
        .withColumns(
            {name: unquote(get("fields", f"layout.{name}")) for name in CORE_COLUMNS}
        )
        .withColumns(
            {f"{name}_text": parsing.trim_to_null(col(name)) for name in CORE_COLUMNS}
        )
        .withColumns(
            {
                "asset_id": text_cols["asset_id"],
                "timestamp": parsing.parse_timestamp(
                    text_cols["timestamp"], timestamp_formats
                ),
                "is_plugged_in": parsing.parse_plug_state(text_cols["is_plugged_in"]),
                "soc": parsing.parse_decimal(text_cols["soc"]),
            }
        )
        .withColumn("reason", reason)
        .select(
            *LINE_KEY,
            *CORE_COLUMNS,
            "reason",
            *[
                when(isnotnull("reason"), col(c)).alias(c)
                for c in ("file_name", "line")
            ],
        )
    )


def get_valid_readings(parsed_lines: DataFrame) -> DataFrame:
    """Return the readings that passed validation."""
    return parsed_lines.where(isnull("reason")).select(*LINE_KEY, *CORE_COLUMNS)


def get_rejected_rows(parsed_lines: DataFrame) -> DataFrame:
    """Return the rows to quarantine, each with its rejection reason and raw line."""
    return parsed_lines.where(isnotnull("reason")).select(
        *LINE_KEY, "file_name", "reason", "line"
    )


def _parse_header(header: Column) -> Column:
    """Parse a header into a struct of column names, any header error and core column indexes."""
    names = transform(header, unquote)

    def find_index(name: str) -> Column:
        return (nullifzero(array_position(names, name)) - 1).cast("int")

    indexes = [
        coalesce(find_index(name), find_index(raw)).alias(name)
        for name, raw in RAW_COLUMN_NAMES.items()
    ]
    header_error = (
        when(header.isNull(), "broken_header")
        .when(header == array(lit("")), NO_HEADER)
        .when(exists(array(*indexes), isnull), MISSING_COLUMN)
    )
    return struct(names.alias("names"), header_error.alias("problem"), *indexes)


def _strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted CSV field and unescape its doubled quotes."""
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)
