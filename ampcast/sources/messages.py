"""Parse typed readings from the JSON messages that devices use to upload buffered data.

A payload looks like ``{"vehicle_id": "...", "readings": [{"timestamp": "...", "plugged_in": true,
"soc_percent": 57.1}]}``. It is parsed as a variant, which preserves each value's JSON type, so a
type mismatch nulls only that field instead of invalidating the whole upload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    isnotnull,
    isnull,
    lit,
    posexplode,
    schema_of_variant,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from ampcast.functions.numeric import finite_or_null
from ampcast.functions.parsing import parse_timestamp
from ampcast.schema import CORE_COLUMNS
from ampcast.sources.tables import ensure_parallelism

# Deduplication order: keep the latest message, then the last element within that message.
UPLOAD_ORDER = ("message_id", "position")

# Spark type -> regex matching the compatible variant types.
_JSON_TYPES = {
    "string": "^STRING",
    "boolean": "^BOOLEAN",
    "double": "^(DECIMAL|BIGINT|DOUBLE)",
}
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def parse_messages(messages: DataFrame) -> DataFrame:
    """Return one row per uploaded element or rejected message, with a ``reason`` if rejected.

    Materialize the result before splitting it with :func:`accepted` and :func:`rejected` to avoid
    parsing the JSON more than once.
    """
    document = col("document")
    element = col("element")
    has_valid_sentinel = try_variant_get(document, "$[1].seal", "long").eqNullSafe(
        xxhash64("payload")
    )
    message_error = (
        when(isnull("payload"), "missing_payload")
        .when(~has_valid_sentinel, "invalid_json")
        .when(coalesce("asset_id", lit("")) == "", "missing_vehicle_id")
        .when(isnull("elements"), "missing_readings")
    )
    element_error = when(
        isnull("timestamp"),
        when(~schema_of_variant(element).startswith("OBJECT"), "not_an_object")
        .when(isnull("time_text"), "missing_time")
        .otherwise("unreadable_time"),
    )
    is_valid = isnull("reason")
    # Use a one-element placeholder so that a rejected message explodes to a single row.
    elements = when(is_valid, col("elements")).otherwise(
        array(lit(None).cast("variant"))
    )
    return (
        ensure_parallelism(messages)
        .withColumn("document", _parse_json_with_sentinel(col("payload")))
        .withColumn("asset_id", _get_typed_field(document, "$[0].vehicle_id", "string"))
        .withColumn(
            "elements", try_variant_get(document, "$[0].readings", "array<variant>")
        )
        .withColumn("reason", message_error)
        .select(
            "message_id",
            "received_at",
            "asset_id",
            "reason",
            when(~is_valid, col("payload")).alias("content"),
            posexplode(elements).alias("position", "element"),
        )
        .withColumn("time_text", _get_typed_field(element, "$.timestamp", "string"))
        .withColumn("timestamp", parse_timestamp(col("time_text")))
        .withColumn(
            "is_plugged_in",
            _get_typed_field(element, "$.plugged_in", "boolean").cast("int"),
        )
        .withColumn("soc", _get_typed_field(element, "$.soc_percent", "double"))
        .withColumns(
            {
                "soc": finite_or_null(col("soc")),
                "reason": coalesce("reason", element_error),
            }
        )
        .withColumn("content", when(~is_valid, coalesce("content", to_json(element))))
        .select(*CORE_COLUMNS, *UPLOAD_ORDER, "received_at", "reason", "content")
    )


def accepted(parsed: DataFrame) -> DataFrame:
    """Return the valid readings from parsed messages, including duplicates."""
    return parsed.where(isnull("reason")).select(
        *CORE_COLUMNS, *UPLOAD_ORDER, "received_at"
    )


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the messages and elements to quarantine, with their rejection reason and JSON text."""
    columns = [*UPLOAD_ORDER, "received_at", "reason", "content"]
    return parsed.where(isnotnull("reason")).select(*columns)


def _parse_json_with_sentinel(payload: Column) -> Column:
    """Parse the payload and a hash sentinel into a variant array, or null for invalid JSON.

    The parser ignores text after the first value, so the sentinel is used to detect trailing
    content. A variant cannot hold duplicate keys or oversized strings. Such payloads fall back to
    the known fields, dropping unknown message fields first and then unknown reading fields too.
    """
    payload_hash = xxhash64(payload).cast("string")
    with_sentinel = concat(lit("["), payload, lit(',{"seal":'), payload_hash, lit("}]"))

    def parse_known_fields(readings_type: str) -> Column:
        message_schema = (
            f"struct<vehicle_id: variant, readings: {readings_type}, seal: variant>"
        )
        wrapped = concat(lit('{"items":'), with_sentinel, lit("}"))
        parsed = from_json(
            wrapped,
            f"items array<{message_schema}>, broken string",
            _STRICT_JSON_OPTIONS,
        )
        json_strings = transform(
            array(parsed), lambda p: when(p.broken.isNull(), to_json(p.items))
        )
        return try_parse_json(json_strings[0])

    reading_schema = (
        "struct<timestamp: variant, plugged_in: variant, soc_percent: variant>"
    )
    fallbacks = map(parse_known_fields, ["variant", f"array<{reading_schema}>"])
    return coalesce(try_parse_json(with_sentinel), *fallbacks)


def _get_typed_field(document: Column, path: str, data_type: str) -> Column:
    """Return the value at ``path`` if its JSON type matches ``data_type``, otherwise null."""
    value = try_variant_get(document, path, "variant")
    return when(
        schema_of_variant(value).rlike(_JSON_TYPES[data_type]),
        value.try_cast(data_type),
    )
