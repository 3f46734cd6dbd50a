"""Tests for broker message parsing, using synthetic and deliberately malformed payloads."""

from ampcast.runtime.session import create_small_dataframe
from ampcast.sources import messages
from ampcast.sources.tables import SCHEMAS
from tests.builders import at, column, records

TIMESTAMP_FIELD = '"timestamp": "2025-03-03T02:00:00.0000009+02:00"'


def parse_payloads(spark, *payloads):
    rows = [(message_id, at(0), payload) for message_id, payload in enumerate(payloads)]
    return messages.parse_messages(
        create_small_dataframe(spark, rows, SCHEMAS["edge_messages"])
    )


def make_upload_payload(*readings):
    return f'{{"vehicle_id": "a", "unknown": {{"x": 1}}, "readings": [{", ".join(readings)}]}}'


def test_invalid_messages_are_rejected_with_payload_and_reason(spark):
    valid_payload = make_upload_payload(f"{{{TIMESTAMP_FIELD}}}")
    reason_by_payload = {
        None: "missing_payload",
        "": "invalid_json",
        valid_payload[:-1]: "invalid_json",
        f"{valid_payload} trailing": "invalid_json",
        f"{valid_payload}, {valid_payload}": "invalid_json",
        f"{valid_payload}, 1]": "invalid_json",
        f"[{valid_payload}]": "missing_vehicle_id",
        valid_payload.replace('"a"', "5"): "missing_vehicle_id",
        valid_payload.replace('"a"', '""'): "missing_vehicle_id",
        '{"vehicle_id": "a", "readings": "[]"}': "missing_readings",
        '{"vehicle_id": "a", "readings": null}': "missing_readings",
    }
    parsed_df = parse_payloads(spark, *reason_by_payload)
    assert {
        row.content: row.reason for row in messages.rejected(parsed_df).collect()
    } == reason_by_payload
    assert messages.accepted(parsed_df).count() == 0


def test_empty_upload_yields_no_accepted_or_rejected_rows(spark):
    parsed_df = parse_payloads(spark, make_upload_payload())
    assert (
        messages.accepted(parsed_df).count(),
        messages.rejected(parsed_df).count(),
    ) == (0, 0)


def test_invalid_readings_are_rejected_individually(spark):
    parsed_df = parse_payloads(
        spark,
        make_upload_payload(
            "null", "7", "{}", '{"timestamp": "soon"}', f"{{{TIMESTAMP_FIELD}}}"
        ),
    )
    assert column(messages.rejected(parsed_df), "reason", "position") == [
        "not_an_object",
        "not_an_object",
        "missing_time",
        "unreadable_time",
    ]
    assert column(messages.accepted(parsed_df), "timestamp", "position") == [at(0)]


def test_mistyped_values_are_not_coerced(spark):
    values = zip(
        ["true", "false", '"true"', "1", "null"],
        ["57", "5.7e1", '"57"', "true", "1e999"],
    )
    readings = [
        f'{{{TIMESTAMP_FIELD}, "plugged_in": {plug}, "soc_percent": {soc}}}'
        for plug, soc in values
    ]
    rows = records(
        messages.accepted(parse_payloads(spark, make_upload_payload(*readings))),
        "position",
    )
    assert [(r["is_plugged_in"], r["soc"]) for r in rows] == [
        (1, 57),
        (0, 57),
        *[(None, None)] * 3,
    ]


def test_tolerates_duplicate_keys_and_large_values_in_unknown_fields(spark):
    valid_payload = make_upload_payload(
        f'{{{TIMESTAMP_FIELD}, "soc_percent": 57.5, "plugged_in": "true"}}'
    )
    payloads = [
        valid_payload.replace('"x": 1', '"x": 1, "x": 2').replace("[", "[7, "),
        valid_payload.replace('"x": 1', f'"log": "{"x" * 21_000_000}"'),
        valid_payload.replace(
            TIMESTAMP_FIELD, f'{TIMESTAMP_FIELD}, "cells": {{"v": 1, "v": 2}}'
        ),
    ]
    malformed = [
        f"{payloads[0]} 1",
        payloads[0].replace('"x": 2', "'x': 2"),
        payloads[2][:-1],
    ]
    parsed_df = parse_payloads(spark, *payloads, *malformed)
    rows = records(parsed_df.drop("content"), "message_id", "position")
    assert [(r["timestamp"], r["is_plugged_in"], r["soc"]) for r in rows[1:4]] == [
        (at(0), None, 57.5)
    ] * 3
    assert [r["reason"] for r in rows] == [
        "not_an_object",
        *[None] * 3,
        *["invalid_json"] * 3,
    ]
