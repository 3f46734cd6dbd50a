"""Builders for small test tables. All vehicles, files and messages are synthetic."""

import json
import math
import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from ampcast.runtime.session import create_small_dataframe
from ampcast.sources.tables import SCHEMAS

START = datetime(2025, 3, 3, tzinfo=timezone.utc)
READING_SCHEMA = (
    "seq bigint, asset_id string, timestamp timestamp, is_plugged_in int, soc double"
)
TABLES = {
    **SCHEMAS,
    "text_readings": (
        "seq bigint, vehicle_id string, interval_start_utc string, plugged_in string,"
        " soc_percent string, note string"
    ),
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "boolean": pa.bool_(),
    "double": pa.float64(),
}
DAY = 24 * 60
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf]
EDGE_CASE_IDS = [
    "ev_a",
    "EV_a ",
    "",
    " ",
    'EV "b", c',
    "#EV\\",
    "ＥＶ",
    "EV_🚗",
    "two\nlines",
]


def at(minutes):
    """Return the timestamp ``minutes`` after ``START`` (Monday 00:00 UTC), or None for None."""
    return None if minutes is None else START + timedelta(minutes=minutes)


def make_readings(spark, rows):
    """Build readings from (asset, minutes, plug state, SOC) tuples, with ``seq`` in input order."""
    rows_with_seq = [
        (seq, asset, at(m), plug, soc) for seq, (asset, m, plug, soc) in enumerate(rows)
    ]
    return create_small_dataframe(spark, rows_with_seq, READING_SCHEMA)


def records(df, *order_by):
    """Collect rows as dictionaries with UTC timestamps, sorted by the given columns."""
    table = df.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in order_by]) if order_by else table
    ).to_pylist()


def column(df, name, order_by="seq"):
    """Collect one column's values, sorted by ``order_by``."""
    return [row[name] for row in records(df, order_by)]


def make_arrow_table(table_name, rows):
    """Build an Arrow table from tuples, using the named fleet table's schema."""
    fields = [field.split() for field in TABLES[table_name].split(",")]
    schema = pa.schema(
        [(field, _ARROW_TYPES[data_type]) for field, data_type in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_fleet(folder, **tables):
    """Write all fleet tables to ``folder``. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def append_table_file(folder, table_name, rows):
    """Write rows as a new Parquet file in the table's directory."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir())):03d}.parquet",
    )


def make_edge_case_tables(seed=7):
    """Generate tables with nulls, duplicates, ties, boundary values and skew toward one vehicle."""
    rng = random.Random(seed)
    telemetry = _make_edge_case_telemetry(rng)
    keyed_rows = [row for row in telemetry if row[1] is not None and row[2] is not None]
    vehicle_ids = sorted({row[1] for row in keyed_rows})
    ratings = [40.0, 60.0, 7.4, 11.0] * 6 + [0.0, -1.0, *EDGE_CASE_NUMBERS]
    return {
        "telemetry": telemetry,
        "text_readings": [
            (i, *_make_text_fields(rng, r), None) for i, r in enumerate(keyed_rows[::4])
        ],
        "landing_files": _make_edge_case_files(rng, keyed_rows),
        "edge_messages": _make_edge_case_messages(rng, keyed_rows),
        "forecast_log": _make_edge_case_forecasts(rng, keyed_rows),
        "vehicles": [
            (
                vehicle_id,
                rng.choice([1, 1, 1, 2, 3, 4, 5, 9, None]),
                *rng.choices(ratings, k=2),
            )
            for vehicle_id in [*vehicle_ids[1:], "EV_silent"]
        ],
        "sites": [
            (1, "north", 20.0, 15.0),
            (2, "south", math.nan, 7.0),
            (3, None, 0.0, 11.0),
            (4, "north", None, math.inf),
            (5, "south", 5.0, 0.0),
        ],
        "grid_signals": _make_edge_case_signals(rng),
    }


def _maybe_replace(rng, value, alternatives, probability=0.04):
    return rng.choice(alternatives) if rng.random() < probability else value


def _make_edge_case_telemetry(rng):
    intervals = [0, 1, 2.5, 5, 5, 7, 10, 15, 25] * 4 + [
        240,
        240.5,
        239.99,
        DAY,
        3 * DAY,
    ]
    row_counts = {
        "EV_fast": 700,
        "EV_a": 200,
        "EV_19": 19,
        "EV_20": 20,
        "EV_1": 1,
        None: 30,
    }
    rows = []
    for asset, row_count in {**row_counts, **dict.fromkeys(EDGE_CASE_IDS, 45)}.items():
        minute = rng.randrange(2 * DAY if row_count > 100 else 30 * DAY)
        plugged = False
        soc = 50.0
        for _ in range(row_count):
            minute += rng.choice(intervals) / (2 if asset == "EV_fast" else 1)
            plugged ^= rng.random() < 0.08
            soc = round(
                min(100, max(3, soc + rng.choice([0, 0.125, 1.5]) * (plugged * 2 - 1))),
                3,
            )
            event_minute = _maybe_replace(
                rng, minute, [None, None, minute + 60, -5 * 365 * DAY], 0.02
            )
            values = _maybe_replace(rng, plugged, [None]), _maybe_replace(
                rng, soc, [*EDGE_CASE_NUMBERS, -1, 127]
            )
            delay = _maybe_replace(rng, 1, [300, 2 * DAY, 2 * DAY + 1, 9 * DAY], 0.15)
            rows.append((asset, at(event_minute), *values, at(minute + delay)))
    # Simulate one device that repeats the same timestamp and another that sends null timestamps.
    rows += [("EV_a", at(DAY), i % 2 == 0, i / 4, at(DAY + i)) for i in range(300)]
    rows += [("EV_lost", None, True, 20.0, at(i)) for i in range(150)]
    rows += [("EV_dead", at(i * 5), None, None, at(i * 5)) for i in range(25)]
    rows += [("EV_parked", at(i * 200), True, 80.0, at(i * 200)) for i in range(120)]
    rows.sort(key=lambda row: row[-1])
    return [(seq * 3, *row) for seq, row in enumerate(rows)]


def _make_text_fields(rng, row):
    """Format a reading's fields as strings, randomly corrupting some of them."""
    _, asset, timestamp, plugged, soc, _ = row
    tz = timezone(timedelta(minutes=rng.choice([0, 120, -210])))
    valid_times = [
        timestamp.astimezone(tz).isoformat(rng.choice("T ")),
        f"{timestamp:%Y-%m-%d %H:%M:%S.%f}999",
    ]
    formats = [
        "%Y%m%dT%H%M%S",
        "%Y-%m-%d",
        "%m/%d/%Y %X",
        "%Y/%m/%d %X",
        "%d %b %Y %X",
        "%X",
    ]
    invalid_times = ["2025-02-30 10:00:00", "2025-03-04T24:00:00Z", "n/a", " ", "now"]
    return (
        _maybe_replace(rng, asset, [f" {asset} ", "NaN", ""]),
        _maybe_replace(
            rng,
            rng.choice(valid_times),
            [*map(timestamp.strftime, formats), *invalid_times],
            0.15,
        ),
        _maybe_replace(rng, str(plugged), ["TRUE", " 0 ", "yes", "", "n/a", "2"], 0.1),
        _maybe_replace(
            rng,
            str(soc),
            ["5.7e+01", ".5", "+5.", "12d", "57%", "1e999", "٥٧", ""],
            0.1,
        ),
    )


def _make_edge_case_files(rng, keyed_rows):
    headers = [
        "vehicle_id,timestamp,plugged_in,soc_percent",
        '\ufeff"asset_id",interval_start_utc,is_plugged_in,soc',
        "vehicle_id,timestamp,plugged_in,level",
    ]
    csv_texts = ["", headers[0], '"vehicle_id,timestamp\nEV_a,2025-03-04 10:00:00']
    for file_index in range(12):
        lines = [headers[file_index % 5 % 3]]
        for row in rng.sample(keyed_rows, 60):
            fields = _make_text_fields(rng, row)
            quoted = ",".join('"' + field.replace('"', '""') + '"' for field in fields)
            line = rng.choice([quoted, ",".join(fields)])
            lines.append(
                _maybe_replace(rng, line, ["", line[:20], f"{line},0", " "], 0.1)
            )
        csv_texts.append(
            rng.choice(["\n", "\r\n"]).join(lines) + rng.choice(["", "\n"])
        )
    csv_texts.append(csv_texts[-1])
    return [
        (10 * i, f"sync-{i % 9}.csv", at(i * DAY), text)
        for i, text in enumerate(csv_texts)
    ]


def _make_edge_case_messages(rng, keyed_rows):
    messages = []
    for message_id in range(120):
        start = rng.randrange(len(keyed_rows))
        asset = keyed_rows[start][1]
        received_at = keyed_rows[start][5]
        elements = [
            {
                "timestamp": _maybe_replace(
                    rng, _make_text_fields(rng, row)[1], [None, 17]
                ),
                "plugged_in": _maybe_replace(rng, row[3], ["true", 1, {}], 0.2),
                "soc_percent": rng.choice([57, 0.1 + 0.2, 1e-7, "57.1", None, True]),
            }
            for row in keyed_rows[start : start + 6]
        ]
        readings = _maybe_replace(
            rng, [*elements, None, "x", [1]], [None, {}, [], "[]"], 0.1
        )
        vehicle_id = _maybe_replace(rng, asset, [None, 5, [asset]], 0.1)
        text = json.dumps(
            {"vehicle_id": vehicle_id, "firmware": "1.0", "readings": readings}
        )
        # Deliberately corrupt some payloads.
        payload = _maybe_replace(
            rng, text, [None, "", "ping", text[:-3], f"{text}]", f"[{text}]"], 0.2
        )
        messages.append(
            (
                message_id,
                received_at + timedelta(minutes=rng.choice([-1, 0, 1])),
                payload,
            )
        )
    return messages + messages[::9]


def _make_edge_case_forecasts(rng, keyed_rows):
    rows = []
    for _, asset, timestamp, _, _, received_at in rng.sample(keyed_rows, 500):
        for version in rng.choices(["v1", "v2", "V3", "édge"], k=rng.randint(1, 3)):
            probability = _maybe_replace(
                rng, rng.randrange(11) / 10, [*EDGE_CASE_NUMBERS, 1.2, -0.1], 0.1
            )
            energy = _maybe_replace(rng, rng.uniform(-5, 105), EDGE_CASE_NUMBERS)
            reading_at = _maybe_replace(
                rng, timestamp, [timestamp + timedelta(microseconds=1)]
            )
            rows.append(
                (
                    len(rows),
                    asset,
                    reading_at,
                    version,
                    probability,
                    energy,
                    received_at,
                )
            )
    return rows + rows[::20]


def _make_edge_case_signals(rng):
    rows = []
    for hour in range(40 * 24):
        for zone in rng.choices(["north", "south"], k=5):
            measures = (
                rng.randint(-2, 9) / 20,
                rng.randint(0, 4) / 4,
                rng.randint(0, 10) / 10,
            )
            dirty_measures = [
                _maybe_replace(rng, value, EDGE_CASE_NUMBERS) for value in measures
            ]
            rows.append(
                (
                    len(rows),
                    zone,
                    at(hour * 60),
                    *dirty_measures,
                    at(hour * 60 - rng.randrange(DAY)),
                )
            )
    return rows + rows[::30]
