"""Generate small synthetic test tables with ties, boundary values and malformed records."""

import json
import random
from datetime import timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from lotledger.sources.tables import SCHEMAS
from tests.support import ACTION_BY_CODE, T0, to_utc_datetime

LOCAL_TZ = timezone(timedelta(hours=7))

PLATES = ["NOREAD"] * 9 + [
    "29A-11111",
    "29A-11112",
    "29A-11122",
    "29a-11111",
    "29A-1111",
    "29A-1111😀",
    "30B-55555",
    "30B-55555 ",
    'Đ"\\\n',
    "x" * 300,
    "x" * 299 + "y",
    "",
]
PLATE_FORMATS = ["('{}',)"] * 5 + ["{}", '("{}",)', "({},)", "'{}"]
LOCATIONS = ["A1"] * 8 + ["A2", "A2", "A10", "B1", "a1", "Z9", "😀1", "nan", "", None]
STATUSES = ["PARKED"] * 6 + ["ENTERING", "MOVING", "EXITING"] * 3 + ["parked", "", None]
SITES = [1, 1, 1, 1, 2, 3, 99]

# Event gaps and arrival delays fall on or near the jobs' thresholds.
EVENT_GAPS = [0] * 6 + [1, 59, 60, 60, 120, 120, 599, 600, 600, 601, 1800, 1801, 3600]
DELAYS = [0] * 8 + [0.5, 1, 60, 599, 600, 600.9, 601, -5, -7200, 90_000]

BAD_EPOCHS = [None, None, 0, -1, T0 * 1000]
BAD_TIMESTAMP_STRINGS = [
    None,
    "",
    "n/a",
    "2025-02-30 10:00:00",
    "2025-3-4 1:2:3",
    "2025-03-04 24:00:00",
]
BAD_PAYLOADS = [
    None,
    "",
    "null",
    "17",
    "[]",
    "{}",
    "{'a': 1}",
    '{"a": NaN}',
    "<error/>",
]
BAD_VALUES = [None, "12", 12, 1.5, True, [1, 2], {"a": "b"}, 2**63]

_ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ltz": pa.timestamp("us", "UTC"),
}


def write(output_dir, seed, num_rows=600):
    rng = random.Random(seed)
    records = _results(rng, num_rows)
    tables = {
        "camera_events": _generate_events(rng, num_rows),
        "event_messages": _generate_messages(
            rng, _generate_events(rng, num_rows // 2), "raw-events"
        ),
        "result_records": records + rng.sample(records, num_rows // 10),
        "result_messages": _generate_messages(
            rng, _results(rng, num_rows), "processed-results"
        ),
        "saved_states": [
            _generate_saved_state(rng, plate) for plate in sorted(set(PLATES))
        ],
        "consumer_commits": [
            _generate_offset_commit(rng) for _ in range(num_rows // 4)
        ],
        "known_plates": [
            {"license_plate": plate, "site_id": site_id}
            for plate in (
                "29A-11111",
                "29A-11111",
                "29A-11121",
                "30B-55555",
                "x" * 300,
                "",
                None,
            )
            for site_id in (1, rng.choice([2, None]))
        ],
        "sites": [
            {"site_id": 1, "site_kind": "mall"},
            {"site_id": 2, "floors": "AA😀a", "per_floor": 2},
            {"site_id": 3, "floors": "", "per_floor": 5},
            {"site_id": 4, "floors": "AB", "per_floor": -1},
            {"site_id": 5, "floors": "A", "per_floor": 1},
        ],
        "tariffs": [
            {
                "tariff_id": 1,
                "block_seconds": 600,
                "block_price": 10_000,
                "min_blocks": 0,
            },
            {"tariff_id": 2, "block_seconds": 1, "block_price": 17, "min_blocks": 90},
            {"tariff_id": 3, "block_seconds": 0, "block_price": 1, "min_blocks": 1},
        ],
    }
    for table_name, rows in tables.items():
        rng.shuffle(rows)
        write_table(output_dir, table_name, rows)


def write_table(output_dir, table_name, rows):
    fields = (field.split() for field in SCHEMAS[table_name].split(","))
    schema = pa.schema((column, _ARROW_TYPES[dtype]) for column, dtype in fields)
    pq.write_table(
        pa.Table.from_pylist(rows, schema), f"{output_dir}/{table_name}.parquet"
    )


def _maybe_corrupt(rng, value, bad_values):
    return rng.choice(bad_values) if rng.random() < 0.15 else value


def _feed(rng, num_rows):
    event_unix = T0
    for seq in rng.sample(range(num_rows * 2), num_rows):
        event_unix += (
            rng.choice([14_400, 86_400])
            if rng.random() < 0.01
            else rng.choice(EVENT_GAPS)
        )
        if rng.random() < 0.2:
            event_unix += -event_unix % 600
        row = {
            "seq": seq,
            "site_id": rng.choice(SITES),
            "received_at": to_utc_datetime(event_unix + rng.choice(DELAYS)),
            "timestamp_unix": _maybe_corrupt(rng, event_unix, BAD_EPOCHS),
            "location": rng.choice(LOCATIONS),
        }
        yield to_utc_datetime(event_unix).astimezone(LOCAL_TZ), row


def _generate_events(rng, num_rows):
    return [
        row
        | {
            "timestamp_text": _maybe_corrupt(
                rng, f"{ts:%F %T}", [*BAD_TIMESTAMP_STRINGS, f"{ts:%F %T}\n"]
            ),
            "license_plate": rng.choice([*PLATES, None]),
            "status_code": rng.choice(STATUSES),
        }
        for ts, row in _feed(rng, num_rows)
    ]


def _results(rng, num_rows):
    rows = []
    for ts, row in _feed(rng, num_rows):
        other_tz_ts = ts.astimezone(timezone(-timedelta(hours=3, minutes=30)))
        ts_strings = [
            f"{ts:%F %T}",
            f"{ts.astimezone(timezone.utc):%FT%T}.987Z",
            other_tz_ts.isoformat(),
        ]
        minutes = rng.choice([0.0, 0.15, 0.25, 10.0, 10.01, 1234.56])
        blocks = int(-(-minutes // 10))
        result_fields = {
            "timestamp_text": _maybe_corrupt(
                rng,
                rng.choice(ts_strings),
                [*BAD_TIMESTAMP_STRINGS, f"{ts:%FT%T}+0700"],
            ),
            "license_plate": _maybe_corrupt(
                rng,
                rng.choice(PLATE_FORMATS).format(rng.choice(PLATES)),
                [None, "None", "nan", "'()'"],
            ),
            "status": rng.choice([*STATUSES, "None"]),
            "action": _maybe_corrupt(
                rng, rng.choice(list(ACTION_BY_CODE.values())), [None, "", "TOWED"]
            ),
            "parked_duration_minutes": _maybe_corrupt(
                rng, minutes, [None, float("nan"), float("inf"), -0.04, -12.5]
            ),
            "parked_blocks": _maybe_corrupt(rng, blocks, [None, -1, 1]),
            "total_cost": _maybe_corrupt(rng, blocks * 10_000, [None, -1_230_000]),
            "event_type": _maybe_corrupt(
                rng, rng.choice(["vehicle_event", "timer_event"]), [None, ""]
            ),
        }
        rows.append(row | result_fields)
    return rows


def _generate_messages(rng, rows, topic):
    messages, offsets = [], {}
    for row in rows:
        envelope = {name: row.pop(name) for name in ("seq", "site_id", "received_at")}
        row["timestamp"] = row.pop("timestamp_text")
        if rng.random() < 0.15:
            row[rng.choice([*row, "extra"])] = rng.choice(BAD_VALUES)
        if rng.random() < 0.05:
            del row[rng.choice(list(row))]
        payload = json.dumps(
            row, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
        )
        truncated = payload[: rng.randrange(len(payload))]
        malformed_payloads = [
            *BAD_PAYLOADS,
            truncated,
            f"{payload} x",
            f"[{payload}]",
            payload * 2,
        ]
        partition = (envelope["site_id"], rng.randrange(3))
        offsets[partition] = offsets.get(partition, 10) + _maybe_corrupt(
            rng, 1, [0, 2, 7]
        )
        metadata = {
            "topic": topic,
            "partition_no": partition[1],
            "offset_no": offsets[partition],
        }
        messages.append(
            envelope
            | metadata
            | {"payload": _maybe_corrupt(rng, payload, malformed_payloads)}
        )
    return messages


def _generate_saved_state(rng, plate):
    blocks = rng.randrange(5)
    return {
        "license_plate": plate,
        "site_id": 1,
        "location": "A1",
        "status": rng.choice(
            ["ENTERING", "PARKED", "PARKED", "MOVING", "MOVING", "EXITING"]
        ),
        "parked_start_time": _maybe_corrupt(rng, to_utc_datetime(T0 - 4000.5), [None]),
        "last_update_time": to_utc_datetime(T0 + rng.choice([-100, 0.5, 30_000])),
        "parked_blocks": blocks,
        "total_cost": blocks * 10_000,
    }


def _generate_offset_commit(rng):
    return {
        "site_id": rng.choice([*SITES, 5]),
        "topic": rng.choice(["raw-events", "processed-results"]),
        "partition_no": rng.randrange(3),
        "group_name": rng.choice(["billing", "board-web", "board-desk", "board-kiosk"]),
        "next_offset": rng.choice([0, 11, 12, 30, 60, 1000]),
        "committed_at": to_utc_datetime(T0 + rng.randrange(3)),
    }
