"""Test helpers for building small inputs and comparing results."""

import json
from collections import Counter
from datetime import datetime, timezone

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotledger.domain import Status
from lotledger.operators.events import valid_events
from lotledger.operators.results import get_slot_changes, get_valid_results
from lotledger.sources.tables import (
    CAMERA_EVENTS_SCHEMA,
    MESSAGES_SCHEMA,
    RESULT_RECORDS_SCHEMA,
    SCHEMAS,
)

# 2025-03-04 00:00 local time. Scenario times are offsets in seconds from this timestamp.
T0 = 1_741_021_200

STATUS_BY_CODE = dict(zip("EPMX?", (*Status.ALL, "TOWED"), strict=True))
ACTION_BY_CODE = {
    "E": "vehicle_entered",
    "P": "vehicle_parked",
    "U": "parking_updated",
    "T": "periodic_update",
    "M": "vehicle_moving",
    "X": "vehicle_exiting",
}


def to_utc_datetime(unix_seconds):
    return datetime.fromtimestamp(unix_seconds, timezone.utc)


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples or dicts, filling missing columns with null."""
    struct_type = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def parse_steps(scenario):
    """Parse whitespace-separated scenario steps into (code, row) pairs.

    The step format is `code@seconds[+delay][:plate[:slot[:site]]]`,
    e.g. `P@60` or `X@700+601:b:A2:3`.
    """
    for seq, step in enumerate(scenario.split(), start=1):
        head, *fields = step.split(":")
        seconds, _, delay = head[2:].partition("+")
        event_unix = T0 + int(seconds)
        row = {
            "seq": seq,
            "site_id": int(fields[2]) if fields[2:] else 1,
            "received_at": to_utc_datetime(event_unix + int(delay or 0)),
            "timestamp_unix": event_unix,
            "license_plate": fields[0] if fields else "a",
            "location": fields[1] if fields[1:] else "A1",
        }
        yield head[0], row


def make_raw_events(spark, scenario):
    rows = [
        row | {"status_code": STATUS_BY_CODE[code]}
        for code, row in parse_steps(scenario)
    ]
    return make_df(spark, CAMERA_EVENTS_SCHEMA, rows)


def events(spark, scenario):
    return valid_events(make_raw_events(spark, scenario))


def results(spark, scenario):
    """Build a DataFrame of valid results with `total_cost` set to `1000 * seq`."""
    rows = [
        row | {"action": ACTION_BY_CODE[code], "total_cost": 1000 * row["seq"]}
        for code, row in parse_steps(scenario)
    ]
    return get_valid_results(make_df(spark, RESULT_RECORDS_SCHEMA, rows))


def result_messages(spark, scenario):
    rows = [
        row
        | {"payload": json.dumps(row | {"action": ACTION_BY_CODE[code]}, default=str)}
        for code, row in parse_steps(scenario)
    ]
    return make_df(spark, MESSAGES_SCHEMA, rows)


def changes(spark, scenario):
    return get_slot_changes(results(spark, scenario))


def collect_dicts(df):
    return df.toArrow().to_pylist()


def to_multiset(rows, *columns):
    """Convert a DataFrame or list of dicts to a multiset of row tuples."""
    if not isinstance(rows, list):
        rows = collect_dicts(rows)
    return Counter(tuple(row[name] for name in columns or row) for row in rows)


def to_sorted_tuples(rows, *columns):
    return sorted(to_multiset(rows, *columns).elements())


def assert_same_rows(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert not extra and not missing, f"extra: {extra[:3]}, missing: {missing[:3]}"


def query_duckdb(data_dir, query):
    """Run a DuckDB query over the Parquet tables in `data_dir` and return an Arrow table."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return pa.table(connection.sql(query))


def count_rows_read(spark, action):
    """Run `action` and return the number of rows Spark tasks read from files during the call."""
    sc = spark.sparkContext._jsc.sc()
    first_stage_id = sc.dagScheduler().nextStageId()
    action()
    sc.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, sc.dagScheduler().nextStageId())
    tracked_ids = (
        stage_id
        for stage_id in stage_ids
        if sc.statusTracker().getStageInfo(stage_id).isDefined()
    )
    return sum(
        sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in tracked_ids
    )
