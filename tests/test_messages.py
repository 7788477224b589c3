"""Tests for strict message decoding, lossless encoding, and the folder and Kafka feeds."""

import json
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lotledger import read_table
from lotledger.operators import events, results
from lotledger.plans import billing, feeds
from lotledger.session import temporary_settings
from lotledger.sources import jsonl
from lotledger.sources.feeds import FolderFeed, KafkaFeed, open_feed
from tests.support import (
    T0,
    assert_same_rows,
    collect_dicts,
    make_df,
    to_utc_datetime,
    make_raw_events,
    to_sorted_tuples,
)


def make_payload_df(spark, payloads):
    rows = [
        (seq, 1, to_utc_datetime(T0), payload) for seq, payload in enumerate(payloads)
    ]
    return make_df(
        spark, "seq long, site_id long, received_at timestamp, payload string", rows
    )


def test_decoding_requires_a_single_valid_json_object(spark):
    # The invalid payloads are intentionally malformed.
    valid = '{"location": "A1"}'
    invalid = [
        None,
        "",
        "null",
        "17",
        "[]",
        f"[{valid}]",
        f"{valid} x",
        f"{valid},{valid}",
    ]
    invalid += [
        f"{valid}]",
        valid[:-1],
        valid.replace('"', "'"),
        '{"location": "A1", "x": NaN}',
    ]
    decoded_df = events.decode_events(
        make_payload_df(spark, [f" {valid}\n", "{}", *invalid])
    )
    actual = [
        row[1:]
        for row in to_sorted_tuples(decoded_df, "seq", "is_json_object", "location")
    ]
    assert actual == [(True, "A1"), (True, None), *[(False, None)] * len(invalid)]


def test_type_mismatch_nulls_only_the_affected_field(spark):
    values = [
        "17",
        '"17"',
        "17.0",
        "1e3",
        "9223372036854775808",
        "true",
        '{"location": "B1"}',
    ]
    payloads = [f'{{"timestamp_unix": {value}, "location": 12}}' for value in values]
    decoded_df = events.decode_events(make_payload_df(spark, payloads))
    fields = [
        row[1:]
        for row in to_sorted_tuples(decoded_df, "seq", "timestamp_unix", "location")
    ]
    assert fields == [(17, "12"), *[(None, "12")] * 6]


def test_numeric_literal_in_string_field_is_preserved(spark):
    numbers = ["1.50", "1e3", "-1E+999", "1e-999", "-0", "0", "12345678901234567890.5"]
    expected = {number: number for number in numbers}
    expected |= {
        '"1.50"': "1.50",
        r'"\"Infinity\""': '"Infinity"',
        "[1.5,true]": "[1.5,true]",
    }
    # These synthetic fields must not be mistaken for the top-level `location` field.
    lookalike_json = json.dumps(
        {"x": {"location": 1.5}, "y": '"location": 7, \\' * 5000, "z": False}
    )
    messages_df = make_payload_df(
        spark, [f'{lookalike_json[:-1]}, "location" : {value} }}' for value in expected]
    )
    for decode in (events.decode_events, results.decode_results):
        assert to_sorted_tuples(decode(messages_df), "seq", "location") == list(
            enumerate(expected.values())
        )


def test_preserving_numeric_literal_does_not_affect_other_fields(spark):
    payload = r'{"location":1.50,"status_code":{"location":2.5},"timestamp":"\"1","timestamp_unix":7}'
    decoded_df = events.decode_events(make_payload_df(spark, [payload]))
    assert to_sorted_tuples(decoded_df, *events.RAW_COLUMNS[2:]) == [
        ('"1', 7, None, "1.50", '{"location":2.5}')
    ]


def test_decode_results_applies_defaults(spark):
    payload = '{"action": null, "parked_blocks": 2147483648, "parked_duration_minutes": 1e999}'
    (decoded_row,) = to_sorted_tuples(
        results.decode_results(make_payload_df(spark, [payload, "[]"]))
    )
    assert decoded_row[3:] == ("", None, "", "", "", "", 0.0, 0, 0, "vehicle_event")


def test_normalize_results_adds_missing_columns_and_casts_types(spark):
    schema = "seq long, site_id long, location string, total_cost string, parked_blocks string"
    normalized_df = results.normalize_results(
        make_df(spark, schema, [(1, 2, "nan", "20000", "two")])
    )
    assert to_sorted_tuples(normalized_df) == [
        (1, 2, None, 0, "", "", "", "", 0.0, 0, 20_000, "")
    ]


def test_published_events_decode_to_the_same_values(spark, odd_dir):
    archive_df = read_table(spark, odd_dir, "camera_events").select(*events.RAW_COLUMNS)
    published_df = feeds.publish_event_messages(spark, odd_dir)
    assert_same_rows(
        events.decode_events(published_df).select(*events.RAW_COLUMNS), archive_df
    )
    for message in collect_dicts(published_df):
        fields = json.loads(message["payload"])
        assert list(fields) == ["timestamp", *events.RAW_COLUMNS[3:]]
        assert message["message_key"] == (fields["license_plate"] or None)
        assert "\n" not in message["payload"] and "\\u" not in message["payload"]


@pytest.mark.parametrize("is_sliced", [False, True])
def test_published_messages_get_stable_partitions_and_offsets(
    request, spark, odd_dir, is_sliced
):
    if is_sliced:
        request.getfixturevalue("sliced")
    messages = collect_dicts(
        feeds.partitioned_feed_job(spark, odd_dir).sort("received_at", "seq")
    )
    archive_df = read_table(spark, odd_dir, "camera_events")
    assert to_sorted_tuples(messages, *archive_df.columns[:3]) == to_sorted_tuples(
        archive_df, *archive_df.columns[:3]
    )
    assert set(to_sorted_tuples(messages, "topic", "partition_no")) == {
        ("raw-events", n) for n in range(3)
    }
    partition_by_key, next_offsets = {}, Counter()
    for message in messages:
        partition = message["partition_no"]
        key = message["message_key"]
        assert key is None or partition_by_key.setdefault(key, partition) == partition
        assert message["offset_no"] == next_offsets[message["site_id"], partition]
        next_offsets[message["site_id"], partition] += 1


def test_multi_site_plate_events_are_sent_in_order_by_one_task(spark):
    events_df = make_raw_events(
        spark, " ".join(f"P@{100 - second}" for second in range(20))
    )
    messages_df = events.encode_events(events_df.withColumn("site_id", F.col("seq")))
    records_df = KafkaFeed("a:9092", "raw-events").to_records(messages_df)
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        records = collect_dicts(records_df.withColumn("task", F.spark_partition_id()))
    assert len({record["task"] for record in records}) == 1
    event_times = [json.loads(record["value"])["timestamp_unix"] for record in records]
    assert event_times == sorted(event_times)


def test_forged_end_of_payload_sentinel_is_rejected(spark):
    # This synthetic payload is intentionally malformed.
    forged_payload = '{"location":"A1"},{"_end_of_payload":true}]} junk'
    decoded_df = events.decode_events(
        make_df(spark, "payload string", [(forged_payload,)])
    )
    assert to_sorted_tuples(decoded_df, "is_json_object", "location") == [(False, None)]


def test_encoded_results_decode_to_the_changelog(spark, odd_dir):
    messages_df = feeds.encode_result_messages(spark, odd_dir)
    decoded_df = results.decode_changelog(
        messages_df.withColumn("received_at", F.current_timestamp())
    )
    assert_same_rows(decoded_df, billing.billing_changelog(spark, odd_dir))
    for message in collect_dicts(messages_df):
        fields = json.loads(message["payload"])
        assert list(fields) == list(results.WIRE_FIELDS)
        assert fields["license_plate"] == message["message_key"]
        assert fields["timestamp"] == message["timestamp_iso"]


def test_json_lines_are_unescaped_utf8(spark, tmp_path):
    output_dir = str(tmp_path / "lines")
    jsonl.write_events(make_raw_events(spark, "P@0:Đ😀"), output_dir)
    assert '"Đ😀"' in "".join(
        file.read_text("utf-8") for file in Path(output_dir).glob("*.json")
    )
    assert to_sorted_tuples(jsonl.read_events(spark, output_dir)) == [
        (1, 1, None, T0, "Đ😀", "A1", "PARKED")
    ]


def test_open_feed_parses_and_validates_uris():
    assert open_feed("hdfs:///raw", 5) == FolderFeed("hdfs:///raw", 5)
    kafka_feed = open_feed("kafka://a:9092,b:9092/raw-events?site_id=7&start=latest")
    assert kafka_feed == KafkaFeed(
        "a:9092,b:9092", "raw-events", site_id=7, start="latest"
    )
    for invalid_uri in ("kafka://a:9092", "kafka://a:9092/raw-events?site=7"):
        with pytest.raises(ValueError):
            open_feed(invalid_uri)


def test_kafka_reads_from_earliest_offset_and_tolerates_data_loss(spark):
    kafka_feed = open_feed("kafka://a:9092/raw-events", max_per_trigger=1000)
    expected_options = {
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "1000",
    }
    assert expected_options.items() <= kafka_feed.reader_options(spark).items()
    assert {
        "topic": "raw-events",
        "kafka.acks": "all",
    }.items() <= kafka_feed.writer_options().items()


def test_messages_round_trip_through_kafka_records(spark):
    kafka_feed = KafkaFeed("a:9092", "raw-events", site_id=7)
    messages_df = events.encode_events(make_raw_events(spark, "X@9:Đ P@5:Đ E@0:Đ"))
    records_df = kafka_feed.to_records(messages_df).selectExpr(
        "*",
        "'raw-events' AS topic",
        "2 AS partition",
        "5L AS offset",
        "now() AS timestamp",
    )
    received = collect_dicts(kafka_feed.from_records(records_df))
    columns = ("seq", "site_id", "message_key", "payload")
    assert to_sorted_tuples(received, *columns) == to_sorted_tuples(
        messages_df, *columns
    )
    assert [row["seq"] for row in received] == [3, 2, 1]

    headerless_df = kafka_feed.from_records(
        records_df.withColumn("headers", F.slice("headers", 1, 0))
    )
    assert set(to_sorted_tuples(headerless_df, "seq", "site_id")) == {
        (5 * 2**16 + 2, 7)
    }


def test_decoding_fast_path_matches_and_bypasses_from_json(spark, monkeypatch):
    # These payloads are synthetic, and many are intentionally malformed.
    sample_by_type = {"string": '"a"', "long": "7", "int": "7", "double": "0.5"}
    base_fields = {
        name: sample_by_type[data_type]
        for name, data_type in results.WIRE_FIELDS.items()
    }
    values = [
        '""',
        '" a:b} "',
        '"a,b"',
        r'"a\"b"',
        r'"A"',
        '"Đ"',
        '"a\tb"',
        '"1.50"',
        '"0"',
    ]
    values += [
        "0",
        "-0",
        "-0.0",
        "007",
        "-12",
        "1.",
        "1.0E7",
        "0.016666666666666666",
        "null",
        "",
    ]
    values += [
        "999999999",
        "2147483648",
        "9" * 18,
        "9" * 19,
        f"{'9' * 18}.{'9' * 20}",
        "+1",
    ]
    payloads = [
        "{"
        + comma.join(
            f'"{k}"{colon}{v}' for k, v in (base_fields | {name: value}).items()
        )
        + suffix
        for name in base_fields
        for value in values
        for comma, colon, suffix in (
            (",", ":", "}"),
            (", ", ": ", "}"),
            (",", ":", "}}"),
        )
    ]
    # Leading whitespace forces a fallback to the JSON parser.
    fallback_df = results.decode_results(
        make_payload_df(spark, [f" {payload}" for payload in payloads])
    )
    fast_path_df = results.decode_results(make_payload_df(spark, payloads))
    assert repr(to_sorted_tuples(fast_path_df)) == repr(to_sorted_tuples(fallback_df))

    original_from_json = F.from_json
    monkeypatch.setattr(
        F, "from_json", lambda _, *args: original_from_json(F.lit(""), *args)
    )
    assert to_sorted_tuples(
        results.decode_results(make_payload_df(spark, payloads[:3])), "seq"
    ) == [(0,), (1,)]
