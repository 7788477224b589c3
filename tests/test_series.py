"""Tests that billing numbers and emits ticks without shuffling them and boards avoid a full sort."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lotledger.functions.payloads import to_flat_json_object, to_json_object
from lotledger.operators import series
from lotledger.operators.results import encode_results
from lotledger.sources.feeds import FolderFeed
from lotledger.sources.stored import AppendOnlyTable
from lotledger.sources.tables import CAMERA_EVENTS_SCHEMA
from lotledger.streaming.billing import BillingStream
from lotledger.streaming.playback import replay_archive
from lotledger.streaming.progress import DeliveryPolicy, Progress
from tests.support import (
    T0,
    assert_same_rows,
    to_multiset,
    make_df,
    make_raw_events,
    to_sorted_tuples,
)

SERIES_SCHEMA = "key long, seq long, event_unix long, last_unix long"
STARTS_SCHEMA = "key long, number long"


def unroll_series(spark, rows, period, start_offsets=()):
    series_df = make_df(spark, SERIES_SCHEMA, rows)
    start_offsets = make_df(spark, STARTS_SCHEMA, start_offsets)
    return series.explode_numbered_series(
        series_df, period, ["key"], ["seq"], start_offsets, "number"
    )


@pytest.mark.parametrize("period", [60, 7])
def test_series_numbering_matches_sorted_row_order(spark, period):
    rng = random.Random(period)
    rows = []
    start_offsets = {1: 1000, 9: 5}
    for seq in range(150):
        first_unix = period * rng.randrange(-200, 200) + rng.randrange(3)
        last_unix = first_unix + rng.choice([-1, 0, rng.randrange(400 * period)])
        rows.append((rng.choice([1, 2, None]), seq, first_unix, last_unix))
    exploded_rows = [
        (t, seq, key) for key, seq, t0, t1 in rows for t in range(t0, t1 + 1, period)
    ]
    expected = Counter()
    next_offsets = Counter(start_offsets)
    for event_unix, seq, key in sorted(exploded_rows):
        expected[key, seq, event_unix, next_offsets[key]] += 1
        next_offsets[key] += 1
    assert (
        to_multiset(unroll_series(spark, rows, period, start_offsets.items()))
        == expected
    )


def test_long_series_is_split_across_tasks_by_row_count(spark, monkeypatch):
    monkeypatch.setattr(series, "_ROWS_PER_TASK", 2500)
    exploded_df = unroll_series(spark, [(1, 1, 0, 99_999)], 1)
    partition_stats_df = exploded_df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max("number")
    )
    _, row_counts, max_offsets = zip(*to_sorted_tuples(partition_stats_df), strict=True)
    assert (sum(row_counts), max(max_offsets)) == (100_000, 99_999)
    assert max(row_counts) < 5000


def test_billing_offsets_match_per_message_numbering(spark, locations, tmp_path):
    script = "P@0 P@0:b P@30:c:A1:2 P@60:d P@120:e P@600 M@9000:b X@9000:d P@16020:a:B1:2 X@30000:c"
    job = BillingStream(spark, *locations)
    reference_feed = FolderFeed(str(tmp_path / "plain"))
    results_df = replay_archive(job, make_raw_events(spark, script))
    reference_feed.write(encode_results(results_df).withColumn("received_at", F.now()))
    actual, expected = (
        feed.read(spark).drop("received_at", "topic")
        for feed in (job.feed, reference_feed)
    )
    assert actual.count() == 10 + 500 + 149 + 499 + 148 + 498
    assert_same_rows(actual, expected)


def test_billing_explodes_ticks_after_last_shuffle(
    spark, locations, tmp_path, monkeypatch, capsys
):
    feed = AppendOnlyTable(spark, str(tmp_path / "feed"), CAMERA_EVENTS_SCHEMA)
    original_append = AppendOnlyTable.append
    feed.append(make_raw_events(spark, "P@0 X@60030"))

    def explain_and_append(table, df, *args, **kwargs):
        df.explain()
        original_append(table, df, *args, **kwargs)

    monkeypatch.setattr(AppendOnlyTable, "append", explain_and_append)
    BillingStream(spark, *locations).finish(feed.read_stream())
    last_stage = capsys.readouterr().out.partition("Exchange hashpartitioning")[0]
    assert "Generate explode(sequence(" in last_stage


def test_progress_aggregates_batch_before_sorting(spark, monkeypatch, capsys):
    batch_df = make_raw_events(spark, "P@9 P@9 P@0")
    original_collect = type(batch_df).collect

    def explain_and_collect(df):
        df.explain()
        return original_collect(df)

    monkeypatch.setattr(type(batch_df), "collect", explain_and_collect)
    assert Progress().after(batch_df, 600, DeliveryPolicy(), False).horizon == (
        (T0 + 9) * 10**6,
        2,
    )
    assert "HashAggregate" in capsys.readouterr().out.rpartition("Sort ")[2]


def test_encoding_fast_path_matches_and_bypasses_to_json(spark, monkeypatch):
    # These values are synthetic, and many are deliberate edge cases.
    strings = [None, "", "47K-30816", "Đ", "a\n", "🚗", *map(chr, range(128))]
    doubles = [None, 0.0, -0.0, 1 / 60, 1e7, 2e23, 1e-4, float("nan"), float("-inf")]
    rows = [(text, 0.5, 7, 7, "b") for text in strings] + [
        ("a", 0.5, 7, 7, text) for text in strings
    ]
    rows += [("a", number, -(2**31), 2**63 - 1, "b") for number in doubles]
    schema = "a string, b double, c int, d long, e string"
    df = make_df(spark, schema, [*rows, ("a", 0.5, None, None, "b")])
    for input_df in (df, df.select("b", "c"), df.withColumn("d", F.array("d"))):
        expected = input_df.select(to_json_object(*input_df.columns))
        assert_same_rows(
            input_df.select(to_flat_json_object(input_df.schema)), expected
        )

    monkeypatch.setattr(F, "to_json", lambda *_: F.lit(""))
    fast_path_df = make_df(spark, schema, [("x", 0.5, 7, -7, "")]).select(
        to_flat_json_object(df.schema)
    )
    assert to_sorted_tuples(fast_path_df) == [
        ('{"a":"x","b":0.5,"c":7,"d":-7,"e":""}',)
    ]
