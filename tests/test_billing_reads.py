"""Tests that billing limits scans of its input events and never rereads its output messages."""

from pyspark.sql import functions as F

from lotledger.operators.events import valid_events
from lotledger.operators.ledger import Ledger
from lotledger.sources.stored import AppendOnlyTable
from lotledger.sources.tables import CAMERA_EVENTS_SCHEMA
from lotledger.streaming.billing import BillingStream
from lotledger.streaming.system import EventsToBoardPipeline
from tests.support import (
    T0,
    assert_same_rows,
    make_df,
    make_raw_events,
    count_rows_read,
    to_sorted_tuples,
)


def test_billing_does_not_reread_its_output(spark, locations, tmp_path):
    source = AppendOnlyTable(spark, f"{tmp_path}/feed", CAMERA_EVENTS_SCHEMA)
    job = BillingStream(spark, *locations)
    source.append(
        make_raw_events(
            spark, " ".join(f"P@0:{plate}" for plate in range(99)) + " ?@6601"
        )
    )
    rows_read = count_rows_read(spark, lambda: job.run(source.read_stream()))
    assert job.feed.read(spark).count() == 99 * 101
    assert 100 <= rows_read < 500


def test_offsets_stay_contiguous_with_empty_batches_null_keys_and_duplicates(
    spark, locations, tmp_path
):
    source = AppendOnlyTable(spark, f"{tmp_path}/feed", CAMERA_EVENTS_SCHEMA)
    job = BillingStream(spark, *locations)
    raw_df = make_raw_events(
        spark, "P@0 P@0:b:A2:2 X@90:b:A2:2 P@5: P@9:none ?@800 M@900 X@1000 P@1000:c"
    )
    raw_df = raw_df.withColumn(
        "license_plate", F.nullif("license_plate", F.lit("none"))
    )
    raw_df = raw_df.union(raw_df)
    source.append(raw_df.where("seq <= 6"))
    job.run(source.read_stream())
    job.run(source.read_stream())
    source.append(raw_df.where("seq > 6"))
    job.finish(source.read_stream())

    assert_same_rows(
        job.result(), Ledger.of(valid_events(raw_df)).full_changelog(T0 + 1000)
    )
    by_partition = job.feed.read(spark).groupBy("site_id", "partition_no")
    offsets_df = job.outputs[0].summary(
        "site_id long, partition_no int, next_offset long"
    )
    for end_offset in (
        F.count("*"),
        F.count_distinct("offset_no"),
        F.max("offset_no") + 1,
    ):
        assert_same_rows(offsets_df, by_partition.agg(end_offset))


def test_pipeline_totals_are_not_recomputed(spark, locations, tmp_path):
    sites_df = make_df(
        spark, "site_id long, floors string, per_floor int", [(1, "A", 2)]
    )
    source = AppendOnlyTable(spark, f"{tmp_path}/feed", CAMERA_EVENTS_SCHEMA)
    source.append(make_raw_events(spark, "P@0 ?@70:b"))
    pipeline = EventsToBoardPipeline(spark, *locations, sites_df)
    pipeline.finish(source.read_stream())
    assert count_rows_read(spark, pipeline.result().collect) == 1
    assert to_sorted_tuples(pipeline.result()) == [(1, 2, 1, 1, 10_000, 10_000, 2)]
    assert to_sorted_tuples(pipeline.board.statistics_at(T0 + 601), "live_revenue") == [
        (20_000,)
    ]
