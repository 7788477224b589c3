"""Tests for physical plan structure, which determines query cost on large tables."""

import re

import pytest
from pyspark.sql import functions as F

from lotledger import read_table
from lotledger.operators.events import usable_events
from lotledger.plans import audits, billing, boards, feeds, inputs, reports
from lotledger.session import temporary_settings

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
MAX_JIT_METHOD_BYTES = 8000


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    "query",
    [
        billing.billing_changelog,
        billing.parked_spells,
        billing.visits,
        billing.vehicle_state,
        boards.slot_occupancy,
        boards.exit_receipts,
    ],
)
def test_core_queries_use_one_shuffle_sort_and_scan(spark, small_dir, explain, query):
    plan = explain(query(spark, small_dir))
    assert (plan.count("Exchange "), plan.count("- Sort "), plan.count("FileScan")) == (
        1,
        1,
        1,
    )


@pytest.mark.parametrize(
    ("query", "scans"), [(billing.exit_bills, 2), (audits.late_event_corrections, 3)]
)
def test_slicing_adds_one_scan(
    spark, medium_dir, sliced, explain, monkeypatch, query, scans
):
    events_df = read_table(spark, medium_dir, "camera_events")
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    skewed_plate = F.when(F.col("seq") % 3 == 0, "NOREAD").otherwise(
        F.col("license_plate")
    )
    instrumented_df = events_df.withColumn("license_plate", skewed_plate).mapInArrow(
        count_rows, events_df.schema
    )
    monkeypatch.setattr(inputs, "read_table", lambda *_: instrumented_df)
    result_df = query(spark, medium_dir)
    result_df.write.format("noop").mode("overwrite").save()
    assert "_slice" in explain(result_df)
    assert rows_scanned.value == scans * events_df.count()


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir, explain):
    plan = explain(billing.exit_bills(spark, small_dir), "formatted")
    assert "IsNotNull(license_plate)" in re.search(r"PushedFilters: .*", plan)[0]
    assert "received_at" not in re.search(r"ReadSchema: .*", plan)[0]
    assert "payload" not in explain(feeds.consumer_lag(spark, small_dir), "formatted")


def test_payload_is_parsed_once(spark, small_dir, explain):
    events_df = usable_events(read_table(spark, small_dir, "event_messages"))
    assert explain(events_df).count("from_json") == 1


def test_decoding_codegen_stays_under_jit_limit(spark, small_dir, capsys):
    usable_events(read_table(spark, small_dir, "event_messages")).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000


def test_top_n_limit_is_applied_before_shuffle(spark, small_dir, explain):
    for query in (feeds.topic_first_messages, reports.top_paying_plates):
        assert re.search(
            r"WindowGroupLimit .*Partial", explain(query(spark, small_dir))
        )


@pytest.mark.parametrize("query", [billing.billing_changelog, boards.exit_receipts])
def test_sliced_plans_shuffle_by_slice_and_stay_under_jit_limit(
    spark, medium_dir, sliced, explain, query
):
    cluster_conf = {"spark.sql.shuffle.partitions": "500"}
    with temporary_settings(spark, cluster_conf):
        result_df = query(spark, medium_dir)
    with temporary_settings(
        spark, cluster_conf | {"spark.sql.adaptive.enabled": "false"}
    ):
        (shuffle,) = re.findall(r"Exchange hashpartitioning\(.*", explain(result_df))
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", explain(result_df, "codegen")
        )
    assert "_slice" in shuffle
    assert max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES * 0.75
