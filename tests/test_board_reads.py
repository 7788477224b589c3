"""Tests that a board reads billing output in one pass and matches one that computes progress first."""

import random
from dataclasses import replace
from functools import partial

import pytest
from pyspark.sql import functions as F

from lotledger.operators.slots import SlotHistory
from lotledger.sources.stored import AppendOnlyTable
from lotledger.sources.tables import CAMERA_EVENTS_SCHEMA
from lotledger.streaming.billing import BillingStream
from lotledger.streaming.boards import LiveBoardStream
from lotledger.streaming.job import run_concurrently
from tests.support import (
    T0,
    assert_same_rows,
    to_multiset,
    changes,
    make_df,
    make_raw_events,
    count_rows_read,
    to_sorted_tuples,
)


def run_billing(spark, base_dir, scenario):
    source = AppendOnlyTable(spark, f"{base_dir}/feed", CAMERA_EVENTS_SCHEMA)
    source.append(make_raw_events(spark, scenario))
    billing_job = BillingStream(spark, f"{base_dir}/results", f"{base_dir}/billing")
    billing_job.run(source.read_stream())
    return billing_job


def make_board_stream(spark, base_dir):
    sites_df = make_df(
        spark, "site_id long, floors string, per_floor int", [(1, "A", 2)]
    )
    return LiveBoardStream(
        spark, f"{base_dir}/board", f"{base_dir}/checkpoint", sites_df
    )


def test_board_reads_each_billing_message_once(spark, tmp_path):
    billing_job = run_billing(spark, tmp_path, "P@0 X@1800030 ?@1801000")
    board = make_board_stream(spark, tmp_path)
    rows_read = count_rows_read(
        spark, lambda: board.run(billing_job.feed.read_stream(spark))
    )
    assert to_sorted_tuples(board.counts.read()) == [(1, 30_002)]
    assert to_sorted_tuples(board.receipts.read(), "final_blocks") == [(3001,)]
    assert 30_002 <= rows_read < 1.3 * 30_002


def test_unlimited_and_rate_limited_boards_match_on_edge_case_batches(spark, tmp_path):
    billing_job = run_billing(spark, tmp_path, "P@0 P@5:b:A2 X@400 ?@1600")
    (output_log,) = billing_job.outputs
    messages_df = output_log.read()
    # Build synthetic duplicate, malformed and future-dated messages.
    bad_payload = F.when(F.col("seq") == 1, "{")
    malformed_df = messages_df.withColumns(
        {"payload": bad_payload, "settled_unix": F.lit(T0 + 1100).cast("long")}
    )
    future_df = messages_df.withColumn(
        "payload", F.regexp_replace("payload", ":17410", ":17411")
    )
    no_watermark_df = malformed_df.withColumn("settled_unix", F.lit(None).cast("long"))

    unlimited, rate_limited = (
        make_board_stream(spark, tmp_path / name) for name in ("whole", "capped")
    )
    feeds = {
        unlimited: billing_job.feed,
        rate_limited: replace(billing_job.feed, max_per_trigger=1000),
    }
    for batch_df in (
        messages_df,
        messages_df.union(malformed_df),
        future_df.union(no_watermark_df).coalesce(1),
    ):
        output_log.append(batch_df)
        run_concurrently(
            spark,
            *(
                partial(board.run, feed.read_stream(spark))
                for board, feed in feeds.items()
            ),
        )
        actual, expected = (
            replace(board.progress(), wall_clock=0, deliveries={}) for board in feeds
        )
        assert actual == expected
        assert_same_rows(unlimited.waiting(), rate_limited.waiting())
    assert unlimited.waiting().count() == messages_df.count()
    for table in ("receipts", "slot_map", "registry", "statistics"):
        assert_same_rows(
            getattr(unlimited, table).read(), getattr(rate_limited, table).read()
        )


@pytest.mark.parametrize("codes", ["EPTTX", "EPTT"])
def test_compacted_history_builds_same_slot_maps_without_shuffle(
    spark, sliced, capsys, codes
):
    rng, cutoff = random.Random(1), T0 + 300
    steps = [f"{rng.choice(codes)}@{rng.randrange(600)}:{n % 2}:A1" for n in range(400)]
    changes_df = changes(
        spark, " ".join(steps) + " P@1:c:A2 X@300:c:A2 P@300:d:A3 X@9:e:A4"
    )
    history = SlotHistory.of(changes_df.union(changes_df.where("seq % 5 = 0")))
    compacted = history.condensed(cutoff)
    assert compacted.changes.is_sliced
    for actual, expected in (
        (compacted, history),
        (compacted.before(cutoff), history.before(cutoff)),
    ):
        assert_same_rows(actual.slot_map(), expected.slot_map())
        actual.slot_map().explain()
    assert "Exchange" not in capsys.readouterr().out
    assert set(to_multiset(compacted.slots_concerned())) == {
        (1, f"A{n}") for n in range(1, 5)
    }
