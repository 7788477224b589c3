"""Idempotency and failure-handling tests for stored tables and the jobs that maintain them."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from lotledger import Ledger, read_table
from lotledger.jobs.event_archive import EventArchive
from lotledger.jobs.slot_map import StoredSlotMap
from lotledger.jobs.topics import quarantine_messages, rebuild_results
from lotledger.jobs.visit_table import VisitTable
from lotledger.sources import stored
from lotledger.sources.scratch import get_shared_folder
from lotledger.sources.stored import (
    DatePartitionedTable,
    KeyedTable,
    AppendOnlyTable,
    SnapshotTable,
)
from tests.support import (
    assert_same_rows,
    to_multiset,
    changes,
    collect_dicts,
    events,
    make_df,
    to_sorted_tuples,
)

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)


def test_append_is_idempotent_per_version(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path / "log"), "id long")
    assert collect_dicts(table.read()) == []
    for version in (0, 1, 1):
        table.append(spark.range(version, version + 1), version)
    assert to_sorted_tuples(table.read()) == [(0,), (1,)]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "id long")
    table.replace(spark.range(1))
    with pytest.raises(SparkRuntimeException):
        table.replace(
            spark.range(1).select(F.raise_error("lost").cast("long").alias("id"))
        )
    assert to_sorted_tuples(table.read()) == [(0,)]
    assert table.versions() == [0]


def test_writer_expires_only_its_own_old_snapshots(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path), "id long").replace(spark.range(1))
    table = SnapshotTable(spark, str(tmp_path), "id long")
    for version in range(1, 8):
        table.replace(spark.range(version, version + 1, numPartitions=1))
    assert table.versions() == [0, 3, 4, 5, 6, 7]
    assert (to_sorted_tuples(table.read()), to_sorted_tuples(table.read(before=7))) == (
        [(7,)],
        [(6,)],
    )


def test_date_partitioned_table_rewrites_only_affected_partitions(spark, tmp_path):
    schema = "key string, value long, day date"
    table = DatePartitionedTable(spark, str(tmp_path), schema, "day")
    table.replace(
        make_df(spark, schema, [("a", 1, MONDAY), ("b", 1, TUESDAY), ("c", 1, TUESDAY)])
    )
    table.add(make_df(spark, schema, [("b", 1, TUESDAY)]), ["key", "day"], version=1)
    assert to_sorted_tuples(table.read()) == [
        ("a", 1, MONDAY),
        ("b", 2, TUESDAY),
        ("c", 1, TUESDAY),
    ]
    assert table.version_folder(1).values_of("day") == [str(TUESDAY)]
    table.replace(make_df(spark, schema, [("d", 3, TUESDAY)]))
    assert to_sorted_tuples(table.read()) == [("d", 3, TUESDAY)]
    assert to_sorted_tuples(table.read([MONDAY]).select("day")) == []


def test_keyed_table_stores_and_compacts_deltas(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "_MAX_PARTS", 3)
    schema, expected = "key string, value long", {}
    table = KeyedTable(spark, str(tmp_path), schema, ["key"])
    updates = [("abcd", ""), ("a", "ab"), ("b", "c"), ("e", "a")]
    for version, (upserted_keys, replaced_keys) in enumerate(updates):
        upserts_df = make_df(spark, schema, [(key, version) for key in upserted_keys])
        table.update(
            upserts_df,
            version,
            replaced=make_df(spark, "key string", list(zip(replaced_keys))),
        )
        expected = {
            key: value for key, value in expected.items() if key not in replaced_keys
        }
        expected |= dict.fromkeys(upserted_keys, version)
        assert to_sorted_tuples(table.read()) == sorted(expected.items())
    assert to_sorted_tuples(table.read(before=2)) == [("a", 1), ("c", 0), ("d", 0)]
    assert table.version_folder(3).read_note() == {"parts": [3]}


def test_shared_folder_requires_checkpoint_dir_on_a_cluster():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=mock_context, conf={}))


def test_rebuild_results_is_idempotent(spark, odd_dir, tmp_path):
    messages_df = read_table(spark, odd_dir, "event_messages")
    first_run_rows = collect_dicts(rebuild_results(messages_df, str(tmp_path)).read())
    table = rebuild_results(messages_df, str(tmp_path))
    assert_same_rows(table.read(), first_run_rows)
    assert_same_rows(spark.read.parquet(str(tmp_path)).drop("version"), first_run_rows)
    assert table.set_aside() == [f"{tmp_path}/_superseded/version=0"]


def test_quarantine_preserves_original_messages(spark, odd_dir, tmp_path):
    messages_df = read_table(spark, odd_dir, "event_messages")
    quarantined_rows = collect_dicts(
        quarantine_messages(messages_df, str(tmp_path)).read()
    )
    assert to_multiset(quarantined_rows, *messages_df.columns) <= to_multiset(
        messages_df
    )
    assert len({row["verdict"] for row in quarantined_rows} - {"ok"}) == 7


def test_event_archive_merge_is_idempotent(spark, tmp_path):
    archive = EventArchive(spark, str(tmp_path))
    archive.merge(events(spark, "E@0 E@0+5 P@90000"), from_topic=False)
    for _ in range(2):
        archive.merge(events(spark, "P@90000+30 X@90100"), from_topic=True)
        arrival_spans = [
            (
                row["status_code"],
                (row["last_received_at"] - row["first_received_at"]).seconds,
            )
            for row in sorted(
                collect_dicts(archive.read()), key=lambda row: row["origin"]
            )
        ]
        assert arrival_spans == [("ENTERING", 5), ("PARKED", 30), ("EXITING", 0)]


def test_late_message_does_not_reoccupy_vacated_slot(spark, tmp_path):
    slot_map = StoredSlotMap(spark, str(tmp_path))
    slot_map.merge(
        changes(spark, "X@100:a:A1 P@100:b:A2 P@100:c:A3 P@100:d:A4"), load_no=0
    )
    changes_df = changes(spark, "T@100:e:A2 T@50:a:A1 X@200:c:A3 T@50:d:A4 E@0:f:A5")
    expected_changes = [
        ("A2", "updated"),
        ("A3", "deleted"),
        ("A4", "unchanged"),
        ("A5", "inserted"),
    ]
    assert (
        to_sorted_tuples(
            slot_map.merge(changes_df, load_no=1), "location", "change_kind"
        )
        == expected_changes
    )
    assert set(
        to_sorted_tuples(slot_map.merge(changes_df, load_no=1), "change_kind")
    ) == {("unchanged",)}
    assert to_sorted_tuples(slot_map.read(), "license_plate") == [
        ("d",),
        ("e",),
        ("f",),
    ]


def test_late_events_split_extend_and_replace_visits(spark, tmp_path):
    initial_script = (
        "E@0:split P@10:split P@900:split X@1000:split P@50:head X@60:head P@0:open"
    )
    initial_script += " P@0:kept X@5:kept E@5:kept X@70:orphan"
    late_script = (
        "X@500+90000:split E@-10+90000:head X@90000:open X@90000:kept E@60+90000:orphan"
    )
    history_df = events(spark, f"{initial_script} {late_script}")
    table = VisitTable(spark, str(tmp_path))

    change_report = to_sorted_tuples(
        table.load_day(history_df, date(2025, 3, 5)), "license_plate", "change_kind"
    )
    assert change_report == [
        ("head", "deleted"),
        ("head", "inserted"),
        ("kept", "unchanged"),
        ("kept", "updated"),
        ("open", "updated"),
        ("orphan", "inserted"),
        ("split", "inserted"),
        ("split", "updated"),
    ]
    rerun_report_df = table.load_day(history_df, date(2025, 3, 5))
    assert set(to_sorted_tuples(rerun_report_df, "change_kind")) == {("unchanged",)}
    assert_same_rows(table.read(), Ledger.of(history_df).visits())
