"""Test cross-row operators on boundary conditions and on a single high-volume slot."""

from pyspark.sql import functions as F

from lotledger import Ledger
from lotledger.operators import revenue, usage
from tests.support import T0, events, make_df, to_sorted_tuples


def spells(spark, script):
    return Ledger.of(events(spark, script)).spells()


def test_adjacent_and_zero_length_spells_do_not_conflict(spark):
    spells_df = spells(spark, "P@0:a X@100:a P@100:b P@150:c X@150:c P@160:d X@170:d")
    conflicts_df = usage.find_slot_conflicts(spells_df, as_of=T0 + 165)
    assert to_sorted_tuples(
        conflicts_df, "first_plate", "second_plate", "overlap_seconds"
    ) == [("b", "d", 5)]


def test_conflict_detection_avoids_all_pairs_join_on_hot_slot(spark):
    num_spells = 200_000
    spells_df = spark.range(num_spells).selectExpr(
        "id AS spell_seq",
        "1L AS site_id",
        "'A1' AS location",
        "string(id) AS license_plate",
        "id * 10 AS start_unix",
        "id * 10 + 13 AS end_unix",
    )
    conflicts_df = usage.find_slot_conflicts(spells_df, as_of=T0)
    counts_df = conflicts_df.groupBy(
        F.col("second_seq") - F.col("first_seq"), "overlap_seconds"
    ).count()
    assert to_sorted_tuples(counts_df) == [(1, 3, num_spells - 1)]


def test_hourly_peak_excludes_vehicles_exiting_at_start_of_hour(spark):
    spells_df = spells(
        spark, "P@1800:a X@10800:a P@7200:b X@10800:b P@10800:c X@10801:c"
    )
    hourly_rows = to_sorted_tuples(
        usage.compute_hourly_occupancy(spells_df, T0),
        "hour_unix",
        "parked_seconds",
        "peak_parked",
    )
    assert [row[1:] for row in hourly_rows] == [(1800, 1), (3600, 1), (7200, 2), (1, 1)]


def test_rolling_week_total_excludes_bill_exactly_one_week_old(spark):
    script = "P@0 X@1 P@604799 X@604800 P@604800 X@604801"
    statements_df = revenue.build_plate_statements(
        Ledger.of(events(spark, script)).exit_bills()
    )
    expected = [(1, 10_000, 10_000), (2, 20_000, 20_000), (3, 30_000, 20_000)]
    assert (
        to_sorted_tuples(statements_df, "bill_no", "running_total", "week_total")
        == expected
    )
