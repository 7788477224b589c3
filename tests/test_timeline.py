"""Test that slicing splits hot keys across partitions without changing results."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from lotledger.operators.components import connected_components
from lotledger.operators.relational import (
    explode_range,
    get_latest_per_key,
    salted_join,
    get_top_n_per_key,
)
from lotledger.operators.timeline import (
    RunningMax,
    NearestNonNull,
    Timeline,
    RunningSum,
)
from lotledger.session import temporary_settings
from tests.support import to_multiset, collect_dicts, make_df, to_sorted_tuples

SCHEMA = "key string, at long, seq long, value long"
ORDER_COLUMNS = ["at", "seq"]


def generate_timeline_rows(seed, num_rows=400):
    rng = random.Random(seed)
    keys = ["busy"] * 6 + ["also busy"] * 3 + ["a", "b", None]
    values = [None] * 60 + [*range(-3, 4)]
    return [
        (rng.choice(keys), rng.randrange(20), seq, rng.choice(values))
        for seq in range(num_rows)
    ]


def expected_window_aggregates(rows, get_window_frame):
    sorted_rows = sorted(rows, key=lambda row: (str(row[0]), row[1], row[2]))
    for _, group in groupby(sorted_rows, key=lambda row: row[0]):
        group = list(group)
        for index, row in enumerate(group):
            values = [
                frame_row[3]
                for frame_row in get_window_frame(group, index)
                if frame_row[3] is not None
            ]
            yield row[2], values[-1] if values else None, sum(values), max(
                values, default=None
            )


@pytest.mark.parametrize(
    ("scan", "stretch"),
    [
        (Timeline.before, lambda rows, index: rows[:index]),
        (Timeline.through, lambda rows, index: rows[: index + 1]),
        (Timeline.after, lambda rows, index: rows[:index:-1]),
    ],
)
def test_window_aggregates_span_slices(spark, sliced, scan, stretch):
    rows = generate_timeline_rows(seed=1)
    value = F.col("value")
    timeline = Timeline.of(make_df(spark, SCHEMA, rows), ["key"], ORDER_COLUMNS)
    assert timeline.needs_summaries
    aggregated = scan(
        timeline,
        near=NearestNonNull(value),
        total=RunningSum(value),
        most=RunningMax(value),
    )
    actual = to_sorted_tuples(aggregated.rows, "seq", "near", "total", "most")
    assert actual == sorted(expected_window_aggregates(rows, stretch))


def test_next_and_last_rows_do_not_depend_on_slices(spark, sliced):
    df = make_df(spark, SCHEMA, generate_timeline_rows(seed=5))
    unsliced_timeline = Timeline(df, ["key"], ORDER_COLUMNS)
    sliced_timeline = Timeline.of(df, ["key"], ORDER_COLUMNS)
    lead_results = [
        to_multiset(timeline.ahead(next=F.col("seq")).rows, "seq", "next")
        for timeline in (unsliced_timeline, sliced_timeline)
    ]
    assert lead_results[0] == lead_results[1]
    for timeline in (unsliced_timeline, sliced_timeline):
        assert to_multiset(timeline.last_rows(*df.columns)) == to_multiset(
            get_latest_per_key(df, ["key"], ORDER_COLUMNS)
        )


def test_frequent_resets_skip_slice_summaries(spark, sliced):
    df = make_df(spark, SCHEMA, generate_timeline_rows(seed=2))
    is_reset = F.col("seq") % 3 == 0
    last_since_reset = NearestNonNull(F.when(is_reset, -100).otherwise(F.col("value")))
    sliced_timeline = Timeline.of(df, ["key"], ORDER_COLUMNS, is_reset)
    assert sliced_timeline.is_sliced and not sliced_timeline.needs_summaries

    def collect_forward_filled(timeline):
        return to_multiset(
            timeline.through(near=last_since_reset).rows.fillna(-100), "seq", "near"
        )

    assert collect_forward_filled(sliced_timeline) == collect_forward_filled(
        Timeline(df, ["key"], ORDER_COLUMNS)
    )


def test_rare_resets_fall_back_to_slice_summaries(spark, sliced):
    df = make_df(spark, SCHEMA, generate_timeline_rows(seed=3))
    assert Timeline.of(
        df, ["key"], ORDER_COLUMNS, resets=F.col("seq") == 7
    ).needs_summaries


def make_skewed_df(spark, time_col):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 5000)
    return spark.range(600_000).select(
        key.alias("key"), time_col.alias("at"), F.col("id").alias("seq")
    )


@pytest.mark.parametrize("at", ["id div 100", "0"], ids=["over time", "in one second"])
def test_hot_key_is_split_across_slices(spark, at):
    timeline = Timeline.of(make_skewed_df(spark, F.expr(at)), ["key"], ORDER_COLUMNS)
    (max_slice_size,) = (
        timeline.rows.groupBy("key", "_slice").count().agg(F.max("count")).first()
    )
    assert max_slice_size < 600_000 / 16


def test_evenly_distributed_keys_are_not_sliced(spark):
    df = make_skewed_df(spark, F.col("id")).where("key >= 0")
    assert not Timeline.of(df, ["key"], ORDER_COLUMNS).is_sliced


def test_hot_key_duplicates_are_removed_before_windowing(spark):
    df = make_skewed_df(spark, F.lit(0)).withColumn(
        "seq", F.expr("if(key < 0, 0, seq)")
    )
    assert (
        Timeline.of(df, ["key"], ORDER_COLUMNS, has_copies=True).rows.count() == 400_001
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_regular_join_and_distributes_hot_key(spark, how):
    skewed_df = make_skewed_df(spark, F.col("id"))
    lookup_df = spark.range(-2, 8000).selectExpr("floor(id / 2) AS key", "id AS entry")
    no_broadcast_or_aqe = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with temporary_settings(spark, no_broadcast_or_aqe):
        joined_df = salted_join(skewed_df, lookup_df, ["key"], how)
        partition_sizes = [
            size
            for _, size in to_sorted_tuples(
                joined_df.groupBy(F.spark_partition_id()).count()
            )
        ]
    checksum = F.sum(F.hash("key", "seq", "entry"))
    assert (
        joined_df.agg(checksum).first()
        == skewed_df.join(lookup_df, "key", how).agg(checksum).first()
    )
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_latest_and_top_n_per_key(spark):
    rows = [("a", 1, 2, 20), ("a", 1, 3, None), ("a", 0, 9, 5), ("b", 0, 1, 7)]
    df = make_df(spark, SCHEMA, rows)
    latest_df = get_latest_per_key(df, ["key"], ORDER_COLUMNS, seen=F.count("*"))
    assert to_sorted_tuples(latest_df) == [("a", 1, 3, None, 3), ("b", 0, 1, 7, 1)]
    assert to_sorted_tuples(
        get_top_n_per_key(df, ["key"], ORDER_COLUMNS, 2, "rank"), "seq", "rank"
    ) == [(1, 1), (2, 2), (9, 1)]


def test_explode_range_emits_full_inclusive_range(spark):
    ranges = [(5, 4), (7, 7), (0, 1023), (0, 1024), (-3, 5000), (1, None)]
    exploded_df = explode_range(
        make_df(spark, "a long, b long", ranges), "n", F.col("a"), F.col("b")
    )
    assert to_sorted_tuples(exploded_df) == sorted(
        (a, b, n) for a, b in ranges[:-1] for n in range(a, b + 1)
    )


def test_connected_components_of_path_cycle_and_star_graphs(spark):
    path_nodes = random.Random(4).sample(range(100), 100)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        (200, 201),
        (201, 202),
        (202, 200),
        (201, 200),
        (400, 400),
    ]
    edges += [(350, leaf) for leaf in range(300, 350)]
    actual = to_sorted_tuples(
        connected_components(make_df(spark, "a long, b long", edges))
    )
    nodes = [*range(100), 200, 201, 202, *range(300, 351)]
    assert actual == [(node, node // 100 * 100) for node in nodes]
    assert (
        collect_dicts(connected_components(make_df(spark, "a long, b long", []))) == []
    )
