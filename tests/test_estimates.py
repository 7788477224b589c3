"""Tests that validate sketches against exact results and models against holdout data."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotledger import read_table
from lotledger.models import arrivals, segments, stay_length
from lotledger.operators import sketches
from lotledger.plans import billing, estimates, inputs, inputs_sql
from lotledger.sources.scratch import materialize
from tests.support import T0, collect_dicts, query_duckdb, make_df, to_utc_datetime

THREE_DAYS = 3 * 86_400


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def get_time_range(data_dir):
    query = f"SELECT min({inputs_sql.RECEIVED_UNIX}), max({inputs_sql.RECEIVED_UNIX}) FROM camera_events"
    return query_duckdb(data_dir, query).to_pylist()[0].values()


def test_approx_distinct_plates_error_is_within_five_percent(spark, data_dir):
    plates_by_group = defaultdict(list)
    for event in query_duckdb(data_dir, f"FROM {inputs_sql.EVENTS}").to_pylist():
        site_id = event["site_id"]
        event_date = (to_utc_datetime(event["event_unix"]) + timedelta(hours=7)).date()
        for group_key in (
            ("day", site_id, event_date),
            ("site", site_id, None),
            ("all", None, None),
        ):
            plates_by_group[group_key].append(event["license_plate"])
    estimated = collect_dicts(estimates.approx_distinct_plates(spark, data_dir))
    assert len(estimated) == len(plates_by_group)
    for row in estimated:
        plates = plates_by_group[row["grain"], row["site_id"], row["event_date"]]
        assert row["event_count"] == len(plates)
        assert row["plates"] == pytest.approx(len(set(plates)), rel=0.05)


def test_stay_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    durations_by_site = (
        query_duckdb(data_dir, f"FROM {inputs_sql.BILLS}")
        .to_pandas()
        .groupby("site_id")
        .billed_seconds
    )
    estimated = collect_dicts(estimates.approx_stay_quantiles(spark, data_dir))
    assert {
        row["site_id"]: row["bills"] for row in estimated
    } == durations_by_site.size().to_dict()
    for row in estimated:
        durations = durations_by_site.get_group(row["site_id"]).to_numpy()
        for percentile in (50, 90, 99):
            value = row[f"p{percentile}_seconds"]
            assert value in durations
            assert (durations < value).sum() <= (percentile + 0.5) / 100 * len(
                durations
            ) + 1
            assert (durations <= value).sum() >= (percentile - 0.5) / 100 * len(
                durations
            ) - 1


def assert_frequent_plates(estimated, events):
    exact_counts = Counter((row["site_id"], row["license_plate"]) for row in events)
    site_totals = Counter(row["site_id"] for row in events)
    estimated = {(row["site_id"], row["license_plate"]): row for row in estimated}
    assert {
        key for key in exact_counts if exact_counts[key] >= 0.02 * site_totals[key[0]]
    } <= set(estimated)
    for key, row in estimated.items():
        assert row["site_events"] == site_totals[key[0]] <= 100 * exact_counts[key]
        assert (
            abs(row["estimated_events"] - exact_counts[key])
            <= 0.01 * site_totals[key[0]]
        )


def test_frequent_plates_are_within_error_bounds(spark, data_dir):
    events = query_duckdb(data_dir, f"FROM {inputs_sql.EVENTS}").to_pylist()
    assert_frequent_plates(
        collect_dicts(estimates.approx_frequent_plates(spark, data_dir)), events
    )


def test_finds_frequent_plates_when_cardinality_exceeds_sketch_capacity(spark):
    plate_expr = "CASE WHEN id % 50 = 0 THEN '' WHEN id % 110 = 1 THEN 'rare' ELSE string(id) END"
    events_df = spark.range(100_000).selectExpr(
        "1L AS site_id", f"{plate_expr} AS license_plate"
    )
    assert_frequent_plates(
        collect_dicts(sketches.estimate_frequent_plates(events_df)),
        collect_dicts(events_df),
    )


def test_stay_predictions_cover_holdout_period(spark, data_dir):
    _, as_of = get_time_range(data_dir)
    completed_query = f"FROM {inputs_sql.SPELLS} WHERE end_unix > 0 AND license_plate NOT IN ('NOREAD', '')"
    stays_pdf = query_duckdb(data_dir, completed_query).to_pandas()
    result_pdf = estimates.stay_length_model(spark, data_dir).toArrow().to_pandas()
    assert sorted(result_pdf.spell_seq) == sorted(
        stays_pdf[stays_pdf.start_unix >= as_of - THREE_DAYS].spell_seq
    )
    assert (
        np.isfinite(result_pdf.predicted_seconds).all()
        and (result_pdf.predicted_seconds >= 0).all()
    )


def test_stay_model_beats_median_baseline_without_data_leakage(spark, medium_dir):
    _, as_of = get_time_range(medium_dir)
    spells_df = materialize(billing.parked_spells(spark, medium_dir))
    sites_df = read_table(spark, medium_dir, "sites")
    backtest = stay_length.backtest(spells_df, sites_df, as_of)
    report = backtest.report()
    assert report["model_error"] <= 0.85 * report["baseline_error"]

    end_col = F.col("end_unix")
    shifted_end_col = F.when(end_col >= as_of - THREE_DAYS, end_col + 999).otherwise(
        end_col
    )
    perturbed_df = spells_df.withColumn("end_unix", shifted_end_col)
    original_predictions, perturbed_predictions = (
        {row["spell_seq"]: row["predicted_seconds"] for row in collect_dicts(run.rows)}
        for run in (backtest, stay_length.backtest(perturbed_df, sites_df, as_of))
    )
    assert original_predictions == pytest.approx(perturbed_predictions)


def assert_model_errors(reported_errors, site_ids, model_losses, baseline_losses):
    """Assert that reported errors equal per-site mean losses and the model beats the baseline overall."""
    assert sorted(row["site_id"] for row in reported_errors) == sorted(set(site_ids))
    for row in reported_errors:
        site_mask = site_ids == row["site_id"]
        assert row["held_out_rows"] == site_mask.sum()
        assert row["model_error"] == pytest.approx(model_losses[site_mask].mean())
        assert row["baseline_error"] == pytest.approx(
            baseline_losses[site_mask].mean(), rel=1e-3
        )
    assert model_losses.mean() <= 0.85 * baseline_losses.mean()


def test_stay_errors_match_losses_recomputed_from_predictions(spark, medium_dir):
    _, as_of = get_time_range(medium_dir)
    train_filter = (
        f"end_unix < {as_of - THREE_DAYS} AND license_plate NOT IN ('NOREAD', '')"
    )
    train_pdf = query_duckdb(
        medium_dir, f"FROM {inputs_sql.SPELLS} WHERE {train_filter}"
    ).to_pandas()
    result_pdf = estimates.stay_length_model(spark, medium_dir).toArrow().to_pandas()
    predictions = result_pdf.predicted_seconds, np.median(
        train_pdf.end_unix - train_pdf.start_unix
    )
    losses = (
        np.abs(np.log1p(predicted) - np.log1p(result_pdf.actual_seconds))
        for predicted in predictions
    )
    assert_model_errors(
        collect_dicts(estimates.stay_length_errors(spark, medium_dir)),
        result_pdf.site_id,
        *losses,
    )


def test_forecast_errors_match_losses_recomputed_from_predictions(spark, medium_dir):
    since, as_of = get_time_range(medium_dir)
    train_start = since // 3600 * 3600
    train_end = as_of // 3600 * 3600 - THREE_DAYS
    train_filter = f"status_code = 'ENTERING' AND event_unix >= {train_start} AND event_unix < {train_end}"
    train_site_ids = query_duckdb(
        medium_dir, f"FROM {inputs_sql.EVENTS} WHERE {train_filter}"
    )["site_id"].to_pylist()
    result_pdf = estimates.arrivals_forecast(spark, medium_dir).toArrow().to_pandas()
    predictions = result_pdf.predicted_arrivals, result_pdf.site_id.map(
        Counter(train_site_ids)
    ) * 3600 / (train_end - train_start)
    losses = (
        (predicted - result_pdf.actual_arrivals) ** 2 for predicted in predictions
    )
    reported_errors = collect_dicts(
        estimates.arrivals_forecast_errors(spark, medium_dir)
    )
    assert_model_errors(reported_errors, result_pdf.site_id, *losses)


def test_forecast_covers_every_site_and_hour(spark, data_dir):
    _, as_of = get_time_range(data_dir)
    end_hour = as_of // 3600 * 3600
    entry_events = query_duckdb(
        data_dir, f"FROM {inputs_sql.EVENTS} WHERE status_code = 'ENTERING'"
    ).to_pylist()
    hourly_counts = Counter(
        (row["site_id"], row["event_unix"] // 3600 * 3600) for row in entry_events
    )
    expected = [
        (site_id, hour, hourly_counts[site_id, hour])
        for site_id in query_duckdb(data_dir, "FROM sites")["site_id"].to_pylist()
        for hour in range(end_hour - THREE_DAYS, end_hour, 3600)
    ]
    rows = collect_dicts(estimates.arrivals_forecast(spark, data_dir))
    assert sorted(tuple(row.values())[:3] for row in rows) == sorted(expected)
    assert all(0 <= row["predicted_arrivals"] < float("inf") for row in rows)


def test_forecast_beats_mean_baseline_without_data_leakage(spark, medium_dir):
    since, as_of = get_time_range(medium_dir)
    events_df = inputs.events(spark, medium_dir)
    sites_df = read_table(spark, medium_dir, "sites")
    backtest = arrivals.backtest(events_df, sites_df, since, as_of)
    assert backtest.errors().first().error_ratio <= 0.85

    train_df = events_df.where(F.col("event_unix") < as_of // 3600 * 3600 - THREE_DAYS)
    original_predictions, train_only_predictions = (
        {
            (row["site_id"], row["hour_unix"]): row["predicted_arrivals"]
            for row in collect_dicts(run.rows)
        }
        for run in (backtest, arrivals.backtest(train_df, sites_df, since, as_of))
    )
    assert original_predictions == pytest.approx(train_only_predictions)


def test_segments_have_low_within_cluster_variance(spark, medium_dir):
    result_pdf = estimates.plate_segments(spark, medium_dir).toArrow().to_pandas()
    features = np.c_[
        np.log(result_pdf.spells),
        np.log1p(result_pdf.mean_seconds),
        result_pdf.mean_start_hour,
    ]
    standardized = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [
            standardized[result_pdf.segment == segment].mean(axis=0)
            for segment in range(4)
        ]
    )
    squared_distances = ((standardized[:, None] - centroids) ** 2).sum(axis=2)
    assert ((standardized - centroids[result_pdf.segment]) ** 2).sum() <= 0.55 * (
        standardized**2
    ).sum()
    assert (squared_distances.argmin(axis=1) == result_pdf.segment).mean() >= 0.95


@pytest.mark.parametrize("lengths", [[], [60], [60, 60], [60, 60, 9000]])
def test_segmentation_handles_fewer_distinct_points_than_clusters(spark, lengths):
    spells = [
        (plate, T0 + hour * 3600, has_ended and T0 + hour * 3600 + duration)
        for plate, duration in [*zip("abc", lengths), ("NOREAD", 5)]
        for hour, has_ended in ((1, True), (26, True), (51, True), (70, None))
    ]
    features_df = segments.build_plate_features(
        make_df(spark, "license_plate string, start_unix long, end_unix long", spells)
    )
    rows = collect_dicts(segments.with_segments(features_df))
    assert sorted(tuple(row.values())[1:4] for row in rows) == [
        (3, n, 2.0) for n in lengths
    ]
    assert len({row["segment"] for row in rows}) == len(set(lengths))
