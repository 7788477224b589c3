"""Queries for approximate aggregates, model predictions and customer segmentation."""

from pyspark.sql import DataFrame, SparkSession

from lotledger.models import arrivals, segments, stay_length
from lotledger.models.evaluation import Backtest
from lotledger.operators import sketches
from lotledger.plans import inputs
from lotledger.plans.billing import exit_bills, parked_spells
from lotledger.sources.scratch import new_folder
from lotledger.sources.stored import SnapshotTable
from lotledger.sources.tables import first_arrival, last_arrival, read_table


def approx_distinct_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct plates per site and day, per site and overall from stored daily sketches."""
    sketch_table = SnapshotTable(
        spark, new_folder(spark, "plate-summaries"), sketches.SUMMARY_SCHEMA
    )
    daily_sketches = sketch_table.replace(
        sketches.build_daily_plate_sketches(inputs.events(spark, data_dir))
    )
    return sketches.estimate_distinct_plates(daily_sketches)


def approx_stay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of billed stay length per site."""
    return sketches.estimate_stay_quantiles(exit_bills(spark, data_dir))


def approx_frequent_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent plate values (heavy hitters) in each site's feed."""
    return sketches.estimate_frequent_plates(inputs.events(spark, data_dir))


def stay_length_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict stay lengths for the last three days with a model trained on earlier stays."""
    backtest = _run_stay_backtest(spark, data_dir)
    backtest.report()
    return backtest.predictions()


def stay_length_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stay length model's error with a median baseline for each site."""
    return _run_stay_backtest(spark, data_dir).errors("site_id")


def arrivals_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly arrivals per site for the last three days, training on earlier data."""
    backtest = _run_arrivals_backtest(spark, data_dir)
    backtest.report()
    return backtest.predictions()


def arrivals_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each site's forecast error with a baseline of its mean hourly arrivals."""
    return _run_arrivals_backtest(spark, data_dir).errors("site_id")


def plate_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster regularly visiting vehicles into four customer segments."""
    return segments.with_segments(
        segments.build_plate_features(parked_spells(spark, data_dir))
    )


def _run_stay_backtest(spark: SparkSession, data_dir: str) -> Backtest:
    sites = read_table(spark, data_dir, "sites")
    as_of = inputs.events_as_of(spark, data_dir)
    return stay_length.backtest(parked_spells(spark, data_dir), sites, as_of)


def _run_arrivals_backtest(spark: SparkSession, data_dir: str) -> Backtest:
    archive = read_table(spark, data_dir, "camera_events")
    events = inputs.events(spark, data_dir)
    sites = read_table(spark, data_dir, "sites")
    return arrivals.backtest(
        events, sites, first_arrival(archive), last_arrival(archive)
    )
