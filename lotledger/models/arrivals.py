"""Hourly arrival forecasts per site.

A site's rate is its mean hourly arrivals multiplied by hour-of-day and weekend factors. The factors
are fitted hierarchically: across all sites, then per site kind, then per site. Each is the ratio of
observed to expected arrivals, shrunk toward 1 when counts are low, so a low-traffic site falls back
on the seasonality of its site kind.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.domain import HOUR, Status
from lotledger.functions.clock import is_weekend, local_hour, period_start
from lotledger.models.evaluation import HELD_OUT_SECONDS, Backtest
from lotledger.sources.scratch import materialize

_FACTOR_KEYS = (["hour"], ["site_kind", "hour", "is_weekend"], ["site_id", "hour"])
# Expected arrival count at which a factor is shrunk halfway toward 1.
_SHRINKAGE_WEIGHT = 20
_RATE_KEY = ["site_id", "site_kind", "hour", "is_weekend"]


def hourly_arrivals(
    events: DataFrame, sites: DataFrame, start_hour: Column, end_hour: Column
) -> DataFrame:
    """Count arrivals per site in `sites` for every clock hour in [`start_hour`, `end_hour`)."""
    site_hours = sites.select(
        "site_id",
        F.coalesce("site_kind", F.lit("")).alias("site_kind"),
        start_hour.alias("first"),
        (end_hour - HOUR).alias("last"),
    ).withColumn("hour_unix", F.explode(F.sequence("first", "last", F.lit(HOUR))))
    arrival_counts = (
        events.where(F.col("status_code") == Status.ENTERING)
        .groupBy("site_id", period_start(F.col("event_unix"), HOUR).alias("hour_unix"))
        .count()
    )
    return site_hours.join(arrival_counts, ["site_id", "hour_unix"], "left").select(
        "site_id",
        "site_kind",
        "hour_unix",
        local_hour(F.col("hour_unix")).cast("int").alias("hour"),
        is_weekend(F.col("hour_unix")).alias("is_weekend"),
        F.zeroifnull("count").alias("actual_arrivals"),
    )


def fit_rates(hourly_counts: DataFrame, is_training: Column) -> DataFrame:
    """Estimate the arrival rate for every rate key in the input, using training rows only."""
    rates = hourly_counts.groupBy(_RATE_KEY).agg(
        F.count_if(is_training).alias("hours"),
        F.sum(F.when(is_training, F.col("actual_arrivals")).otherwise(0)).alias(
            "arrivals"
        ),
    )
    mean = F.zeroifnull(F.try_divide(F.sum("arrivals"), F.sum("hours")))
    rates = rates.join(rates.groupBy("site_id").agg(mean.alias("site_mean")), "site_id")
    rates = rates.withColumn("rate", F.col("site_mean"))
    for group_cols in _FACTOR_KEYS:
        rates = materialize(rates)
        expected = F.sum(F.col("rate") * F.col("hours"))
        factor = (F.sum("arrivals") + _SHRINKAGE_WEIGHT) / (
            expected + _SHRINKAGE_WEIGHT
        )
        rates = rates.join(
            rates.groupBy(group_cols).agg(factor.alias("factor")), group_cols
        )
        rates = rates.withColumn("rate", F.col("rate") * F.col("factor")).drop("factor")
    return rates.select(*_RATE_KEY, "rate", "site_mean")


def backtest(
    events: DataFrame, sites: DataFrame, since: Column | int, as_of: Column | int
) -> Backtest:
    """Train on the hours from `since` up to the holdout period, then forecast each holdout hour."""
    end = period_start(F.lit(as_of).cast("long"), HOUR)
    cutoff = end - HELD_OUT_SECONDS
    start = F.least(period_start(F.lit(since), HOUR), cutoff)
    hourly_counts = hourly_arrivals(events, sites, start, end)
    hourly_counts = materialize(
        hourly_counts.withColumn("is_training", F.col("hour_unix") < cutoff)
    )
    rates = fit_rates(hourly_counts, F.col("is_training"))
    forecast = hourly_counts.where(~F.col("is_training")).join(rates, _RATE_KEY)
    predictions = forecast.select(
        "site_id",
        "hour_unix",
        "actual_arrivals",
        F.col("rate").alias("predicted_arrivals"),
        F.col("site_mean").alias("baseline"),
    )
    return Backtest(
        materialize(predictions),
        "arrivals",
        lambda predicted, actual: (predicted - actual) ** 2,
    )
