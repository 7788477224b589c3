"""Approximate aggregations using bounded-size sketches, built per partition and then merged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.clock import local_date

SUMMARY_SCHEMA = "site_id long, event_date date, event_count long, sketch binary"

# 2^14 registers give distinct counts a standard error of 0.8%, in at most 16 kB.
_HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# Tracking this many plates bounds the count error at 0.2% of the site's events.
_MAX_TRACKED_PLATES = 1_000


def build_daily_plate_sketches(events: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of plates for each site and local day."""
    # Hash the plates first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("license_plate"), _HLL_PRECISION)
    return events.groupBy(
        "site_id", local_date(F.col("event_unix")).alias("event_date")
    ).agg(F.count("*").alias("event_count"), sketch.alias("sketch"))


def estimate_distinct_plates(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct plates per site and day, per site and overall by merging daily sketches."""
    grain = (
        F.when(F.grouping("site_id") == 1, "all")
        .when(F.grouping("event_date") == 1, "site")
        .otherwise("day")
    )
    return (
        daily_sketches.rollup("site_id", "event_date")
        .agg(
            grain.alias("grain"),
            F.sum("event_count").alias("event_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("plates"),
        )
        .select("grain", "site_id", "event_date", "event_count", "plates")
    )


def estimate_stay_quantiles(
    bills: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of billed stay duration for each site."""
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = bills.groupBy("site_id").agg(
        F.count("*").alias("bills"),
        F.percentile_approx("billed_seconds", probabilities, _QUANTILE_ACCURACY).alias(
            "seconds"
        ),
    )
    quantiles = (
        F.get("seconds", i).alias(f"p{p}_seconds") for i, p in enumerate(percentiles)
    )
    return estimates.select("site_id", "bills", *quantiles)


def estimate_frequent_plates(events: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Return plates estimated to account for at least `min_share` of their site's events."""
    top_k = int(1 / min_share) + 1
    max_tracked = max(_MAX_TRACKED_PLATES, 10 * top_k)
    sketch = F.call_function(
        "approx_top_k", F.col("license_plate"), F.lit(top_k), F.lit(max_tracked)
    )
    return (
        events.groupBy("site_id")
        .agg(F.count("*").alias("site_events"), sketch.alias("frequent"))
        .select("*", F.inline("frequent").alias("license_plate", "estimated_events"))
        .where(F.col("estimated_events") >= F.col("site_events") * min_share)
        .select("site_id", "license_plate", "site_events", "estimated_events")
    )
