"""Camera feed quality checks: status transitions, cloned plates, rates, delays and clock offsets."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.domain import (
    ARRIVAL_ORDER,
    EVENT_ORDER,
    LATENESS,
    MINUTE,
    PLATE_KEY,
    UTC_OFFSET,
    Status,
)
from lotledger.functions.clock import valid_epoch_or_null, wall_clock_time
from lotledger.functions.plates import is_identifying_plate
from lotledger.operators.timeline import (
    RunningMax,
    NearestNonNull,
    Timeline,
    RunningSum,
)
from lotledger.sources.scratch import materialize

# Valid (previous, current) status pairs. None means the plate has not been seen before.
ALLOWED_TRANSITIONS = (
    (None, Status.ENTERING),
    (Status.ENTERING, Status.PARKED),
    (Status.PARKED, Status.PARKED),
    (Status.PARKED, Status.MOVING),
    (Status.MOVING, Status.EXITING),
    (Status.EXITING, Status.ENTERING),
)


def transition_audit(events: DataFrame) -> DataFrame:
    """Count each status transition and flag whether the lifecycle allows it."""
    previous = F.col("previous_status")
    current = F.col("current_status")
    is_allowed = reduce(
        or_,
        (
            previous.eqNullSafe(old) & (current == new)
            for old, new in ALLOWED_TRANSITIONS
        ),
    )
    return (
        Timeline.of(events, PLATE_KEY, EVENT_ORDER)
        .before(previous_status=NearestNonNull(F.col("status_code")))
        .rows.groupBy(previous, F.col("status_code").alias("current_status"))
        .agg(F.count("*").alias("transitions"))
        .select(previous, current, is_allowed.alias("legal"), "transitions")
    )


def detect_impossible_travel(
    events: DataFrame, within_seconds: int = 10 * MINUTE
) -> DataFrame:
    """Find plates that change sites implausibly fast, which indicates a cloned or misread plate."""
    identifiable_events = events.where(is_identifying_plate(F.col("license_plate")))
    gap_seconds = F.col("event_unix") - F.col("previous.event_unix")
    site_changes = (
        Timeline.of(identifiable_events, PLATE_KEY, EVENT_ORDER)
        .before(previous=NearestNonNull(F.struct("site_id", "event_unix")))
        .rows.where(
            (F.col("site_id") != F.col("previous.site_id"))
            & (gap_seconds <= within_seconds)
        )
    )
    endpoints = site_changes.withColumn(
        "end_site", F.explode(F.array("previous.site_id", "site_id"))
    )
    return endpoints.groupBy(*PLATE_KEY).agg(
        F.count_if(F.col("end_site") == F.col("site_id")).alias("jumps"),
        F.count_distinct("end_site").alias("sites_involved"),
        F.min(gap_seconds).alias("shortest_gap_seconds"),
        F.min("event_unix").alias("first_jump_unix"),
        F.max("event_unix").alias("last_jump_unix"),
    )


def absent_vehicles(known_plates: DataFrame, events: DataFrame) -> DataFrame:
    """Return the known plates that are not inside any car park, with their last-seen times.

    A plate is inside if its latest ENTERING, PARKED or EXITING event is not an exit.
    """
    status = F.col("status_code")
    sets_presence = status.isin(Status.ENTERING, Status.PARKED, Status.EXITING)
    last_seen = events.groupBy(*PLATE_KEY).agg(
        F.max("event_unix").alias("last_seen_unix"),
        F.max_by(
            status != Status.EXITING, F.when(sets_presence, F.struct(*EVENT_ORDER))
        ).alias("inside"),
    )
    plates = (
        known_plates.select(*PLATE_KEY).where(F.col("license_plate") != "").distinct()
    )
    absent_plates = plates.join(last_seen, list(PLATE_KEY), "left").where(
        ~F.col("inside").eqNullSafe(True)
    )
    return absent_plates.drop("inside")


def feed_statistics(events: DataFrame, vehicle_state: DataFrame) -> DataFrame:
    """Compute each site's event count, elapsed time, event rate and number of vehicles inside."""
    traffic = events.groupBy("site_id").agg(
        F.count("*").alias("event_count"),
        (F.max("event_unix") - F.min("event_unix")).alias("elapsed_seconds"),
    )
    rate = F.try_divide(F.col("event_count") * MINUTE, "elapsed_seconds")
    active_counts = vehicle_state.groupBy("site_id").agg(
        F.count("*").alias("active_vehicles")
    )
    return (
        traffic.withColumn("events_per_minute", rate)
        .join(active_counts, "site_id", "left")
        .fillna({"active_vehicles": 0})
    )


def arrival_delay_report(events: DataFrame) -> DataFrame:
    """Compute arrival delay statistics and the out-of-order event count for each site.

    An event is out of order if a newer event for the same plate arrived first. The percentiles
    are exact and are computed from a histogram of the delays.
    """
    arrivals = Timeline.of(events, PLATE_KEY, ARRIVAL_ORDER).before(
        newest_unix=RunningMax(F.col("event_unix"))
    )
    histogram = materialize(
        arrivals.rows.groupBy("site_id", "delay_seconds").agg(
            F.count("*").alias("events"),
            F.count_if(F.col("newest_unix") > F.col("event_unix")).alias("overtaken"),
        )
    )
    count = F.col("events")
    delay = F.col("delay_seconds")
    cumulative_counts = (
        Timeline.of(histogram, ["site_id"], ["delay_seconds"])
        .through(within=RunningSum(count))
        .after(slower=RunningSum(count))
    )

    def compute_percentile(percent: int) -> Column:
        is_reached = (
            F.col("within") * 100 >= (F.col("within") + F.col("slower")) * percent
        )
        return F.min(F.when(is_reached, delay))

    return cumulative_counts.rows.groupBy("site_id").agg(
        F.sum(count).alias("event_count"),
        F.sum(F.when(delay > LATENESS, count).otherwise(0)).alias("late_events"),
        compute_percentile(50).alias("median_delay"),
        compute_percentile(99).alias("p99_delay"),
        F.max(delay).alias("max_delay"),
        F.sum("overtaken").alias("out_of_order"),
    )


def clock_offset_audit(
    raw_events: DataFrame, utc_offset: int = UTC_OFFSET
) -> DataFrame:
    """Report the offsets between text and epoch timestamps for each site.

    An unexpected offset means the text timestamps are unreliable.
    """
    timestamp_unix = F.col("timestamp_unix")
    offset = wall_clock_time(
        F.col("timestamp_text"), utc_offset=0
    ) - valid_epoch_or_null(timestamp_unix)
    return (
        raw_events.groupBy("site_id", offset.alias("offset_seconds"))
        .agg(
            F.count("*").alias("event_count"),
            F.min(timestamp_unix).alias("first_unix"),
            F.max(timestamp_unix).alias("last_unix"),
        )
        .where(F.isnotnull("offset_seconds"))
        .withColumn("is_expected", F.col("offset_seconds") == utc_offset)
    )
