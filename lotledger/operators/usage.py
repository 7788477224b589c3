"""Site occupancy and slot utilization, computed from parking spells.

A spell is the half-open interval [start, end), in seconds, during which a vehicle was parked.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.domain import HOUR, PLATE_KEY, SLOT_KEY
from lotledger.functions.clock import period_start
from lotledger.operators.relational import explode_range
from lotledger.operators.timeline import RunningMax, Timeline, RunningSum
from lotledger.sources.scratch import materialize


def compute_hourly_occupancy(spells: DataFrame, as_of: Column | int) -> DataFrame:
    """Compute each site's average and peak occupancy for every hour with a parked vehicle.

    Arrivals and departures are netted per second, accumulated within each hour, and only then
    carried across hours. This limits each window partition to an hour's seconds or a site's hours.
    """
    event_unix = F.col("at")
    hour = F.col("hour_unix")
    delta = F.col("change")
    hour_window = Window.partitionBy("site_id", "hour_unix").orderBy("at")
    active_hours = (
        _to_occupancy_deltas(_get_nonempty_spells(spells, as_of))
        .groupBy("site_id", "at")
        .agg(F.sum("change").alias("change"))
        .withColumn("hour_unix", period_start(event_unix, HOUR))
        .withColumn("rise", F.sum(delta).over(hour_window))
        .groupBy("site_id", "hour_unix")
        .agg(
            F.sum(delta).alias("change"),
            F.sum(delta * (hour + HOUR - event_unix)).alias("added_seconds"),
            # Opening occupancy counts toward the peak only if it holds in the hour's first second.
            F.greatest(F.max("rise"), F.when(F.min(event_unix) > hour, 0)).alias(
                "added_peak"
            ),
        )
    )
    site_window = Window.partitionBy("site_id").orderBy("hour_unix")
    closing_count = F.col("closing")
    fill_until_hour = F.when(closing_count > 0, F.col("next_hour") - HOUR).otherwise(
        hour
    )
    all_hours = active_hours.withColumns(
        {
            "closing": F.sum(delta).over(site_window),
            "next_hour": F.lead(hour).over(site_window),
        }
    ).withColumn(
        "shown_hour", F.explode(F.sequence(hour, fill_until_hour, F.lit(HOUR)))
    )

    is_gap_hour = F.col("shown_hour") > hour
    opening_count = closing_count - delta
    seconds = F.when(is_gap_hour, closing_count * HOUR).otherwise(
        opening_count * HOUR + F.col("added_seconds")
    )
    peak = F.when(is_gap_hour, closing_count).otherwise(
        opening_count + F.col("added_peak")
    )
    return all_hours.where(seconds > 0).select(
        "site_id",
        F.col("shown_hour").alias("hour_unix"),
        seconds.alias("parked_seconds"),
        (seconds / HOUR).alias("average_parked"),
        peak.alias("peak_parked"),
    )


def slot_utilization(
    spells: DataFrame, slots: DataFrame, since: Column | int, until: Column | int
) -> DataFrame:
    """Compute each slot's spell count and the fraction of the period that it was occupied."""
    clipped = spells.select(
        *SLOT_KEY,
        "spell_seq",
        F.greatest("start_unix", F.lit(since)).alias("start_unix"),
        F.least("end_unix", F.lit(until)).alias("end_unix"),
    )
    timeline = Timeline.of(
        materialize(clipped), SLOT_KEY, ["start_unix", "spell_seq"]
    ).before(covered_until=RunningMax(F.col("end_unix")))
    added_seconds = F.greatest(
        F.col("end_unix") - F.greatest("start_unix", "covered_until"), F.lit(0)
    )
    slot_usage = timeline.rows.groupBy(*SLOT_KEY).agg(
        F.count("*").alias("spells"), F.sum(added_seconds).alias("busy_seconds")
    )
    return (
        slots.select(*SLOT_KEY)
        .join(slot_usage, list(SLOT_KEY), "left")
        .fillna(0)
        .withColumn(
            "utilization", F.try_divide("busy_seconds", F.lit(until) - F.lit(since))
        )
    )


def find_slot_conflicts(spells: DataFrame, as_of: Column | int) -> DataFrame:
    """Find pairs of overlapping spells in the same slot.

    A slot's spells are numbered by start time. Those that start during a given spell have
    consecutive numbers, so an equi-join on that range yields exactly the overlapping pairs, with
    no extra candidates. Each pair involves two vehicles, because one vehicle's spells never overlap.
    """
    columns = ("spell_seq", *SLOT_KEY, *PLATE_KEY, "start_unix", "end_unix")
    deltas = _to_occupancy_deltas(
        materialize(_get_nonempty_spells(spells, as_of).select(*columns))
    )
    timeline = Timeline.of(deltas, SLOT_KEY, ["at", "change", "spell_seq"]).through(
        started=RunningSum((F.col("change") > 0).cast("int"))
    )
    numbered = materialize(
        timeline.rows.groupBy(*columns).agg(
            F.min("started").alias("number"), F.max("started").alias("last_rival")
        )
    )
    spell = F.struct("spell_seq", *PLATE_KEY, "start_unix", "end_unix")
    overlaps = explode_range(
        numbered, "rival", F.col("number") + 1, F.col("last_rival")
    )
    pairs = overlaps.select(
        *SLOT_KEY, F.col("rival").alias("number"), spell.alias("earlier")
    ).join(
        numbered.select(*SLOT_KEY, "number", spell.alias("later")),
        [*SLOT_KEY, "number"],
    )
    first = F.least("earlier", "later")
    second = F.greatest("earlier", "later")
    overlap_start = F.col("later.start_unix")
    return pairs.select(
        first["spell_seq"].alias("first_seq"),
        second["spell_seq"].alias("second_seq"),
        *SLOT_KEY,
        first["license_plate"].alias("first_plate"),
        second["license_plate"].alias("second_plate"),
        overlap_start.alias("overlap_start_unix"),
        (F.least("earlier.end_unix", "later.end_unix") - overlap_start).alias(
            "overlap_seconds"
        ),
    )


def _get_nonempty_spells(spells: DataFrame, as_of: Column | int) -> DataFrame:
    """Close open spells at `as_of` and return all spells that last at least one second."""
    closed_spells = spells.withColumn("end_unix", F.coalesce("end_unix", F.lit(as_of)))
    return closed_spells.where(F.col("end_unix") > F.col("start_unix"))


def _to_occupancy_deltas(spells: DataFrame) -> DataFrame:
    """Explode each spell into two (`at`, `change`) rows: +1 at its start and -1 at its end."""
    deltas = F.array(
        F.struct(F.col("start_unix").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("end_unix").alias("at"), F.lit(-1).alias("change")),
    )
    return spells.select("*", F.inline(deltas))
