"""Compress ticks into bitmap-encoded runs so boards avoid shuffling and sorting every tick.

Time is bucketed into spans of 62 tick periods. A run groups the ticks in one span that differ only
in period, charge and arrival time. It is stored as the row of its last tick, plus a `beats` bitmap
with a bit set for each period that has a tick. Any other result is a run of length one, for which
`beats` may be null.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.domain import MEASURE_COLUMNS, SLOT_KEY, Op
from lotledger.functions.clock import period_start

# Use 62 bits of a long so that a left shift by one never sets the sign bit.
_TICKS_PER_BITMAP = 62
_LAST_TICK_COLUMNS = (*MEASURE_COLUMNS, "received_at")


def deduplicate_into_runs(
    results: DataFrame, period: int, can_compress: Column
) -> DataFrame:
    """Compress valid results into runs, deduplicating on `seq` and event time.

    Only ticks that satisfy `can_compress` share a run. They are pre-aggregated before the shuffle.
    """
    event_unix = F.col("event_unix")
    bitmap = F.col("beats")
    group_keys = [
        name
        for name in results.columns
        if name not in ("event_unix", *_LAST_TICK_COLUMNS)
    ]
    is_compressed = (
        can_compress & F.col("is_tick") & (F.col("op") == Op.UPSERT)
    ).eqNullSafe(True)
    bucketed = results.withColumns(
        {"_origin": _run_origin(period), "_alone": F.when(~is_compressed, event_unix)}
    )
    runs = bucketed.groupBy(*group_keys, "_origin", "_alone").agg(
        F.bit_or(_tick_bit(period)).alias("beats"),
        *(F.max_by(name, event_unix).alias(name) for name in _LAST_TICK_COLUMNS),
    )
    dedup_window = Window.partitionBy("seq", "_origin").orderBy(bitmap)
    seen_bits = F.bit_or(bitmap).over(
        dedup_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.withColumn("beats", _clear_bits(bitmap, F.zeroifnull(seen_bits)))
        .where(bitmap != 0)
        .withColumn("event_unix", F.col("_origin") + _highest_set_bit(bitmap) * period)
        .select(*results.columns, bitmap)
    )


def run_length() -> Column:
    """Return the number of results in a run."""
    return F.coalesce(F.bit_count("beats"), F.lit(1))


def get_effective_changes(runs: DataFrame, period: int) -> DataFrame:
    """Expand runs into the slot changes that can affect a slot map, receipt or registry.

    A tick is redundant if its run has ticks in both adjacent periods and no vehicle exits the
    slot in between. Only a run's last tick carries a charge, since it supersedes the earlier ones.
    """
    event_unix = F.col("event_unix")
    bitmap = F.col("beats")
    exit_bits = F.zeroifnull("_exits")
    bucketed = runs.withColumn(
        "_span", period_start(event_unix, _TICKS_PER_BITMAP * period)
    )
    keys = [*SLOT_KEY, "_span"]
    departures = bucketed.where(F.col("op") == Op.DELETE).groupBy(keys)
    departures = departures.agg(F.bit_or(_tick_bit(period)).alias("_exits"))
    near_exit_mask = exit_bits.bitwiseOR(F.shiftleft(exit_bits, 1)).bitwiseOR(
        F.shiftright(exit_bits, 1)
    )
    redundant_bits = _clear_bits(
        F.shiftleft(bitmap, 1).bitwiseAND(F.shiftright(bitmap, 1)), near_exit_mask
    )
    tick_unix = _run_origin(period) + F.col("_beat").cast("long") * period
    charges = {
        name: F.when(tick_unix == event_unix, F.col(name)) for name in MEASURE_COLUMNS
    }
    ticks = (
        bucketed.where(run_length() > 1)
        .join(departures.hint("merge"), keys, "left")
        .withColumn("_deciding", _clear_bits(bitmap, redundant_bits))
        .withColumn(
            "_beat", F.explode(F.sequence(F.lit(0), F.lit(_TICKS_PER_BITMAP - 1)))
        )
        .where(F.getbit("_deciding", "_beat") == 1)
        .withColumns({"event_unix": tick_unix, **charges})
    )
    return runs.where(run_length() == 1).union(ticks.select(runs.columns)).drop("beats")


def _run_origin(period: int) -> Column:
    """Return the earliest possible tick time in a result's run."""
    event_unix = F.col("event_unix")
    return period_start(event_unix, _TICKS_PER_BITMAP * period) + F.pmod(
        event_unix, F.lit(period)
    )


def _tick_bit(period: int) -> Column:
    """Return the single-bit mask for the period that contains a result."""
    bit_index = (F.pmod("event_unix", F.lit(_TICKS_PER_BITMAP * period)) / period).cast(
        "int"
    )
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)


def _highest_set_bit(bitmap: Column) -> Column:
    return F.length(F.bin(bitmap)).cast("long") - 1


def _clear_bits(bitmap: Column, mask: Column) -> Column:
    return bitmap.bitwiseAND(F.bitwise_not(mask))
