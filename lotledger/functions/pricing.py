"""Conversion of elapsed seconds to minutes, billing blocks and cost."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotledger.domain import MINUTE, Tariff


def duration_minutes(seconds: Column) -> Column:
    """Convert seconds to fractional minutes, preserving the sign."""
    return seconds / MINUTE


def billing_blocks(seconds: Column, tariff: Tariff) -> Column:
    """Return the billing block count, rounded up with no minimum: 0 s is 0 and 601 s is 2."""
    return F.ceil(seconds / tariff.block_seconds).cast("int")


def board_blocks(seconds: Column, tariff: Tariff) -> Column:
    """Return the web board's block count, rounded up to at least 1, or 0 if `seconds` is null."""
    charged_blocks = F.greatest(billing_blocks(seconds, tariff), F.lit(1))
    return F.when(seconds.isNull(), 0).otherwise(charged_blocks)


def parking_cost(blocks: Column, tariff: Tariff) -> Column:
    """Return the cost of the given number of blocks, in whole VND."""
    return blocks.cast("long") * tariff.block_price


def billing_measures(
    seconds: Column, blocks: Column, tariff: Tariff
) -> dict[str, Column]:
    """Return a result's duration, block count and cost expressions, keyed by column name."""
    return {
        "parked_duration_minutes": duration_minutes(seconds),
        "parked_blocks": blocks,
        "total_cost": parking_cost(blocks, tariff),
    }


def is_finite(number: Column) -> Column:
    """Return whether a double is not null, NaN or infinite."""
    return F.coalesce(F.abs(number) < float("inf"), F.lit(False))
