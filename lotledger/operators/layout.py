"""Derive each site's parking slots from its floors and positions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.domain import DEFAULT_FLOORS, DEFAULT_SLOTS_PER_FLOOR


def slot_dimension(sites: DataFrame) -> DataFrame:
    """Return one row per slot at each site. A location is a floor plus a position, such as `F10`."""
    positions = F.when(_slots_per_floor() > 0, F.sequence(F.lit(1), _slots_per_floor()))
    return (
        sites.select(
            "site_id", "per_floor", F.explode(_floor_codes()).alias("floor_code")
        )
        .select("site_id", "floor_code", F.explode(positions).alias("position_no"))
        .withColumn(
            "location", F.concat("floor_code", F.col("position_no").cast("string"))
        )
    )


def capacities(sites: DataFrame) -> DataFrame:
    """Return the number of slots at each site."""
    slot_count = F.size(_floor_codes()).cast("long") * F.greatest(
        _slots_per_floor(), F.lit(0)
    )
    return sites.select("site_id", slot_count.alias("total_locations"))


def _floor_codes() -> Column:
    floors = F.coalesce("floors", F.lit(DEFAULT_FLOORS))
    return F.array_distinct(F.regexp_extract_all(floors, F.lit("(?s)."), 0))


def _slots_per_floor() -> Column:
    return F.coalesce("per_floor", F.lit(DEFAULT_SLOTS_PER_FLOOR))
