"""Revenue reports: settled bills, statements, tariff simulations and open charges."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.domain import (
    DAY,
    PLATE_KEY,
    SLOT_KEY,
    STANDARD_TARIFF,
    UTC_OFFSET,
    WEEK,
    Tariff,
)
from lotledger.functions.clock import local_date, local_day
from lotledger.functions.plates import is_identifying_plate
from lotledger.functions.pricing import billing_blocks, parking_cost
from lotledger.operators.relational import salted_join, get_top_n_per_key
from lotledger.operators.slicing import shuffle_partitions
from lotledger.operators.timeline import NearestNonNull, Timeline, RunningSum
from lotledger.sources.scratch import materialize_as_parquet


def takings() -> list[Column]:
    """Return aggregate expressions for bill count, total blocks and revenue."""
    return [
        F.count("*").alias("bills"),
        F.sum("parked_blocks").alias("blocks"),
        F.sum("total_cost").alias("revenue"),
    ]


def revenue_rollup(bills: DataFrame, slots: DataFrame) -> DataFrame:
    """Roll up settled revenue by site, local day and floor, with subtotals and a grand total."""
    enriched = salted_join(
        materialize_as_parquet(bills), slots, SLOT_KEY, "left"
    ).withColumns(
        {
            "exit_date": local_date(F.col("exit_unix")),
            "floor_code": F.coalesce("floor_code", F.lit("unknown")),
            "payer": F.when(F.col("total_cost") > 0, F.col("license_plate")),
        }
    )
    grain = (
        F.when(F.grouping("site_id") == 1, "all")
        .when(F.grouping("exit_date") == 1, "site")
        .when(F.grouping("floor_code") == 1, "day")
        .otherwise("floor")
    )
    rollup_cols = ("site_id", "exit_date", "floor_code")
    return (
        enriched.rollup(*rollup_cols)
        .agg(
            grain.alias("grain"),
            F.count_distinct("payer").alias("paying_plates"),
            *takings(),
        )
        .select("grain", *rollup_cols, "bills", "paying_plates", "blocks", "revenue")
    )


def blocks_histogram(bills: DataFrame) -> DataFrame:
    """Compute each site's distribution of bills and revenue by number of billed blocks."""
    # These windows run over one row per histogram bin, regardless of a site's bill count.
    site_window = Window.partitionBy("site_id")
    share = F.sum("bills").over(site_window.orderBy("parked_blocks")) / F.sum(
        "bills"
    ).over(site_window)
    bins = bills.groupBy("site_id", "parked_blocks").agg(*takings()).drop("blocks")
    return bins.withColumn("cumulative_share", share)


def top_paying_plates(
    bills: DataFrame, known_plates: DataFrame, n: int = 10
) -> DataFrame:
    """Return each site's top `n` plates by revenue, flagging those it lists as customers."""
    customer_key = ["site_id", *PLATE_KEY]
    totals = (
        bills.where(is_identifying_plate(F.col("license_plate")))
        .groupBy(customer_key)
        .agg(*takings())
    )
    customers = (
        known_plates.select(customer_key)
        .distinct()
        .withColumn("is_listed", F.lit(True))
    )
    return (
        get_top_n_per_key(
            totals, ["site_id"], [F.desc("revenue"), *PLATE_KEY], n, "plate_rank"
        )
        .join(customers, customer_key, "left")
        .select("site_id", "plate_rank", *PLATE_KEY, "bills", "revenue", "is_listed")
        .fillna({"is_listed": False})
    )


def build_plate_statements(bills: DataFrame, window_seconds: int = WEEK) -> DataFrame:
    """Number each vehicle's bills and add running and rolling totals (seven days by default).

    The rolling total is a running sum of deltas: each cost is added at its exit time and
    subtracted `window_seconds` later. Both deltas sort before statement lines in the same second.
    """
    exit_unix = F.col("exit_unix")
    cost = F.col("total_cost")

    def make_entry(entry_unix: Column, is_line: bool, delta: Column) -> Column:
        return F.struct(
            entry_unix.alias("at"),
            F.lit(is_line).alias("is_line"),
            delta.alias("change"),
        )

    entries = F.array(
        make_entry(exit_unix, False, cost),
        make_entry(exit_unix, True, F.lit(0)),
        make_entry(exit_unix + window_seconds, False, -cost),
    )
    columns = ("seq", *PLATE_KEY, "site_id", "exit_unix", "total_cost")
    exploded = materialize_as_parquet(bills.select(*columns)).select(
        "*", F.inline(entries)
    )
    lines = (
        Timeline.of(exploded, PLATE_KEY, ["at", "is_line", "seq"])
        .before(
            week_total=RunningSum(F.col("change")),
            earlier_bills=RunningSum(F.col("is_line").cast("int")),
            earlier_total=RunningSum(F.when(F.col("is_line"), cost)),
            previous_unix=NearestNonNull(F.when(F.col("is_line"), exit_unix)),
        )
        .rows.where("is_line")
    )
    return lines.select(
        *columns,
        (F.col("earlier_bills") + 1).alias("bill_no"),
        (F.col("earlier_total") + cost).alias("running_total"),
        (exit_unix - F.col("previous_unix")).alias("seconds_since_previous"),
        "week_total",
    )


def tariff_what_if(bills: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Compare each site's actual revenue with its revenue under each candidate tariff.

    Stays of equal duration are pre-aggregated and priced once. They are salted and the tariffs
    are replicated for each salt, so the join is evenly distributed without relying on a broadcast.
    """
    num_salts = shuffle_partitions(bills)
    stays = (
        bills.groupBy("site_id", "billed_seconds", "total_cost")
        .agg(F.count("*").alias("stays"))
        .withColumn(
            "lane", F.pmod(F.hash("site_id", "billed_seconds"), F.lit(num_salts))
        )
    )
    replicated_tariffs = tariffs.where(F.col("block_seconds") >= 1).withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    blocks = F.greatest(
        "min_blocks", F.ceil(F.col("billed_seconds") / F.col("block_seconds"))
    )
    stay_count = F.col("stays")
    old_cost = F.col("total_cost")
    new_cost = blocks * F.col("block_price")
    return (
        stays.join(replicated_tariffs, "lane")
        .groupBy("tariff_id", "site_id")
        .agg(
            F.sum(stay_count).alias("bills"),
            F.sum(stay_count * old_cost).alias("current_revenue"),
            F.sum(stay_count * new_cost).alias("new_revenue"),
            F.sum(F.when(new_cost > old_cost, stay_count).otherwise(0)).alias(
                "dearer_bills"
            ),
            F.sum(F.when(new_cost < old_cost, stay_count).otherwise(0)).alias(
                "cheaper_bills"
            ),
        )
    )


def daily_open_charges(
    intervals: DataFrame, as_of: Column | int, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Compute parked vehicle counts and accrued charges at each local midnight up to `as_of`."""
    last_unix = F.least(F.col("end_unix") - 1, F.lit(as_of))
    overnight_intervals = intervals.withColumns(
        {
            "first_day": local_day(F.col("start_unix")),
            "last_day": local_day(last_unix) - 1,
        }
    ).where(F.col("first_day") <= F.col("last_day"))
    day_end_unix = (F.col("day") + 1) * DAY - UTC_OFFSET
    accrued_cost = parking_cost(
        billing_blocks(day_end_unix - F.col("start_unix"), tariff), tariff
    )
    return (
        overnight_intervals.withColumn(
            "day", F.explode(F.sequence("first_day", "last_day"))
        )
        .groupBy("site_id", local_date(day_end_unix - 1).alias("business_date"))
        .agg(
            F.count("*").alias("parked_vehicles"),
            F.sum(accrued_cost).alias("open_charges"),
            F.min("start_unix").alias("oldest_start_unix"),
        )
    )


def compute_bill_corrections(
    live_bills: DataFrame, final_bills: DataFrame
) -> DataFrame:
    """Compute the refunds and extra charges that reconcile live bills with final bills."""
    join_keys = ["seq", "site_id", *PLATE_KEY, "exit_unix"]
    live = live_bills.select(*join_keys, F.col("total_cost").alias("live_cost"))
    final = final_bills.select(*join_keys, F.col("total_cost").alias("final_cost"))
    correction_type = F.when(F.isnull("live_cost"), "added").when(
        F.isnull("final_cost"), "withdrawn"
    )
    return (
        live.join(final, join_keys, "full")
        .where(~F.col("live_cost").eqNullSafe(F.col("final_cost")))
        .select(
            *join_keys,
            correction_type.otherwise("repriced").alias("kind"),
            "live_cost",
            "final_cost",
            (F.zeroifnull("final_cost") - F.zeroifnull("live_cost")).alias(
                "correction"
            ),
        )
    )
