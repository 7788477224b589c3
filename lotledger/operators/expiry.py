"""Expire and write off inactive vehicles, typically those whose exit event was lost."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.domain import EVENT_ORDER, PLATE_KEY, Status
from lotledger.functions.clock import period_start
from lotledger.functions.pricing import parking_cost
from lotledger.operators.ledger import Ledger
from lotledger.operators.timeline import NearestNonNull, Timeline

WRITE_OFF_SCHEMA = """
    last_seq long, license_plate string, site_id long, status string,
    total_cost long, expired_unix long
"""

_MAX_LONG = 2**63 - 1


def forced_exits(
    events: DataFrame, balances: DataFrame, ttl_seconds: int, cutoff_unix: int
) -> DataFrame:
    """Generate an EXITING event with no site for each expiry earlier than `cutoff_unix`.

    A vehicle inside expires `ttl_seconds` after its last accepted event. Whether an ENTERING or
    MOVING event is accepted depends in turn on earlier expiries, but only back to the last PARKED
    or EXITING event, which sets the state unconditionally. Each segment between two such events is
    therefore evaluated independently by folding over its entries and moves, after pruning them
    within each TTL-sized time bucket.
    """
    status = F.col("status_code")
    event_unix = F.col("event_unix")
    columns = (*PLATE_KEY, *EVENT_ORDER, "status_code")
    # Treat opening balances as PARKED events, since both mark the vehicle as inside.
    opening_events = balances.withColumn("status_code", F.lit(Status.PARKED))
    history = events.select(*columns).unionByName(opening_events.select(*columns))
    resets_state = status.isin(Status.PARKED, Status.EXITING)
    segments = Timeline.of(history, PLATE_KEY, EVENT_ORDER).after(
        run_end=NearestNonNull(F.when(resets_state, F.struct(*EVENT_ORDER)))
    )
    end_unix = F.least("run_end.event_unix", F.lit(cutoff_unix))
    may_start_ttl = status.isin(Status.ENTERING, Status.PARKED) & (
        event_unix + ttl_seconds < end_unix
    )
    may_renew_ttl = status == Status.MOVING

    def update_deadlines(acc: Column, event: Column) -> Column:
        is_inside = F.coalesce(
            F.try_element_at(acc, F.lit(-1)) >= event["at"], F.lit(False)
        )
        expired = F.when(is_inside, F.slice(acc, 1, F.size(acc) - 1)).otherwise(acc)
        is_accepted = event["renews"] == is_inside
        return F.when(
            is_accepted, F.array_append(expired, event["at"] + ttl_seconds)
        ).otherwise(acc)

    deadlines = F.aggregate("marks", F.array().cast("array<long>"), update_deadlines)
    return (
        segments.rows.where(may_start_ttl | may_renew_ttl)
        .groupBy(*PLATE_KEY, "run_end", period_start(event_unix, ttl_seconds))
        .agg(
            F.collect_set(F.when(may_start_ttl, event_unix)).alias("entries"),
            F.min(F.when(may_renew_ttl, event_unix)).alias("first_move"),
            F.max(F.when(may_renew_ttl, event_unix)).alias("last_move"),
        )
        .groupBy(*PLATE_KEY, "run_end")
        .agg(
            F.sort_array(F.flatten(F.collect_list(_expiry_relevant_events()))).alias(
                "marks"
            )
        )
        .withColumn("event_unix", F.explode(deadlines))
        .where(event_unix < end_unix)
        .select(*PLATE_KEY, event_unix)
        .withColumns({"seq": F.lit(_MAX_LONG), "status_code": F.lit(Status.EXITING)})
    )


def with_last_entries(ledger: Ledger) -> Ledger:
    """Add the preceding ledger entry to each forced exit as `last`.

    This reuses the ledger's sort if the ledger has not been materialized yet.
    """
    if "last" in ledger.entries.rows.columns:
        return ledger
    entry = F.struct("seq", "site_id", "status_code", "parked_blocks")
    entries = ledger.entries.before(last=NearestNonNull(entry))
    entry_before_expiry = F.when(F.isnull("site_id"), F.col("last"))
    return Ledger(entries.with_columns(last=entry_before_expiry), ledger.tariff)


def write_offs(ledger: Ledger) -> DataFrame:
    """Return one write-off per forced exit, built from the vehicle's preceding ledger entry."""
    expired_df = with_last_entries(ledger).entries.rows.where(F.isnull("site_id"))
    return expired_df.select(
        F.col("last.seq").alias("last_seq"),
        *PLATE_KEY,
        "last.site_id",
        F.col("last.status_code").alias("status"),
        parking_cost(F.col("last.parked_blocks"), ledger.tariff).alias("total_cost"),
        F.col("event_unix").alias("expired_unix"),
    )


def _expiry_relevant_events() -> Column:
    """Return the entries and moves in a time bucket that can affect an expiry.

    A bucket is no longer than the TTL, so an accepted event keeps the vehicle inside until the
    bucket ends. Only the first and last moves therefore matter, and of the entries at or before
    the last move, only the latest is needed.
    """
    last_move = F.col("last_move")
    prior_entry = F.array_max(F.filter("entries", lambda ts: ts <= last_move))
    later_entries = F.filter("entries", lambda ts: ts > F.zeroifnull(last_move))

    def to_events(timestamps: Column, renews_ttl: bool) -> Column:
        flag = F.lit(renews_ttl).alias("renews")
        return F.transform(
            F.array_compact(timestamps), lambda ts: F.struct(ts.alias("at"), flag)
        )

    moves = F.array("first_move", last_move)
    return F.concat(
        to_events(F.array_append(later_entries, prior_entry), False),
        to_events(moves, True),
    )
