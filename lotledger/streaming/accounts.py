"""Streaming views of the billing ledger for staff and accounting: revenue, overstays, write-offs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.domain import DAY, HOUR, PLATE_KEY, SLOT_KEY, STANDARD_TARIFF, Tariff
from lotledger.functions.clock import local_date, period_start
from lotledger.operators.expiry import (
    WRITE_OFF_SCHEMA,
    forced_exits,
    with_last_entries,
    write_offs,
)
from lotledger.operators.ledger import Ledger
from lotledger.operators.revenue import takings
from lotledger.sources.scratch import materialize
from lotledger.sources.stored import DatePartitionedTable, AppendOnlyTable
from lotledger.streaming.billing import LedgerJob, LedgerStep
from lotledger.streaming.ordered import MicroBatchStep

_REVENUE_SCHEMA = (
    "site_id long, hour_unix long, bills long, blocks long, revenue long, day date"
)
_ALERT_SCHEMA = """
    spell_seq long, site_id long, location string, license_plate string,
    start_unix long, alert_unix long
"""


class SettledRevenueStream(LedgerJob):
    """Maintains a table of hourly revenue per site, aggregated from exit bills."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        tariff: Tariff = STANDARD_TARIFF,
    ) -> None:
        self.takings = DatePartitionedTable(spark, output, _REVENUE_SCHEMA, "day")
        super().__init__(spark, checkpoint, tariff, self.takings)

    def emit(self, ledger: Ledger, step: LedgerStep) -> None:
        exit_unix = F.col("exit_unix")
        group_keys = ["site_id", "hour_unix", "day"]
        time_columns = {
            "hour_unix": period_start(exit_unix, HOUR),
            "day": local_date(exit_unix),
        }
        batch_revenue = (
            ledger.exit_bills()
            .withColumns(time_columns)
            .groupBy(group_keys)
            .agg(*takings())
        )
        self.takings.add(batch_revenue, group_keys, step.number)

    def result(self) -> DataFrame:
        return self.takings.read().drop("day")


class OverstayAlertStream(LedgerJob):
    """Emits one alert per parking session that exceeds the limit, even without new events."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        limit_seconds: int = 4 * HOUR,
    ) -> None:
        self.alerts = AppendOnlyTable(spark, output, _ALERT_SCHEMA)
        self.limit_seconds = limit_seconds
        super().__init__(spark, checkpoint, STANDARD_TARIFF, self.alerts)

    def has_timer(self, step: MicroBatchStep) -> Column:
        alert_unix = F.col("spell.start_unix") + self.limit_seconds
        return alert_unix.between(step.since, step.as_of).eqNullSafe(True)

    def emit(self, ledger: Ledger, step: LedgerStep) -> None:
        alert_unix = F.col("start_unix") + self.limit_seconds
        is_due = alert_unix.between(step.since, step.as_of)
        still_parked = F.isnull("end_unix") | (F.col("end_unix") > alert_unix)
        overstays = ledger.spells().where(is_due & still_parked)
        columns = (
            "spell_seq",
            *SLOT_KEY,
            *PLATE_KEY,
            "start_unix",
            alert_unix.alias("alert_unix"),
        )
        self.alerts.append(overstays.select(*columns), step.number)

    def result(self) -> DataFrame:
        return self.alerts.read()


class StateExpiryStream(LedgerJob):
    """Bounds the billing state by evicting inactive vehicles, and records each write-off."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        limit_seconds: int = DAY,
        tariff: Tariff = STANDARD_TARIFF,
    ) -> None:
        self.write_offs = AppendOnlyTable(spark, output, WRITE_OFF_SCHEMA)
        self.limit_seconds = limit_seconds
        super().__init__(spark, checkpoint, tariff, self.write_offs)

    def has_timer(self, step: MicroBatchStep) -> Column:
        return F.col("event_unix") + self.limit_seconds < min(step.until, step.clock)

    def ledger(self, step: LedgerStep) -> Ledger:
        cutoff = min(step.until, step.clock)
        exits = forced_exits(step.due, step.opening, self.limit_seconds, cutoff)
        events = step.due.unionByName(materialize(exits), allowMissingColumns=True)
        ledger = Ledger.of(events, self.tariff, balances=step.opening)
        # Slice summaries are cheaper to compute once the ledger has been materialized.
        return ledger if ledger.entries.needs_summaries else with_last_entries(ledger)

    def emit(self, ledger: Ledger, step: LedgerStep) -> None:
        self.write_offs.append(write_offs(ledger), step.number)

    def result(self) -> DataFrame:
        return self.write_offs.read()
