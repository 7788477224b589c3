"""Streaming jobs that update the dashboard tables from the result feed."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotledger.domain import (
    EVENT_ORDER,
    LATENESS,
    MEASURE_COLUMNS,
    PLATE_KEY,
    SLOT_KEY,
    STANDARD_TARIFF,
    Tariff,
)
from lotledger.jobs.documents import DocumentStore
from lotledger.operators import boards
from lotledger.operators.layout import slot_dimension
from lotledger.operators.results import (
    VALID_RESULT_SCHEMA,
    decode_results,
    get_slot_changes,
    get_valid_results,
)
from lotledger.operators.slots import (
    RECEIPT_SCHEMA,
    REGISTRY_SCHEMA,
    SLOT_MAP_SCHEMA,
    SlotHistory,
    build_slot_map,
)
from lotledger.operators.tick_runs import (
    get_effective_changes,
    deduplicate_into_runs,
    run_length,
)
from lotledger.session import temporary_settings
from lotledger.sources.scratch import materialize, materialize_as_parquet
from lotledger.sources.stored import KeyedTable, AppendOnlyTable, SnapshotTable
from lotledger.streaming.job import StreamingJob, create_heartbeat_stream
from lotledger.streaming.ordered import EventTimeOrderedJob, MicroBatchStep
from lotledger.streaming.progress import DeliveryPolicy, Progress

# Dashboard refresh interval.
REFRESH_SECONDS = 2

# Use off-heap state (RocksDB) with changelog checkpointing unless the session overrides it.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_COUNTS_SCHEMA = "site_id long, messages_processed long"
_STATISTICS_FIELDS = """
    site_id long, total_locations long, occupied_count long, available_count long,
    reported_revenue long
"""
_REPORTED_STATISTICS_SCHEMA = f"{_STATISTICS_FIELDS}, messages_processed long"
_LIVE_STATISTICS_SCHEMA = (
    f"{_STATISTICS_FIELDS}, live_revenue long, messages_processed long"
)
_LATEST_CHANGES_SCHEMA = """
    site_id long, location string, messages long, license_plate string, event_unix long, seq long,
    op string, parked_duration_minutes double, parked_blocks int, total_cost long
"""
_DETAIL_SCHEMA = """
    site_id long, row_no int, location string, license_plate string,
    minutes_label string, parked_blocks int, cost_label string
"""


class ReceiptStream(EventTimeOrderedJob):
    """Appends one receipt for each exit from an occupied slot, once the receipt is final.

    Messages from `BillingStream` are marked as settled: billing has already waited for late events.
    They are never treated as late and are deduplicated by `seq` and event time. Their ticks sort
    after events in the same second. Nearly all are ticks, so the buffer run-length encodes them.
    """

    order = ("event_unix", "is_tick", "seq")
    row_schema = f"{VALID_RESULT_SCHEMA}, is_settled boolean, beats long"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        tariff: Tariff = STANDARD_TARIFF,
        lateness: int | None = LATENESS,
    ) -> None:
        self.receipts = AppendOnlyTable(spark, f"{output}/receipts", RECEIPT_SCHEMA)
        self.tariff = tariff
        self.lateness = lateness
        super().__init__(spark, checkpoint, self.receipts)
        self._settled_slots = self.keyed_state("slot_map", SLOT_MAP_SCHEMA, SLOT_KEY)

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        is_settled = (
            F.isnotnull("settled_unix")
            if "settled_unix" in batch_df.columns
            else F.lit(False)
        )
        decoded = decode_results(
            batch_df.withColumn("is_settled", is_settled), ["is_settled"]
        )
        valid_results = get_valid_results(decoded, kept=["is_settled"])
        return valid_results.withColumn(
            "is_tick", F.col("is_tick") & F.col("is_settled")
        )

    def admit(
        self, rows: DataFrame, buffered: DataFrame, since: int, progress: Progress
    ) -> DataFrame:
        if progress.is_vouched_for:
            event_unix = F.col("event_unix")
            is_settled = F.col("is_settled")
            # Every tick in a run must be due, and none may duplicate a buffered row.
            (buffered_until,) = buffered.agg(F.zeroifnull(F.max(event_unix))).first()
            due_until = buffered_until if self.lateness is None else progress.until
            can_compact = (
                is_settled & (event_unix > buffered_until) & (event_unix < due_until)
            )
            was_applied = is_settled & (event_unix < since)
            rows = deduplicate_into_runs(
                rows.where(~was_applied), self.tariff.tick_seconds, can_compact
            )
            rows = rows.join(buffered, list(EVENT_ORDER), "anti")
        else:
            rows = rows.withColumn("beats", F.lit(None).cast("long"))
        flagged = super().admit(rows, buffered, since, progress)
        return flagged.withColumn("is_timely", F.col("is_timely") | F.col("is_settled"))

    def apply(self, step: MicroBatchStep) -> None:
        self._settle(*self._history(step.due, step.number), step.number)

    def result(self) -> DataFrame:
        return self.receipts.read()

    def _history(
        self, results: DataFrame, batch_id: int
    ) -> tuple[SlotHistory, DataFrame]:
        """Return the history and keys of only the slots affected by `results`."""
        changes = get_slot_changes(results)
        columns = (*SLOT_KEY, *PLATE_KEY, *self.order, "op", *MEASURE_COLUMNS)
        # Materialize the joins: SlotHistory samples before sorting, which would run each twice.
        if self.progress(before=batch_id + 1).is_vouched_for:
            effective_changes = get_effective_changes(changes, self.tariff.tick_seconds)
            changes = materialize(effective_changes.select(*columns))
        slots = changes.select(*SLOT_KEY).distinct()
        initial_state = None
        if self._settled_slots.versions(before=batch_id):
            settled_slots = self._settled_slots.read(before=batch_id)
            initial_state = materialize(
                settled_slots.join(slots, list(SLOT_KEY), "semi")
            )
        return (
            SlotHistory.of(changes.select(*columns), self.order, initial_state),
            slots,
        )

    def _settle(self, history: SlotHistory, slots: DataFrame, batch_id: int) -> None:
        self.together(
            lambda: self._settled_slots.update(
                history.slot_map(), batch_id, replaced=slots
            ),
            lambda: self.receipts.append(history.receipts(self.tariff), batch_id),
        )


class LiveBoardStream(ReceiptStream):
    """Maintains the web dashboard's slot map, receipts, vehicle registry and per-site statistics.

    The slot map and statistics update immediately and are corrected when results arrive out of
    order. Receipts and the registry are written only once the watermark has passed.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        sites: DataFrame,
        tariff: Tariff = STANDARD_TARIFF,
        lateness: int | None = LATENESS,
    ) -> None:
        super().__init__(spark, output, checkpoint, tariff, lateness)
        self.sites = sites
        self.slot_map = KeyedTable(
            spark, f"{output}/slot_map", SLOT_MAP_SCHEMA, SLOT_KEY
        )
        self.registry = KeyedTable(
            spark, f"{output}/registry", REGISTRY_SCHEMA, PLATE_KEY
        )
        self.counts = SnapshotTable(spark, f"{output}/message_counts", _COUNTS_SCHEMA)
        self.statistics = SnapshotTable(
            spark, f"{output}/statistics", _LIVE_STATISTICS_SCHEMA
        )
        # As-of time of the statistics this instance last wrote, or None if they may be stale.
        self._priced_at: int | None = None

    def apply(self, step: MicroBatchStep) -> None:
        batch_id, self._priced_at = step.number, None
        history, _ = self._history(step.timely, batch_id)
        history = history.condensed(step.until)
        finalized = history.before(step.until)
        slots = history.slots_concerned()
        counts = boards.message_counts(step.arrived, run_length())
        counts = counts.unionByName(self.counts.read(before=batch_id))
        self.together(
            lambda: self._settle(finalized, slots, batch_id),
            lambda: self.slot_map.update(history.slot_map(), batch_id, replaced=slots),
            lambda: self.registry.update(
                finalized.registry(), batch_id, finalized.plates_concerned()
            ),
            lambda: self.counts.replace(
                _sum_message_counts(counts, "messages_processed"), batch_id
            ),
        )
        self.statistics.replace(self.statistics_at(step.clock), batch_id)
        self._priced_at = step.clock

    def statistics_at(self, as_of: int) -> DataFrame:
        """Return per-site statistics from the stored tables, priced at `as_of`."""
        if self._priced_at is not None and as_of == self._priced_at:
            return self.statistics.read()
        slot_map = self.slot_map.read()
        counts = self.counts.read()
        return boards.lot_statistics(self.sites, slot_map, counts, as_of, self.tariff)

    def snapshot_at(self, as_of: int) -> DataFrame:
        """Return the stored slot map, priced at `as_of`."""
        return boards.live_snapshot(self.slot_map.read(), as_of, self.tariff)

    def result(self) -> DataFrame:
        return self.snapshot_at(self.progress().clock)


class BoardRefresher(StreamingJob):
    """Republishes a live dashboard's documents on every trigger, priced at wall-clock time.

    It runs alongside the dashboard job, so prices keep updating when no messages arrive.
    """

    def __init__(self, board: LiveBoardStream, output: str, checkpoint: str) -> None:
        self.board = board
        self.documents = DocumentStore(board.spark, output)
        self.refreshes = 0
        super().__init__(board.spark, checkpoint, self.documents.table)

    def start_refreshing(
        self, interval_seconds: float = REFRESH_SECONDS
    ) -> StreamingQuery:
        """Start a query that publishes at the given interval until it is stopped."""
        return self.start(create_heartbeat_stream(self.spark), interval_seconds)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        board, now = self.board, int(time.time())
        snapshot = board.snapshot_at(now)
        documents = boards.snapshot_documents(
            board.sites, snapshot, board.counts.read()
        )
        self.documents.publish(documents, now, batch_id)
        self.refreshes += 1

    def result(self) -> DataFrame:
        return self.documents.table.read()


class ReportedBoardStream(StreamingJob):
    """Maintains the desk dashboards' last reported charges, totals and detail table.

    A streaming aggregation selects the latest change per slot, regardless of arrival order. Exits
    remain as tombstones in the state and stored map, so a stale update cannot reoccupy a slot.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, output: str, checkpoint: str, sites: DataFrame
    ) -> None:
        self.sites = sites
        self.deciding = KeyedTable(
            spark, f"{output}/slot_map", _LATEST_CHANGES_SCHEMA, SLOT_KEY
        )
        self.details = KeyedTable(
            spark, f"{output}/vehicle_table", _DETAIL_SCHEMA, ["site_id"]
        )
        self.statistics = SnapshotTable(
            spark, f"{output}/statistics", _REPORTED_STATISTICS_SCHEMA
        )
        super().__init__(
            spark, checkpoint, self.deciding, self.details, self.statistics
        )

    def start(
        self,
        source: DataFrame,
        interval_seconds: float | None = None,
        pace: DeliveryPolicy = DeliveryPolicy(),
    ) -> StreamingQuery:
        settings = {
            key: self.spark.conf.get(key, default)
            for key, default in _STATE_STORE_SETTINGS.items()
        }
        with temporary_settings(self.spark, settings):
            return super().start(source, interval_seconds, pace)

    def plan(self, source: DataFrame) -> DataFrame:
        change = F.struct(*PLATE_KEY, *EVENT_ORDER, "op", *MEASURE_COLUMNS)
        latest_change = F.max_by(
            change, F.when(F.isnotnull("op"), F.struct(*EVENT_ORDER))
        )
        return (
            get_valid_results(decode_results(source))
            .groupBy(*SLOT_KEY)
            .agg(F.count("*").alias("messages"), latest_change.alias("change"))
            .select(*SLOT_KEY, "messages", "change.*")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        updates = materialize_as_parquet(batch_df)
        self.deciding.update(updates, batch_id)
        latest_changes = self.deciding.read()
        affected_sites = updates.select("site_id").distinct()
        slot_map = build_slot_map(latest_changes)
        counts = _sum_message_counts(latest_changes, "messages")
        statistics = boards.lot_statistics(self.sites, slot_map, counts)
        details = boards.vehicle_table(slot_map.join(affected_sites, "site_id", "semi"))
        self.together(
            lambda: self.statistics.replace(statistics, batch_id),
            lambda: self.details.update(details, batch_id, replaced=affected_sites),
        )

    def result(self) -> DataFrame:
        return boards.slot_grid(
            slot_dimension(self.sites), build_slot_map(self.deciding.read())
        )


def _sum_message_counts(rows: DataFrame, count_column: str) -> DataFrame:
    return rows.groupBy("site_id").agg(F.sum(count_column).alias("messages_processed"))
