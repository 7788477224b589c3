"""Streaming billing with per-partition metrics for every consumed message."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.domain import PLATE_KEY, STANDARD_TARIFF, Action, Tariff
from lotledger.operators.events import EVENT_COLUMNS, usable_events
from lotledger.operators.ledger import Ledger
from lotledger.operators.results import is_tick
from lotledger.operators.topics import PARTITION_KEYS
from lotledger.sources.scratch import materialize
from lotledger.streaming.billing import BillingStream, LedgerStep

_TOPIC_PARTITION_FIELDS = "topic string, partition_no int"
_METRIC_COLUMNS = (
    "invalid_messages late_events ignored_events applied_events ticks revenue".split()
)
_METRICS_SCHEMA = f"site_id long, {_TOPIC_PARTITION_FIELDS}, " + ", ".join(
    f"{n} long" for n in ("next_offset", *_METRIC_COLUMNS)
)


class PartitionMetricsBillingStream(BillingStream):
    """Billing stream that tracks each topic partition's next offset and metrics in `accounts`.

    Unless still buffered, a message is counted as invalid, late, ignored or applied. A result is
    attributed to the partition of the message with the same `seq`, so a tick counts toward the
    partition of the message that started its parking spell.
    """

    row_schema = f"{BillingStream.row_schema}, {_TOPIC_PARTITION_FIELDS}"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        tariff: Tariff = STANDARD_TARIFF,
    ) -> None:
        super().__init__(spark, output, checkpoint, tariff)
        self.accounts = self.state_table("accounts", _METRICS_SCHEMA)
        schema = (
            f"license_plate string, seq long, site_id long, {_TOPIC_PARTITION_FIELDS}"
        )
        self._spell_origins = self.keyed_state("spell_origins", schema, PLATE_KEY)

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        partition_cols = ("topic", "partition_no")
        return usable_events(batch_df, partition_cols).select(
            *EVENT_COLUMNS, "received_at", *partition_cols
        )

    def emit(self, ledger: Ledger, step: LedgerStep) -> None:
        changelog_df = materialize(
            ledger.full_changelog(step.as_of, step.since, step.resting)
        )
        prev_origins_df = self._spell_origins.read(before=step.number).drop(*PLATE_KEY)
        origins_df = step.due.select(*prev_origins_df.columns).union(prev_origins_df)
        spells_df = ledger.balances().select(
            *PLATE_KEY, F.col("spell.spell_seq").alias("seq")
        )
        spells_df = spells_df.join(origins_df, "seq")
        self.together(
            lambda: self.send(changelog_df, step),
            lambda: self._spell_origins.update(
                spells_df, step.number, replaced=step.opening
            ),
            lambda: self.accounts.replace(
                self._accounts(changelog_df, origins_df, step), step.number
            ),
        )

    def _accounts(
        self, changelog_df: DataFrame, origins_df: DataFrame, step: LedgerStep
    ) -> DataFrame:
        """Return cumulative metrics. Messages start as invalid and each stage reclassifies them."""
        row_count = F.count("*")
        next_offset = (F.max("offset_no") + 1).alias("next_offset")
        consumed_counts_df = step.batch.groupBy(PARTITION_KEYS).agg(
            row_count.alias("invalid_messages"), next_offset
        )
        late_count = F.count_if(~F.col("is_timely")).alias("late_events")
        valid_counts_df = step.arrived.groupBy(PARTITION_KEYS).agg(
            (-row_count).alias("invalid_messages"), late_count
        )
        due_counts_df = step.due.groupBy(PARTITION_KEYS).agg(
            row_count.alias("ignored_events")
        )
        output_metrics_df = changelog_df.groupBy("seq").agg(
            (-F.count_if(~is_tick())).alias("ignored_events"),
            F.count_if(~is_tick()).alias("applied_events"),
            F.count_if(is_tick()).alias("ticks"),
            F.sum(F.when(F.col("action") == Action.EXITING, F.col("total_cost"))).alias(
                "revenue"
            ),
        )
        metric_dfs = [
            self.accounts.read(before=step.number),
            consumed_counts_df,
            valid_counts_df,
            due_counts_df,
        ]
        metric_dfs.append(output_metrics_df.join(origins_df, "seq"))
        combined_df = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), metric_dfs
        )
        sums = (F.zeroifnull(F.sum(name)).alias(name) for name in _METRIC_COLUMNS)
        return combined_df.groupBy(PARTITION_KEYS).agg(
            F.max("next_offset").alias("next_offset"), *sums
        )
