"""End-to-end pipeline from raw events through billing and a stored result feed to the board."""

from pyspark.sql import DataFrame, SparkSession

from lotledger.domain import STANDARD_TARIFF, Tariff
from lotledger.streaming.billing import BillingStream
from lotledger.streaming.boards import LiveBoardStream
from lotledger.streaming.job import run_queries
from lotledger.streaming.progress import DeliveryPolicy


class EventsToBoardPipeline:
    """Two streaming queries, one keyed by plate and one by slot, each with its own checkpoint."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        sites: DataFrame,
        tariff: Tariff = STANDARD_TARIFF,
    ) -> None:
        self.billing = BillingStream(
            spark, f"{output}/results", f"{checkpoint}/billing", tariff
        )
        self.board = LiveBoardStream(
            spark, f"{output}/board", f"{checkpoint}/board", sites, tariff
        )
        self._results = self.billing.feed.read_stream(spark)

    def run(
        self,
        source_df: DataFrame,
        interval_seconds: float | None = None,
        pace: DeliveryPolicy = DeliveryPolicy(),
    ) -> None:
        """Run both stages concurrently or, without an interval, drain their backlogs in sequence."""
        if interval_seconds is None:
            self.billing.run(source_df, pace=pace)
            self.board.run(self._results, pace=pace)
        else:
            run_queries(
                lambda: self.billing.start(source_df, interval_seconds, pace),
                lambda: self.board.start(self._results, interval_seconds, pace),
            )

    def finish(
        self, source_df: DataFrame, pace: DeliveryPolicy = DeliveryPolicy()
    ) -> None:
        """Flush both stages once the raw feed has ended."""
        self.billing.finish(source_df, pace)
        self.board.finish(self._results, pace)

    def result(self) -> DataFrame:
        """Return per-site statistics, priced as of the latest arrival seen by billing."""
        return self.board.statistics_at(self.billing.progress().clock)
