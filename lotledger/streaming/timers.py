"""Produce ticks, overstay alerts and write-offs in a single pass over the raw feed."""

from functools import partial

from pyspark.sql import Column, SparkSession

from lotledger.domain import STANDARD_TARIFF, Tariff
from lotledger.operators.ledger import Ledger
from lotledger.streaming.accounts import OverstayAlertStream, StateExpiryStream
from lotledger.streaming.billing import BillingStream, LedgerStep
from lotledger.streaming.ordered import MicroBatchStep


class VehicleTimersStream(BillingStream):
    """Billing stream that also drives `overstays` and `expiries` without starting their queries.

    The feed is decoded and ordered once for all three jobs. Alerts reuse the billing ledger.
    Write-offs keep separate balances because an expiry does not stop ticks.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        tariff: Tariff = STANDARD_TARIFF,
    ) -> None:
        super().__init__(spark, f"{output}/results", checkpoint, tariff)
        self.overstays = OverstayAlertStream(
            spark, f"{output}/alerts", f"{checkpoint}/alerts"
        )
        self.expiries = StateExpiryStream(
            spark, f"{output}/write_offs", f"{checkpoint}/write_offs", tariff=tariff
        )
        self.outputs += self.overstays.outputs + self.expiries.outputs

    def apply(self, step: MicroBatchStep) -> None:
        self.together(partial(super().apply, step), partial(self.expiries.apply, step))

    def has_timer(self, step: MicroBatchStep) -> Column:
        return self.overstays.has_timer(step)

    def emit(self, ledger: Ledger, step: LedgerStep) -> None:
        self.together(
            partial(super().emit, ledger, step),
            partial(self.overstays.emit, ledger, step),
        )
