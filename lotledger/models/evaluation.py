"""Model evaluation on holdout data against a naive baseline."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.domain import DAY

logger = logging.getLogger(__name__)

# The most recent days of history are held out from training.
HELD_OUT_SECONDS = 3 * DAY


@dataclass(frozen=True)
class Backtest:
    """Holdout rows with the columns `actual_<target>`, `predicted_<target>` and `baseline`."""

    rows: DataFrame
    target: str
    loss: Callable[[Column, Column], Column]

    def predictions(self) -> DataFrame:
        return self.rows.drop("baseline")

    def errors(self, *group_cols: str) -> DataFrame:
        """Compute the mean loss of the model and the baseline, overall or per group."""
        actual = F.col(f"actual_{self.target}")
        model_error = F.avg(self.loss(F.col(f"predicted_{self.target}"), actual))
        baseline_error = F.avg(self.loss(F.col("baseline"), actual))
        return self.rows.groupBy(*group_cols).agg(
            F.count("*").alias("held_out_rows"),
            model_error.alias("model_error"),
            baseline_error.alias("baseline_error"),
            F.try_divide(model_error, baseline_error).alias("error_ratio"),
        )

    def report(self) -> dict:
        """Log and return the overall error metrics. Warn if the baseline outperforms the model."""
        metrics = self.errors().first().asDict()
        level = logging.WARNING if (metrics["error_ratio"] or 0) > 1 else logging.INFO
        logger.log(level, "held-out error in %s: %s", self.target, metrics)
        return metrics
