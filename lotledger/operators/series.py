"""Explode periodic series into rows numbered in time order, without shuffling the exploded rows.

A series is a single row representing one occurrence per period from `event_unix` to `last_unix`.
Series are split into fixed time spans. Row counts determine the starting offset of each span
within its key, so each task can explode and number its spans independently.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from lotledger.functions.clock import period_start
from lotledger.sources.scratch import materialize

_PERIODS_PER_SPAN = 128
# Spark would size tasks by the unexploded input, a poor estimate of the rows each task must sort.
_ROWS_PER_TASK = 500_000


def explode_numbered_series(
    series: DataFrame,
    period: int,
    keys: Sequence[str],
    tiebreakers: Sequence[str],
    start_offsets: DataFrame,
    number: str,
    on_end_offsets: Callable[[DataFrame], object] | None = None,
) -> DataFrame:
    """Explode series into one row per period, numbered per key by time and then `tiebreakers`.

    Numbering starts at the key's `number` value in `start_offsets`, or at 0 if there is none.
    The `on_end_offsets` callback receives the keys and the last `number` of each of their spans,
    which are known before any rows are exploded.
    """
    event_unix = F.col("event_unix")
    span_keys = [*keys, "_span"]
    segments = _split_into_spans(series, period)
    row_count = F.floor((F.col("last_unix") - event_unix) / period) + 1
    preceding_rows = F.sum("_rows").over(
        Window.partitionBy(*keys).orderBy("_span")
    ) - F.col("_rows")
    observation = Observation()
    spans = materialize(
        segments.groupBy(span_keys)
        .agg(F.sum(row_count).alias("_rows"))
        .join(start_offsets, list(keys), "left")
        .select(
            *span_keys, "_rows", (F.zeroifnull(number) + preceding_rows).alias("_first")
        )
        .observe(observation, F.zeroifnull(F.sum("_rows")).alias("total"))
    )
    if on_end_offsets:
        on_end_offsets(
            spans.select(*keys, (F.col("_first") + F.col("_rows") - 1).alias(number))
        )
    total_rows = observation.get["total"]
    parallelism = series.sparkSession.sparkContext.defaultParallelism
    span_window = Window.partitionBy(*span_keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    row_index = F.row_number().over(span_window.orderBy(event_unix, *tiebreakers)) - 1
    # Each span's offset row has a null timestamp, so it sorts first and is dropped by the explode.
    return (
        segments.unionByName(spans.drop("_rows"), allowMissingColumns=True)
        .repartition(
            parallelism * (total_rows // (parallelism * _ROWS_PER_TASK) + 1), *span_keys
        )
        .withColumn("_first", F.max("_first").over(span_window.orderBy(event_unix)))
        .withColumn(
            "event_unix", F.explode(F.sequence(event_unix, "last_unix", F.lit(period)))
        )
        .withColumn(number, F.col("_first") + row_index)
        .drop("last_unix", "_span", "_first")
    )


def _split_into_spans(series: DataFrame, period: int) -> DataFrame:
    """Split each series into one segment per `_span` in which it has an occurrence."""
    first = F.col("event_unix")
    last = F.col("last_unix")
    span_start = F.col("_span")
    span_seconds = _PERIODS_PER_SPAN * period
    bounds = {
        "event_unix": F.greatest(
            first, span_start + F.pmod(first - span_start, F.lit(period))
        ),
        "last_unix": F.least(last, span_start + (span_seconds - 1)),
    }
    return (
        series.where(first <= last)
        .withColumn(
            "_span",
            F.explode(
                F.sequence(period_start(first, span_seconds), last, F.lit(span_seconds))
            ),
        )
        .withColumns(bounds)
        .where(first <= last)
    )
