"""Skew-tolerant running aggregates over each key's history.

A window partitioned by plate sorts all rows of a plate in one task, and one plate (`NOREAD`)
can account for a third of a feed. A `Timeline` therefore splits the history of each hot key into
consecutive slices and evaluates the window per slice. Each slice is also reduced to one summary
row; the summaries are accumulated across slices and broadcast back to complete the result.

Without hot keys, a timeline is a single ordinary window.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lotledger.operators.relational import get_latest_per_key
from lotledger.operators.slicing import SliceBoundaries
from lotledger.sources.scratch import materialize


@dataclass(frozen=True)
class ScanAggregate(ABC):
    """An associative aggregate of a column over a range of rows."""

    value: Column

    @abstractmethod
    def aggregate(self, values: Column) -> Column:
        """Return the aggregate expression to evaluate over a window frame."""

    @abstractmethod
    def merge(self, partial: Column, carry: Column) -> Column:
        """Merge the partial result within a slice with the carry from previously scanned slices."""

    def summarize(self, sort_key: Column, backwards: bool) -> Column:
        """Aggregate a whole slice without relying on input row order."""
        return self.aggregate(self.value)


class NearestNonNull(ScanAggregate):
    """The non-null value nearest to the current row."""

    def aggregate(self, values: Column) -> Column:
        return F.last(values, ignorenulls=True)

    def merge(self, partial: Column, carry: Column) -> Column:
        return F.coalesce(partial, carry)

    def summarize(self, sort_key: Column, backwards: bool) -> Column:
        agg_func = F.min_by if backwards else F.max_by
        return agg_func(self.value, F.when(self.value.isNotNull(), sort_key))


class RunningSum(ScanAggregate):
    """A running sum, which is 0 for an empty frame."""

    def aggregate(self, values: Column) -> Column:
        return F.sum(values)

    def merge(self, partial: Column, carry: Column) -> Column:
        return F.zeroifnull(partial) + F.zeroifnull(carry)


class RunningMax(ScanAggregate):
    """A running maximum."""

    def aggregate(self, values: Column) -> Column:
        return F.max(values)

    def merge(self, partial: Column, carry: Column) -> Column:
        return F.greatest(partial, carry)


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by `keys` and ordered by `order`. Successive scans share one shuffle.

    For example, to add the plate's previous status to each event:

        Timeline.of(events, PLATE_KEY, EVENT_ORDER).before(
            previous_status=NearestNonNull(F.col("status_code"))
        ).rows
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    cuts: SliceBoundaries | None = None
    needs_summaries: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        resets: Column | None = None,
        has_copies: bool = False,
    ) -> Timeline:
        """Build a timeline, slicing any hot keys. Materialize `df` first if it is costly to re-read.

        `resets` marks rows after which a key's state resets, so no scan needs to cross them.
        Slices that end at such rows need no summaries.

        `has_copies` indicates that rows with the same key and order values are duplicates, of
        which the caller needs only one. Heavily duplicated input is then deduplicated before the
        shuffle; small numbers of duplicates are left in place.
        """
        boundaries = SliceBoundaries.find(df, keys, order, resets)
        if boundaries is None:
            return cls(df, keys, order)
        if has_copies and boundaries.repeat_a_position():
            return cls.of(
                materialize(df.dropDuplicates([*keys, *order])), keys, order, resets
            )
        if resets is not None and (
            aligned := boundaries.at_resets() or boundaries.moved_to(df.where(resets))
        ):
            return cls(aligned.number_slices(df), keys, order, aligned)
        return cls(
            boundaries.number_slices(df), keys, order, boundaries, needs_summaries=True
        )

    @property
    def is_sliced(self) -> bool:
        return self.cuts is not None

    def for_rows(self, df: DataFrame) -> Timeline:
        """Apply the same slice boundaries to `df`, which must include this timeline's reset rows."""
        return replace(self, rows=self.cuts.number_slices(df) if self.cuts else df)

    def before(self, **aggregates: ScanAggregate) -> Timeline:
        """Add a column for each aggregate, over the key's preceding rows."""
        return self._scan(aggregates, inclusive=False, backwards=False)

    def through(self, **aggregates: ScanAggregate) -> Timeline:
        """Add a column for each aggregate, over the key's preceding rows and the current row."""
        return self._scan(aggregates, inclusive=True, backwards=False)

    def after(self, **aggregates: ScanAggregate) -> Timeline:
        """Add a column for each aggregate, over the key's following rows."""
        return self._scan(aggregates, inclusive=False, backwards=True)

    def ahead(self, **values: Column) -> Timeline:
        """Add each value from the key's next row, like `lead`. The values must not be null."""
        if self.needs_summaries:
            return self.after(
                **{name: NearestNonNull(value) for name, value in values.items()}
            )
        return self.with_columns(
            **{name: self._lead(value) for name, value in values.items()}
        )

    def last_rows(self, *columns: str) -> DataFrame:
        """Select `columns`, which must include the keys, from each key's last row."""
        is_last = self._lead(F.lit(True)).isNull()
        last_per_slice = self.rows.withColumn("_ends_slice", is_last).where(
            "_ends_slice"
        )
        if not self.is_sliced:
            return last_per_slice.select(*columns)
        return get_latest_per_key(
            last_per_slice.select(*columns, "_slice"), self.keys, ["_slice"]
        ).drop("_slice")

    def where(self, condition: Column) -> Timeline:
        """Filter the rows used by subsequent scans."""
        return replace(self, rows=self.rows.where(condition))

    def with_columns(self, **columns: Column) -> Timeline:
        """Add or replace columns other than the key and order columns."""
        return replace(self, rows=self.rows.withColumns(columns))

    def _group(self) -> list[str]:
        # Partitioning by `_is_busy` lets the summaries' filter on it be pushed below any window.
        return [*self.keys, "_is_busy", "_slice"] if self.is_sliced else list(self.keys)

    def _lead(self, value: Column) -> Column:
        """Return the value in the slice's next row, avoiding the second sort of a backward scan."""
        return F.lead(value).over(
            Window.partitionBy(*self._group()).orderBy(*self.order)
        )

    def _scan(
        self, aggregates: dict[str, ScanAggregate], inclusive: bool, backwards: bool
    ) -> Timeline:
        df, carry = self.rows, dict.fromkeys(aggregates, F.lit(None))
        if self.needs_summaries:
            df = df.join(
                self._beyond_slices(aggregates, backwards),
                [*self.keys, "_slice"],
                "left",
            )
            carry = {name: F.col("_beyond")[name] for name in aggregates}
        window = _build_running_window(self._group(), self.order, inclusive, backwards)
        columns = {
            name: agg.merge(agg.aggregate(agg.value).over(window), carry[name])
            for name, agg in aggregates.items()
        }
        return replace(self, rows=df.withColumns(columns).drop("_beyond"))

    def _beyond_slices(
        self, aggregates: dict[str, ScanAggregate], backwards: bool
    ) -> DataFrame:
        """Return one row per slice of a hot key, aggregating the slices before it in scan order."""
        sort_key = F.struct(*self.order)
        summaries = (
            self.rows.where("_is_busy")
            .groupBy(*self.keys, "_slice")
            .agg(
                *(
                    agg.summarize(sort_key, backwards).alias(name)
                    for name, agg in aggregates.items()
                )
            )
        )
        window = _build_running_window(
            self.keys, ["_slice"], inclusive=False, backwards=backwards
        )
        carry = F.struct(
            *(
                agg.aggregate(F.col(name)).over(window).alias(name)
                for name, agg in aggregates.items()
            )
        )
        carry_per_slice = summaries.select(*self.keys, "_slice", carry.alias("_beyond"))
        # Materialize now; otherwise each subsequent scan would double the size of the query plan.
        return F.broadcast(materialize(carry_per_slice))


def _build_running_window(
    partition_keys: Sequence[str],
    order: Sequence[str],
    inclusive: bool,
    backwards: bool,
) -> WindowSpec:
    ordering = map(F.desc if backwards else F.asc, order)
    end = Window.currentRow if inclusive else -1
    return (
        Window.partitionBy(*partition_keys)
        .orderBy(*ordering)
        .rowsBetween(Window.unboundedPreceding, end)
    )
