"""Split the history of a hot key into contiguous slices of similar size.

Boundaries come from a sample, as in range partitioning. They affect only how work is
distributed, never the results. The sample size is capped, which bounds the number of
boundaries and slices, and therefore the metadata that is collected or broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key is hot if its row count exceeds both this setting and the average shuffle partition size.
HOT_KEY_ROWS_SETTING = "spark.lotledger.busyKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

MAX_SAMPLES = 250_000
_SAMPLES_PER_HOT_KEY = 32
_SAMPLES_PER_SLICE = 4
_MAX_SAMPLING_TASKS = 32
_MAX_MERGED_SLICES = 2
# Oversample reset rows by this factor so that nearly every slice has a sampled reset.
_RESET_OVERSAMPLING_FACTOR = 8


@dataclass(frozen=True)
class SliceBoundaries:
    """Sorted slice end positions for each hot key, stored in the `_cuts` column.

    `reset_table` has the same schema but holds only reset positions. It is None if too few
    resets were sampled.
    """

    table: pa.Table
    keys: Sequence[str]
    order: Sequence[str]
    reset_table: pa.Table | None = None

    @classmethod
    def find(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        is_reset: Column | None = None,
    ) -> SliceBoundaries | None:
        """Compute slice boundaries from a sample of `df`, or return None if no key is hot."""
        setting = df.sparkSession.conf.get(
            HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)
        )
        hot_key_threshold = int(setting)
        num_partitions = shuffle_partitions(df)
        sample_size = (
            num_partitions * _SAMPLES_PER_HOT_KEY * (1 if is_reset is None else 2)
        )
        weight = (
            F.lit(1.0)
            if is_reset is None
            else F.when(is_reset, 1 / _RESET_OVERSAMPLING_FACTOR).otherwise(1.0)
        )
        sample = F.struct(F.struct(*order).alias("position"), weight.alias("weight"))
        samples = (
            df.select(
                *keys, sample.alias("_mark"), (F.rand(seed=1) * weight).alias("_draw")
            )
            .where(F.col("_draw") < _SAMPLES_PER_HOT_KEY / hot_key_threshold)
            .repartition(min(num_partitions, _MAX_SAMPLING_TASKS), "_draw")
            .orderBy("_draw")
            .limit(min(sample_size, MAX_SAMPLES))
            .groupBy(*keys)
            .agg(
                F.collect_list("_mark").alias("_marks"),
                F.sum("_mark.weight").alias("_weight"),
            )
            .where(F.col("_weight") >= _SAMPLES_PER_HOT_KEY)
            .select(*keys, F.sort_array("_marks").alias("_marks"))
            .toArrow()
        )
        if not samples.num_rows:
            return None
        return cls(
            _compute_boundaries(samples, at_resets=False),
            keys,
            order,
            _compute_boundaries(samples, at_resets=True),
        )

    def at_resets(self) -> SliceBoundaries | None:
        """Return boundaries just after the sampled resets, if available, without another scan."""
        return (
            None if self.reset_table is None else replace(self, table=self.reset_table)
        )

    def repeat_a_position(self) -> bool:
        """Check for duplicate boundaries, where tied rows fill a slice and cannot be split."""
        return any(
            boundaries[index] == boundaries[index - 1]
            for boundaries in self.table["_cuts"].to_pylist()
            for index in range(1, len(boundaries))
        )

    def moved_to(self, df: DataFrame) -> SliceBoundaries | None:
        """Realign boundaries to just after the first row of `df` in each slice.

        Returns None unless nearly every slice contains such a row.
        """
        first_positions = (
            self.number_slices(df)
            .where("_is_busy")
            .groupBy(*self.keys, "_slice")
            .agg(F.min(F.struct(*self.order)).alias("_position"))
        )
        realigned = replace(
            self, table=_collect_sorted_positions(first_positions, self.keys).toArrow()
        )
        num_slices = sum(self._counts()) + self.table.num_rows
        return (
            realigned
            if sum(realigned._counts()) >= num_slices - _MAX_MERGED_SLICES
            else None
        )

    def number_slices(self, df: DataFrame) -> DataFrame:
        """Add the hot-key flag `_is_busy` and `_slice`, the number of boundaries before each row.

        Uses a binary search over the boundaries, unrolled so that Spark can compile it.
        """
        boundaries = F.broadcast(df.sparkSession.createDataFrame(self.table))
        is_hot_key = F.isnotnull("_cuts")
        slice_index = F.col("_slice")
        df = df.join(boundaries, list(self.keys), "left").withColumns(
            {
                "_is_busy": is_hot_key,
                "_position": F.when(is_hot_key, F.struct(*self.order)),
                "_slice": F.lit(0),
            }
        )
        for bit in reversed(range(max(self._counts()).bit_length())):
            step = 1 << bit
            is_after_boundary = F.get("_cuts", slice_index.bitwiseOR(step - 1)) < F.col(
                "_position"
            )
            df = df.withColumn(
                "_slice",
                slice_index.bitwiseOR(F.when(is_after_boundary, step).otherwise(0)),
            )
        return df.drop("_cuts", "_position")

    def _counts(self) -> list[int]:
        return [len(boundaries) for boundaries in self.table["_cuts"]]


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the hot keys and the number of `_slices` each needs, or None if there are none."""
    boundaries = SliceBoundaries.find(df, keys, order=keys)
    if boundaries is None:
        return None
    boundaries_df = df.sparkSession.createDataFrame(boundaries.table)
    return F.broadcast(
        boundaries_df.select(*keys, (F.size("_cuts") + 1).alias("_slices"))
    )


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _compute_boundaries(samples: pa.Table, at_resets: bool) -> pa.Table | None:
    """Choose boundaries by cumulative sample weight. Return None if a slice would still be hot."""
    boundaries = []
    for key_samples in samples["_marks"]:
        positions, weights = key_samples.values.flatten()
        boundary_indices, slice_weight = [], 0.0
        for index, weight in enumerate(weights.to_pylist()):
            slice_weight += weight
            if slice_weight >= _SAMPLES_PER_HOT_KEY:
                return None
            if slice_weight >= _SAMPLES_PER_SLICE and (weight < 1 or not at_resets):
                boundary_indices.append(index)
                slice_weight = 0.0
        boundaries.append(positions.take(boundary_indices))
    offsets = [0, *accumulate(map(len, boundaries))]
    boundary_lists = pa.ListArray.from_arrays(offsets, pa.concat_arrays(boundaries))
    return samples.drop_columns("_marks").append_column("_cuts", boundary_lists)


def _collect_sorted_positions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sort_array(F.collect_list("_position")).alias("_cuts")
    )
