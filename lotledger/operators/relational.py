"""Skew-tolerant relational operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.operators.slicing import find_hot_keys, shuffle_partitions

_NUMBERS_PER_CHUNK = 1024


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key, plus any extra aggregates over all rows for that key.

    Uses an aggregation so that hot keys are partially aggregated before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_last")
    return (
        df.groupBy(*keys)
        .agg(latest, *(column.alias(name) for name, column in aggregates.items()))
        .select(
            *(name if name in keys else f"_last.{name}" for name in df.columns),
            *aggregates,
        )
    )


def get_top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key, with a 1-based row number in `rank_col`.

    Spark pushes this window limit down to each input partition, before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = ("seq",),
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table of any size with few rows per key.

    Hot-key rows are salted with a hash of the `spread_by` columns, and only the lookup rows for
    those keys are replicated across salts. Spark's skew join optimization is not reliable here:
    it skips a join that shares its partitioning with an upstream or downstream aggregation.
    """
    keys, hot_keys = list(keys), find_hot_keys(skewed_df, keys)
    if hot_keys is None:
        return skewed_df.join(lookup_df, keys, how)
    num_salts = F.coalesce("_slices", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(hot_keys, keys, "left").withColumn("_salt", salt).drop("_slices")

    salted = add_salt(skewed_df, F.pmod(F.hash(*spread_by), num_salts))
    replicated = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def explode_range(
    df: DataFrame, output_col: str, first: Column, last: Column
) -> DataFrame:
    """Explode each row into one per integer from `first` to `last` inclusive, in `output_col`.

    Ranges are split into chunks and repartitioned before being exploded, so a long range
    creates neither a huge array nor a straggler task.
    """
    chunk_start = F.col("_chunk")
    range_end = F.col("_last")
    chunks = (
        df.withColumns({"_first": first, "_last": last})
        .where(F.col("_first") <= range_end)
        .withColumn(
            "_chunk",
            F.explode(F.sequence("_first", range_end, F.lit(_NUMBERS_PER_CHUNK))),
        )
        .repartition(shuffle_partitions(df))
    )
    values = F.sequence(
        chunk_start, F.least(chunk_start + (_NUMBERS_PER_CHUNK - 1), range_end)
    )
    return chunks.withColumn(output_col, F.explode(values)).drop(
        "_first", "_last", "_chunk"
    )
