"""DataFrame helpers shared by several operators. None of them runs Python on the executors."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from lotledger.operators.slicing import shuffle_partitions
from lotledger.sources.scratch import materialize_as_parquet


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame from JSON-serializable rows, embedded as a query plan literal."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    return spark.range(1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(struct_type)))
    )


def build_output_schema(
    df: DataFrame, passthrough_cols: Sequence[str], added_ddl: str
) -> StructType:
    """Build a schema of the passthrough columns followed by the fields in `added_ddl`."""
    return StructType(
        [*df.select(*passthrough_cols).schema, *StructType.fromDDL(added_ddl)]
    )


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    weight: Column,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the sum of `weight` over the preceding rows with the same keys.

    `df` must be materialized. It is range-partitioned evenly, splitting ties where needed, and only
    subtotals are combined across partitions, so this scales even if all rows share one key. Nulls
    are treated as a regular key value and sort first.
    """
    group_key = F.struct(F.lit(0), *keys)
    keyed = df.withColumns(
        {
            "_key": group_key,
            "_weight": weight.cast("long"),
            "_row": F.monotonically_increasing_id(),
        }
    )
    partitioned = keyed.repartitionByRange(
        shuffle_partitions(df), *keys, *order_by, "_row"
    )
    partitioned = materialize_as_parquet(
        partitioned.withColumn("_range", F.spark_partition_id())
    )

    def sum_preceding(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return F.sum("_weight").over(window) - F.col("_weight")

    subtotals = partitioned.groupBy("_key", "_range").agg(
        F.sum("_weight").alias("_weight")
    )
    offsets = subtotals.select(
        "_key", "_range", sum_preceding(["_key"], ["_range"]).alias("_start")
    )
    local_sum = sum_preceding(["_key", "_range"], [*order_by, "_row"])
    joined = partitioned.join(offsets, ["_key", "_range"])
    return joined.select(*df.columns, (F.col("_start") + local_sum).alias(output_col))
