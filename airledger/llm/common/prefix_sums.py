"""Distributed prefix sums (running totals) within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.sources.scratch import Workspace


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    amount: Column,
    group_by: Sequence[str],
    order_by: Sequence[str],
    workspace: Workspace,
) -> DataFrame:
    """Add the exclusive prefix sum of ``amount`` within each group. An amount of 1 gives zero-based row numbers.

    A plain window would sort an entire group in one task. Instead, rows are range-partitioned into slices,
    and each slice is a separate window partition, starting with an offset row that holds the preceding slices' total.
    Ties in ``order_by`` are broken arbitrarily.
    """
    # Range bounds are sampled, so materialize the slices to keep them stable across both reads and any retries.
    slices = workspace.stage(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    slices = slices.withColumn("_amount", amount)

    def sum_preceding(partition_cols: Sequence[str], sort_cols: Sequence) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum("_amount").over(window), F.lit(0))

    totals = slices.groupBy(*group_by, "_slice").agg(F.sum("_amount").alias("_amount"))
    offsets = totals.withColumns(
        {"_amount": sum_preceding(group_by, ["_slice"]), "_is_row": F.lit(False)}
    )
    with_offsets = slices.withColumn("_is_row", F.lit(True)).unionByName(
        offsets, allowMissingColumns=True
    )
    summed = with_offsets.withColumn(
        output_col, sum_preceding([*group_by, "_slice"], ["_is_row", *order_by])
    )
    return summed.filter("_is_row").drop("_slice", "_amount", "_is_row")
