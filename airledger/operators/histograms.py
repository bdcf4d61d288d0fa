"""Exact medians and quantiles from histograms.

Delays are whole minutes, so any number of flights reduces to a few thousand (value, weight) rows
per group. Rows are partially aggregated before the first shuffle and distributed by value, so only
a group's histogram, never its raw rows, is sorted in a single partition.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def histogram(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    flags: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Count rows as ``weight`` per key, ``measure`` (a column name) and ``value``, including nulls.

    Each entry in ``flags`` adds a count of the rows that satisfy its condition.
    """
    flag_counts = [F.count_if(flag).alias(name) for name, flag in (flags or {}).items()]
    stack_args = [arg for name in measures for arg in (F.lit(name), F.col(name))]
    unpivoted_df = df.select(
        "*", F.stack(F.lit(len(measures)), *stack_args).alias("measure", "value")
    )
    return unpivoted_df.groupBy(*keys, "measure", "value").agg(
        F.count("*").alias("weight"), *flag_counts
    )


def _progress(
    weight: Column, keys: Sequence[str], value_col: str
) -> tuple[Column, Column]:
    """Return the group's cumulative weight through the current row, and its total weight."""
    window = Window.partitionBy(*keys).orderBy(value_col)
    cumulative = F.sum(weight).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return cumulative, F.sum(weight).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )


def quantiles(
    histogram_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return the total ``weight`` and discrete (inverse CDF) quantiles per key. Values must be non-null."""
    cumulative, total = _progress(F.col("weight"), keys, value_col)
    quantile_exprs = [
        F.min(F.when(F.col("_share") >= p, F.col(value_col))).alias(name)
        for name, p in probabilities.items()
    ]
    return (
        histogram_df.withColumn("_share", cumulative / total)
        .groupBy(*keys)
        .agg(F.sum("weight").alias("weight"), *quantile_exprs)
    )


def _flag_median_rows(
    histogram_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Flag the one or two histogram rows that hold a group's middle values."""
    weight = F.when(F.isnotnull(value_col), F.col("weight"))
    cumulative, total = _progress(weight, keys, value_col)
    return histogram_df.withColumn(
        "_middle", (2 * cumulative - total).between(0, 2 * weight)
    )


def with_median(
    histogram_df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the group's weighted median of ``value_col`` to each histogram row."""
    median = F.avg(F.when(F.col("_middle"), F.col(value_col))).over(
        Window.partitionBy(*keys)
    )
    return (
        _flag_median_rows(histogram_df, keys, value_col)
        .withColumn(output_col, median)
        .drop("_middle")
    )


def summarize(
    histogram_df: DataFrame, keys: Sequence[str], **agg_exprs: Column
) -> DataFrame:
    """Aggregate a histogram to one row per key using the named expressions (see `Measure`)."""
    # Repartition by key so that the per-measure windows and the final aggregation share one shuffle.
    flagged_df = _flag_median_rows(
        histogram_df.repartition(*keys), [*keys, "measure"], "value"
    )
    return flagged_df.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()]
    )


@dataclass(frozen=True)
class Measure:
    """Aggregates of one column, for `summarize`. All except counts and totals are null if there are no values."""

    name: str

    def total(self, expr: str, condition: str = "true") -> Column:
        """Sum ``expr`` over this measure's histogram rows matching ``condition``, defaulting to 0. Both are SQL."""
        return F.expr(
            f"coalesce(sum({expr}) FILTER (WHERE measure = '{self.name}' AND {condition}), 0)"
        )

    def rows(self) -> Column:
        """Count all rows, including those with null values."""
        return self.total("weight")

    def known(self) -> Column:
        """Count non-null values."""
        return self.total("weight", "value IS NOT NULL")

    def missing(self) -> Column:
        """Count null values."""
        return self.total("weight", "value IS NULL")

    def mean(self) -> Column:
        """Return the mean of the non-null values."""
        return F.try_divide(self.total("double(value) * weight"), self.known())

    def median(self) -> Column:
        """Return the median, averaging the two middle values if the count is even."""
        return F.expr(f"avg(value) FILTER (WHERE measure = '{self.name}' AND _middle)")

    def share_up_to(self, threshold: int) -> Column:
        """Return the fraction of non-null values at or below ``threshold``."""
        return F.try_divide(self.total("weight", f"value <= {threshold}"), self.known())

    def share_above(self, threshold: int) -> Column:
        """Return the fraction of non-null values above ``threshold``."""
        return F.try_divide(self.total("weight", f"value > {threshold}"), self.known())
