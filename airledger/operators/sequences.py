"""Skew-tolerant lag, lead and running sums over groups of any size.

A window function sorts each group in one task. `Ordering.split` leaves normal-sized groups to regular
windows and range-partitions oversized groups into consecutive slices. Each slice is its own window
partition, and values cross slice boundaries through a summary table with one row per slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airledger.operators.joins import broadcast_if_small, join_null_safe
from airledger.sources.scratch import staged

MAX_GROUP_ROWS = 100_000

_SLICE = "_slice"


@dataclass(frozen=True)
class Ordering:
    """A window partitioned by ``group`` and sorted by ``order`` (ascending, nulls last), which must have no ties."""

    group: Sequence[str]
    order: Sequence[str]

    def split(
        self,
        rows: DataFrame,
        max_rows: int = MAX_GROUP_ROWS,
        census: DataFrame | None = None,
    ) -> list[DataFrame]:
        """Split rows into normal-sized groups and, if any, sliced oversized groups, for the ``with_*`` methods.

        Group sizes are estimated from ``census`` if given. It should be cheaper to scan than ``rows``,
        and must have a subset of the group columns and at least as many rows for each of their values.
        """
        census = rows if census is None else census
        group_cols = [name for name in self.group if name in census.columns]
        group_sizes = census.groupBy(*group_cols).count()
        oversized_groups = staged(
            group_sizes.filter(F.col("count") > max_rows).select(*group_cols),
            "oversized-groups",
        )
        if oversized_groups.isEmpty():
            return [rows]
        # Stage the input so that the two branches do not each recompute its upstream shuffles.
        rows = staged(rows, "groups")
        skewed_keys = broadcast_if_small(oversized_groups)
        partitioned_df = join_null_safe(
            rows, skewed_keys, group_cols, "semi"
        ).repartitionByRange(*self.group, *self._sort_order())
        # Range boundaries are sampled, so materialize the slices to keep them stable across reads and retries.
        slices = staged(
            partitioned_df.withColumn(_SLICE, F.spark_partition_id()), "slices"
        )
        return [join_null_safe(rows, skewed_keys, group_cols, "anti"), slices]

    def with_previous(
        self, rows: DataFrame, name: str, columns: Sequence[str]
    ) -> DataFrame:
        """Add a struct of the previous row's ``columns``; it is null on a group's first row."""
        return self._with_neighbour(rows, name, F.struct(*columns), F.lag, F.max_by)

    def with_next(
        self, rows: DataFrame, name: str, columns: Sequence[str]
    ) -> DataFrame:
        """Add a struct of the next row's ``columns``; it is null on a group's last row."""
        return self._with_neighbour(rows, name, F.struct(*columns), F.lead, F.min_by)

    def with_running_sum(self, rows: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the running sum of ``value`` per group, including the current row. ``value`` must be non-null."""
        running_sum = F.sum(value).over(
            self._window(rows).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        if _SLICE not in rows.columns:
            return rows.withColumn(name, running_sum)
        preceding_sum = F.sum("_summary").over(
            self._slices().rowsBetween(Window.unboundedPreceding, -1)
        )
        rows_with_carry = self._with_carry(rows, F.sum(value), preceding_sum)
        return rows_with_carry.withColumn(
            name, running_sum + F.zeroifnull("_carry")
        ).drop("_carry")

    def _sort_order(self) -> list[Column]:
        return [F.asc_nulls_last(name) for name in self.order]

    def _window(self, rows: DataFrame) -> WindowSpec:
        partition_cols = [*self.group, _SLICE] if _SLICE in rows.columns else self.group
        return Window.partitionBy(*partition_cols).orderBy(*self._sort_order())

    def _slices(self) -> WindowSpec:
        return Window.partitionBy(*self.group).orderBy(_SLICE)

    def _with_neighbour(
        self,
        rows: DataFrame,
        name: str,
        value: Column,
        offset_fn: Callable,
        boundary_fn: Callable,
    ) -> DataFrame:
        """Add the adjacent row's value using ``offset_fn`` (lag or lead).

        Across slices, ``boundary_fn`` (max_by or min_by) selects the adjacent slice's last or first row.
        """
        adjacent_value = offset_fn(value).over(self._window(rows))
        if _SLICE not in rows.columns:
            return rows.withColumn(name, adjacent_value)
        sort_key = F.struct(
            *[
                field
                for column in self.order
                for field in (F.isnull(column), F.col(column))
            ]
        )
        rows_with_carry = self._with_carry(
            rows,
            boundary_fn(value, sort_key),
            offset_fn("_summary").over(self._slices()),
        )
        return rows_with_carry.withColumn(
            name, F.coalesce(adjacent_value, "_carry")
        ).drop("_carry")

    def _with_carry(
        self, rows: DataFrame, summary_expr: Column, carry_expr: Column
    ) -> DataFrame:
        """Aggregate each slice to ``_summary`` and join back a ``_carry`` computed from other slices' summaries."""
        keys = [*self.group, _SLICE]
        carry_df = (
            rows.groupBy(*keys)
            .agg(summary_expr.alias("_summary"))
            .select(*keys, carry_expr.alias("_carry"))
        )
        return join_null_safe(rows, carry_df, keys)
