"""Aggregations over a forward-looking time window per event, without a self-join.

Time is a bigint column in any unit. It is split into blocks that are processed independently, so a
skewed key is spread over as many tasks as it has blocks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airledger.functions.numbers import div_floor

# Longer blocks mean fewer replicated events but larger tasks.
_SPANS_PER_BLOCK = 8


@dataclass(frozen=True)
class Spans:
    """Forward-looking windows that cover ``[time, time + length)`` for each event."""

    length: int
    time: str = "second"

    def in_blocks(self, events: DataFrame) -> DataFrame:
        """Add a ``block`` column, replicating an event into the previous block if a window there can include it."""
        time = F.col(self.time)
        block_ids = F.sequence(self._block(time - (self.length - 1)), self._block(time))
        return events.withColumn("block", F.explode(block_ids))

    def is_original(self) -> Column:
        """Return a predicate that excludes the replicas added by `in_blocks`, whose windows are incomplete."""
        return F.col("block") == self._block(F.col(self.time))

    def time_in_block(self) -> Column:
        """Return the time offset from the start of the event's ``block``. Small values reduce shuffle size."""
        return F.col(self.time) - F.col("block") * (self.length * _SPANS_PER_BLOCK)

    def in_order(self, keys: Sequence[str]) -> WindowSpec:
        """Return a window partitioned by ``keys`` and block, and ordered by time."""
        return Window.partitionBy(*keys, "block").orderBy(self.time)

    def frame(self, keys: Sequence[str]) -> WindowSpec:
        """Return the forward-looking range frame per key. Spark rescans the frame for each distinct time."""
        return self.in_order(keys).rangeBetween(Window.currentRow, self.length - 1)

    def total(self, column: str, keys: Sequence[str]) -> Column:
        """Sum a non-null column over the `frame` in one pass, as the difference of two running sums."""
        sum_to_end = F.sum(column).over(
            self.in_order(keys).rangeBetween(Window.unboundedPreceding, self.length - 1)
        )
        sum_before = F.sum(column).over(
            self.in_order(keys).rangeBetween(Window.unboundedPreceding, -1)
        )
        return sum_to_end - F.coalesce(sum_before, F.lit(0))

    def _block(self, time: Column) -> Column:
        return div_floor(time, self.length * _SPANS_PER_BLOCK)
