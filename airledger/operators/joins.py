"""Helpers for joining a large fact table to tables of unknown size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.operators.columns import quoted
from airledger.operators.sizing import broadcast_limit, fits_broadcast

# Conservative estimate of the broadcast size of one Bloom filter row.
_FILTER_ROW_BYTES = 128


def prepare_for_skew_join(df: DataFrame) -> DataFrame:
    """Prepare a DataFrame with one row per key for a join whose other side is skewed.

    AQE splits a skewed partition only if both sides come directly from a shuffle. A DataFrame
    that was just grouped by the join key would skip that shuffle, so it is rebalanced first.
    """
    return df.hint("rebalance")


def apply_join_hint(dimension: DataFrame, can_broadcast: bool) -> DataFrame:
    """Apply the same hints as `broadcast_if_small`, using a precomputed `fits_broadcast` result."""
    return (
        F.broadcast(dimension)
        if can_broadcast
        else prepare_for_skew_join(dimension).hint("merge")
    )


def broadcast_if_small(dimension: DataFrame) -> DataFrame:
    """Hint a broadcast join if the dimension is small enough, and a sort-merge join otherwise.

    Broadcasting avoids shuffling the fact table. A sort-merge join spills to disk instead of
    running out of memory, and lets AQE split skewed partitions.
    """
    return apply_join_hint(dimension, fits_broadcast(dimension))


def join_dimension(
    facts: DataFrame, dimension: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join a dimension to a fact table, preserving the order of the fact columns.

    Null join keys never match, and duplicate dimension keys produce duplicate fact rows.
    """
    added_cols = [name for name in dimension.columns if name not in facts.columns]
    return facts.join(broadcast_if_small(dimension), on, how).selectExpr(
        *map(quoted, [*facts.columns, *added_cols])
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns using null-safe equality. Supports inner, left, semi and anti joins."""
    right_aliases = {name: f"_right_{name}" for name in on}
    join_conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())


def split_by_keys(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible key matches and definite non-matches without shuffling it. Matching is null-safe.

    If ``keys`` is too large to broadcast, a Bloom filter is broadcast instead: a table of 64-bit
    words in which each key sets three bits of one word. Matches may then include false positives.
    """
    if fits_broadcast(keys):
        return tuple(
            join_null_safe(df, F.broadcast(keys), keys.columns, how)
            for how in ("semi", "anti")
        )
    key_hash = f"xxhash64({', '.join(map(quoted, keys.columns))})"
    word_index = f"pmod(shiftright({key_hash}, 18), {max(broadcast_limit(df.sparkSession) // _FILTER_ROW_BYTES, 1)})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    cast_keys = keys.select(
        *[
            F.col(quoted(name)).cast(df.schema[name].dataType).alias(name)
            for name in keys.columns
        ]
    )
    bloom_filter = cast_keys.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({bitmask}) AS _bits")
    )
    might_contain = F.expr(f"_word = {word_index} AND (_bits | {bitmask}) = _bits")
    return tuple(
        df.join(F.broadcast(bloom_filter), might_contain, how)
        for how in ("semi", "anti")
    )
