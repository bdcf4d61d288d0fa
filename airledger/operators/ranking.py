"""Top-N selection and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Columns = Sequence[Column | str]


def top_per_key(
    df: DataFrame, keys: Columns, order_by: Columns, n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies a ``row_number`` limit both before and after the shuffle, so each input
    partition shuffles at most ``n`` rows per key, regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def first_per_key(df: DataFrame, keys: Columns, order_by: Columns) -> DataFrame:
    """Keep the first row per key, treating null keys as equal. Deterministic if ``order_by`` has no ties."""
    return top_per_key(df, keys, order_by, 1, "_rank").drop("_rank")
