"""Exact row limits and deterministic sampling for development datasets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# ``monotonically_increasing_id`` stores the row number within a partition in this many low bits.
_ROW_NUMBER_BITS = 33


def limit_to_first_files(df: DataFrame, target_rows: int) -> tuple[DataFrame, int]:
    """Return the scan filtered to the first files that cover ``target_rows``, and its unfiltered row count."""
    file_path = df.metadataColumn("_metadata")["file_path"]
    selected_paths = []
    total_rows = 0
    for path, row_count in sorted(df.groupBy(file_path).count().collect()):
        selected_paths += [path] if total_rows < target_rows else []
        total_rows += row_count
    return (
        df if total_rows <= target_rows else df.filter(file_path.isin(selected_paths))
    ), total_rows


def cap_rows(df: DataFrame, max_rows: int) -> DataFrame:
    """Return exactly ``max_rows`` rows, or all rows if there are fewer.

    Unlike ``limit``, which sends up to ``max_rows`` rows from every partition to a single task, this
    counts the rows per partition and then filters by position, which preserves the partitioning.
    ``df`` is read twice and must be partitioned the same way both times, as a filtered scan is.
    """
    if max_rows < 0:
        raise ValueError(f"the row cap must not be negative: {max_rows}")
    partition_counts = df.groupBy(F.spark_partition_id()).count().collect()
    remaining = max_rows
    for partition_id, row_count in sorted(partition_counts):
        if row_count > remaining:
            return df.filter(
                F.monotonically_increasing_id()
                < (partition_id << _ROW_NUMBER_BITS) + remaining
            )
        remaining -= row_count
    return df


def sample_by_key(
    df: DataFrame, keys: Sequence[str], rate: float, seed: int = 0
) -> DataFrame:
    """Sample each key with probability ``rate``, based only on a hash of the key and seed.

    The sample is deterministic, and a lower rate gives a subset of a higher one.
    """
    if not 0 <= rate <= 1:
        raise ValueError(f"the sampling rate must lie between 0 and 1: {rate}")
    # xxhash64 skips nulls, so add null flags to sample (null, 'A') and ('A', null) independently.
    key_hash = F.xxhash64(F.lit(seed), *keys, *[F.isnull(name) for name in keys])
    return df.filter(F.shiftrightunsigned(key_hash, 11) < int(rate * 2**53))
