"""Size estimation that runs before every broadcast."""

from pyspark.sql import DataFrame, SparkSession

from airledger.operators.columns import quoted

BROADCAST_LIMIT_SETTING = "spark.airledger.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 128 * 1024 * 1024

_ROW_OVERHEAD_BYTES = 48
_FIELD_BYTES = 8
# Estimated size of an array or map entry, which may hold one or two numbers.
_ENTRY_BYTES = 32


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum in-memory size of a broadcast table, in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether a table's estimated size as an in-memory hash table is within the broadcast limit.

    Supports scalar columns and numeric collections, and measures row and string sizes in one scan.
    Spark's own estimate uses compressed file sizes, so it underestimates tables with many duplicates
    or long, similar strings, and overestimates a small subset of a large table.
    """
    limit = broadcast_limit(table.sparkSession)
    fixed_size = f"{_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(table.columns)}L"
    string_sizes = [
        f"zeroifnull(octet_length({quoted(name)}))"
        for name, dtype in table.dtypes
        if dtype in ("string", "binary")
    ]
    collection_columns = [
        name for name, dtype in table.dtypes if dtype.startswith(("array", "map"))
    ]
    collection_sizes = [
        f"{_ENTRY_BYTES}L * greatest(size({quoted(name)}), 0)"
        for name in collection_columns
    ]
    return (
        table.selectExpr(
            f"sum({' + '.join([fixed_size, *string_sizes, *collection_sizes])})"
        ).first()[0]
        or 0
    ) <= limit
