"""Helpers for document tables. The text operators require an integer ``doc_id`` and a ``text`` column.

Null text is treated as empty. Ids may be duplicated or null: rows with the same id and text count as
one document and get the same result. An operator's output columns overwrite input columns with the
same names; all other columns pass through unchanged.
"""

from collections.abc import Mapping
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.kernels.strings import Strings, is_white_space
from airledger.operators.columns import quoted

# Text hash column that distinguishes documents with the same id.
VARIANT = "variant"


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def document_key() -> dict[str, Column]:
    """Return a document's composite key as a mapping of column name to expression."""
    return {"doc_id": F.col("doc_id").cast("long"), VARIANT: F.xxhash64(text_bytes())}


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression to its name, for use in a ``select``."""
    return [expr.alias(name) for name, expr in columns.items()]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, evaluating the struct only once."""
    temp_col = unique_column_name(df, "record")
    nested = df.withColumn(temp_col, struct_col)
    return nested.withColumns(
        {name: F.col(temp_col)[name] for name in nested.schema[temp_col].dataType.names}
    ).drop(temp_col)


def join_results(
    df: DataFrame, results: DataFrame, join_keys: Mapping[str, Column]
) -> DataFrame:
    """Add the other columns of the stored ``results``, with at most one row for a key. Null matches null.

    ``key`` gives, for each key column of ``results``, the expression that computes it from ``rows``.
    """
    value_cols = [name for name in results.columns if name not in join_keys]
    aliases = {
        name: unique_column_name(df, f"result_{name}") for name in results.columns
    }
    conditions = [
        expr.eqNullSafe(F.col(aliases[name])) for name, expr in join_keys.items()
    ]
    # The results grow with the corpus, so never broadcast them. A sort-merge join gives the same plan at any scale.
    joined = df.join(results.toDF(*aliases.values()).hint("merge"), conditions, "left")
    return joined.withColumns(
        {name: F.col(quoted(aliases[name])) for name in value_cols}
    ).drop(*aliases.values())


def in_blocks(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Return deduplicated documents (key and bytes) hashed into blocks of about ``block_bytes``, and their total size."""
    keyed = docs.select(*alias_columns(document_key()), text_bytes().alias("text"))
    key_counts = keyed.groupBy(
        "doc_id", VARIANT, F.octet_length("text").alias("size")
    ).count()
    total_bytes, max_rows_per_key = key_counts.agg(
        F.zeroifnull(F.sum("size")), F.zeroifnull(F.max("count"))
    ).first()
    # Duplicate rows would all hash to one block, but deduplicating costs a shuffle that most tables don't need.
    deduplicated = (
        keyed.dropDuplicates(["doc_id", VARIANT]) if max_rows_per_key > 1 else keyed
    )
    num_blocks = max(
        ceil(total_bytes / block_bytes),
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    return (
        deduplicated.withColumn(
            "block", F.pmod(F.xxhash64("doc_id", VARIANT), F.lit(num_blocks))
        ),
        total_bytes,
    )


def _count_words(column: pa.Array) -> pa.Array:
    counts = np.zeros(len(column), np.int64)
    for offset, texts in Strings.of(column).chunks():
        is_space = is_white_space(texts.data)
        is_boundary = np.concatenate(([True], is_space))
        is_boundary[texts.bounds] = True
        word_starts = np.flatnonzero(is_boundary[:-1] & ~is_space)
        counts[offset : offset + len(texts)] = np.diff(
            np.searchsorted(word_starts, texts.bounds)
        )
    return pa.array(counts)


def word_count() -> Column:
    """Count the words in the ``text`` column, splitting on ASCII whitespace."""
    return F.arrow_udf(_count_words, "long")(text_bytes())
