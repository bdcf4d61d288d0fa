"""Helpers for schema drift: column aliases, missing columns and case differences.

Names are matched case-insensitively, as in Spark, so a column is never treated as missing and
overwritten just because its case differs.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime, timezone
from functools import reduce, wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.schema import AUDIT_COLUMN

Aliases = Mapping[str, Sequence[str]]


class SchemaError(ValueError):
    """Raised when an input schema does not meet a job's requirements."""


def quoted(name: str) -> str:
    """Quote a SQL identifier so that Spark treats any dots or backticks in it literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name."""
    return F.col(quoted(name))


def find_column(df: DataFrame, *names: str) -> str | None:
    """Return the first of ``names`` found in ``df``, using the schema's casing, or None."""
    for name in names:
        matches = [
            col_name for col_name in df.columns if col_name.lower() == name.lower()
        ]
        if len(matches) > 1:
            raise SchemaError(f"columns differ only by case: {', '.join(matches)}")
        if matches:
            return matches[0]
    return None


def per_layout(
    build: Callable[..., Mapping[str, Column]],
) -> Callable[..., dict[str, Column]]:
    """Memoize an expression builder that uses only the column names of its input DataFrame.

    Building an expression takes dozens of JVM calls, which would otherwise be repeated for every
    dashboard request and streaming batch.
    """
    cache = {}

    @wraps(build)
    def wrapper(df: DataFrame, *args, **kwargs) -> dict[str, Column]:
        key = (
            df.sparkSession.sparkContext,
            tuple(df.columns),
            args,
            tuple(kwargs.items()),
        )
        if key not in cache:
            cache[key] = build(df, *args, **kwargs)
        return dict(cache[key])

    return wrapper


def column_or_null(df: DataFrame, name: str, data_type: str) -> Column:
    """Return the named column, or a typed null if it is missing."""
    return column(name) if find_column(df, name) else F.lit(None).cast(data_type)


def find_missing_columns(
    df: DataFrame, required: Iterable[str], aliases: Aliases | None = None
) -> list[str]:
    """Return an error message for each required column not found by name or alias."""
    candidates = ([*(aliases or {}).get(name, ()), name] for name in required)
    return [
        f"missing column {' or '.join(names)}"
        for names in candidates
        if not find_column(df, *names)
    ]


def raise_on_schema_errors(errors_by_table: Mapping[str, Sequence[str]]) -> None:
    """Raise a single `SchemaError` listing the errors of all tables, if there are any."""
    messages = [
        f"{table}: {', '.join(errors)}"
        for table, errors in errors_by_table.items()
        if errors
    ]
    if messages:
        raise SchemaError("; ".join(messages))


def rename_aliases(
    df: DataFrame, aliases: Aliases, coalesce: bool = False
) -> DataFrame:
    """Rename columns to their canonical names, preserving order. ``aliases`` maps each name to its alternatives.

    If several names for a column are present, the canonical name takes precedence, then aliases in listed
    order, and the rest are dropped. With ``coalesce``, they are first used to fill nulls in the retained column.
    """
    select_exprs = {name: quoted(name) for name in df.columns}
    for canonical_name, alias_names in aliases.items():
        matches = (find_column(df, name) for name in (canonical_name, *alias_names))
        matched_cols = list(dict.fromkeys(filter(None, matches)))
        if matched_cols:
            expr = (
                f"coalesce({', '.join(map(quoted, matched_cols))})"
                if coalesce
                else quoted(matched_cols[0])
            )
            select_exprs[matched_cols[0]] = f"{expr} AS {quoted(canonical_name)}"
        for duplicate_col in matched_cols[1:]:
            del select_exprs[duplicate_col]
    return df.selectExpr(*select_exprs.values())


def add_missing_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Add each missing column as a typed null."""
    missing_cols = {
        name: F.lit(None).cast(data_type)
        for name, data_type in column_types.items()
        if not find_column(df, name)
    }
    return df.withColumns(missing_cols) if missing_cols else df


def select_existing(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the named columns that exist in ``df``, using the given order and casing."""
    return df.selectExpr(
        *[
            f"{quoted(name)} AS {quoted(name)}"
            for name in names
            if find_column(df, name)
        ]
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def add_audit_timestamp(
    df: DataFrame, ingested_at: datetime | None = None
) -> DataFrame:
    """Add the audit column, set to ``ingested_at`` (UTC if naive) or the current timestamp by default."""
    if ingested_at is None:
        return df.withColumn(AUDIT_COLUMN, F.current_timestamp())
    return df.withColumn(
        AUDIT_COLUMN,
        F.lit(ingested_at.replace(tzinfo=ingested_at.tzinfo or timezone.utc)),
    )
