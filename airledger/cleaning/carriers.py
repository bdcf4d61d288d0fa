"""Cleaning and merging of carrier dumps, whose schemas vary."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.cleaning.rules import Rules, passes_all_rules, get_rejected_rows
from airledger.functions.text import carrier_code, carrier_name
from airledger.operators.columns import (
    add_missing_columns,
    column,
    find_column,
    per_layout,
    rename_aliases,
    union_by_name,
    add_audit_timestamp,
)

# Source aliases for the two standard columns, matched case-insensitively.
ALIASES = {
    "carrier_code": ["Code", "CARRIER", "CarrierCode"],
    "carrier_name": ["Description", "name", "CarrierName"],
}
MIN_CODE_LENGTH = 2


def select_carrier_columns(raw: DataFrame) -> DataFrame:
    """Select the raw code and name under their standard column names; a missing column is null."""
    standardized = add_missing_columns(
        rename_aliases(raw, ALIASES), dict.fromkeys(ALIASES, "string")
    )
    return standardized.select(*[F.col(name).cast("string") for name in ALIASES])


def _raw_carrier_code(raw: DataFrame) -> Column:
    source = find_column(raw, "carrier_code", *ALIASES["carrier_code"])
    return (column(source) if source else F.lit(None)).cast("string")


@per_layout
def rules(raw: DataFrame, upper_first: bool = False) -> Rules:
    """Return the validation rules for raw carrier rows."""
    code = _raw_carrier_code(raw)
    return {
        "no_key": code.isNotNull(),
        "short_code": F.length(carrier_code(code, upper_first)) >= MIN_CODE_LENGTH,
    }


def select_valid_carriers(raw: DataFrame, upper_first: bool = False) -> DataFrame:
    """Return cleaned codes and names, dropping rows whose code is null or too short."""
    return select_carrier_columns(
        raw.filter(passes_all_rules(rules(raw, upper_first)))
    ).select(
        carrier_code(F.col("carrier_code"), upper_first).alias("carrier_code"),
        carrier_name(F.col("carrier_name")).alias("carrier_name"),
    )


def _longest_name() -> Column:
    """Aggregate to the longest name, breaking ties lexicographically; null only if all names are null."""
    sort_key = F.when(
        F.isnotnull("carrier_name"), F.struct(-F.length("carrier_name"), "carrier_name")
    )
    return F.min_by("carrier_name", sort_key).alias("carrier_name")


def clean_carriers(
    raw: DataFrame, *, upper_first: bool = False, ingested_at: datetime | None = None
) -> DataFrame:
    """Return one row per carrier code, with its longest name and an audit timestamp.

    ``upper_first`` keeps lowercase codes from being rejected (see `carrier_code`).
    """
    return add_audit_timestamp(
        select_valid_carriers(raw, upper_first)
        .groupBy("carrier_code")
        .agg(_longest_name()),
        ingested_at,
    )


def merge_carrier_dumps(dumps: Sequence[DataFrame]) -> DataFrame:
    """Merge dumps into one row per code, with its longest name and the number of ``dumps`` containing it."""
    combined = union_by_name(
        select_valid_carriers(raw).withColumn("dump", F.lit(index))
        for index, raw in enumerate(dumps)
    )
    return combined.groupBy("carrier_code").agg(
        _longest_name(), F.count_distinct("dump").cast("int").alias("dumps")
    )


def rejected_carriers(raw: DataFrame) -> DataFrame:
    """Return the raw rows whose code is invalid, with their ``reason`` and ``raw_key``."""
    return get_rejected_rows(raw, rules(raw)).withColumn(
        "raw_key", _raw_carrier_code(raw)
    )
