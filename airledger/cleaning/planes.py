"""Cleaning and deduplication of the aircraft registry."""

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.cleaning.rules import Rules, passes_all_rules, get_rejected_rows
from airledger.functions.text import lenient_int, tidy_code
from airledger.operators.columns import (
    add_missing_columns,
    find_column,
    find_missing_columns,
    per_layout,
    raise_on_schema_errors,
    add_audit_timestamp,
)
from airledger.operators.ranking import first_per_key

# Maps each output aircraft attribute to its raw source column. All are optional.
DETAILS = {
    "Manufacturer": "manufacturer",
    "Model": "model",
    "AircraftType": "type",
    "YearManufactured": "year",
}
REQUIRED_COLUMNS = ["tailnum"]
EARLIEST_YEAR = 1900


def layout_faults(raw: DataFrame) -> list[str]:
    """Return the schema errors that prevent `clean_planes` from running, if any."""
    return find_missing_columns(raw, REQUIRED_COLUMNS)


@per_layout
def _clean_values(raw: DataFrame) -> dict[str, Column]:
    raise_on_schema_errors({"planes": layout_faults(raw)})
    exprs = {"TailNum": tidy_code(F.col("tailnum"))}
    for name, source in DETAILS.items():
        if resolved_name := find_column(raw, name, source):
            exprs[name] = (
                lenient_int(F.col(resolved_name))
                if name == "YearManufactured"
                else F.col(resolved_name)
            )
    return exprs


def rules(raw: DataFrame, as_of: date | None = None) -> Rules:
    """Return the validation rules for raw aircraft rows. Year checks apply only if there is a year column."""
    exprs = _clean_values(raw)
    checks = {"no_key": exprs["TailNum"] != ""}
    if "YearManufactured" in exprs:
        max_year = (as_of or datetime.now(timezone.utc)).year
        checks["no_year"] = exprs["YearManufactured"].isNotNull()
        checks["year_out_of_range"] = exprs["YearManufactured"].between(
            EARLIEST_YEAR, max_year
        )
    return checks


def clean_planes(
    raw: DataFrame, *, as_of: date | None = None, ingested_at: datetime | None = None
) -> DataFrame:
    """Keep rows with a tail number and, if there is a year column, a valid year; add an audit timestamp.

    Valid years range from 1900 to the year of ``as_of`` (default: today). Duplicate tail numbers are kept.
    """
    columns = [expr.alias(name) for name, expr in _clean_values(raw).items()]
    return add_audit_timestamp(
        raw.filter(passes_all_rules(rules(raw, as_of))).select(*columns), ingested_at
    )


def rejected_planes(raw: DataFrame, *, as_of: date | None = None) -> DataFrame:
    """Return the raw rows that `clean_planes` drops, with their ``reason`` and ``raw_key``."""
    return get_rejected_rows(raw, rules(raw, as_of)).withColumn(
        "raw_key", F.col("tailnum").cast("string")
    )


def normalize_planes(planes: DataFrame) -> DataFrame:
    """Prepare cleaned aircraft for joining: trim the tail number and add missing attribute columns as nulls."""
    standardized = add_missing_columns(
        planes, {**dict.fromkeys(DETAILS, "string"), "YearManufactured": "int"}
    )
    return standardized.select(F.trim("TailNum").alias("TailNum"), *DETAILS)


def deduplicate_planes(planes: DataFrame) -> DataFrame:
    """Keep the first row per tail number, ordered by its attributes ascending with nulls last."""
    return first_per_key(
        normalize_planes(planes),
        ["TailNum"],
        [F.asc_nulls_last(name) for name in DETAILS],
    )
