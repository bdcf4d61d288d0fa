"""Cleaning and deduplication of the airport dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.cleaning.rules import Rules, passes_all_rules, get_rejected_rows
from airledger.functions.text import upper_case
from airledger.operators.columns import find_missing_columns, raise_on_schema_errors
from airledger.operators.ranking import first_per_key

# Maps each output airport attribute to its raw source column.
DETAILS = {
    "airport": "airport",
    "city": "city",
    "state": "state",
    "country": "country",
    "latitude": "lat",
    "longitude": "long",
}
REQUIRED_COLUMNS = ["iata", *DETAILS.values()]


def layout_faults(raw: DataFrame) -> list[str]:
    """Return the schema errors that prevent `clean_airports` from running, if any."""
    return find_missing_columns(raw, REQUIRED_COLUMNS)


def validation_rules(raw: DataFrame) -> Rules:
    """Return the validation rules for raw airport rows."""
    raise_on_schema_errors({"airports": layout_faults(raw)})
    return {"no_key": F.isnotnull("iata")}


def clean_airports(raw: DataFrame) -> DataFrame:
    """Keep rows with a non-null code and uppercase it. Codes are not trimmed or deduplicated."""
    attributes = [F.col(source).alias(name) for name, source in DETAILS.items()]
    return raw.filter(passes_all_rules(validation_rules(raw))).select(
        upper_case(F.col("iata")).alias("iata"), *attributes
    )


def rejected_airports(raw: DataFrame) -> DataFrame:
    """Return the raw rows that `clean_airports` drops, with their ``reason`` and ``raw_key``."""
    return get_rejected_rows(raw, validation_rules(raw)).withColumn(
        "raw_key", F.col("iata").cast("string")
    )


def normalize_airport_keys(airports: DataFrame) -> DataFrame:
    """Trim the codes of cleaned airports to match the join keys used by flights."""
    return airports.withColumn("iata", F.trim("iata"))


def deduplicate_airports(airports: DataFrame) -> DataFrame:
    """Keep the first row per trimmed code, ordered by its attributes ascending with nulls last."""
    return first_per_key(
        normalize_airport_keys(airports),
        ["iata"],
        [F.asc_nulls_last(name) for name in DETAILS],
    )
