"""Jobs that build the clean layer."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from airledger.cleaning import airports, carriers, flights, planes, repair
from airledger.cleaning.rules import passes_all_rules
from airledger.operators.sampling import limit_to_first_files, sample_by_key
from airledger.plans.layers import Layers, Outputs
from airledger.schema import AUDIT_COLUMN, FLIGHT_KEY
from airledger.sources.raw import read_raw

logger = logging.getLogger(__name__)

CARRIER_DUMPS = ["raw_carriers", "raw_carriers_alt", "raw_carrier_codes"]

# Flight feeds by name, highest priority first.
FLIGHT_FEEDS = {
    "main": "raw_flights",
    "partner": "raw_flights_partner",
    "legacy": "raw_flights_legacy",
}


def clean_airports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the airport dimension with upper-case codes and coordinates for maps."""
    cleaned = airports.clean_airports(read_raw(spark, data_dir, "raw_airports"))
    return Outputs(spark, output_dir).publish("clean_airports", cleaned)


def clean_carriers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    upper_first: bool = False,
) -> DataFrame:
    """Publish one row per carrier code, with its most descriptive name."""
    cleaned = carriers.clean_carriers(
        read_raw(spark, data_dir, "raw_carriers"), upper_first=upper_first
    )
    return Outputs(spark, output_dir).publish("clean_carriers", cleaned)


def harmonise_carrier_dumps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalize column names across all carrier dumps and publish them as one merged table."""
    combined = carriers.merge_carrier_dumps(
        [read_raw(spark, data_dir, table) for table in CARRIER_DUMPS]
    )
    return Outputs(spark, output_dir).publish("combined_carriers", combined)


def clean_planes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Publish the aircraft registry rows that have a tail number and a valid year of manufacture."""
    cleaned = planes.clean_planes(read_raw(spark, data_dir, "raw_planes"), as_of=as_of)
    return Outputs(spark, output_dir).publish("clean_planes", cleaned)


def clean_flights_logic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the main feed's valid reports, keeping duplicates and raw columns."""
    return flights.standardize_flights(read_raw(spark, data_dir, "raw_flights"))


def clean_flights(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "raw_flights",
) -> DataFrame:
    """Clean and deduplicate a flight feed, publishing ``raw_<name>`` as ``clean_<name>``."""
    cleaned = flights.clean_flights(read_raw(spark, data_dir, table))
    return Outputs(spark, output_dir).publish(
        f"clean_{table.removeprefix('raw_')}", cleaned
    )


def clean_flights_computed_delay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the narrow legacy feed, deriving departure delay from the scheduled and actual times."""
    return clean_flights(spark, data_dir, output_dir, FLIGHT_FEEDS["legacy"])


def clean_flights_delay_alias(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the partner feed, which uses different column names for the date and departure delay."""
    return clean_flights(spark, data_dir, output_dir, FLIGHT_FEEDS["partner"])


def consolidate_flight_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish flights deduplicated across all feeds, keeping the row from the highest-priority feed."""
    feeds = {
        name: read_raw(spark, data_dir, table) for name, table in FLIGHT_FEEDS.items()
    }
    return Outputs(spark, output_dir).publish(
        "consolidated_flights", flights.consolidate_feeds(feeds)
    )


def clean_flights_capped(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cap: int = flights.DEVELOPMENT_CAP,
) -> DataFrame:
    """Publish a separate development dataset built from at most ``cap`` valid reports.

    The dataset metadata records the number of valid reports and how many the cap excluded.
    """
    raw = read_raw(spark, data_dir, "raw_flights")
    limited_reports, valid_count = limit_to_first_files(
        raw.filter(passes_all_rules(flights.rules(raw))), cap
    )
    metadata = {
        "cap": cap,
        "valid_reports": valid_count,
        "reports_cut": max(valid_count - cap, 0),
    }
    if valid_count > cap:
        logger.warning(
            "the cap of %d leaves out %d valid reports", cap, valid_count - cap
        )
    cleaned = flights.clean_flights(
        limited_reports, row_cap=cap if valid_count > cap else None
    )
    return (
        Outputs(spark, output_dir)
        .publish("clean_flights_capped", cleaned, notes=metadata)
        .drop(AUDIT_COLUMN)
    )


def flights_key_sample(
    spark: SparkSession, data_dir: str, rate: float = 0.1, seed: int = 0
) -> DataFrame:
    """Sample the clean flights deterministically by key. Unsampled flights are dropped before the shuffle."""
    return sample_by_key(
        Layers(spark, data_dir).flights().drop(AUDIT_COLUMN), FLIGHT_KEY, rate, seed
    )


def repair_overnight_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct each flight's four timestamps for midnight rollover, so that overnight durations are valid."""
    repaired = repair.repair_overnight_times(Layers(spark, data_dir).flights())
    time_columns = [
        "ScheduledDepTime",
        "ActualDepTime",
        "ScheduledArrTime",
        "ActualArrTime",
    ]
    return repaired.select(*FLIGHT_KEY, *time_columns, "was_repaired")


def backfill_missing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's delays and their sources, backfilling nulls from the scheduled and actual times."""
    backfilled = repair.backfill_missing_delays(Layers(spark, data_dir).flights())
    return backfilled.select(
        *FLIGHT_KEY, "DepDelay", "dep_source", "ArrDelay", "arr_source"
    )


def recover_rejected_flights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish main-feed flights rejected for a missing tail number, where another feed supplies it."""
    main_feed, *other_feeds = (
        read_raw(spark, data_dir, table)
        for table in (*FLIGHT_FEEDS.values(), "raw_flight_updates")
    )
    return Outputs(spark, output_dir).publish(
        "recovered_flights", repair.recover_tails(main_feed, other_feeds)
    )
