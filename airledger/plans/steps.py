"""Individual cleaning and enrichment steps applied to a full raw table.

Use these to debug unexpected results from new data. Each shows the effect of one rule, usually with
the values before and after. They call the same functions as the full jobs and write no output.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.cleaning import airports, carriers, flights, planes
from airledger.cleaning.enrich import AIRCRAFT, CARRIER, DEST, ORIGIN
from airledger.cleaning.rules import passes_all_rules
from airledger.functions import clock, text
from airledger.operators import columns
from airledger.operators.sampling import cap_rows
from airledger.plans.layers import Layers
from airledger.schema import AUDIT_COLUMN, FLIGHT_COLUMNS
from airledger.sources.raw import read_raw


def scan_table(
    spark: SparkSession, data_dir: str, table: str = "raw_flights"
) -> DataFrame:
    """Return a raw table as the jobs read it."""
    return read_raw(spark, data_dir, table)


def harmonise_columns(
    spark: SparkSession, data_dir: str, table: str = "raw_flights"
) -> DataFrame:
    """Standardize a flight feed's column names, leaving its values unchanged."""
    return columns.rename_aliases(read_raw(spark, data_dir, table), flights.ALIASES)


def default_missing(
    spark: SparkSession, data_dir: str, table: str = "raw_carrier_codes"
) -> DataFrame:
    """Select the code and name columns of a raw carrier table, defaulting missing columns to null."""
    return carriers.select_carrier_columns(read_raw(spark, data_dir, table))


def project_existing(
    spark: SparkSession, data_dir: str, table: str = "raw_flights_legacy"
) -> DataFrame:
    """Return a feed's valid reports, selecting only the clean flight columns it provides."""
    return columns.select_existing(
        flights.standardize_flights(read_raw(spark, data_dir, table)), FLIGHT_COLUMNS
    )


def audit_stamp(
    spark: SparkSession, data_dir: str, table: str = "raw_planes"
) -> DataFrame:
    """Return a table with this run's audit timestamp appended."""
    return columns.add_audit_timestamp(read_raw(spark, data_dir, table))


def micros_to_date(
    spark: SparkSession, data_dir: str, table: str = "raw_flights"
) -> DataFrame:
    """Return each row's raw microsecond value and the corresponding date."""
    raw_df = read_raw(spark, data_dir, table)
    micros = columns.column(raw_df.columns[0])
    return raw_df.select(
        micros.alias("date_micros"), clock.micros_to_date(micros).alias("FlightDate")
    )


def date_parts(
    spark: SparkSession, data_dir: str, table: str = "raw_flights"
) -> DataFrame:
    """Return each row's date with its year, month, day of month and weekday."""
    return flights.decode(read_raw(spark, data_dir, table)).select(
        "FlightDate", *clock.DATE_PARTS
    )


def reconstruct_times(
    spark: SparkSession, data_dir: str, table: str = "raw_flights"
) -> DataFrame:
    """Return each row's raw clock times and the timestamps derived from them."""
    converted_df = flights.convert_clock_times(
        flights.decode(read_raw(spark, data_dir, table))
    )
    return columns.select_existing(
        converted_df,
        ["FlightDate", *flights.CLOCK_SOURCES.values(), *flights.CLOCK_SOURCES],
    )


def clean_keys(
    spark: SparkSession, data_dir: str, table: str = "raw_flights"
) -> DataFrame:
    """Return each row's carrier code, tail number and airport codes before and after normalization."""
    codes_df = harmonise_columns(spark, data_dir, table).select(*flights.CODE_COLUMNS)
    return codes_df.withColumns(
        {f"Clean{name}": text.tidy_code(F.col(name)) for name in codes_df.columns}
    )


def lenient_int(
    spark: SparkSession,
    data_dir: str,
    table: str = "raw_flights",
    column: str = "ArrDelay",
) -> DataFrame:
    """Return each distinct value of a column with its row count and parsed integer value."""
    grouped = read_raw(spark, data_dir, table).groupBy(
        columns.column(column).alias("raw_value")
    )
    return grouped.agg(F.count("*").alias("row_count")).withColumn(
        "value", text.lenient_int(F.col("raw_value"))
    )


def dep_delay_priority(
    spark: SparkSession, data_dir: str, table: str = "raw_flights_partner"
) -> DataFrame:
    """Return each row's departure times and delay, with the ``source`` of the feed's delay values."""
    raw_df = read_raw(spark, data_dir, table)
    source = F.lit(
        columns.find_column(raw_df, *flights.DEP_DELAY_SOURCES) or "clock times"
    ).alias("source")
    return flights.convert_clock_times(flights.decode(raw_df)).select(
        "ScheduledDepTime", "ActualDepTime", "DepDelay", source
    )


def dep_delay_computed(
    spark: SparkSession, data_dir: str, table: str = "raw_flights"
) -> DataFrame:
    """Compute each row's departure delay from its clock times, ignoring any reported delay."""
    decoded_df = flights.decode(
        read_raw(spark, data_dir, table).drop(*flights.DEP_DELAY_SOURCES)
    )
    return flights.convert_clock_times(decoded_df).select(
        "ScheduledDepTime", "ActualDepTime", "DepDelay"
    )


def filter_critical_keys(
    spark: SparkSession, data_dir: str, table: str = "raw_flights"
) -> DataFrame:
    """Return the raw flight rows that have a date, a scheduled departure and a valid tail number."""
    raw_df = read_raw(spark, data_dir, table)
    return raw_df.filter(passes_all_rules(flights.rules(raw_df)))


def row_cap(
    spark: SparkSession,
    data_dir: str,
    table: str = "raw_flights",
    cap: int | None = None,
) -> DataFrame:
    """Return the valid reports, limited by ``cap`` if given."""
    reports_df = flights.valid_reports(read_raw(spark, data_dir, table))
    return flights.convert_clock_times(
        reports_df if cap is None else cap_rows(reports_df, cap)
    )


def dedup_business_key(
    spark: SparkSession, data_dir: str, table: str = "raw_flights"
) -> DataFrame:
    """Deduplicate the valid reports, keeping one per flight."""
    return flights.convert_clock_times(
        flights.deduplicate_reports(
            flights.valid_reports(read_raw(spark, data_dir, table))
        )
    )


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw airport rows that have a code."""
    raw_df = read_raw(spark, data_dir, "raw_airports")
    return raw_df.filter(passes_all_rules(airports.validation_rules(raw_df)))


def filter_non_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw aircraft registry rows that have a tail number."""
    raw_df = read_raw(spark, data_dir, "raw_planes")
    return raw_df.filter(planes.rules(raw_df)["no_key"])


def filter_year_range(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return the raw aircraft registry rows that pass the range check on year of manufacture."""
    raw_df = read_raw(spark, data_dir, "raw_planes")
    return raw_df.filter(
        planes.rules(raw_df, as_of).get("year_out_of_range", F.lit(True))
    )


def filter_min_length(
    spark: SparkSession, data_dir: str, table: str = "raw_carriers"
) -> DataFrame:
    """Return the raw carrier rows whose cleaned code meets the minimum length."""
    raw_df = read_raw(spark, data_dir, table)
    return raw_df.filter(passes_all_rules(carriers.rules(raw_df)))


def clean_carrier_code(
    spark: SparkSession, data_dir: str, table: str = "raw_carriers"
) -> DataFrame:
    """Return each carrier code before and after cleaning."""
    carriers_df = carriers.select_carrier_columns(read_raw(spark, data_dir, table))
    return carriers_df.select(
        "carrier_code", text.carrier_code(F.col("carrier_code")).alias("clean_code")
    )


def clean_carrier_name(
    spark: SparkSession, data_dir: str, table: str = "raw_carriers"
) -> DataFrame:
    """Return each carrier name before and after cleaning."""
    carriers_df = carriers.select_carrier_columns(read_raw(spark, data_dir, table))
    return carriers_df.select(
        "carrier_name", text.carrier_name(F.col("carrier_name")).alias("clean_name")
    )


def longest_name_per_code(
    spark: SparkSession, data_dir: str, table: str = "raw_carriers_alt"
) -> DataFrame:
    """Return the longest name for each code in a raw carrier table."""
    return carriers.clean_carriers(read_raw(spark, data_dir, table)).drop(AUDIT_COLUMN)


def join_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join flights to carriers to add the carrier name."""
    layers = Layers(spark, data_dir)
    return CARRIER.follow(layers.narrow_flights(), layers.carriers())


def join_origin_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the origin airport name to each flight, returning one row per matching airport record."""
    layers = Layers(spark, data_dir)
    return ORIGIN.follow(layers.narrow_flights(), layers.airports())


def join_dest_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the destination airport name to each flight, returning one row per matching airport record."""
    layers = Layers(spark, data_dir)
    return DEST.follow(layers.narrow_flights(), layers.airports())


def join_plane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add manufacturer and model to each flight by tail number, returning one row per matching registry record."""
    layers = Layers(spark, data_dir)
    return AIRCRAFT.follow(
        layers.narrow_flights("TailNum"), planes.normalize_planes(layers.planes())
    )
