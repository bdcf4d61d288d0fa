"""Clean raw flight reports in any supported schema into one row per flight.

Cleaning has four steps: filter rows by the validation `rules`, `decode` them, keep one report per
flight with `deduplicate_reports`, and build timestamps on the flight date with `convert_clock_times`.
Until the last step, clock times are seconds since midnight: they sort the same way and reduce
shuffle size, and Spark then builds only the timestamps that a query uses.
"""

from collections.abc import Mapping
from datetime import date, datetime
from itertools import chain
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from airledger.cleaning.rules import Rules, passes_all_rules, get_rejected_rows
from airledger.functions.clock import (
    MICROS_PER_DAY,
    MINUTE,
    add_seconds,
    date_parts,
    is_valid_date_micros,
    micros_to_date,
    midnight_micros,
    second_of_day,
)
from airledger.functions.numbers import div_toward_zero
from airledger.functions.text import lenient_int, tidy_code
from airledger.operators.columns import (
    add_missing_columns,
    column,
    column_or_null,
    find_column,
    find_missing_columns,
    per_layout,
    raise_on_schema_errors,
    rename_aliases,
    select_existing,
    union_by_name,
    add_audit_timestamp,
)
from airledger.operators.ranking import Columns, first_per_key
from airledger.operators.sampling import cap_rows
from airledger.schema import FLIGHT_COLUMNS, FLIGHT_FACTS, FLIGHT_KEY, OPTIONAL_FACTS

# Source aliases for standard columns.
ALIASES = {
    "Carrier": ["UniqueCarrier"],
    "FlightNumber": ["FlightNum"],
    "ScheduledElapsedTime": ["CRSElapsedTime"],
}

# Maps each timestamp column to its raw clock time column.
CLOCK_SOURCES = {
    "ScheduledDepTime": "CRSDepTime",
    "ScheduledArrTime": "CRSArrTime",
    "ActualDepTime": "DepTime",
    "ActualArrTime": "ArrTime",
}

# Source columns for the departure delay, in priority order.
DEP_DELAY_SOURCES = ["DepDelay", "DEP_DELAY"]

REQUIRED_COLUMNS = ["Carrier", "FlightNumber", "TailNum", "Origin", "Dest"]
CODE_COLUMNS = ["Carrier", "TailNum", "Origin", "Dest"]

# Sentinel tail number that feeds use for an unknown aircraft.
PLACEHOLDER_TAIL = "UNKNOW"

# Maximum number of valid reports in a development or demo dataset.
DEVELOPMENT_CAP = 5_000_000

# A flight key with about this many records skews its task. A small sample is enough to detect such keys.
_SKEW_THRESHOLD_RECORDS = 5000
_SAMPLE_FRACTION = 0.001

# Target records per range partition: about 200 MB while sorting, which a task can hold without spilling.
RANGE_RECORDS = 1_000_000


def layout_faults(raw: DataFrame, date_column: str | None = None) -> list[str]:
    """Return the schema errors that prevent `clean_flights` from running, if any."""
    errors = find_missing_columns(raw, REQUIRED_COLUMNS, ALIASES)
    field = raw.schema[date_column or 0]
    reserved_names = chain(
        FLIGHT_COLUMNS[1:], CLOCK_SOURCES.values(), *ALIASES.values()
    )
    if field.name.lower() in map(str.lower, reserved_names) or not isinstance(
        field.dataType, (NumericType, StringType)
    ):
        errors.append(
            f"missing date column in epoch microseconds (found {field.simpleString()} in its place)"
        )
    return errors


def filter_raw_by_date(
    raw: DataFrame, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Filter raw rows to an inclusive date range, using the undecoded value to allow Parquet predicate pushdown."""
    micros = column(raw.columns[0]).try_cast("bigint")
    if start_date is not None:
        raw = raw.filter(micros >= midnight_micros(start_date))
    return (
        raw
        if end_date is None
        else raw.filter(micros < midnight_micros(end_date) + MICROS_PER_DAY)
    )


@per_layout
def rules(raw: DataFrame, date_column: str | None = None) -> Rules:
    """Return the validation rules for raw reports: each needs a date, a scheduled departure and a valid tail number."""
    raise_on_schema_errors({"flights": find_missing_columns(raw, ["TailNum"])})
    scheduled_departure = column_or_null(
        raw, CLOCK_SOURCES["ScheduledDepTime"], "bigint"
    )
    return {
        "no_date": is_valid_date_micros(column(date_column or raw.columns[0])),
        "no_scheduled_departure": scheduled_departure.try_cast("bigint").isNotNull(),
        "no_tail": F.trim("TailNum") != "",
        "placeholder_tail": tidy_code(F.col("TailNum")) != PLACEHOLDER_TAIL,
    }


def decode(raw: DataFrame, date_column: str | None = None) -> DataFrame:
    """Standardize column names, decode the date and clock seconds, normalize codes and cast delays.

    The date is read from the first column unless ``date_column`` is given. The departure delay source
    is chosen once per table: a delay column if one exists, otherwise the difference between the clock
    times, with no correction for midnight rollover. Other columns pass through unchanged.
    """
    renamed = rename_aliases(raw, ALIASES)
    return renamed.withColumns(_decoded_values(renamed, date_column))


@per_layout
def _decoded_values(named: DataFrame, date_column: str | None) -> dict[str, Column]:
    exprs = {"FlightDate": micros_to_date(column(date_column or named.columns[0]))}
    exprs |= date_parts(exprs["FlightDate"])
    exprs |= {
        name: second_of_day(column_or_null(named, source, "bigint"))
        for name, source in CLOCK_SOURCES.items()
    }
    exprs |= {
        name: tidy_code(F.col(name))
        for name in CODE_COLUMNS
        if find_column(named, name)
    }
    if find_column(named, "ArrDelay"):
        exprs["ArrDelay"] = lenient_int(F.col("ArrDelay"))
    if delay_column := find_column(named, *DEP_DELAY_SOURCES):
        exprs["DepDelay"] = lenient_int(F.col(delay_column))
    else:
        minutes = div_toward_zero(
            exprs["ActualDepTime"] - exprs["ScheduledDepTime"], MINUTE
        )
        exprs["DepDelay"] = F.when(exprs["FlightDate"].isNotNull(), minutes.cast("int"))
    return exprs


def _decode_valid(raw: DataFrame, date_column: str | None) -> DataFrame:
    return decode(raw.filter(passes_all_rules(rules(raw, date_column))), date_column)


def valid_reports(raw: DataFrame, date_column: str | None = None) -> DataFrame:
    """Return the valid decoded reports, including duplicates, with the standard columns available in the feed."""
    raise_on_schema_errors({"flights": layout_faults(raw, date_column)})
    return select_existing(_decode_valid(raw, date_column), FLIGHT_COLUMNS)


def rejected_reports(raw: DataFrame, date_column: str | None = None) -> DataFrame:
    """Return the invalid raw rows unchanged, with the first failed rule as ``reason``."""
    return get_rejected_rows(raw, rules(raw, date_column))


def flight_grouping_keys() -> list[Column | str]:
    """Return the keys for grouping or partitioning reports by flight: a sort prefix, then the flight key.

    Spark sorts by the first column's leading bytes and compares full rows only on ties. With the
    date alone first, all of a day's flights would tie. Adding a hash of the key makes the prefix
    nearly unique while it still increases with the date, so written files support data skipping by date.
    """
    sort_prefix = F.expr(
        f"shiftleft(bigint(unix_date(FlightDate)), 32) + hash({', '.join(FLIGHT_KEY)})"
    )
    return [sort_prefix, *FLIGHT_KEY]


def first_per_flight(
    records: DataFrame, order: Columns, by_date: bool = False
) -> DataFrame:
    """Return the first record for each flight according to ``order``.

    With ``by_date``, the single shuffle range-partitions by date, so the result can be written by
    period without another shuffle. A sample is used to detect skewed flight keys, which are
    deduplicated beforehand, and to decide whether more partitions are needed than the session's
    shuffle partition count. Sampling affects only the partitioning, never the result.
    """
    if by_date:
        sort_prefix = flight_grouping_keys()[0]
        sample_counts = (
            records.sample(_SAMPLE_FRACTION, seed=0)
            .select(sort_prefix.alias("digest"))
            .rollup("digest")
            .count()
        )
        frequent_keys = sample_counts.filter(
            F.col("count") >= _SKEW_THRESHOLD_RECORDS * _SAMPLE_FRACTION
        ).orderBy(F.desc("count"))
        # Take the rollup total and the top 1000 keys. Any remaining key has under 0.1% of all records.
        top_counts = frequent_keys.take(1001)
        if skewed_keys := [key for key, _ in top_counts if key is not None]:
            is_skewed = sort_prefix.isin(skewed_keys).eqNullSafe(True)
            records = records.filter(~is_skewed).union(
                first_per_key(records.filter(is_skewed), flight_grouping_keys(), order)
            )
        num_partitions = ceil(
            max((count for _, count in top_counts), default=0)
            / _SAMPLE_FRACTION
            / RANGE_RECORDS
        )
        if num_partitions > int(
            records.sparkSession.conf.get("spark.sql.shuffle.partitions")
        ):
            records = records.repartitionByRange(num_partitions, *FLIGHT_KEY)
        else:
            records = records.repartitionByRange(*FLIGHT_KEY)
    return first_per_key(records, flight_grouping_keys(), order)


def deduplicate_reports(reports: DataFrame, by_date: bool = False) -> DataFrame:
    """Keep the first report per flight, ordered by fact columns (ascending, nulls first) for a deterministic result."""
    return first_per_flight(
        reports, [name for name in FLIGHT_FACTS if name in reports.columns], by_date
    )


def convert_clock_times(reports: DataFrame) -> DataFrame:
    """Convert seconds since midnight to timestamps on the flight date, even for arrivals after midnight."""
    return reports.withColumns(_timestamp_columns(reports))


@per_layout
def _timestamp_columns(reports: DataFrame) -> dict[str, Column]:
    return {
        name: add_seconds(F.col("FlightDate"), F.col(name))
        for name in CLOCK_SOURCES
        if name in reports.columns
    }


def standardize_flights(raw: DataFrame, date_column: str | None = None) -> DataFrame:
    """Validate and decode batch or streaming flights, keeping duplicates and extra columns."""
    return convert_clock_times(_decode_valid(raw, date_column))


def clean_flights(
    raw: DataFrame,
    *,
    row_cap: int | None = None,
    date_column: str | None = None,
    ingested_at: datetime | None = None,
    by_date: bool = False,
) -> DataFrame:
    """Return one cleaned row per flight with an audit timestamp, using a single shuffle.

    ``row_cap`` limits the number of valid reports before deduplication.
    For ``by_date``, see `first_per_flight`.
    """
    reports = valid_reports(raw, date_column)
    if row_cap is not None:
        reports = cap_rows(reports, row_cap)
    return add_audit_timestamp(
        convert_clock_times(deduplicate_reports(reports, by_date)), ingested_at
    )


def narrow_flights(raw: DataFrame, *fact_columns: str) -> DataFrame:
    """Return the flight key and the given fact columns of `clean_flights`, pruning columns early.

    Deduplication compares fact columns in order, so those after the last requested one cannot
    affect the result. They are neither read nor shuffled.
    """
    reports = valid_reports(raw)
    if not fact_columns:
        return reports.select(*FLIGHT_KEY).distinct()
    sort_columns = FLIGHT_FACTS[: max(map(FLIGHT_FACTS.index, fact_columns)) + 1]
    return convert_clock_times(
        deduplicate_reports(select_existing(reports, FLIGHT_KEY + sort_columns)).select(
            *FLIGHT_KEY, *fact_columns
        )
    )


def union_feed_reports(feeds: list[DataFrame]) -> DataFrame:
    """Union the valid reports of raw feeds as the flight key, the ``feed`` index and a ``facts`` struct."""
    combined = union_by_name(
        valid_reports(raw).withColumn("feed", F.lit(index))
        for index, raw in enumerate(feeds)
    )
    return add_missing_columns(combined, OPTIONAL_FACTS).select(
        *FLIGHT_KEY, "feed", F.struct(*FLIGHT_FACTS).alias("facts")
    )


def consolidate_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Merge named raw feeds into one cleaned row per flight, taken entirely from the first feed that has it.

    ``feed`` is that feed's name, and ``feed_count`` is the number of feeds containing the flight.
    One aggregation deduplicates both within and across feeds, so they all share a single shuffle.
    """
    feed_flags = [
        F.max((F.col("feed") == index).cast("int")) for index in range(len(feeds))
    ]
    deduplicated = (
        union_feed_reports(list(feeds.values()))
        .groupBy(*flight_grouping_keys())
        .agg(
            F.min(F.struct("feed", "facts")).alias("best"),
            sum(feed_flags).alias("feed_count"),
        )
    )
    feed_name = F.get(F.lit(list(feeds)), F.col("best.feed")).alias("feed")
    flights = deduplicated.select(*FLIGHT_KEY, "best.facts.*", feed_name, "feed_count")
    return convert_clock_times(flights).select(*FLIGHT_COLUMNS, "feed", "feed_count")
