"""Data quality audits for the feeds: rejected and duplicate rows, referential integrity and consistency."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.analytics.common import flight_month, flight_activity_aggs
from airledger.analytics.objects import LINK_KEY, explode_link_keys, link_targets
from airledger.cleaning.airports import normalize_airport_keys
from airledger.cleaning.enrich import Dimensions
from airledger.cleaning.flights import (
    decode,
    layout_faults,
    flight_grouping_keys,
    union_feed_reports,
    rules,
    valid_reports,
)
from airledger.cleaning.planes import normalize_planes
from airledger.cleaning.rules import passes_all_rules
from airledger.functions.clock import MINUTE, seconds_between, within_half_day
from airledger.operators.columns import (
    add_missing_columns,
    column,
    raise_on_schema_errors,
)
from airledger.operators.joins import broadcast_if_small
from airledger.schema import FLIGHT_FACTS, FLIGHT_KEY, OPTIONAL_FACTS
from airledger.sources.scratch import staged


def column_completeness(
    df: DataFrame, table_name: str, required_columns: Collection[str]
) -> DataFrame:
    """Return one row per column with its row, null and blank string counts, computed in a single scan."""
    profiles = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.lit(position).alias("column_position"),
            F.lit(name in required_columns).alias("is_required"),
            F.count("*").alias("row_count"),
            F.count_if(column(name).isNull()).alias("null_count"),
            F.count_if(
                F.trim(column(name)) == "" if dtype == "string" else F.lit(False)
            ).alias("blank_count"),
        )
        for position, (name, dtype) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def _has_distinct_values(name: str) -> Column:
    """Check whether a column has more than one distinct value in a group, counting null as a value."""
    return (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)


def _find_duplicate_candidates(reports: DataFrame) -> DataFrame:
    """Return the reports whose key hash occurs more than once: all duplicates, plus any hash collisions."""
    hashed = reports.withColumn("_digest", F.xxhash64(*FLIGHT_KEY))
    duplicate_hashes = staged(
        hashed.groupBy("_digest").count().filter(F.col("count") > 1).drop("count"),
        "repeated-keys",
    )
    return hashed.join(
        broadcast_if_small(duplicate_hashes), "_digest", "left_semi"
    ).drop("_digest")


def duplicate_flight_keys(raw: DataFrame) -> DataFrame:
    """Return flight keys with multiple valid reports, with their row count, version count and conflicting columns.

    Duplicates are rare, so key hashes are counted first and only the candidate reports are compared.
    """
    reports = _find_duplicate_candidates(valid_reports(raw))
    conflicts = [
        F.when(_has_distinct_values(name), name)
        for name in FLIGHT_FACTS
        if name in reports.columns
    ]
    versions = reports.groupBy(*reports.columns).count()
    flights = versions.groupBy(*flight_grouping_keys()).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("versions"),
        F.concat_ws(",", *conflicts).alias("conflicting_columns"),
    )
    return flights.filter(F.col("row_count") > 1).select(
        *FLIGHT_KEY, "row_count", "versions", "conflicting_columns"
    )


def _find_duplicate_keys(
    df: DataFrame, key_column: str, dimension_name: str
) -> DataFrame:
    versions = df.groupBy(*df.columns).count()
    grouped = versions.groupBy(
        F.lit(dimension_name).alias("dimension"), F.col(key_column).alias("key_value")
    )
    return grouped.agg(
        F.sum("count").alias("row_count"), F.count("*").alias("versions")
    ).filter(F.col("row_count") > 1)


def dimension_key_fanout(
    flights: DataFrame, airports: DataFrame, planes: DataFrame
) -> DataFrame:
    """Return duplicate airport codes and tail numbers, with the number of flights each would fan out in a join."""
    duplicate_keys = _find_duplicate_keys(
        normalize_airport_keys(airports), "iata", "airport"
    ).union(_find_duplicate_keys(normalize_planes(planes), "TailNum", "aircraft"))
    foreign_keys = flights.selectExpr(
        "stack(3, 'airport', Origin, 'airport', nullif(Dest, Origin), 'aircraft', TailNum) AS (dimension, key_value)"
    )
    counts = foreign_keys.groupBy(*foreign_keys.columns).agg(
        F.count("*").alias("flights")
    )
    return duplicate_keys.join(counts, foreign_keys.columns, "left").fillna(
        0, ["flights"]
    )


def orphan_links(flights: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return each ``link`` and ``code`` on flights with no match in the cleaned dimensions. Null codes never match."""
    key_activity = (
        explode_link_keys(flights, ["FlightDate"])
        .groupBy(*LINK_KEY)
        .agg(*flight_activity_aggs())
    )
    return key_activity.join(
        link_targets(dimensions), LINK_KEY, "left_anti"
    ).withColumnRenamed("object_key", "code")


def daily_quality_funnel(raw: DataFrame) -> DataFrame:
    """Count raw rows, rejected rows, duplicates, flights and missing delays per date and carrier.

    The feed is scanned once: the aggregation that deduplicates each flight also counts its rows.
    """
    raise_on_schema_errors({"flights": layout_faults(raw)})
    decoded = add_missing_columns(
        decode(raw.withColumn("_valid", passes_all_rules(rules(raw)))), OPTIONAL_FACTS
    )
    per_key = decoded.groupBy(*flight_grouping_keys()).agg(
        F.count("*").alias("delivered"),
        F.count_if("_valid").alias("valid"),
        F.min(F.when(F.col("_valid"), F.struct(*FLIGHT_FACTS))).alias("survivor"),
    )
    has_valid_report = F.isnotnull("survivor")
    return per_key.groupBy("FlightDate", "Carrier").agg(
        F.sum("delivered").alias("raw_rows"),
        (F.sum("delivered") - F.sum("valid")).alias("rejected_rows"),
        (F.sum("valid") - F.count_if(has_valid_report)).alias("repeat_rows"),
        F.count_if(has_valid_report).alias("flights"),
        F.count_if(has_valid_report & F.isnull("survivor.DepDelay")).alias(
            "no_dep_delay"
        ),
        F.count_if(has_valid_report & F.isnull("survivor.ArrDelay")).alias(
            "no_arr_delay"
        ),
    )


def delay_consistency_audit(
    flights: DataFrame, tolerance_seconds: int = 60
) -> DataFrame:
    """Find departures and arrivals whose reported delay contradicts their timestamps, ignoring whole-day offsets."""
    checks = []
    for measure, direction in (("departure", "Dep"), ("arrival", "Arr")):
        reported = F.col(f"{direction}Delay")
        computed = seconds_between(
            F.col(f"Scheduled{direction}Time"), F.col(f"Actual{direction}Time")
        )
        checks += [
            F.lit(measure),
            reported,
            within_half_day(computed - reported.cast("bigint") * MINUTE).cast("int"),
        ]
    gaps = flights.select(
        *FLIGHT_KEY,
        F.stack(F.lit(2), *checks).alias("measure", "reported_delay", "gap_seconds"),
    )
    return gaps.filter(F.abs("gap_seconds") > tolerance_seconds)


def reconcile_feeds(raw_main: DataFrame, raw_partner: DataFrame) -> DataFrame:
    """Count flights unique to each raw feed, and shared flights that match or differ, per month and carrier.

    A single aggregation deduplicates and pairs both feeds, instead of two aggregations and a join.
    """
    feeds = ["main", "partner"]
    dedup_aggs = [
        F.min(F.when(F.col("feed") == index, F.col("facts"))).alias(feed)
        for index, feed in enumerate(feeds)
    ]
    pairs = (
        union_feed_reports([raw_main, raw_partner])
        .groupBy(*flight_grouping_keys())
        .agg(*dedup_aggs)
    )

    in_both = F.isnotnull("main") & F.isnotnull("partner")
    diff_columns = {
        "tail_differs": "TailNum",
        "dep_delay_differs": "DepDelay",
        "arr_delay_differs": "ArrDelay",
    }
    mismatches = {
        name: ~F.col(f"main.{field}").eqNullSafe(F.col(f"partner.{field}"))
        for name, field in diff_columns.items()
    }
    return pairs.groupBy(flight_month(), "Carrier").agg(
        F.count_if(F.isnull("partner")).alias("only_main"),
        F.count_if(F.isnull("main")).alias("only_partner"),
        F.count_if(in_both).alias("in_both"),
        F.count_if(in_both & ~F.greatest(*mismatches.values())).alias("agreeing"),
        *[
            F.count_if(in_both & condition).alias(name)
            for name, condition in mismatches.items()
        ],
    )
