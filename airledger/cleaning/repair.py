"""Optional repairs that infer values a feed does not report."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.cleaning.flights import (
    decode,
    flight_grouping_keys,
    convert_clock_times,
    rules,
    valid_reports,
)
from airledger.cleaning.rules import violates, passes_all_rules
from airledger.functions.clock import (
    DAY,
    MINUTE,
    add_seconds,
    seconds_between,
    within_half_day,
)
from airledger.functions.numbers import div_toward_zero, floor_to
from airledger.operators.columns import add_missing_columns, union_by_name
from airledger.schema import FLIGHT_COLUMNS, FLIGHT_FACTS, FLIGHT_KEY, OPTIONAL_FACTS


def _shift_to_nearest_day(actual: Column, scheduled: Column, delay: Column) -> Column:
    """Shift ``actual`` by whole days to be closest to ``scheduled`` plus ``delay``; ties go to the later day."""
    offset_seconds = (
        seconds_between(actual, scheduled)
        + F.coalesce(delay, F.lit(0)).cast("bigint") * MINUTE
    )
    return add_seconds(
        actual, F.coalesce(floor_to(offset_seconds + DAY // 2, DAY), F.lit(0))
    )


def repair_overnight_times(flights: DataFrame) -> DataFrame:
    """Correct the date of timestamps that cross midnight, flagging changed rows with ``was_repaired``.

    A scheduled arrival earlier than the departure moves to the next day. Actual times move to the day
    that best matches the reported delay; a null arrival delay falls back to the departure delay.
    """
    departure = F.col("ScheduledDepTime")
    arrival = F.col("ScheduledArrTime")
    temp_columns = {
        "ScheduledArrTime": "_arrival",
        "ActualDepTime": "_departed",
        "ActualArrTime": "_arrived",
    }
    with_arrival = flights.withColumn(
        "_arrival",
        F.when(arrival < departure, add_seconds(arrival, F.lit(DAY))).otherwise(
            arrival
        ),
    )
    repaired = with_arrival.withColumns(
        {
            "_departed": _shift_to_nearest_day(
                F.col("ActualDepTime"), departure, F.col("DepDelay")
            ),
            "_arrived": _shift_to_nearest_day(
                F.col("ActualArrTime"),
                F.col("_arrival"),
                F.coalesce("ArrDelay", "DepDelay"),
            ),
        }
    )
    was_repaired = ~F.array(*temp_columns).eqNullSafe(F.array(*temp_columns.values()))
    repaired_times = {name: F.col(source) for name, source in temp_columns.items()}
    return repaired.withColumns({**repaired_times, "was_repaired": was_repaired}).drop(
        *temp_columns.values()
    )


def backfill_missing_delays(flights: DataFrame) -> DataFrame:
    """Fill null delays from the clock time difference, wrapped to within 12 hours to handle midnight rollover.

    ``dep_source`` and ``arr_source`` indicate whether a delay is ``reported``, ``computed`` or still ``missing``.
    """
    exprs = {}
    for prefix in ("Dep", "Arr"):
        reported = F.col(f"{prefix}Delay")
        diff_seconds = seconds_between(
            F.col(f"Scheduled{prefix}Time"), F.col(f"Actual{prefix}Time")
        )
        computed = div_toward_zero(within_half_day(diff_seconds), MINUTE).cast("int")
        exprs[f"{prefix}Delay"] = F.coalesce(reported, computed)
        exprs[f"{prefix.lower()}_source"] = (
            F.when(reported.isNotNull(), "reported")
            .when(computed.isNotNull(), "computed")
            .otherwise("missing")
        )
    return flights.withColumns(exprs)


def recover_tails(raw: DataFrame, reference_feeds: Sequence[DataFrame]) -> DataFrame:
    """Recover flights rejected only for a missing or placeholder tail number, taking it from other raw feeds.

    The flight's valid reports in ``reference_feeds`` must agree on one tail number; all other values
    come from ``raw``. The result is cleaned and disjoint from the feed's clean flights, so it can be appended.
    """
    checks = rules(raw)
    passes_non_tail_checks = checks["no_date"] & checks["no_scheduled_departure"]
    facts = F.struct(*[name for name in FLIGHT_FACTS if name != "TailNum"])
    primary_reports = add_missing_columns(
        decode(
            raw.filter(passes_non_tail_checks).withColumn(
                "is_valid", passes_all_rules(checks)
            )
        ),
        OPTIONAL_FACTS,
    )
    reports = union_by_name(
        [
            primary_reports.select(
                *FLIGHT_KEY,
                "is_valid",
                F.when(violates(F.col("is_valid")), facts).alias("facts"),
            ),
            *[
                valid_reports(feed).select(*FLIGHT_KEY, "TailNum")
                for feed in reference_feeds
            ],
        ]
    )
    flights = reports.groupBy(*flight_grouping_keys()).agg(
        F.min("facts").alias("facts"),
        F.count_if("is_valid").alias("valid_reports"),
        F.when(F.min("TailNum") == F.max("TailNum"), F.min("TailNum")).alias("TailNum"),
    )
    recovered = flights.filter(
        (F.col("valid_reports") == 0) & F.isnotnull("facts") & F.isnotnull("TailNum")
    )
    return convert_clock_times(
        recovered.select(*FLIGHT_KEY, "TailNum", "facts.*")
    ).select(*FLIGHT_COLUMNS)
