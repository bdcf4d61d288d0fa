"""Carrier schedule analytics: route changes, multi-stop trips and schedule padding."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.analytics.common import flight_month, has_valid_route
from airledger.cleaning.rules import violates
from airledger.functions.text import has_text
from airledger.operators.histograms import Measure, histogram, summarize
from airledger.sources.scratch import staged

_CARRIER_ROUTE = ["Carrier", "Origin", "Dest"]


def _filter_valid_routes(flights: DataFrame) -> DataFrame:
    return flights.filter(has_text(F.col("Carrier")) & has_valid_route())


def schedule_padding(flights: DataFrame) -> DataFrame:
    """Summarize scheduled gate-to-gate minutes and overruns per carrier and route.

    The overrun is the arrival delay minus the departure delay. A median well below zero indicates
    a padded schedule, which masks late departures in the arrival metrics.
    """
    scheduled = Measure("scheduled")
    overrun = Measure("overrun")
    durations = _filter_valid_routes(flights).withColumns(
        {
            scheduled.name: F.col("ScheduledElapsedTime").cast("bigint"),
            overrun.name: F.col("ArrDelay").cast("bigint") - F.col("DepDelay"),
        }
    )
    valid_durations = durations.filter(
        (F.col(scheduled.name) > 0) & F.isnotnull(overrun.name)
    )
    return summarize(
        histogram(valid_durations, _CARRIER_ROUTE, [scheduled.name, overrun.name]),
        _CARRIER_ROUTE,
        flights=overrun.rows(),
        median_scheduled_minutes=scheduled.median(),
        median_overrun_minutes=overrun.median(),
        within_schedule_share=overrun.share_up_to(0),
    )


def _covered_months(monthly_routes: DataFrame, max_gap_months: int) -> DataFrame:
    """Sessionize months with flights, returning each one's ``era``, ``following`` month in it and ``is_stray`` flag."""
    month = F.col("month_start")
    month_window = Window.orderBy("month_start")
    is_era_start = (
        F.months_between(month, F.lag(month).over(month_window)) > max_gap_months
    )
    months = monthly_routes.groupBy(month).count().withColumn("opens_era", is_era_start)
    eras = months.withColumn("era", F.count_if("opens_era").over(month_window))
    era_window = Window.partitionBy("era")
    with_sizes = eras.withColumns(
        {
            "following": F.lead(month).over(era_window.orderBy(month)),
            "size": F.sum("count").over(era_window),
        }
    )
    return with_sizes.select(
        month, "era", "following", F.expr("size < max(size) OVER () AS is_stray")
    )


def route_changes(flights: DataFrame, max_gap_months: int = 12) -> DataFrame:
    """Count one-way ``routes``, and those ``opened``, ``resumed`` and ``dropped``, per month and carrier.

    Only months with flights in the feed are compared: a route is dropped in the first such month it is
    absent, and resumed when it reappears. Gaps over ``max_gap_months`` split the data into independent
    periods (eras). Rows outside the largest era, e.g. from an outlier date in 1970, are flagged ``is_stray``.
    """
    monthly_routes = staged(
        _filter_valid_routes(flights)
        .select(*_CARRIER_ROUTE, flight_month())
        .distinct(),
        "served-routes",
    )
    covered_months = staged(
        _covered_months(monthly_routes, max_gap_months), "covered-months"
    )
    route_window = Window.partitionBy(*_CARRIER_ROUTE, "era").orderBy("month_start")
    month = F.col("month_start")
    next_month = F.col("following")
    event = F.col("event")
    adjacent_months = {
        "expected": F.lag(next_month).over(route_window),
        "after": F.lead(month).over(route_window),
    }
    active_event = (
        F.when(F.isnull("expected"), "opened")
        .when(F.col("expected") < month, "resumed")
        .otherwise("continued")
    )
    dropped_event = F.when(~F.col("after").eqNullSafe(next_month), "dropped")
    events = F.stack(F.lit(2), month, active_event, next_month, dropped_event).alias(
        "month_start", "event"
    )
    counts = [
        F.count_if(event == name).alias(name)
        for name in ("opened", "resumed", "dropped")
    ]
    return (
        monthly_routes.join(covered_months, "month_start")
        .withColumns(adjacent_months)
        .select("Carrier", "is_stray", events)
        .filter(event.isNotNull())
        .groupBy("month_start", "Carrier")
        .agg(
            F.count_if(event != "dropped").alias("routes"),
            *counts,
            F.bool_or("is_stray").alias("is_stray")
        )
    )


def multi_stop_trips(flights: DataFrame) -> DataFrame:
    """Return trips of two or more connected legs that share a date, carrier and flight number.

    Each leg departs from the previous leg's destination. Trips show the end-to-end passenger delay that per-leg
    metrics miss. A flight number occurs at most once per route and day, so the route count bounds the window size.
    """
    partition_keys = ["FlightDate", "Carrier", "FlightNumber"]
    leg_order = ["ScheduledDepTime", "Origin", "Dest"]
    leg_window = Window.partitionBy(*partition_keys).orderBy(*leg_order)
    is_connected = F.lag("Dest").over(leg_window) == F.col("Origin")
    legs = (
        _filter_valid_routes(flights)
        .filter(F.isnotnull("FlightNumber"))
        .withColumns(
            {
                "leg": F.row_number().over(leg_window),
                "starts": violates(is_connected),
                "changes_aircraft": is_connected
                & (F.lag("TailNum").over(leg_window) != F.col("TailNum")),
            }
        )
        .withColumn("trip", F.count_if("starts").over(leg_window))
    )
    trips = legs.groupBy(*partition_keys, "trip").agg(
        F.min("ScheduledDepTime").alias("ScheduledDepTime"),
        F.min_by("Origin", "leg").alias("Origin"),
        F.max_by("Dest", "leg").alias("Dest"),
        F.count("*").alias("legs"),
        F.count_if("changes_aircraft").alias("aircraft_changes"),
        F.sum("Distance").alias("total_distance"),
        F.min_by("DepDelay", "leg").alias("DepDelay"),
        F.max_by("ArrDelay", "leg").alias("ArrDelay"),
    )
    return trips.filter(F.col("legs") > 1).drop("trip")
