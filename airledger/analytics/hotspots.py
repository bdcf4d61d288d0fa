"""Delay hotspots: top delays, outliers, chronically late services, peak hours and daily disruption."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.analytics.common import ARR, departure_epoch_seconds, is_late
from airledger.cleaning.enrich import CARRIER
from airledger.functions.clock import HOUR, month_start
from airledger.functions.text import has_text
from airledger.operators.histograms import histogram, with_median
from airledger.operators.joins import join_dimension
from airledger.operators.ranking import top_per_key
from airledger.operators.spans import Spans
from airledger.schema import FLIGHT_KEY
from airledger.sources.scratch import staged


def worst_delays_per_airport(
    flights: DataFrame, carriers: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each airport's ``top_n`` most delayed departures with their ``delay_rank``; the flight key breaks ties."""
    tiebreakers = ["FlightDate", "Carrier", "FlightNumber", "Dest"]
    order_by = [F.desc("DepDelay"), *map(F.asc_nulls_last, tiebreakers)]
    ranked = top_per_key(
        flights.dropna(subset=["Origin", "DepDelay"]),
        ["Origin"],
        order_by,
        top_n,
        "delay_rank",
    )
    top_delays = ranked.select(
        "Origin",
        "delay_rank",
        *tiebreakers,
        "TailNum",
        "ScheduledDepTime",
        "DepDelay",
        "ArrDelay"
    )
    return CARRIER.follow(top_delays, carriers)


def delay_outliers(
    flights: DataFrame, min_flights: int = 20, threshold: float = 10
) -> DataFrame:
    """Return arrivals whose delay is more than ``threshold`` median absolute deviations (MAD) from the route median.

    The MAD is floored at one minute. Both medians come from the same histogram, so flights are scanned
    only twice: once to build it and once for scoring. Route statistics are materialized in between and
    joined back to the flights, which avoids shuffling a busy route into a single partition.
    """
    route_keys = ["Origin", "Dest"]
    arrivals = flights.filter(
        F.isnotnull("Origin") & F.isnotnull("Dest") & F.isnotnull("ArrDelay")
    )
    with_route_median = with_median(
        histogram(arrivals, route_keys, [ARR.name]), route_keys, "value", "route_median"
    )
    deviations = with_route_median.withColumn(
        "deviation", F.abs(F.col("value") - F.col("route_median"))
    )
    route_stats = (
        with_median(deviations, route_keys, "deviation", "spread")
        .groupBy(
            *route_keys,
            "route_median",
            F.greatest("spread", F.lit(1.0)).alias("route_spread")
        )
        .agg(F.sum("weight").alias("route_flights"))
        .filter(F.col("route_flights") >= min_flights)
    )
    score = ((F.col("ArrDelay") - F.col("route_median")) / F.col("route_spread")).alias(
        "score"
    )
    with_stats = join_dimension(
        arrivals, staged(route_stats, "route-norms"), route_keys, "inner"
    )
    scored = with_stats.select(
        *FLIGHT_KEY, "ArrDelay", "route_median", "route_spread", score
    )
    return scored.filter(F.abs("score") > threshold)


def chronically_late_services(flights: DataFrame, min_streak: int = 3) -> DataFrame:
    """Find streaks of late arrivals per carrier, flight number and route. Only an on-time arrival ends a streak.

    A service has at most one flight per day, so each window partition is bounded by the number of days.
    """
    service_keys = ["Carrier", "FlightNumber", "Origin", "Dest"]
    streak_id = F.count_if(~is_late("ArrDelay")).over(
        Window.partitionBy(*service_keys).orderBy("FlightDate")
    )
    arrivals = flights.dropna(subset=[*service_keys, "ArrDelay"])
    late_arrivals = arrivals.withColumn("streak", streak_id).filter(is_late("ArrDelay"))
    streaks = late_arrivals.groupBy(*service_keys, "streak").agg(
        F.min("FlightDate").alias("first_date"),
        F.max("FlightDate").alias("last_date"),
        F.count("*").alias("flights"),
        F.sum("ArrDelay").alias("total_arr_delay"),
    )
    return streaks.filter(F.col("flights") >= min_streak).drop("streak")


def airport_peak_hour(flights: DataFrame) -> DataFrame:
    """Find the 60-minute window with the most scheduled departures per airport and month (earliest on ties)."""
    hour_window = Spans(HOUR)
    aggs = {
        "departures": F.count("*"),
        "delays": F.count("DepDelay"),
        "minutes": F.sum(F.zeroifnull("DepDelay")),
    }
    timestamp_totals = (
        flights.filter(F.isnotnull("Origin"))
        .groupBy("Origin", "ScheduledDepTime")
        .agg(*[agg.alias(name) for name, agg in aggs.items()])
        .withColumn("second", departure_epoch_seconds())
    )
    rolling_totals = hour_window.in_blocks(timestamp_totals).withColumns(
        {name: hour_window.total(name, ["Origin"]) for name in aggs}
    )
    window_stats = F.struct(
        F.col("ScheduledDepTime").alias("peak_start"),
        "departures",
        F.try_divide("minutes", "delays").alias("mean_dep_delay"),
    )
    return (
        rolling_totals.filter(hour_window.is_original())
        .groupBy(
            "Origin",
            month_start(F.col("ScheduledDepTime").cast("date")).alias("month_start"),
        )
        .agg(
            F.max_by(window_stats, F.struct("departures", -F.col("second"))).alias(
                "peak"
            )
        )
        .select("Origin", "month_start", "peak.*")
    )


def airport_daily_disruption(
    flights: DataFrame, baseline_days: int = 28, threshold: float = 4
) -> DataFrame:
    """Score each airport's daily cancellations and late departures against its own rolling baseline.

    ``usual_share`` is the disruption rate over the preceding ``baseline_days``, with Laplace (add-one)
    smoothing so that it is never 0 or 1. ``score`` is the day's binomial z-score against that rate,
    so random variation at small airports does not trigger false positives.
    """
    is_cancelled = F.isnull("ActualDepTime")
    daily_counts = (
        flights.filter(has_text(F.col("Origin")))
        .groupBy("Origin", "FlightDate")
        .agg(
            F.count("*").alias("flights"),
            F.count_if(is_cancelled).alias("cancelled"),
            F.count_if(~is_cancelled & is_late("DepDelay")).alias("late"),
        )
    )
    baseline_window = (
        Window.partitionBy("Origin")
        .orderBy(F.unix_date("FlightDate"))
        .rangeBetween(-baseline_days, -1)
    )
    disrupted = F.col("cancelled") + F.col("late")
    baseline_rate = F.col("usual_share")
    expected = F.col("flights") * baseline_rate
    return (
        daily_counts.withColumn(
            "usual_share",
            (F.sum(disrupted).over(baseline_window) + 1)
            / (F.sum("flights").over(baseline_window) + 2),
        )
        .withColumn(
            "score", (disrupted - expected) / F.sqrt(expected * (1 - baseline_rate))
        )
        .withColumn("is_abnormal", F.coalesce(F.col("score") > threshold, F.lit(False)))
    )
