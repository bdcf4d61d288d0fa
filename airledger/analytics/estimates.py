"""Full-history metrics from sketches and aggregates whose size does not grow with the number of flights."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.analytics.common import flight_month
from airledger.functions.clock import date_between
from airledger.operators.histograms import quantiles

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# An HLL sketch with 2**14 registers uses at most 16 KiB and has a relative error of about 0.8%.
_SKETCH_BITS = 14


def delay_quantiles(flights: DataFrame) -> DataFrame:
    """Compute departure delay quantiles per airport and overall (null ``Origin``), without interpolation.

    A per-minute histogram is exact and smaller than a quantile sketch. Its counts also merge in
    parallel, whereas all sketches for the overall row would have to be merged in a single task.
    """
    counts = (
        flights.dropna(subset=["Origin", "DepDelay"])
        .groupingSets([["Origin", "DepDelay"], ["DepDelay"]], "Origin", "DepDelay")
        .agg(F.count("*").alias("weight"))
    )
    return quantiles(counts, ["Origin"], "DepDelay", QUANTILES).withColumnRenamed(
        "weight", "delay_count"
    )


def aircraft_sketches(flights: DataFrame) -> DataFrame:
    """Count departures and build a HyperLogLog sketch of tail numbers (``tails``) per airport and month."""
    return (
        flights.filter(F.isnotnull("Origin"))
        .groupBy("Origin", flight_month())
        .agg(
            F.count("*").alias("flights"),
            F.hll_sketch_agg("TailNum", _SKETCH_BITS).alias("tails"),
        )
    )


def aircraft_by_month(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct aircraft per airport from `aircraft_sketches`."""
    cumulative_sketch = F.hll_union_agg("tails").over(
        Window.partitionBy("Origin").orderBy("month_start")
    )
    return sketches.select(
        "Origin",
        "month_start",
        "flights",
        F.hll_sketch_estimate("tails").alias("aircraft_in_month"),
        F.hll_sketch_estimate(cumulative_sketch).alias("aircraft_to_date"),
    )


def aircraft_in_period(
    sketches: DataFrame, first_month: date | None, last_month: date | None
) -> DataFrame:
    """Count flights and estimate distinct aircraft per airport for a range of whole months of `aircraft_sketches`."""
    in_period = date_between(
        F.col("month_start"), first_month and first_month.replace(day=1), last_month
    )
    aircraft_count = F.hll_sketch_estimate(F.hll_union_agg("tails")).alias("aircraft")
    return (
        sketches.filter(in_period)
        .groupBy("Origin")
        .agg(F.sum("flights").alias("flights"), aircraft_count)
    )


def busiest_routes(flights: DataFrame, share_denominator: int = 1000) -> DataFrame:
    """Return the routes that account for at least ``1 / share_denominator`` of flights.

    Map-side aggregation by route costs no more than a frequent-items sketch would, so
    the estimates are exact counts.
    """
    route_keys = ["Origin", "Dest"]
    routes = (
        flights.dropna(subset=route_keys)
        .groupBy(*route_keys)
        .agg(F.count("*").alias("estimated_flights"))
    )
    with_total = routes.withColumn(
        "total_flights", routes.agg(F.sum("estimated_flights")).scalar()
    )
    return with_total.filter(
        F.col("estimated_flights") * share_denominator >= F.col("total_flights")
    )
