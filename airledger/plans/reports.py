"""Jobs that report on punctuality, market share and the fleet.

Where a job accepts ``filters``, they are passed to `Selection` as keyword arguments.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from airledger.analytics import (
    estimates,
    fleet,
    hotspots,
    market,
    punctuality,
    rotations,
)
from airledger.analytics.dashboard import Selection
from airledger.plans.layers import AIRCRAFT_SKETCHES, CLEAN, Layers, Outputs


def median_delay_by_carrier(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """Compute median delays per carrier, a punctuality metric that is robust to outliers."""
    layers = Layers(spark, data_dir)
    return punctuality.median_delay_by_carrier(
        layers.selected(Selection(**filters)), layers.carriers()
    )


def median_delay_by_route(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """Compute median delays and their sample sizes per route."""
    return punctuality.median_delay_by_route(
        Layers(spark, data_dir).selected(Selection(**filters))
    )


def punctuality_summary(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """Build a monthly scorecard per carrier: volumes, missing delays, means, medians and on-time rates."""
    return punctuality.punctuality_summary(
        Layers(spark, data_dir).selected(Selection(**filters))
    )


def airport_map_metrics(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """Return each airport's coordinates, traffic and median delays for display on a map."""
    layers = Layers(spark, data_dir)
    return punctuality.airport_map_metrics(
        layers.selected(Selection(**filters)), layers.airports()
    )


def delay_histogram(
    spark: SparkSession, data_dir: str, bucket_minutes: int = 15, **filters
) -> DataFrame:
    """Compute a histogram of arrival delays per carrier."""
    return punctuality.delay_histogram(
        Layers(spark, data_dir).selected(Selection(**filters)), bucket_minutes
    )


def delay_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate departures and delays by weekday and hour for a heat map."""
    return punctuality.delay_by_weekday_hour(
        Layers(spark, data_dir).narrow_flights("ScheduledDepTime", "DepDelay")
    )


def rolling_airport_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute departure punctuality per airport and day over a trailing seven-day window."""
    return punctuality.rolling_airport_punctuality(
        Layers(spark, data_dir).narrow_flights("DepDelay")
    )


def worst_delays_per_airport(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """List each airport's most delayed departures."""
    layers = Layers(spark, data_dir)
    return hotspots.worst_delays_per_airport(layers.flights(), layers.carriers(), count)


def delay_outliers(
    spark: SparkSession, data_dir: str, min_flights: int = 20, threshold: float = 10
) -> DataFrame:
    """Detect arrival delay outliers within each route."""
    arrivals_df = Layers(spark, data_dir).narrow_flights("ArrDelay", stored=True)
    return hotspots.delay_outliers(arrivals_df, min_flights, threshold)


def chronically_late_services(
    spark: SparkSession, data_dir: str, min_streak: int = 3
) -> DataFrame:
    """Find scheduled services with streaks of consecutive late arrivals."""
    return hotspots.chronically_late_services(
        Layers(spark, data_dir).flights(), min_streak
    )


def airport_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the busiest 60-minute window per airport and month, with its departure delay."""
    return hotspots.airport_peak_hour(
        Layers(spark, data_dir).narrow_flights("ScheduledDepTime", "DepDelay")
    )


def airport_daily_disruption(
    spark: SparkSession, data_dir: str, baseline_days: int = 28, threshold: float = 4
) -> DataFrame:
    """Flag days when an airport's cancellations and late departures far exceed its baseline."""
    departures_df = Layers(spark, data_dir).narrow_flights("ActualDepTime", "DepDelay")
    return hotspots.airport_daily_disruption(departures_df, baseline_days, threshold)


def _select_flight_keys(layers: Layers, filters: dict) -> DataFrame:
    """Return the selected flights' keys. Without filters, there is no need to choose between duplicate reports."""
    selection = Selection(**filters)
    return (
        layers.narrow_flights()
        if selection == Selection()
        else layers.selected(selection)
    )


def carrier_market_share(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """Compute each carrier's share of flights."""
    layers = Layers(spark, data_dir)
    return market.carrier_market_share(
        _select_flight_keys(layers, filters), layers.carriers()
    )


def market_share_trend(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """Track each carrier's monthly share and rank, month over month and year over year."""
    return market.market_share_trend(
        _select_flight_keys(Layers(spark, data_dir), filters)
    )


def route_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leading carrier and market concentration for each airport pair."""
    return market.route_competition(Layers(spark, data_dir).narrow_flights())


def fleet_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute utilization per aircraft, including idle and unregistered aircraft."""
    layers = Layers(spark, data_dir)
    return fleet.fleet_usage(layers.flights(), layers.planes())


def fleet_usage_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare aircraft models by fleet size, flights, distance and daily utilization."""
    layers = Layers(spark, data_dir)
    return fleet.fleet_usage_by_model(
        layers.narrow_flights("TailNum", "Distance"), layers.planes()
    )


def delay_by_aircraft_age(
    spark: SparkSession, data_dir: str, band_years: int = 5
) -> DataFrame:
    """Compare departure delays across age bands for each aircraft type."""
    layers = Layers(spark, data_dir)
    return fleet.delay_by_aircraft_age(
        layers.narrow_flights("TailNum", "DepDelay"), layers.planes(), band_years
    )


def airport_fleet_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each airport's traffic by aircraft manufacturer."""
    layers = Layers(spark, data_dir)
    return fleet.airport_fleet_mix(
        layers.narrow_flights("TailNum"), layers.airports(), layers.planes()
    )


def aircraft_operator_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aircraft's operator history as date ranges per carrier."""
    return fleet.aircraft_operator_history(
        Layers(spark, data_dir).narrow_flights("TailNum")
    )


def aircraft_on_ground(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the aircraft scheduled to be on the ground at each airport, at the daily peak and overnight."""
    layers = Layers(spark, data_dir)
    return rotations.aircraft_on_ground(
        layers.flights(by_date=True), census=layers.tail_census()
    )


def aircraft_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each aircraft's turnaround times and flag overlaps and breaks in its rotation."""
    layers = Layers(spark, data_dir)
    return rotations.aircraft_turnarounds(
        layers.flights(by_date=True), census=layers.tail_census()
    )


def knock_on_delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace late departures to the root delay in the aircraft's daily rotation and sum the propagated delay."""
    layers = Layers(spark, data_dir)
    return rotations.knock_on_delay_chains(
        layers.flights(), census=layers.tail_census()
    )


def median_delay_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of departure delay over the full history, per airport and overall."""
    return estimates.delay_quantiles(Layers(spark, data_dir).narrow_flights("DepDelay"))


def distinct_aircraft_approx(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write aircraft sketches per airport and month, and estimate monthly and cumulative distinct counts."""
    layers = Layers(spark, data_dir)
    metadata = layers.provenance(CLEAN)
    sketches_df = estimates.aircraft_sketches(layers.narrow_flights("TailNum"))
    return estimates.aircraft_by_month(
        Outputs(spark, output_dir).publish(
            AIRCRAFT_SKETCHES, sketches_df, notes=metadata
        )
    )


def period_aircraft_approx(
    spark: SparkSession,
    data_dir: str,
    first_month: date | None = None,
    last_month: date | None = None,
) -> DataFrame:
    """Estimate distinct aircraft per airport over a range of months, using stored sketches if available."""
    return estimates.aircraft_in_period(
        Layers(spark, data_dir).aircraft_sketches(), first_month, last_month
    )


def busiest_routes_approx(
    spark: SparkSession, data_dir: str, one_in: int = 1000
) -> DataFrame:
    """Find routes that account for at least ``1 / one_in`` of all flights."""
    return estimates.busiest_routes(Layers(spark, data_dir).narrow_flights(), one_in)
