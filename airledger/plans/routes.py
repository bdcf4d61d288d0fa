"""Jobs that analyze the route network and its schedule."""

from pyspark.sql import DataFrame, SparkSession

from airledger.analytics import network, schedule, travellers
from airledger.plans.layers import HOME_AIRPORT, Layers


def hub_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scheduled onward connections per carrier and airport."""
    return network.hub_connections(Layers(spark, data_dir).flights())


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scheduled connections missed at each airport due to delays and cancellations."""
    return travellers.missed_connections(Layers(spark, data_dir).flights())


def rebook_cancelled_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the earliest direct or one-stop replacement for each cancelled flight, and the resulting delay."""
    return travellers.rebook_cancelled_flights(Layers(spark, data_dir).flights())


def airport_hub_rank(
    spark: SparkSession, data_dir: str, damping: float = 0.85
) -> DataFrame:
    """Rank airports by network centrality."""
    return network.airport_hub_rank(Layers(spark, data_dir).narrow_flights(), damping)


def fewest_legs_from_hub(
    spark: SparkSession, data_dir: str, start: str = HOME_AIRPORT
) -> DataFrame:
    """Compute the minimum number of legs from a hub to each airport."""
    return network.fewest_legs(Layers(spark, data_dir).narrow_flights(), start)


def carrier_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each carrier's route network."""
    return network.carrier_network_components(Layers(spark, data_dir).narrow_flights())


def earliest_arrival_from_hub(
    spark: SparkSession, data_dir: str, start: str = HOME_AIRPORT
) -> DataFrame:
    """Find the earliest arrival at each airport from a hub, per flight date."""
    return network.earliest_arrivals(Layers(spark, data_dir).flights(), start)


def route_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the routes that each carrier opens, resumes and drops from month to month."""
    return schedule.route_changes(Layers(spark, data_dir).narrow_flights())


def schedule_padding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scheduled and actual flight durations per carrier and route."""
    return schedule.schedule_padding(Layers(spark, data_dir).flights())


def multi_stop_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group legs with the same flight number into trips and compute their end-to-end delay."""
    return schedule.multi_stop_trips(Layers(spark, data_dir).flights())
