"""Incremental jobs that process the files added since their last run with the same ``output_dir``.

To run a job continuously instead, call ``start`` on its class in `airledger.streaming`.
"""

from pyspark.sql import DataFrame, SparkSession

from airledger.plans.layers import Layers, Outputs
from airledger.schema import AUDIT_COLUMN
from airledger.sources.datasets import BY_DAY, BY_MONTH, DatePartitioning
from airledger.streaming.airports import DisruptionEpisodes, HourlyDepartures
from airledger.streaming.flights import EnrichedFlights, OverdueArrivals, StatusBoard


def _calendar(daily: bool) -> DatePartitioning:
    return BY_DAY if daily else BY_MONTH


def stream_flights_enriched(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    daily: bool = False,
) -> DataFrame:
    """Incrementally update the enriched flights from new raw flight files."""
    dimensions = Layers(spark, data_dir).dimensions()
    job = EnrichedFlights(
        spark, Outputs(spark, output_dir).path, dimensions, _calendar(daily)
    )
    return job.catch_up(data_dir).drop(AUDIT_COLUMN)


def stream_flight_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    daily: bool = False,
) -> DataFrame:
    """Maintain each flight's latest status, handling late, duplicate and out-of-order messages."""
    return StatusBoard(
        spark, Outputs(spark, output_dir).path, _calendar(daily)
    ).catch_up(data_dir)


def stream_hourly_departures(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    daily: bool = False,
) -> DataFrame:
    """Aggregate reported departures and delays per airport over a one-hour sliding window."""
    return HourlyDepartures(
        spark, Outputs(spark, output_dir).path, _calendar(daily)
    ).catch_up(data_dir)


def stream_disruption_episodes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    daily: bool = False,
) -> DataFrame:
    """Group reports of late departures into disruption episodes per airport."""
    return DisruptionEpisodes(
        spark, Outputs(spark, output_dir).path, _calendar(daily)
    ).catch_up(data_dir)


def stream_overdue_arrivals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    daily: bool = False,
) -> DataFrame:
    """Alert on departed flights with no arrival reported within twelve hours."""
    return OverdueArrivals(
        spark, Outputs(spark, output_dir).path, _calendar(daily)
    ).catch_up(data_dir)
