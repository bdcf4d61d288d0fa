"""Jobs that audit the data quality of the feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.analytics import health, quality
from airledger.cleaning.airports import rejected_airports
from airledger.cleaning.carriers import rejected_carriers
from airledger.cleaning.flights import rejected_reports
from airledger.cleaning.planes import rejected_planes
from airledger.operators.columns import union_by_name
from airledger.plans.layers import Layers, Outputs


def flight_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine rejected raw flight rows with their rejection reasons, for repair and replay."""
    rejected = rejected_reports(Layers(spark, data_dir).raw("raw_flights"))
    return Outputs(spark, output_dir).publish("quarantined_flights", rejected)


def dimension_rejects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Quarantine rejected airport, carrier and aircraft rows, and count them by key and reason."""
    layers = Layers(spark, data_dir)
    quarantine_tables = Outputs(spark, output_dir).publish_all(
        quarantined_airports=rejected_airports(layers.raw("raw_airports")),
        quarantined_carriers=rejected_carriers(layers.raw("raw_carriers")),
        quarantined_planes=rejected_planes(layers.raw("raw_planes"), as_of=as_of),
    )
    rejected = union_by_name(
        df.select(
            F.lit(name.replace("quarantined", "raw")).alias("table_name"),
            "raw_key",
            "reason",
        )
        for name, df in quarantine_tables.items()
    )
    return rejected.groupBy(*rejected.columns).agg(F.count("*").alias("row_count"))


def duplicate_flight_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate flight keys and the columns in which their reports conflict."""
    return quality.duplicate_flight_keys(Layers(spark, data_dir).raw("raw_flights"))


def dimension_key_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate airport and aircraft keys, and count the flights each fans out in the enrichment joins."""
    layers = Layers(spark, data_dir)
    return quality.dimension_key_fanout(
        layers.narrow_flights("TailNum"), layers.airports(), layers.planes()
    )


def orphan_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the carrier, airport and aircraft codes on flights that have no match in the clean dimensions."""
    layers = Layers(spark, data_dir)
    return quality.orphan_links(layers.narrow_flights("TailNum"), layers.dimensions())


def daily_quality_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw and clean row counts per day and carrier, to detect deliveries that lose rows."""
    return quality.daily_quality_funnel(Layers(spark, data_dir).raw("raw_flights"))


def delay_consistency_audit(
    spark: SparkSession, data_dir: str, tolerance_seconds: int = 60
) -> DataFrame:
    """Find flights whose reported delay is inconsistent with their scheduled and actual times."""
    return quality.delay_consistency_audit(
        Layers(spark, data_dir).flights(), tolerance_seconds
    )


def reconcile_flight_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the main and partner feeds per month and carrier."""
    layers = Layers(spark, data_dir)
    return quality.reconcile_feeds(
        layers.raw("raw_flights"), layers.raw("raw_flights_partner")
    )


def clean_layer_health(
    spark: SparkSession, data_dir: str, tolerated_share: float = 0.02
) -> DataFrame:
    """Count usable but suspect rows in the clean layer, and flag checks that exceed ``tolerated_share``."""
    layers = Layers(spark, data_dir)
    return health.clean_layer_health(
        layers.flights(), layers.dimensions(), tolerated_share
    )


def airport_position_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find airports whose coordinates are inconsistent with reported flight distances."""
    layers = Layers(spark, data_dir)
    return health.airport_position_audit(
        layers.narrow_flights("Distance"), layers.airports()
    )
