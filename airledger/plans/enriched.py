"""Jobs that build the enriched layer and keep stored flights up to date."""

from calendar import monthrange
from datetime import date

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from airledger.cleaning.carriers import merge_carrier_dumps
from airledger.cleaning.enrich import enrich_by_period, enrich_flights
from airledger.maintenance import medallion, updates
from airledger.plans.clean import CARRIER_DUMPS
from airledger.plans.layers import CURRENT, MONTHLY, Layers, Outputs
from airledger.schema import AUDIT_COLUMN
from airledger.sources.datasets import BY_MONTH, Dataset
from airledger.sources.scratch import staged

# Holds the latest status message per flight that has been applied to the monthly dataset.
APPLIED = "applied_updates"


def flights_enriched(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the clean flights enriched with carrier and airport names and aircraft manufacturer and model.

    Each of the four clean datasets is read from ``output_dir``, falling back to ``data_dir``. A
    dataset missing from both is derived from its raw table.
    """
    layers = Layers(spark, data_dir, output_dir)
    metadata = layers.provenance()
    enriched = enrich_flights(layers.flights(), layers.dimensions())
    return Outputs(spark, output_dir).publish(
        medallion.ENRICHED, enriched, notes=metadata
    )


def flights_enriched_no_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich flights with deduplicated airports and aircraft, so that each flight appears exactly once."""
    layers = Layers(spark, data_dir)
    return enrich_flights(layers.flights(), layers.dimensions().as_objects()).drop(
        AUDIT_COLUMN
    )


def medallion_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Build the four clean datasets and the enriched one, skipping those that are up to date."""
    return medallion.build(spark, data_dir, Outputs(spark, output_dir).path, as_of)


def _group_by_month(stored: DataFrame) -> GroupedData:
    return stored.groupBy(
        *[column.alias(name) for name, column in BY_MONTH.columns().items()]
    )


def _describe_months(stored: DataFrame) -> DataFrame:
    return _group_by_month(stored).agg(
        F.count("*").alias("row_count"),
        F.min("FlightDate").alias("first_date"),
        F.max("FlightDate").alias("last_date"),
        F.sum("Distance").alias("total_distance"),
    )


def _publish_by_month(layers: Layers, outputs: Outputs, name: str) -> Dataset:
    source = layers.stored_enriched()
    target = outputs.dataset(name, BY_MONTH)
    metadata = layers.provenance() | (
        updates.copy_carrier_list(source, target) if source else {}
    )
    if source:
        return target.publish(source.read(), metadata)
    enriched = enrich_by_period(
        layers.flights_by_month(), layers.dimensions(), BY_MONTH
    )
    return target.publish(enriched, metadata, regroup=False)


def publish_flights_by_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the enriched flights partitioned by year and month, and summarize each partition."""
    return _describe_months(
        _publish_by_month(
            Layers(spark, data_dir), Outputs(spark, output_dir), MONTHLY
        ).read()
    )


def upsert_flight_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest status message per flight into ``current_flights``, initialized from the clean flights.

    If ``output_dir`` contains clean flights, they are used as the base, and the target is rebased after each
    rebuild without losing any messages. Jobs read the merged flights when run with ``--with-updates``.
    """
    layers = Layers(spark, data_dir, plain=True)
    outputs = Outputs(spark, output_dir)
    clean = outputs.dataset("clean_flights")
    target = outputs.dataset(CURRENT, BY_MONTH)
    version = clean.version()
    if not updates.is_based_on(target, version):
        updates.rebase(
            target,
            clean.read() if version else layers.flights_by_month(),
            version,
            regroup=bool(version),
        )
    updates.upsert_flights(target, layers.raw("raw_flight_updates"))
    return target.read()


def _stored(layers: Layers, outputs: Outputs, name: str = MONTHLY) -> Dataset:
    """Return an enriched dataset from the output directory, publishing it first if it does not exist."""
    dataset = outputs.dataset(name)
    return dataset if dataset.exists() else _publish_by_month(layers, outputs, name)


def refresh_enriched_months(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the monthly partitions affected by status messages, and compare row counts before and after."""
    layers = Layers(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    monthly = _stored(layers, outputs)
    counts_before = staged(
        _group_by_month(monthly.read()).agg(F.count("*").alias("rows_before")),
        "months-before",
    )
    applied = outputs.dataset(APPLIED, BY_MONTH)
    rewritten_periods = updates.refresh_periods(
        monthly, applied, layers.raw("raw_flight_updates"), layers.dimensions()
    )
    stats_after = _group_by_month(monthly.read()).agg(
        F.count("*").alias("rows_after"),
        F.sum("DepDelay").alias("total_dep_delay"),
        F.sum("ArrDelay").alias("total_arr_delay"),
    )
    period = F.format_string(BY_MONTH.period("%s", "%s"), *BY_MONTH.levels)
    return stats_after.join(counts_before, list(BY_MONTH.levels), "left").select(
        *BY_MONTH.levels,
        period.isin(sorted(rewritten_periods)).alias("was_rewritten"),
        F.zeroifnull("rows_before").alias("rows_before"),
        "rows_after",
        "total_dep_delay",
        "total_arr_delay",
    )


def rebuild_enriched_months(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_month: date = date(2024, 10, 1),
    last_month: date = date(2024, 12, 1),
) -> DataFrame:
    """Rebuild a range of monthly partitions after raw data corrections, and summarize all partitions.

    The bounds are expanded to whole months. Previously applied messages and carrier names are preserved.
    The dataset is then marked up to date, so the range must cover every correction.
    """
    layers = Layers(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    start = first_month.replace(day=1)
    end = last_month.replace(day=monthrange(last_month.year, last_month.month)[1])
    monthly = _stored(layers, outputs)
    applied = outputs.dataset(APPLIED, BY_MONTH)
    metadata = {"built_from": layers.provenance()["built_from"]}
    flights = layers.flights_by_month(start, end)
    updates.rebuild_periods(
        monthly,
        applied,
        flights,
        layers.dimensions(),
        start,
        end,
        metadata,
        regroup=False,
    )
    return _describe_months(monthly.read())


def refresh_enriched_carriers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update carrier names in the stored enriched flights from the merged dumps, and report the changes.

    The monthly dataset is also updated if it exists in ``output_dir``.
    """
    layers = Layers(spark, data_dir, output_dir)
    outputs = Outputs(spark, output_dir)
    carriers = merge_carrier_dumps([layers.raw(table) for table in CARRIER_DUMPS])
    enriched = _stored(layers, outputs, medallion.ENRICHED)
    monthly = outputs.dataset(MONTHLY)
    if monthly.exists():
        updates.refresh_carrier_names(monthly, carriers)
    return updates.refresh_carrier_names(enriched, carriers)
