"""Fleet utilization analytics.

The aircraft registry grows with the flight data, so flights are pre-aggregated by tail number before the
join. This also reduces skew from placeholder tail numbers, which can account for a large share of flights.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.analytics.common import DEP
from airledger.cleaning.airports import deduplicate_airports
from airledger.cleaning.enrich import AIRCRAFT, ORIGIN
from airledger.cleaning.planes import deduplicate_planes
from airledger.cleaning.rules import violates
from airledger.functions.numbers import floor_to
from airledger.functions.text import has_text
from airledger.operators.histograms import histogram, summarize
from airledger.operators.joins import join_dimension
from airledger.schema import ON_TIME_MINUTES


def _aggregate_by_aircraft_day(flights: DataFrame, **sum_cols: str) -> DataFrame:
    """Count ``flights`` and sum ``sum_cols`` (alias to source column) per tail number and date."""
    sum_aggs = [F.sum(source).alias(name) for name, source in sum_cols.items()]
    return flights.groupBy("TailNum", "FlightDate").agg(
        F.count("*").alias("flights"), *sum_aggs
    )


def fleet_usage(flights: DataFrame, planes: DataFrame) -> DataFrame:
    """Compute utilization and the longest gap between active days for every active or registered tail number."""
    prev_date = F.lag("FlightDate").over(
        Window.partitionBy("TailNum").orderBy("FlightDate")
    )
    sum_cols = ["flights", "total_distance", "scheduled_minutes"]
    usage = (
        _aggregate_by_aircraft_day(
            flights, total_distance="Distance", scheduled_minutes="ScheduledElapsedTime"
        )
        .withColumn("idle_days", F.date_diff("FlightDate", prev_date) - 1)
        .groupBy("TailNum")
        .agg(
            *[F.sum(name).alias(name) for name in sum_cols],
            F.count("*").alias("active_days"),
            F.min("FlightDate").alias("first_date"),
            F.max("FlightDate").alias("last_date"),
            F.max("idle_days").alias("longest_idle_days"),
        )
    )
    registered = (
        planes.select("TailNum").distinct().withColumn("is_registered", F.lit(True))
    )
    defaults = {"is_registered": False, **dict.fromkeys([*sum_cols, "active_days"], 0)}
    return registered.join(usage, "TailNum", "full").fillna(defaults)


def fleet_usage_by_model(flights: DataFrame, planes: DataFrame) -> DataFrame:
    """Compute fleet size and utilization per manufacturer and model, excluding unregistered aircraft."""
    usage = (
        _aggregate_by_aircraft_day(flights, total_distance="Distance")
        .groupBy("TailNum")
        .agg(
            F.sum("flights").alias("flights"),
            F.sum("total_distance").alias("total_distance"),
            F.count("*").alias("aircraft_days"),
        )
    )
    return (
        deduplicate_planes(planes)
        .join(usage, "TailNum", "left")
        .groupBy("Manufacturer", "Model")
        .agg(
            F.count("*").alias("registered_aircraft"),
            F.count("flights").alias("flying_aircraft"),
            *[
                F.sum(F.zeroifnull(name)).alias(name)
                for name in ("flights", "total_distance", "aircraft_days")
            ],
        )
        .withColumn(
            "flights_per_aircraft_day", F.try_divide("flights", "aircraft_days")
        )
    )


def delay_by_aircraft_age(
    flights: DataFrame, planes: DataFrame, bucket_years: int = 5
) -> DataFrame:
    """Compute departure delay metrics per aircraft type and age bucket; ``age_from`` is null for a negative age.

    One histogram row per tail number and bucket is flagged for counting, so a single scan of the
    flights yields both the medians and the distinct aircraft count.
    """
    keys = ["AircraftType", "age_from"]
    tail_histogram = histogram(
        flights.withColumn("year", F.year("FlightDate")),
        ["TailNum", "year"],
        [DEP.name],
    )
    age = F.col("year") - F.col("YearManufactured")
    row_num = F.row_number().over(
        Window.partitionBy("TailNum", "age_from").orderBy("year", "value")
    )
    counts = (
        AIRCRAFT.follow(
            tail_histogram,
            deduplicate_planes(planes),
            ["AircraftType", "YearManufactured"],
            "inner",
        )
        .withColumn(
            "age_from", F.when(age >= 0, floor_to(age, bucket_years).cast("int"))
        )
        .withColumn("stands_for_aircraft", row_num == 1)
        .groupBy(*keys, "measure", "value")
        .agg(
            F.sum("weight").alias("weight"),
            F.count_if("stands_for_aircraft").alias("aircraft"),
        )
    )
    return summarize(
        counts,
        keys,
        flights=DEP.rows(),
        aircraft=DEP.total("aircraft"),
        median_dep_delay=DEP.median(),
        late_share=DEP.share_above(ON_TIME_MINUTES),
    )


def airport_fleet_mix(
    flights: DataFrame, airports: DataFrame, planes: DataFrame
) -> DataFrame:
    """Compute each manufacturer's share of departures per known airport, counting only registered aircraft."""
    departures = flights.groupBy("Origin", "TailNum").count()
    enriched = join_dimension(
        departures,
        deduplicate_planes(planes).select("TailNum", "Manufacturer", "Model"),
        "TailNum",
        "inner",
    )
    fleet_mix = enriched.groupBy("Origin", "Manufacturer").agg(
        F.sum("count").alias("departures"),
        F.count("*").alias("aircraft"),
        F.count_distinct("Model").alias("models"),
    )
    share = F.col("departures") / F.sum("departures").over(Window.partitionBy("Origin"))
    return ORIGIN.follow(fleet_mix, deduplicate_airports(airports), how="inner").select(
        "Origin",
        "OriginAirportName",
        "Manufacturer",
        "departures",
        "aircraft",
        "models",
        share.alias("share"),
    )


def aircraft_operator_history(flights: DataFrame) -> DataFrame:
    """Derive operator history, which the registry lacks: one row per aircraft and continuous period with a carrier.

    Each day is assigned to the carrier with most of the aircraft's flights (lowest code on ties), so
    a single incorrect code does not end a period. Neither do idle days.
    """
    daily_counts = (
        flights.filter(has_text(F.col("Carrier")))
        .groupBy("TailNum", "FlightDate", "Carrier")
        .count()
    )
    primary_carrier = F.min_by("Carrier", F.struct(-F.col("count"), "Carrier"))
    # All later steps reuse this partitioning; each tail number now has at most one row per day and carrier.
    daily_operators = (
        daily_counts.repartition("TailNum")
        .groupBy("TailNum", "FlightDate")
        .agg(primary_carrier.alias("Carrier"), F.sum("count").alias("flights"))
    )
    tail_window = Window.partitionBy("TailNum").orderBy("FlightDate")
    return (
        daily_operators.withColumn(
            "changed_hands",
            violates(F.lag("Carrier").over(tail_window) == F.col("Carrier")),
        )
        .withColumn("spell", F.count_if("changed_hands").over(tail_window))
        .groupBy("TailNum", "spell", "Carrier")
        .agg(
            F.min("FlightDate").alias("first_date"),
            F.max("FlightDate").alias("last_date"),
            F.count("*").alias("active_days"),
            F.sum("flights").alias("flights"),
        )
    )
