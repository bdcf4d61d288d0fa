"""Data quality checks for the clean tables. Cleaning drops only unusable rows; these checks detect suspect ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.analytics.common import has_valid_route
from airledger.cleaning.airports import deduplicate_airports
from airledger.cleaning.enrich import Dimensions
from airledger.cleaning.planes import normalize_planes
from airledger.cleaning.rules import Rules, violates
from airledger.functions.clock import DAY, MINUTE
from airledger.functions.geo import great_circle_miles
from airledger.functions.text import has_text
from airledger.operators.columns import add_missing_columns, union_by_name
from airledger.operators.histograms import Measure, histogram, summarize
from airledger.operators.joins import join_dimension
from airledger.schema import OPTIONAL_FACTS

# Feeds use 0 as a sentinel for unknown dates, which parses as the Unix epoch (1970-01-01).
_EPOCH_YEAR = 1970

# Relative and absolute tolerances between a route's reported and great-circle distances; the larger applies.
DISTANCE_TOLERANCE = 0.1
DISTANCE_TOLERANCE_MILES = 5


def _flight_expectations() -> Rules:
    def is_null_or_within_day(delay_col: str) -> Column:
        return F.isnull(delay_col) | F.col(delay_col).between(
            -DAY // MINUTE, DAY // MINUTE
        )

    return {
        "real_date": F.year("FlightDate") > _EPOCH_YEAR,
        "has_carrier_and_number": has_text(F.col("Carrier"))
        & F.isnotnull("FlightNumber"),
        "joins_two_airports": has_valid_route(),
        "positive_distance": F.col("Distance") > 0,
        "positive_duration": F.col("ScheduledElapsedTime") > 0,
        "departure_has_delay": F.isnull("ActualDepTime") | F.isnotnull("DepDelay"),
        "arrival_has_delay": F.isnull("ActualArrTime") | F.isnotnull("ArrDelay"),
        "arrival_has_departure": F.isnull("ActualArrTime")
        | F.isnotnull("ActualDepTime"),
        "delays_within_a_day": is_null_or_within_day("DepDelay")
        & is_null_or_within_day("ArrDelay"),
    }


def _airport_expectations() -> Rules:
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    coords_in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return {
        "plain_code": F.col("iata").rlike(r"\A[A-Z0-9]+\z"),
        "has_name": has_text(F.col("airport")),
        "has_position": coords_in_range & ((latitude != 0) | (longitude != 0)),
    }


def count_failures(df: DataFrame, dataset: str, expectations: Rules) -> DataFrame:
    """Count failing rows in a single scan, returning one row per expectation."""
    result_structs = [
        F.struct(
            F.lit(dataset).alias("dataset"),
            F.lit(name).alias("expectation"),
            F.count("*").alias("row_count"),
            F.count_if(violates(condition)).alias("failing_rows"),
        )
        for name, condition in expectations.items()
    ]
    return df.agg(F.array(*result_structs).alias("outcomes")).select(
        F.inline("outcomes")
    )


def clean_layer_health(
    flights: DataFrame, dimensions: Dimensions, max_failure_rate: float = 0.02
) -> DataFrame:
    """Report failing row counts per clean table and expectation, and whether each is within ``max_failure_rate``."""
    plane_expectations = {
        "has_maker_and_model": has_text(F.col("Manufacturer"))
        & has_text(F.col("Model"))
    }
    counts = union_by_name(
        [
            count_failures(
                add_missing_columns(flights, OPTIONAL_FACTS),
                "clean_flights",
                _flight_expectations(),
            ),
            count_failures(
                dimensions.airports, "clean_airports", _airport_expectations()
            ),
            count_failures(
                dimensions.carriers,
                "clean_carriers",
                {"has_name": F.isnotnull("carrier_name")},
            ),
            count_failures(
                normalize_planes(dimensions.planes), "clean_planes", plane_expectations
            ),
        ]
    )
    return counts.withColumn(
        "is_tolerated", F.col("failing_rows") <= max_failure_rate * F.col("row_count")
    )


def airport_position_audit(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Validate each served airport's coordinates against the median reported distances of its routes.

    Incorrect coordinates affect all of an airport's routes but only one of each neighbour's, so a majority
    vote is used. ``verdict`` is ``confirmed``, ``swapped`` (matches with latitude and longitude
    swapped), ``contradicted`` or ``no_position`` (coordinates are missing or out of range).
    """
    route_keys = ["Origin", "Dest"]
    distance = Measure("Distance")
    valid_flights = flights.filter(has_valid_route() & (F.col("Distance") > 0))
    routes = summarize(
        histogram(valid_flights, route_keys, [distance.name]),
        route_keys,
        miles=distance.median(),
    )
    endpoints = routes.selectExpr(
        "stack(2, Origin, Dest, Dest, Origin) AS (iata, other)", "miles"
    )

    latitude = F.col("latitude")
    longitude = F.col("longitude")
    miles = F.col("miles")
    has_coords = latitude.between(-180, 180) & longitude.between(-180, 180)
    airport_coords = deduplicate_airports(airports).select(
        "iata", "latitude", "longitude"
    )
    other_coords = airport_coords.filter(has_coords).toDF(
        "other", "other_latitude", "other_longitude"
    )

    def count_matching_routes(*coords: Column) -> Column:
        error = F.abs(
            great_circle_miles(
                *coords, F.col("other_latitude"), F.col("other_longitude")
            )
            - miles
        )
        return F.count_if(
            has_coords
            & (
                error
                <= F.greatest(
                    miles * DISTANCE_TOLERANCE, F.lit(DISTANCE_TOLERANCE_MILES)
                )
            )
        )

    match_counts = (
        join_dimension(
            join_dimension(endpoints, other_coords, "other", "inner"),
            airport_coords,
            "iata",
            "inner",
        )
        .groupBy(*airport_coords.columns)
        .agg(
            F.count("*").alias("routes"),
            count_matching_routes(latitude, longitude).alias("fitting_routes"),
            count_matching_routes(longitude, latitude).alias("fitting_if_swapped"),
        )
    )
    verdict = (
        F.when(violates(has_coords), "no_position")
        .when(2 * F.col("fitting_routes") > F.col("routes"), "confirmed")
        .when(2 * F.col("fitting_if_swapped") > F.col("routes"), "swapped")
        .otherwise("contradicted")
    )
    return match_counts.withColumn("verdict", verdict)
