"""Graph analytics on the airport network. Flights are aggregated to routes before any iterative algorithm runs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.analytics.common import (
    MIN_CONNECTION_MINUTES,
    departure_epoch_seconds,
    has_valid_route,
    arrival_epoch_seconds,
)
from airledger.functions.clock import MINUTE, add_seconds, epoch
from airledger.functions.text import has_text
from airledger.operators.graph import page_rank, propagate_min_label
from airledger.operators.spans import Spans
from airledger.sources.scratch import staged

# Maximum layover that still counts as a connection.
MAX_CONNECTION_MINUTES = 180


def _as_edges(flights: DataFrame) -> DataFrame:
    return flights.filter(has_valid_route()).withColumnsRenamed(
        {"Origin": "src", "Dest": "dst"}
    )


def _routes(flights: DataFrame, *keys: str) -> DataFrame:
    """Materialize directed edges from ``src`` to ``dst``, with the flight count as ``weight``."""
    return staged(
        _as_edges(flights)
        .groupBy(*keys, "src", "dst")
        .agg(F.count("*").alias("weight")),
        "routes",
    )


def airport_hub_rank(flights: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each airport's traffic and ``hub_score``, its PageRank with routes weighted by flight count."""
    routes = _routes(flights)
    endpoints = routes.selectExpr(
        "stack(2, src, weight, 0L, dst, 0L, weight) AS (airport, departures, arrivals)"
    )
    traffic = endpoints.groupBy("airport").agg(
        F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals")
    )
    return traffic.join(
        page_rank(routes, damping).toDF("airport", "hub_score"), "airport"
    )


def fewest_legs(flights: DataFrame, origin: str) -> DataFrame:
    """Compute each airport's shortest path from ``origin`` in ``legs`` (null if unreachable) and its predecessor."""
    # No counts are needed here, which lets Spark skip deduplication on the flight key.
    routes = staged(_as_edges(flights).select("src", "dst").distinct(), "routes")
    airports = routes.select(
        F.explode(F.array("src", "dst")).alias("airport")
    ).distinct()
    seeds = airports.filter(F.col("airport") == origin).selectExpr(
        "airport AS node", "0 AS label"
    )
    reachable = propagate_min_label(routes, seeds, offer=F.col("label") + 1)
    predecessors = (
        routes.join(reachable.toDF("src", "legs_before"), "src")
        .groupBy(
            F.col("dst").alias("airport"), (F.col("legs_before") + 1).alias("legs")
        )
        .agg(F.min("src").alias("previous_airport"))
    )
    distances = airports.join(reachable.toDF("airport", "legs"), "airport", "left")
    return distances.join(predecessors, ["airport", "legs"], "left")


def carrier_network_components(flights: DataFrame) -> DataFrame:
    """Assign each carrier's airports to a connected component (``network``), identified by its lowest airport code."""
    routes = _routes(flights.filter(has_text(F.col("Carrier"))), "Carrier")
    undirected_edges = routes.selectExpr(
        "Carrier", "stack(2, src, dst, dst, src) AS (src, dst)"
    )
    seeds = undirected_edges.groupBy("Carrier", F.col("src").alias("node")).agg(
        F.min(F.least("src", "dst")).alias("label")
    )
    components = propagate_min_label(
        undirected_edges, seeds, F.col("label"), scope=["Carrier"]
    ).toDF("Carrier", "airport", "network")
    departures = routes.groupBy("Carrier", F.col("src").alias("airport")).agg(
        F.sum("weight").alias("flights")
    )
    component_window = Window.partitionBy("Carrier", "network")
    return components.join(departures, ["Carrier", "airport"], "left").select(
        *components.columns,
        F.count("*").over(component_window).alias("network_airports"),
        F.sum("flights").over(component_window).alias("network_flights"),
    )


def earliest_arrivals(
    flights: DataFrame, origin: str, connection_minutes: int = MIN_CONNECTION_MINUTES
) -> DataFrame:
    """Compute the earliest arrival per date at every airport reachable from ``origin`` on that date's flights.

    All dates are processed together. An airport's label is the earliest time, in epoch seconds, that a passenger
    can depart from it. Among flights with the same route and departure time, only the earliest arrival is kept.
    """
    connection_seconds = connection_minutes * MINUTE
    timetable = staged(
        _as_edges(
            flights.filter(
                (F.col("ScheduledElapsedTime") > 0) & (F.col("Dest") != origin)
            )
        )
        .groupBy("FlightDate", "src", "dst", departure_epoch_seconds().alias("leaves"))
        .agg((F.min(arrival_epoch_seconds()) + connection_seconds).alias("ready")),
        "timetable",
    )
    is_from_origin = F.col("src") == origin
    first_legs = timetable.filter(is_from_origin).withColumnRenamed("dst", "node")
    direct_labels = first_legs.groupBy("FlightDate", "node").agg(
        F.min("ready").alias("label")
    )
    reachable = propagate_min_label(
        timetable.filter(~is_from_origin),
        seeds=direct_labels,
        offer=F.col("ready"),
        scope=["FlightDate"],
        usable=F.col("label") <= F.col("leaves"),
    )
    return reachable.join(
        direct_labels.withColumnRenamed("label", "directly"),
        ["FlightDate", "node"],
        "left",
    ).select(
        "FlightDate",
        F.col("node").alias("airport"),
        add_seconds(epoch(), F.col("label") - connection_seconds).alias(
            "earliest_arrival"
        ),
        F.isnotnull("directly").alias("has_direct"),
    )


def hub_connections(
    flights: DataFrame,
    min_minutes: int = MIN_CONNECTION_MINUTES,
    max_minutes: int = MAX_CONNECTION_MINUTES,
) -> DataFrame:
    """Count scheduled connections between inbound and outbound flights per airport and carrier.

    Pairs are counted without a self-join: an arrival connects to all of the carrier's departures
    within its layover window, excluding those that return to its origin.
    """
    hub_keys = ["airport", "Carrier"]
    layover_window = Spans((max_minutes - min_minutes) * MINUTE + 1)
    valid_flights = flights.filter(
        has_text(F.col("Carrier")) & has_text(F.col("Origin")) & has_text(F.col("Dest"))
    )
    with_times = valid_flights.withColumns(
        {
            "leaves": departure_epoch_seconds(),
            "ready": F.when(
                F.col("ScheduledElapsedTime") > 0,
                arrival_epoch_seconds() + min_minutes * MINUTE,
            ),
        }
    )
    events_expr = "stack(2, Origin, Dest, leaves, false, Dest, Origin, ready, true) AS (airport, other, second, lands)"
    events = (
        with_times.selectExpr("Carrier", events_expr)
        .filter(F.isnotnull("second"))
        .groupBy(*hub_keys, "other", "second")
        .agg(
            F.count_if("lands").alias("landings"),
            F.count_if(~F.col("lands")).alias("departures"),
        )
    )
    onward_count = layover_window.total("departures", hub_keys) - layover_window.total(
        "departures", [*hub_keys, "other"]
    )
    landings = F.col("landings")
    return (
        layover_window.in_blocks(events)
        .repartition(*hub_keys, "block")
        .withColumn("onward", onward_count)
        .filter(layover_window.is_original() & (landings > 0))
        .groupBy(*hub_keys)
        .agg(
            F.sum(landings).alias("inbound_flights"),
            F.sum(F.when(F.col("onward") > 0, landings).otherwise(0)).alias(
                "connected_inbound"
            ),
            F.sum(landings * F.col("onward")).alias("connections"),
        )
    )
