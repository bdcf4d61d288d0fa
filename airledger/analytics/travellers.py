"""Passenger impact of delays and cancellations: missed connections and rebooking options."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.analytics.common import (
    MIN_CONNECTION_MINUTES,
    departure_epoch_seconds,
    has_valid_route,
    arrival_epoch_seconds,
)
from airledger.analytics.network import MAX_CONNECTION_MINUTES
from airledger.analytics.timetables import find_best_rebookings
from airledger.analytics.transfers import BLOCK, COUNTS, STATION, count_connections
from airledger.functions.clock import DAY, MINUTE, add_seconds, epoch
from airledger.functions.numbers import div_floor
from airledger.functions.text import has_text
from airledger.operators.joins import broadcast_if_small
from airledger.operators.spans import Spans
from airledger.schema import FLIGHT_KEY
from airledger.sources.scratch import staged

# Approximate number of flights one task searches for rebookings, at about 150 bytes of memory each.
MAX_TILE_FLIGHTS = 2_500_000

_ROUTE = ["Origin", "Dest"]


def _transfer_events(flights: DataFrame, min_minutes: int) -> DataFrame:
    """Unpivot flights into departure and arrival events, with a ``delay`` for operated flights.

    For an arrival, ``second`` is the earliest time at which passengers can depart on a connection.
    """
    valid_flights = flights.filter(
        has_text(F.col("Carrier")) & has_text(F.col("Origin")) & has_text(F.col("Dest"))
    )
    ready_time = F.when(
        F.col("ScheduledElapsedTime") > 0,
        arrival_epoch_seconds() + min_minutes * MINUTE,
    )
    with_times = valid_flights.withColumns(
        {
            "leaves": departure_epoch_seconds(),
            "ready": ready_time,
            "flew": F.isnotnull("ActualDepTime"),
        }
    )
    stack_expr = "stack(2, Origin, Dest, leaves, DepDelay, false, Dest, Origin, ready, ArrDelay, true)"
    events = with_times.selectExpr(
        "Carrier", "flew", f"{stack_expr} AS (airport, other, second, delay, lands)"
    )
    return events.filter(F.isnotnull("second")).withColumn(
        "delay", F.when(F.col("flew"), F.col("delay").cast("bigint"))
    )


def missed_connections(
    flights: DataFrame,
    min_minutes: int = MIN_CONNECTION_MINUTES,
    max_minutes: int = MAX_CONNECTION_MINUTES,
) -> DataFrame:
    """Count scheduled connections by outcome for each airport and carrier.

    A connection is ``cancelled`` if either flight was cancelled, ``undecided`` if either delay is
    null, ``missed`` if the delays leave less than ``min_minutes`` to transfer, and ``kept`` otherwise.
    Flight pairs are counted without being materialized: an arrival's missed connections are the
    departures scheduled in its connection window that actually left too early.
    Events are shuffled once, by station and time block, and each block is counted independently.
    """
    window_seconds = (max_minutes - min_minutes) * MINUTE + 1
    spans = Spans(window_seconds)
    events = spans.in_blocks(_transfer_events(flights, min_minutes)).filter(
        spans.is_original() | ~F.col("lands")
    )
    partitioned = events.withColumn("second", spans.time_in_block()).repartition(*BLOCK)
    output_schema = ", ".join(
        [
            *[f"{name} string" for name in STATION],
            *[f"{name} bigint" for name in COUNTS],
        ]
    )
    # Sort by a hash first to avoid most full-row comparisons.
    sorted_events = partitioned.sortWithinPartitions(F.xxhash64(*BLOCK), *BLOCK)
    block_counts = sorted_events.mapInArrow(
        lambda batches: count_connections(batches, window_seconds), output_schema
    )
    totals = block_counts.groupBy(*STATION).agg(
        *[F.sum(name).alias(name) for name in COUNTS]
    )
    return totals.filter("planned > 0").selectExpr(
        *STATION,
        "planned AS connections",
        "planned - flown AS cancelled",
        "flown - timed AS undecided",
        "missed",
        "timed - missed AS kept",
        "try_divide(planned - flown + missed, planned - flown + timed) AS broken_share",
    )


def _tiles_per_side(legs: DataFrame, max_tile_flights: int) -> DataFrame:
    """Return the number of origin and destination hash buckets (``parts``) for each ``day`` with a cancellation."""
    legs_by_day = legs.selectExpr(
        "stack(2, day, NOT flew, day - 1, false) AS (day, is_request)"
    )
    daily_stats = legs_by_day.groupBy("day").agg(
        F.count("*").alias("flights"), F.max("is_request").alias("has_requests")
    )
    # A tile holds the departures of one origin bucket and the arrivals of one destination bucket.
    num_buckets = F.when(
        F.col("flights") > max_tile_flights,
        F.ceil(2 * F.col("flights") / max_tile_flights),
    ).otherwise(1)
    return daily_stats.filter("has_requests").select(
        "day", num_buckets.cast("int").alias("parts")
    )


def rebook_cancelled_flights(
    flights: DataFrame,
    connection_minutes: int = MIN_CONNECTION_MINUTES,
    max_tile_flights: int = MAX_TILE_FLIGHTS,
) -> DataFrame:
    """For each cancelled flight, find the earliest-arriving itinerary of one or two flights that depart within a day.

    Ties are broken by fewest ``legs``, then by lowest ``via`` airport code. Each day's cancellations
    are cogrouped with the flights of that day and the next, so candidate connections are evaluated
    within a task and never shuffled. Groups larger than ``max_tile_flights`` are split into tiles by
    origin and destination, which does not affect the result.
    """
    has_departed = F.isnotnull("ActualDepTime")
    projected = flights.filter(
        has_valid_route() & (F.col("ScheduledElapsedTime") > 0)
    ).select(
        *[
            name if name in _ROUTE else F.when(~has_departed, F.col(name)).alias(name)
            for name in FLIGHT_KEY
        ],
        div_floor(departure_epoch_seconds(), DAY).alias("day"),
        F.pmod(departure_epoch_seconds(), F.lit(DAY)).cast("int").alias("leaves"),
        F.col("ScheduledElapsedTime").cast("bigint").alias("minutes"),
        has_departed.alias("flew"),
    )
    legs = staged(projected, "legs")
    request_key = ["day", *_ROUTE, "leaves"]
    buckets_per_day = broadcast_if_small(
        staged(_tiles_per_side(legs, max_tile_flights), "busy-days")
    )

    tile_row, tile_col = (f"pmod(hash({name}), parts)" for name in _ROUTE)
    cancelled = legs.filter("NOT flew")
    distinct_requests = (
        cancelled.select(*request_key).distinct().join(buckets_per_day, "day")
    )
    requests = distinct_requests.selectExpr(
        *request_key, f"{tile_row} * parts + {tile_col} AS tile"
    )

    # Replicate each flight across its origin's tile row (as a first leg) and its destination's tile column (as a second).
    tile_ranges = f"sequence({tile_row} * parts, ({tile_row} + 1) * parts - 1), sequence({tile_col}, parts * parts - 1, parts)"
    stack_expr = f"stack(2, day, leaves, day - 1, leaves + {DAY}) AS (day, leaves)"
    operated = (
        legs.filter("flew")
        .selectExpr(stack_expr, *_ROUTE, "minutes")
        .join(buckets_per_day, "day")
    )
    candidates = operated.selectExpr(
        *request_key, "minutes", f"explode(array_union({tile_ranges}))"
    ).toDF(*request_key, "minutes", "tile")

    tiles = requests.groupBy("day", "tile").cogroup(candidates.groupBy("day", "tile"))
    rebookings = tiles.applyInArrow(
        lambda tile_requests, tile_flights: find_best_rebookings(
            tile_requests.drop_columns("tile"),
            tile_flights,
            connection_minutes * MINUTE,
        ),
        "day bigint, Origin string, Dest string, leaves int, legs int, via string, arrival bigint",
    )
    return cancelled.join(rebookings, request_key, "left").select(
        *FLIGHT_KEY,
        "legs",
        "via",
        add_seconds(epoch(), F.col("day") * DAY + F.col("arrival")).alias(
            "new_arrival"
        ),
        (
            div_floor(F.col("arrival") - F.col("leaves"), MINUTE) - F.col("minutes")
        ).alias("minutes_lost"),
    )
