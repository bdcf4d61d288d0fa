"""Object model for flights, airports, carriers and aircraft, with bidirectional link traversal."""

from collections.abc import Collection, Sequence
from dataclasses import replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.analytics.common import flight_activity_aggs
from airledger.cleaning.enrich import (
    AIRCRAFT,
    CARRIER,
    DEST,
    LINKS,
    ORIGIN,
    Dimensions,
    Link,
)
from airledger.functions.clock import date_literal
from airledger.operators.columns import select_existing, union_by_name
from airledger.operators.joins import broadcast_if_small, apply_join_hint, split_by_keys
from airledger.operators.sizing import fits_broadcast
from airledger.schema import FLIGHT_COLUMNS, FLIGHT_KEY
from airledger.sources.datasets import DatePartitioning
from airledger.sources.scratch import staged

LINK_KEY = ["link", "object_key"]

# Flight columns denormalized onto each stored link, so listing or traversing an object's flights needs no join.
LINKED_COLUMNS = [
    *FLIGHT_KEY,
    "TailNum",
    "ScheduledArrTime",
    "ActualArrTime",
    "ArrDelay",
]

# Target object type and label column for each link.
_LINK_TARGETS = {
    CARRIER: ("carrier", "carrier_name"),
    ORIGIN: ("airport", "airport"),
    DEST: ("airport", "airport"),
    AIRCRAFT: ("aircraft", "Model"),
}


class FlightKey(NamedTuple):
    """Composite key of a flight. A ``None`` field matches null in lookups."""

    flight_date: date | None
    carrier: str | None
    flight_number: int | None
    origin: str | None
    dest: str | None


def flight_id() -> Column:
    """Build a string ID from the flight key, such as ``2024-03-01/Q7/812/V1X/A5Y``.

    Fields are URL-encoded and nulls become ``~``, which the encoding never produces. IDs are
    therefore collision-free and deterministic across runs.
    """
    return F.concat_ws(
        "/",
        *[
            F.coalesce(F.url_encode(F.col(name).cast("string")), F.lit("~"))
            for name in FLIGHT_KEY
        ],
    )


def with_link_details(flights: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Enrich flights with all carrier, airport and aircraft attributes, using one dimension row per link."""
    return dimensions.as_objects().follow_links(
        flights, {link: list(link.details) for link in LINKS.values()}
    )


def _get_link(link: str) -> Link:
    if link not in LINKS:
        raise ValueError(f"unknown link {link!r}; choose one of {', '.join(LINKS)}")
    return LINKS[link]


def _filter_flights_by_object(
    flights: DataFrame, dimensions: Dimensions, link: str, object_key: str
) -> DataFrame:
    link_spec = _get_link(link)
    object_exists = (
        dimensions.target_of(link_spec)
        .filter(F.trim(link_spec.key) == object_key)
        .exists()
    )
    return flights.filter((F.col(link_spec.code) == object_key) & object_exists)


def linked_flights(
    flights: DataFrame, dimensions: Dimensions, link: str, object_key: str
) -> DataFrame:
    """Return the flights linked to an object through ``origin``, ``dest``, ``carrier`` or ``aircraft``.

    The result includes carrier and airport names, and is empty if the object does not exist.
    """
    matched = _filter_flights_by_object(flights, dimensions, link, object_key)
    return dimensions.as_objects().follow_links(
        matched, {spec: spec.labels for spec in (CARRIER, ORIGIN, DEST)}
    )


def linked_objects(
    flights: DataFrame, dimensions: Dimensions, link: str, object_key: str
) -> DataFrame:
    """Return the targets of the other links on an object's `linked_flights`, with flight counts and date ranges."""
    other_links = [spec for spec in LINKS.values() if spec.name != link]
    keys = explode_link_keys(
        _filter_flights_by_object(flights, dimensions, link, object_key),
        ["FlightDate"],
        other_links,
    )
    counts = keys.groupBy(*LINK_KEY).agg(*flight_activity_aggs())
    return counts.join(link_targets(dimensions, other_links), LINK_KEY, "left_semi")


def find_flight(flights: DataFrame, key: FlightKey) -> DataFrame:
    """Return the flight with the given key, or an empty DataFrame if there is no match."""
    for name, value in zip(FLIGHT_KEY, key, strict=True):
        flights = flights.filter(
            F.col(name).eqNullSafe(
                date_literal(value) if isinstance(value, date) else value
            )
        )
    return flights


def most_delayed_flight(flights: DataFrame) -> DataFrame:
    """Return the flight with the largest non-null arrival delay, if any. Ties go to the smallest flight key."""
    sort_order = [F.desc("ArrDelay"), *map(F.asc_nulls_last, FLIGHT_KEY)]
    return flights.filter(F.isnotnull("ArrDelay")).orderBy(*sort_order).limit(1)


def object_view(flight: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return a flight's own columns followed by the attributes of its linked objects.

    The flight is materialized first, so the aircraft registry is filtered by tail number and never fully shuffled.
    """
    staged_flight = staged(select_existing(flight, FLIGHT_COLUMNS), "flight")
    planes = dimensions.target_of(AIRCRAFT).join(
        broadcast_if_small(staged_flight.select("TailNum")), "TailNum", "left_semi"
    )
    return with_link_details(staged_flight, replace(dimensions, planes=planes))


def explode_link_keys(
    flights: DataFrame, columns: Sequence[str], links: Collection[Link] = LINKS.values()
) -> DataFrame:
    """Unpivot to one row per flight and ``link``, with the referenced ``object_key`` and the given columns."""
    stack_args = ", ".join(f"'{link.name}', {link.code}" for link in links)
    return flights.selectExpr(
        f"stack({len(links)}, {stack_args}) AS (link, object_key)", *columns
    )


def link_targets(
    dimensions: Dimensions, links: Collection[Link] = LINKS.values()
) -> DataFrame:
    """Return a ``link`` and ``object_key`` pair for each dimension row and each link type that can reference it."""
    return union_by_name(
        dimensions.target_of(link).select(
            F.lit(link.name).alias("link"), F.trim(link.key).alias("object_key")
        )
        for link in links
    )


def resolved_links(
    flights: DataFrame,
    dimensions: Dimensions,
    partitioning: DatePartitioning | None = None,
) -> DataFrame:
    """Return the links that resolve to an existing object, given stored flights with a ``flight_id``.

    Aircraft are resolved separately, as the registry may be too large to broadcast. In that case, links
    to be written with a ``partitioning`` are filtered against the orphan keys instead, avoiding a shuffle.
    If the orphan keys are also too large to broadcast, only the links that may be orphans are shuffled.
    """

    def resolve(links: list[Link]) -> DataFrame:
        link_rows = explode_link_keys(
            flights,
            ["flight_id", *select_existing(flights, LINKED_COLUMNS).columns],
            links,
        )
        can_broadcast = fits_broadcast(targets := link_targets(dimensions, links))
        hinted_targets = apply_join_hint(targets, can_broadcast)
        if can_broadcast or not partitioning:
            return link_rows.join(hinted_targets, LINK_KEY, "left_semi")
        # Materialize the distinct keys first, or Spark may join every flight's key before deduplicating.
        distinct_keys = staged(link_rows.select(*LINK_KEY).distinct(), "codes")
        orphan_keys = staged(
            distinct_keys.join(hinted_targets, LINK_KEY, "left_anti"), "unlisted"
        )
        possible_orphans, matched = split_by_keys(link_rows, orphan_keys)
        if fits_broadcast(orphan_keys):
            return matched
        return union_by_name(
            [
                matched,
                partitioning.regroup(
                    possible_orphans.join(hinted_targets, LINK_KEY, "left_semi")
                ),
            ]
        )

    return union_by_name(map(resolve, ([CARRIER, ORIGIN, DEST], [AIRCRAFT])))


def _parse_hops(path: Sequence[str]) -> list[tuple[Link, Link]]:
    links = list(map(_get_link, path))
    if not links or len(links) % 2:
        raise ValueError(
            f"a path is pairs of a link to follow back and one to follow on: {path}"
        )
    for prev_link, next_link in zip(links[1::2], links[2::2]):
        if _LINK_TARGETS[prev_link] != _LINK_TARGETS[next_link]:
            raise ValueError(
                f"the link {next_link.name} does not start where {prev_link.name} ends"
            )
    return list(zip(links[::2], links[1::2]))


def traverse(
    links: DataFrame,
    objects: Dimensions,
    start_keys: Sequence[str],
    path: Sequence[str],
) -> DataFrame:
    """Traverse stored links along a path and return each hop's objects, with ``flights`` and ``sources`` counts.

    A hop follows one link in reverse from a set of objects to their flights, then another forward to the
    next set. Only that distinct set is passed to the next hop, so rows don't fan out across hops.
    """
    hop_results = []
    for hop, (reverse_link, forward_link) in enumerate(_parse_hops(path), 1):
        flights = links.filter(F.col("link") == reverse_link.name)
        if hop_results:
            flights = flights.join(
                broadcast_if_small(hop_results[-1].select("object_key")),
                "object_key",
                "left_semi",
            )
        else:
            flights = flights.filter(F.col("object_key").isin(list(start_keys)))
        edges = flights.groupBy(
            F.col(forward_link.code).alias("target"), "object_key"
        ).agg(*flight_activity_aggs())
        counts = edges.groupBy(F.col("target").alias("object_key")).agg(
            F.sum("flights").alias("flights"),
            F.count("*").alias("sources"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
        object_type, label_col = _LINK_TARGETS[forward_link]
        labels = objects.target_of(forward_link).select(
            F.trim(forward_link.key).alias("object_key"),
            F.col(label_col).alias("label"),
        )
        frontier = labels.join(counts, "object_key").select(
            F.lit(hop).alias("hop"), F.lit(object_type).alias("object_type"), "*"
        )
        hop_results.append(staged(frontier, "hop"))
    return union_by_name(hop_results)


def links_per_object(links: DataFrame, objects: Dimensions) -> DataFrame:
    """Return the flight count and date range for each object and link type."""
    counts = links.groupBy(*LINK_KEY).agg(*flight_activity_aggs())
    return link_targets(objects).join(counts, LINK_KEY, "left").fillna(0, ["flights"])
