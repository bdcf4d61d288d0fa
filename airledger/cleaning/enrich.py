"""Star schema joins from flights to the carrier, airport and aircraft dimensions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.cleaning.airports import deduplicate_airports
from airledger.cleaning.planes import deduplicate_planes, normalize_planes
from airledger.functions.clock import DATE_PARTS
from airledger.operators.columns import quoted, add_audit_timestamp
from airledger.operators.joins import apply_join_hint, join_dimension
from airledger.operators.sizing import fits_broadcast
from airledger.schema import AUDIT_COLUMN, MESSAGE_ID, MESSAGE_TIME
from airledger.session import run_concurrently
from airledger.sources.datasets import DatePartitioning


@dataclass(frozen=True, eq=False)
class Link:
    """A foreign key relationship from the flight column ``code`` to the dimension column ``key``.

    ``details`` maps each output column name to its dimension column; ``labels`` lists the output
    columns included in the enriched dataset.
    """

    name: str
    code: str
    key: str
    details: Mapping[str, str]
    labels: Sequence[str]

    def entries(self, dimension: DataFrame, names: Sequence[str]) -> DataFrame:
        """Select the dimension's trimmed join key and the named attributes, aliased to their flight column names."""
        attributes = [F.col(self.details[name]).alias(name) for name in names]
        return dimension.select(F.trim(self.key).alias(self.code), *attributes)

    def follow(
        self,
        flights: DataFrame,
        dimension: DataFrame,
        names: Sequence[str] | None = None,
        how: str = "left",
    ) -> DataFrame:
        """Join the named dimension attributes onto flights, defaulting to ``labels``."""
        return join_dimension(
            flights, self.entries(dimension, names or self.labels), self.code, how
        )


def _airport_link(role: str) -> Link:
    attributes = {f"{role}AirportName": "airport"}
    attributes |= {
        f"{role}{name.title()}": name
        for name in ("city", "state", "country", "latitude", "longitude")
    }
    return Link(role.lower(), role, "iata", attributes, [f"{role}AirportName"])


CARRIER = Link(
    "carrier",
    "Carrier",
    "carrier_code",
    {"CarrierName": "carrier_name"},
    ["CarrierName"],
)
ORIGIN = _airport_link("Origin")
DEST = _airport_link("Dest")
AIRCRAFT = Link(
    "aircraft",
    "TailNum",
    "TailNum",
    {
        "PlaneManufacturer": "Manufacturer",
        "PlaneModel": "Model",
        "AircraftType": "AircraftType",
        "YearManufactured": "YearManufactured",
    },
    ["PlaneManufacturer", "PlaneModel"],
)
LINKS = {link.name: link for link in (CARRIER, ORIGIN, DEST, AIRCRAFT)}


@dataclass(frozen=True)
class Dimensions:
    """The three cleaned dimension tables that flights join to."""

    airports: DataFrame
    carriers: DataFrame
    planes: DataFrame
    _fits: dict[tuple, bool] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def as_objects(self) -> "Dimensions":
        """Deduplicate the dimensions to one row per key, so joins never fan out."""
        return Dimensions(
            deduplicate_airports(self.airports),
            self.carriers,
            deduplicate_planes(self.planes),
        )

    def target_of(self, link: Link) -> DataFrame:
        """Return the dimension table that a link references."""
        if link is AIRCRAFT:
            return normalize_planes(self.planes)
        return self.carriers if link is CARRIER else self.airports

    def fit_broadcasts(self) -> bool:
        """Return whether `enrich_flights` can broadcast every dimension and avoid shuffling flights."""
        return all(
            self._fitting({link: link.labels for link in LINKS.values()}).values()
        )

    def _fitting(self, attributes: Mapping[Link, Sequence[str]]) -> dict[Link, bool]:
        """Return whether each link's attributes can be broadcast. Results are cached per projection, across links."""
        projections = {
            link: (link.key, *map(link.details.get, names))
            for link, names in attributes.items()
        }
        uncached = {
            projection: link
            for link, projection in projections.items()
            if projection not in self._fits
        }
        lookups = [
            link.entries(self.target_of(link), attributes[link])
            for link in uncached.values()
        ]
        self._fits.update(
            zip(
                uncached,
                run_concurrently(self.airports.sparkSession, fits_broadcast, lookups),
            )
        )
        return {
            link: self._fits[projection] for link, projection in projections.items()
        }

    def follow_links(
        self, flights: DataFrame, attributes: Mapping[Link, Sequence[str]]
    ) -> DataFrame:
        """Left join each link's requested attributes onto flights, appending the columns in the order given.

        Only the aircraft registry grows with the flight data and may be too large to broadcast. It is
        joined first, so that its shuffle does not include the other dimensions' attributes.
        """
        joined = flights
        can_broadcast = self._fitting(attributes)
        for link in sorted(attributes, key=lambda link: link is not AIRCRAFT):
            lookup = link.entries(self.target_of(link), attributes[link])
            joined = joined.join(
                apply_join_hint(lookup, can_broadcast[link]), link.code, "left"
            )
        return joined.selectExpr(
            *map(quoted, chain(flights.columns, *attributes.values()))
        )


def enrich_flights(
    flights: DataFrame, dimensions: Dimensions, *, ingested_at: datetime | None = None
) -> DataFrame:
    """Add the carrier name, airport names, and aircraft manufacturer and model to flights.

    All flights are kept: unmatched keys produce nulls. Duplicate dimension keys produce one row per
    combination of matches; pass ``dimensions.as_objects()`` to get exactly one row per flight.
    Metadata columns and date parts are dropped, and a new audit timestamp is added.
    """
    facts = flights.drop(AUDIT_COLUMN, MESSAGE_ID, MESSAGE_TIME, *DATE_PARTS)
    return add_audit_timestamp(
        dimensions.follow_links(facts, {link: link.labels for link in LINKS.values()}),
        ingested_at,
    )


def enrich_by_period(
    flights: DataFrame, dimensions: Dimensions, calendar: DatePartitioning
) -> DataFrame:
    """Apply `enrich_flights` to flights partitioned by period, preserving that partitioning."""
    enriched = enrich_flights(flights, dimensions)
    return enriched if dimensions.fit_broadcasts() else calendar.regroup(enriched)
