"""Store flights, airports, carriers and aircraft as objects, along with the links between them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.analytics.objects import flight_id, resolved_links
from airledger.cleaning.enrich import Dimensions
from airledger.maintenance.merge import merge_into
from airledger.maintenance.updates import (
    to_merge_schema,
    newest_per_flight,
    get_valid_messages,
)
from airledger.operators.columns import union_by_name
from airledger.operators.joins import split_by_keys
from airledger.schema import FLIGHT_KEY, MESSAGE_ID
from airledger.session import run_concurrently
from airledger.sources.datasets import BY_MONTH, DatePartitioning, Dataset
from airledger.sources.scratch import staged

OBJECT_LINKS = "object_links"

# Partition by link type and sort by object key so that lookups can prune partitions and skip pages.
_BY_OBJECT = DatePartitioning(
    "FlightDate",
    BY_MONTH.levels,
    subfolders=("link",),
    order=("object_key", "flight_id"),
)


def _to_flight_objects(flights: DataFrame) -> DataFrame:
    return to_merge_schema(flights).select(flight_id().alias("flight_id"), "*")


class LinkedObjects:
    """Four object datasets and their links, stored in one directory.

    The links are written last, so they exist only if all five datasets do.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.flights = Dataset(spark, f"{base_dir}/flight_objects", BY_MONTH)
        self.links = Dataset(spark, f"{base_dir}/{OBJECT_LINKS}", _BY_OBJECT)
        self._others = [
            Dataset(spark, f"{base_dir}/{object_type}_objects")
            for object_type in ("airport", "carrier", "aircraft")
        ]

    def dimensions(self) -> Dimensions:
        """Read the airport, carrier and aircraft objects."""
        return Dimensions(*[dataset.read() for dataset in self._others])

    def publish(
        self, flights: DataFrame, dimensions: Dimensions, notes: dict
    ) -> "LinkedObjects":
        """Overwrite all objects and links from the clean tables. ``flights`` should be clustered by month.

        Links are built and sorted within the partitions of the stored flights, without a shuffle.
        """
        unique_dimensions = dimensions.as_objects()
        tables = [
            _to_flight_objects(flights),
            unique_dimensions.airports,
            unique_dimensions.carriers,
            unique_dimensions.planes,
        ]
        writes = zip([self.flights, *self._others], tables)
        run_concurrently(
            self.spark, lambda args: Dataset.publish(*args, regroup=False), writes
        )
        self.links.publish(
            resolved_links(self.flights.read(), self.dimensions(), _BY_OBJECT),
            notes,
            regroup=False,
        )
        return self

    def refresh(self, raw_updates: DataFrame) -> DataFrame:
        """Upsert status messages into the flights, rebuild links for the affected months, and return the link changes."""
        periods = merge_into(
            self.flights,
            _to_flight_objects(get_valid_messages(raw_updates)),
            FLIGHT_KEY,
            newest_per_flight,
        )
        flights = self.flights.read(periods)
        dimensions = self.dimensions()
        updated_flights = flights.filter(F.isnotnull(MESSAGE_ID))
        old_links, _ = split_by_keys(
            self.links.read(periods), updated_flights.select("flight_id")
        )
        changes = staged(
            _diff_links(
                old_links, resolved_links(updated_flights, dimensions), updated_flights
            ),
            "link-changes",
        )
        if periods:
            links = resolved_links(flights, dimensions, _BY_OBJECT)
            self.links.replace_periods(
                links, periods, {"has_updates": True}, regroup=False
            )
        return changes


def _diff_links(
    old_links: DataFrame, new_links: DataFrame, updated_flights: DataFrame
) -> DataFrame:
    """Return the links added, removed or moved for ``updated_flights``. Links of other flights are ignored."""
    sides = {"old_key": old_links, "new_key": new_links}
    all_links = union_by_name(
        links.select("flight_id", "link", F.col("object_key").alias(side))
        for side, links in sides.items()
    )
    per_link = all_links.repartition("flight_id").groupBy("flight_id", "link")
    changed = per_link.agg(*[F.max(side).alias(side) for side in sides]).filter(
        "NOT (old_key <=> new_key)"
    )
    change_type = (
        F.when(F.isnull("old_key"), "added")
        .when(F.isnull("new_key"), "removed")
        .otherwise("moved")
    )
    return changed.join(updated_flights, "flight_id").select(
        *FLIGHT_KEY, "link", change_type.alias("change"), *sides, MESSAGE_ID
    )
