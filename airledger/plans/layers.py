"""Input resolution and output publishing for jobs."""

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from airledger.analytics.cube import delay_cube
from airledger.analytics.dashboard import Selection
from airledger.analytics.estimates import aircraft_sketches
from airledger.cleaning.airports import clean_airports
from airledger.cleaning.carriers import clean_carriers
from airledger.cleaning.enrich import Dimensions, enrich_flights
from airledger.cleaning.flights import (
    clean_flights,
    narrow_flights,
    filter_raw_by_date,
    valid_reports,
)
from airledger.cleaning.planes import clean_planes
from airledger.maintenance.links import OBJECT_LINKS, LinkedObjects
from airledger.maintenance.medallion import ENRICHED, SOURCES, describe_raw_inputs
from airledger.maintenance.updates import is_based_on
from airledger.schema import FLIGHT_KEY, MESSAGE_COLUMNS
from airledger.session import run_concurrently
from airledger.sources.datasets import BY_MONTH, DatePartitioning, Dataset
from airledger.sources.raw import read_raw
from airledger.sources.scratch import new_scratch_path, staged

logger = logging.getLogger(__name__)

# Default airport for jobs that take one.
HOME_AIRPORT = "V1X"

# When true, jobs read the flights with status messages merged in.
WITH_UPDATES_SETTING = "spark.airledger.withUpdates"

# Datasets published for downstream jobs.
CLEAN = "clean_flights"
CURRENT = "current_flights"
MONTHLY = "flights_by_month"
DELAY_CUBE = "delay_cube"
AIRCRAFT_SKETCHES = "aircraft_sketches"


class Layers:
    """Reader for the tables in a data directory. Datasets in ``built_dir`` take precedence.

    A clean table is read from its published dataset if one exists, e.g. after `medallion_build`, and is
    otherwise derived from the raw table in the same query. Downstream datasets, such as the enriched
    flights or the delay cube, act only as caches and are ignored if built from different clean tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        built_dir: str | None = None,
        plain: bool = False,
    ):
        self.spark = spark
        self.data_dir = str(data_dir)
        self._folders = (
            [str(built_dir), self.data_dir] if built_dir else [self.data_dir]
        )
        self.with_updates = (
            not plain
            and spark.conf.get(WITH_UPDATES_SETTING, "false").lower() == "true"
        )

    def raw(self, table: str) -> DataFrame:
        """Read a raw table as delivered."""
        return read_raw(self.spark, self.data_dir, table)

    def airports(self) -> DataFrame:
        """Return the clean airports."""
        return _read_optional(self._stored("clean_airports")) or clean_airports(
            self.raw("raw_airports")
        )

    def carriers(self) -> DataFrame:
        """Return the clean carriers."""
        return _read_optional(self._stored("clean_carriers")) or clean_carriers(
            self.raw("raw_carriers")
        )

    def planes(self) -> DataFrame:
        """Return the clean aircraft."""
        return _read_optional(self._stored("clean_planes")) or clean_planes(
            self.raw("raw_planes")
        )

    def dimensions(self) -> Dimensions:
        """Return the clean airport, carrier and aircraft dimensions."""
        return Dimensions(
            *run_concurrently(
                self.spark,
                lambda read: read(),
                [self.airports, self.carriers, self.planes],
            )
        )

    def flights(
        self,
        first_date: date | None = None,
        last_date: date | None = None,
        by_date: bool = False,
    ) -> DataFrame:
        """Return the clean flights, pushing the optional date range down to the scan.

        Cleaning with ``by_date`` takes more scans, but shuffles less data and avoids a pre-shuffle sort.
        """
        published = self._stored_flights(first_date, last_date)
        return published or clean_flights(
            filter_raw_by_date(self.raw("raw_flights"), first_date, last_date),
            by_date=by_date,
        )

    def flights_by_month(
        self, first_date: date | None = None, last_date: date | None = None
    ) -> DataFrame:
        """Return `flights` shuffled once, so that a month-partitioned write needs no further shuffle."""
        if published := self._stored_flights(first_date, last_date):
            return BY_MONTH.regroup(published)
        return self.flights(first_date, last_date, by_date=True)

    def selected(self, selection: Selection) -> DataFrame:
        """Return the clean flights that match the user's filters."""
        return selection.apply(self.flights(selection.first_date, selection.last_date))

    def narrow_flights(self, *columns: str, stored: bool = False) -> DataFrame:
        """Return the key and given columns of the clean flights, which is cheaper than deriving every column.

        Jobs that read the result more than once should set ``stored`` to materialize it as Parquet.
        """
        if published := self._stored_flights():
            return published.select(*FLIGHT_KEY, *columns)
        flights = narrow_flights(self.raw("raw_flights"), *columns)
        return staged(flights, "flights") if stored else flights

    def tail_census(self) -> DataFrame:
        """Return each clean flight's tail number and date without a shuffle. May contain duplicates."""
        return (
            self._stored_flights() or valid_reports(self.raw("raw_flights"))
        ).select("TailNum", "FlightDate")

    def enriched(
        self, first_date: date | None = None, last_date: date | None = None
    ) -> DataFrame:
        """Return the enriched flights, optionally filtered to a date range."""
        if dataset := self.stored_enriched():
            return dataset.read_between(first_date, last_date)
        return enrich_flights(self.flights(first_date, last_date), self.dimensions())

    def stored_enriched(self) -> Dataset | None:
        """Return an up-to-date enriched flights dataset if one exists, preferring the month-partitioned one."""
        return self.up_to_date(MONTHLY) or self.up_to_date(ENRICHED)

    def delay_cube(self) -> DataFrame:
        """Return the delay histograms per month, carrier and route."""
        return _read_optional(self.up_to_date(DELAY_CUBE)) or delay_cube(self.flights())

    def aircraft_sketches(self) -> DataFrame:
        """Return the distinct-aircraft sketches per airport and month."""
        return _read_optional(self.up_to_date(AIRCRAFT_SKETCHES)) or aircraft_sketches(
            self.narrow_flights("TailNum")
        )

    def linked_objects(self) -> LinkedObjects | None:
        """Return the stored objects and links, or ``None`` if they are missing or stale."""
        links = self.up_to_date(OBJECT_LINKS)
        return links and LinkedObjects(self.spark, links.path.rpartition("/")[0])

    def provenance(self, *tables: str) -> dict:
        """Return lineage metadata for a dataset built from the given clean tables (all four by default)."""
        names = [*(tables or SOURCES), *([CURRENT] if self.with_updates else [])]
        return {"built_from": self._versions(names), "has_updates": self.with_updates}

    def is_built_from_these(self, dataset: Dataset) -> bool:
        """Check whether a dataset's recorded source versions are current, ignoring sources not in these directories."""
        recorded = dataset.notes().get("built_from")
        return bool(recorded) and all(
            current in (None, recorded[name])
            for name, current in self._versions(recorded).items()
        )

    def up_to_date(self, name: str) -> Dataset | None:
        """Return a derived dataset, or ``None`` if it is missing, stale or has a different ``with_updates`` setting."""
        dataset = self._stored(name)
        if (
            dataset is None
            or dataset.notes().get("has_updates", False) != self.with_updates
        ):
            return None
        if self.is_built_from_these(dataset):
            return dataset
        logger.warning(
            "%s is older than its sources and is passed over; publish it again",
            dataset.path,
        )
        return None

    def _versions(self, names: Collection[str]) -> dict:
        """Return a version identifier per table. A built clean table shares the identifier of its raw source."""

        def get_version(name: str) -> list | str | None:
            if dataset := self._stored(name):
                return dataset.notes().get("inputs") or dataset.version()
            return (
                describe_raw_inputs(self.spark, self.data_dir, name)
                if name in SOURCES
                else None
            )

        return dict(zip(names, run_concurrently(self.spark, get_version, names)))

    def _stored(self, name: str) -> Dataset | None:
        return next(
            filter(
                Dataset.exists,
                (Dataset(self.spark, f"{folder}/{name}") for folder in self._folders),
            ),
            None,
        )

    def _stored_flights(
        self, first_date: date | None = None, last_date: date | None = None
    ) -> DataFrame | None:
        clean = self._stored(CLEAN)
        if not self.with_updates:
            return clean and clean.read_between(first_date, last_date)
        current = self._stored(CURRENT)
        if current is None or (clean and not is_based_on(current, clean.version())):
            raise FileNotFoundError(
                f"{self.data_dir} has no up-to-date {CURRENT}; run upsert_flight_updates"
            )
        return current.read_between(first_date, last_date).drop(*MESSAGE_COLUMNS)


def _read_optional(dataset: Dataset | None) -> DataFrame | None:
    return dataset and dataset.read()


class Outputs:
    """Writer for a job's output directory, which defaults to a new directory on shared storage."""

    def __init__(self, spark: SparkSession, output_dir: str | None):
        self.spark = spark
        self.path = str(output_dir or new_scratch_path(spark, "output"))

    def dataset(
        self, name: str, partitioning: DatePartitioning | None = None
    ) -> Dataset:
        """Return a handle to a dataset in this directory. The dataset need not exist yet."""
        return Dataset(self.spark, f"{self.path}/{name}", partitioning)

    def publish(
        self,
        name: str,
        df: DataFrame,
        partitioning: DatePartitioning | None = None,
        notes: dict | None = None,
    ) -> DataFrame:
        """Overwrite a dataset in this directory and read it back."""
        return self.dataset(name, partitioning).publish(df, notes).read()

    def publish_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Overwrite several independent datasets concurrently and read them back."""
        return dict(
            zip(
                tables,
                run_concurrently(
                    self.spark, lambda name: self.publish(name, tables[name]), tables
                ),
            )
        )
