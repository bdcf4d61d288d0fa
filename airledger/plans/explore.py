"""Jobs that serve an interactive dashboard: filtering, drill-down and link traversal."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.analytics import cube, dashboard, history, objects
from airledger.analytics.dashboard import Selection
from airledger.cleaning.enrich import Dimensions
from airledger.maintenance.links import LinkedObjects
from airledger.maintenance.updates import get_valid_messages
from airledger.plans.layers import CLEAN, DELAY_CUBE, HOME_AIRPORT, Layers, Outputs
from airledger.schema import AUDIT_COLUMN

# Default dashboard filters.
STANDARD_SELECTIONS = {
    "all": Selection(),
    "outbound": Selection(
        ["Q7", "X2"],
        [HOME_AIRPORT],
        first_date=date(2024, 1, 1),
        last_date=date(2024, 9, 30),
    ),
    "inbound": Selection(destinations=[HOME_AIRPORT], first_date=date(2024, 7, 1)),
}


def dashboard_filter(
    spark: SparkSession,
    data_dir: str,
    carriers: Sequence[str] | None = ("Q7", "X2"),
    origins: Sequence[str] | None = (HOME_AIRPORT,),
    destinations: Sequence[str] | None = None,
    tails: Sequence[str] | None = None,
    first_date: date | None = date(2024, 1, 1),
    last_date: date | None = date(2024, 9, 30),
) -> DataFrame:
    """Return the enriched flights that match the user's filters; ``None`` disables a filter."""
    selection = Selection(carriers, origins, destinations, tails, first_date, last_date)
    return selection.apply(
        Layers(spark, data_dir).enriched(first_date, last_date)
    ).drop(AUDIT_COLUMN)


def dashboard_drilldown(
    spark: SparkSession,
    data_dir: str,
    first_date: date | None = date(2024, 1, 1),
    last_date: date | None = date(2024, 12, 31),
    **filters,
) -> DataFrame:
    """Drill down into the filtered flights in a date range by carrier, origin and route."""
    selection = Selection(first_date=first_date, last_date=last_date, **filters)
    return dashboard.drilldown(Layers(spark, data_dir).selected(selection))


def dashboard_panels(
    spark: SparkSession,
    data_dir: str,
    selections: Mapping[str, Selection] | None = None,
) -> DataFrame:
    """Build all dashboard panels for each named selection: overall, and by carrier, airport and month."""
    layers = Layers(spark, data_dir)
    selections = STANDARD_SELECTIONS if selections is None else selections
    starts, ends = (
        [getattr(sel, attr) for sel in selections.values()]
        for attr in ("first_date", "last_date")
    )
    start, end = (
        None if None in dates else agg(dates, default=None)
        for agg, dates in ((min, starts), (max, ends))
    )
    return dashboard.build_dashboard_panels(
        layers.flights(start, end), layers.dimensions(), selections
    )


def publish_delay_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish delay histograms per month, carrier and route, which roll up to medians for any grouping."""
    layers = Layers(spark, data_dir)
    metadata = layers.provenance(CLEAN)
    return Outputs(spark, output_dir).publish(
        DELAY_CUBE, cube.delay_cube(layers.flights()), notes=metadata
    )


def delay_cube_rollup(
    spark: SparkSession, data_dir: str, by: Sequence[str] = ("month_start", "Dest")
) -> DataFrame:
    """Compute exact median delays by any of month, carrier, origin and destination, reusing the cube if stored."""
    return cube.roll_up(Layers(spark, data_dir).delay_cube(), by)


def flight_status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each flight's status history with validity intervals, for point-in-time queries."""
    messages = get_valid_messages(Layers(spark, data_dir).raw("raw_flight_updates"))
    return Outputs(spark, output_dir).publish(
        "flight_status_history", history.status_history(messages)
    )


def flight_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every flight to the full details of its carrier, airports and aircraft."""
    layers = Layers(spark, data_dir)
    return objects.with_link_details(
        layers.narrow_flights("TailNum"), layers.dimensions()
    )


def _load_stored_links(
    layers: Layers, link: str, object_key: str
) -> tuple[DataFrame, Dimensions] | None:
    """Load one object's flights and all dimensions, or return ``None`` if the link store is missing or stale."""
    store = layers.linked_objects()
    matches_object = (F.col("link") == link) & (F.col("object_key") == object_key)
    return store and (
        store.links.read(condition=matches_object).select(*objects.LINKED_COLUMNS),
        store.dimensions(),
    )


def flights_arriving_at(
    spark: SparkSession,
    data_dir: str,
    object_key: str = HOME_AIRPORT,
    link: str = "dest",
) -> DataFrame:
    """Return an airport's arrivals or, via ``link``, the flights of an ``origin``, ``carrier`` or ``aircraft``.

    Once `publish_object_links` has written to ``data_dir``, only the requested object's links are read.
    """
    layers = Layers(spark, data_dir)
    flights, dimensions = _load_stored_links(layers, link, object_key) or (
        layers.flights(),
        layers.dimensions(),
    )
    return objects.linked_flights(
        flights.select(*objects.LINKED_COLUMNS), dimensions, link, object_key
    )


def linked_objects(
    spark: SparkSession,
    data_dir: str,
    object_key: str = HOME_AIRPORT,
    link: str = "origin",
) -> DataFrame:
    """Find the carriers, airports and aircraft linked to an object through its flights."""
    layers = Layers(spark, data_dir)
    source = _load_stored_links(layers, link, object_key) or (
        layers.narrow_flights("TailNum"),
        layers.dimensions(),
    )
    return objects.linked_objects(*source, link, object_key)


def flight_object_view(
    spark: SparkSession,
    data_dir: str,
    flight_date: date | None = None,
    carrier: str | None = None,
    flight_number: int | None = None,
    origin: str | None = None,
    dest: str | None = None,
) -> DataFrame:
    """Return one flight with all its properties and links, or the most delayed arrival if no key is given."""
    layers = Layers(spark, data_dir)
    key = objects.FlightKey(flight_date, carrier, flight_number, origin, dest)
    if all(part is None for part in key):
        flight = objects.most_delayed_flight(layers.flights())
    else:
        flight = objects.find_flight(layers.flights(flight_date, flight_date), key)
    return objects.object_view(flight, layers.dimensions())


def _publish_objects(layers: Layers, output_dir: str | None) -> LinkedObjects:
    metadata = layers.provenance()
    output_path = Outputs(layers.spark, output_dir).path
    return LinkedObjects(layers.spark, output_path).publish(
        layers.flights_by_month(), layers.dimensions(), metadata
    )


def publish_object_links(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the four object types and the links between them, and count the links per object."""
    store = _publish_objects(Layers(spark, data_dir), output_dir)
    return objects.links_per_object(store.links.read(), store.dimensions())


def traverse_stored_links(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: Sequence[str] = (HOME_AIRPORT,),
    path: Sequence[str] = ("dest", "aircraft", "aircraft", "dest", "origin", "carrier"),
) -> DataFrame:
    """Traverse the stored object graph; each hop follows one link to flights and another to the next objects.

    The default path finds the aircraft that serve an airport, their destinations, and the carriers
    that operate there. Objects are read from ``output_dir`` if given, otherwise from ``data_dir``.
    They are published first if they are missing or stale relative to the tables in ``data_dir``.
    """
    layers = Layers(spark, data_dir)
    store = LinkedObjects(spark, output_dir or data_dir)
    if not layers.is_built_from_these(store.links):
        store = _publish_objects(layers, output_dir)
    return objects.traverse(store.links.read(), store.dimensions(), start, path)


def refresh_object_links(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply status messages to the stored objects and links, and report the links added, moved and removed."""
    layers = Layers(spark, data_dir)
    output_path = Outputs(spark, output_dir).path
    store = LinkedObjects(spark, output_path)
    if not store.links.exists():
        store = _publish_objects(layers, output_path)
    return store.refresh(layers.raw("raw_flight_updates"))
