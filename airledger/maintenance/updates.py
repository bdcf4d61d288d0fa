"""Apply late messages, carrier updates and redelivered months to stored flights while preserving earlier updates."""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.cleaning.enrich import CARRIER, Dimensions, enrich_by_period
from airledger.cleaning.flights import (
    first_per_flight,
    layout_faults,
    standardize_flights,
)
from airledger.functions.clock import date_between
from airledger.maintenance.merge import merge_into
from airledger.operators.columns import (
    add_missing_columns,
    find_missing_columns,
    raise_on_schema_errors,
    add_audit_timestamp,
)
from airledger.operators.joins import broadcast_if_small, join_null_safe
from airledger.schema import (
    FLIGHT_COLUMNS,
    FLIGHT_KEY,
    MESSAGE_COLUMNS,
    MESSAGE_ID,
    MESSAGE_TIME,
    OPTIONAL_FACTS,
)
from airledger.sources.datasets import Dataset
from airledger.sources.scratch import staged


def to_merge_schema(flights: DataFrame) -> DataFrame:
    """Project flights to the merge target schema, which tracks each row's source message."""
    return add_missing_columns(flights, OPTIONAL_FACTS | MESSAGE_COLUMNS).select(
        *FLIGHT_COLUMNS, *MESSAGE_COLUMNS
    )


def get_valid_messages(raw_updates: DataFrame) -> DataFrame:
    """Return valid status messages, standardized as flight records. Redelivered messages are not deduplicated."""
    raise_on_schema_errors(
        {
            "flight updates": layout_faults(raw_updates)
            + find_missing_columns(raw_updates, MESSAGE_COLUMNS)
        }
    )
    return to_merge_schema(standardize_flights(raw_updates))


def newest_per_flight(records: DataFrame, by_date: bool = False) -> DataFrame:
    """Return the latest record per flight by message time, then ID. Rows without a source message rank last."""
    return first_per_flight(
        records,
        [F.desc_nulls_last(MESSAGE_TIME), F.desc_nulls_last(MESSAGE_ID)],
        by_date,
    )


def _apply_latest_messages(flights: DataFrame, latest_messages: DataFrame) -> DataFrame:
    """Upsert messages into clean flights. ``latest_messages`` must have one row per flight."""
    unmatched_flights = join_null_safe(
        flights,
        broadcast_if_small(latest_messages.select(*FLIGHT_KEY)),
        FLIGHT_KEY,
        "anti",
    )
    return to_merge_schema(unmatched_flights).unionByName(latest_messages)


def is_based_on(target: Dataset, version: str | None) -> bool:
    """Return whether the merge target exists and was built from this version of the clean flights."""
    return target.exists() and target.notes()["based_on"] == version


def rebase(
    target: Dataset, flights: DataFrame, version: str | None, regroup: bool = True
) -> None:
    """Build a merge target from a version of the clean flights, preserving previously applied messages.

    ``regroup`` can be disabled if the flights are already partitioned by period.
    """
    if target.exists():
        flights = _apply_latest_messages(
            flights, target.read().filter(F.isnotnull(MESSAGE_ID))
        )
        regroup = True
    target.publish(to_merge_schema(flights), {"based_on": version}, regroup)


def upsert_flights(target: Dataset, raw_updates: DataFrame) -> set[str]:
    """Upsert the latest valid message for each flight and return the rewritten periods.

    The target tracks each row's source message, so stale messages that arrive out of order are ignored.
    """
    return merge_into(
        target, get_valid_messages(raw_updates), FLIGHT_KEY, newest_per_flight
    )


def _get_carrier_dataset(enriched: Dataset) -> Dataset:
    return Dataset(enriched.spark, f"{enriched.path}_carriers")


def copy_carrier_list(source: Dataset, target: Dataset) -> dict:
    """Copy the source's stored carrier list, if any, to the target and return the metadata that records it."""
    if not source.notes().get("has_own_carriers"):
        return {}
    _get_carrier_dataset(target).publish(_get_carrier_dataset(source).read())
    return {"has_own_carriers": True}


def _resolve_dimensions(enriched: Dataset, dimensions: Dimensions) -> Dimensions:
    """Override the carrier dimension with the list last applied to the dataset, if any."""
    has_own_carriers = enriched.notes().get("has_own_carriers")
    return (
        replace(dimensions, carriers=_get_carrier_dataset(enriched).read())
        if has_own_carriers
        else dimensions
    )


def refresh_periods(
    enriched: Dataset,
    applied_messages: Dataset,
    raw_updates: DataFrame,
    dimensions: Dimensions,
) -> set[str]:
    """Apply messages to the enriched dataset and return the rewritten periods.

    ``applied_messages`` uses the same calendar and stores the latest message per flight. This
    orders messages across refreshes without adding IDs and update times to the enriched rows.
    All flights in an affected period are re-enriched, whether or not they have a message.
    """
    if periods := upsert_flights(applied_messages, raw_updates):
        records = to_merge_schema(enriched.read(periods)).unionByName(
            applied_messages.read(periods)
        )
        current_flights = newest_per_flight(records, by_date=True)
        enriched_flights = enrich_by_period(
            current_flights,
            _resolve_dimensions(enriched, dimensions),
            enriched.calendar,
        )
        enriched.replace_periods(
            enriched_flights, periods, {"has_updates": True}, regroup=False
        )
    return periods


def rebuild_periods(
    enriched: Dataset,
    applied_messages: Dataset,
    flights: DataFrame,
    dimensions: Dimensions,
    start_date: date,
    end_date: date,
    metadata: dict | None = None,
    regroup: bool = True,
) -> None:
    """Rebuild the periods from ``start_date`` to ``end_date`` using clean flights and ``applied_messages``.

    The range must start on the first day of a period and end on the last day of one. ``regroup``
    can be disabled if the flights are already partitioned by period.
    """
    periods = enriched.periods_between(start_date, end_date)
    one_day = timedelta(days=1)
    if partial_periods := periods & (
        enriched.periods_between(None, start_date - one_day)
        | enriched.periods_between(end_date + one_day, None)
    ):
        raise ValueError(
            f"{start_date} to {end_date} covers only part of {sorted(partial_periods)}, whose other flights would be lost"
        )
    current_flights = flights.filter(
        date_between(F.col("FlightDate"), start_date, end_date)
    )
    if enriched.notes().get("has_updates") and applied_messages.exists():
        current_flights = _apply_latest_messages(
            current_flights, applied_messages.read_between(start_date, end_date)
        )
        regroup = True
    current_flights = (
        enriched.calendar.regroup(current_flights) if regroup else current_flights
    )
    enriched_flights = enrich_by_period(
        current_flights, _resolve_dimensions(enriched, dimensions), enriched.calendar
    )
    enriched.replace_periods(enriched_flights, periods, metadata, regroup=False)


def refresh_carrier_names(enriched: Dataset, carriers: DataFrame) -> DataFrame:
    """Update stored carrier names from a new list, rewriting only affected periods if the dataset is partitioned.

    The list is stored with the dataset so that later refreshes also use it.
    Returns each renamed carrier's ``old_name``, ``new_name`` and ``row_count``.
    """
    stored_carriers = _get_carrier_dataset(enriched).publish(carriers).read()
    stored_flights = enriched.read()
    daily_counts = stored_flights.groupBy(
        "Carrier", F.col("CarrierName").alias("old_name"), "FlightDate"
    ).count()
    comparison = CARRIER.follow(daily_counts, stored_carriers).withColumnRenamed(
        "CarrierName", "new_name"
    )
    changes = staged(
        comparison.filter(~F.col("old_name").eqNullSafe(F.col("new_name"))),
        "renamed-carriers",
    )
    periods = enriched.calendar and enriched.calendar.periods_in(changes)
    updated_flights = add_audit_timestamp(
        CARRIER.follow(enriched.read(periods).drop("CarrierName"), stored_carriers)
    ).select(*stored_flights.columns)
    if enriched.calendar:
        enriched.replace_periods(
            updated_flights, periods, {"has_own_carriers": True}, regroup=False
        )
    elif not changes.isEmpty():
        enriched.publish(updated_flights, enriched.notes() | {"has_own_carriers": True})
    return changes.groupBy("Carrier", "old_name", "new_name").agg(
        F.sum("count").alias("row_count")
    )
