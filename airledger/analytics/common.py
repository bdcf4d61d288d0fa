"""Column expressions and constants shared by the analytics modules."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from airledger.functions.clock import MINUTE, epoch_seconds, month_start
from airledger.functions.text import has_text
from airledger.operators.histograms import Measure
from airledger.schema import ON_TIME_MINUTES

DEP = Measure("DepDelay")
ARR = Measure("ArrDelay")
BOTH_DELAYS = [DEP.name, ARR.name]

# Minimum time a passenger needs to make a connecting flight.
MIN_CONNECTION_MINUTES = 40


def is_late(delay_col: str) -> Column:
    """Return whether the delay exceeds the on-time threshold, or null if the delay is null."""
    return F.col(delay_col) > ON_TIME_MINUTES


def derive_flight_status() -> Column:
    """Derive ``status`` (scheduled, departed or arrived) from the actual departure and arrival times."""
    status = F.when(F.isnotnull("ActualArrTime"), "arrived").when(
        F.isnotnull("ActualDepTime"), "departed"
    )
    return status.otherwise("scheduled").alias("status")


def flight_month() -> Column:
    """Return the first day of the flight's month as ``month_start``."""
    return month_start(F.col("FlightDate")).alias("month_start")


def has_valid_route() -> Column:
    """Return whether the origin and destination codes are both non-blank and differ from each other."""
    return (
        has_text(F.col("Origin"))
        & has_text(F.col("Dest"))
        & (F.col("Origin") != F.col("Dest"))
    )


def departure_epoch_seconds() -> Column:
    """Return the scheduled departure time in epoch seconds."""
    return epoch_seconds(F.col("ScheduledDepTime"))


def arrival_epoch_seconds() -> Column:
    """Return the scheduled arrival time in epoch seconds, using elapsed time to stay correct across midnight."""
    return (
        departure_epoch_seconds()
        + F.col("ScheduledElapsedTime").cast("bigint") * MINUTE
    )


def flight_activity_aggs() -> list[Column]:
    """Return aggregate expressions for the ``flights`` count, ``first_date`` and ``last_date``."""
    return [
        F.count("*").alias("flights"),
        F.min("FlightDate").alias("first_date"),
        F.max("FlightDate").alias("last_date"),
    ]
