"""Point-in-time flight status history (SCD Type 2), built from status messages."""

from pyspark.sql import DataFrame

from airledger.analytics.common import derive_flight_status
from airledger.operators.columns import union_by_name
from airledger.operators.sequences import MAX_GROUP_ROWS, Ordering
from airledger.schema import FLIGHT_KEY, MESSAGE_ID, MESSAGE_TIME

_FLIGHT_MESSAGE_ORDERING = Ordering(FLIGHT_KEY, ["valid_from", MESSAGE_ID])


def status_history(
    messages: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Return each valid message with the interval during which it was the latest for its flight.

    ``valid_from`` is inclusive; ``valid_to`` is exclusive and null for the current record.
    Exactly one row per flight covers any time after its first message, so filtering on both columns
    gives a point-in-time snapshot. Messages without a timestamp are dropped.
    """
    timestamped = messages.withColumnRenamed(MESSAGE_TIME, "valid_from").dropna(
        subset="valid_from"
    )
    statuses = timestamped.select(
        *FLIGHT_KEY,
        MESSAGE_ID,
        derive_flight_status(),
        "TailNum",
        "DepDelay",
        "ArrDelay",
        "valid_from"
    )
    return union_by_name(
        _FLIGHT_MESSAGE_ORDERING.with_next(part, "next", ["valid_from"]).selectExpr(
            *statuses.columns, "next.valid_from AS valid_to"
        )
        for part in _FLIGHT_MESSAGE_ORDERING.split(
            statuses.distinct(), max_group_rows, census=timestamped
        )
    )
