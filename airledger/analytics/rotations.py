"""Aircraft rotation analytics: ground time and delay propagation between consecutive legs.

A placeholder tail number such as ``UNKNOWN`` counts as one aircraft and can cause heavy data skew.
Groups of more than ``max_group_rows`` flights are therefore split into slices. That limit and
``census`` (see `Ordering.split`) affect only how the work is partitioned, never the result.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.analytics.common import (
    departure_epoch_seconds,
    is_late,
    arrival_epoch_seconds,
)
from airledger.cleaning.rules import violates
from airledger.functions.clock import DAY, HOUR, MINUTE, epoch_seconds
from airledger.functions.numbers import div_floor
from airledger.functions.text import has_text
from airledger.operators.columns import union_by_name
from airledger.operators.sequences import MAX_GROUP_ROWS, Ordering
from airledger.schema import FLIGHT_KEY
from airledger.sources.scratch import staged

_LEG_ORDER = ["ScheduledDepTime", "Carrier", "FlightNumber", "Origin", "Dest"]
_ROTATION = Ordering(["TailNum"], _LEG_ORDER)
_AIRCRAFT_DAY = Ordering(["TailNum", "FlightDate"], _LEG_ORDER)


def _turnarounds(flights: DataFrame) -> DataFrame:
    legs = _ROTATION.with_previous(
        flights,
        "before",
        ["Dest", "ScheduledDepTime", "ScheduledElapsedTime", "ArrDelay"],
    )
    # Subtract epoch seconds, because the gap between outlier dates can overflow an interval.
    departure_gap = div_floor(
        departure_epoch_seconds() - epoch_seconds(F.col("before.ScheduledDepTime")),
        MINUTE,
    )
    planned_minutes = departure_gap - F.col("before.ScheduledElapsedTime")
    status = (
        F.when(F.isnull("before"), "first")
        .when(planned_minutes < 0, "overlap")
        .when(F.col("before.Dest") == F.col("Origin"), "connected")
        .otherwise("broken")
    )
    return legs.select(
        *FLIGHT_KEY,
        "TailNum",
        F.col("before.Dest").alias("previous_dest"),
        planned_minutes.alias("planned_ground_minutes"),
        (planned_minutes + F.col("DepDelay") - F.col("before.ArrDelay")).alias(
            "actual_ground_minutes"
        ),
        status.alias("status"),
    )


def aircraft_turnarounds(
    flights: DataFrame,
    max_group_rows: int = MAX_GROUP_ROWS,
    census: DataFrame | None = None,
) -> DataFrame:
    """Return each flight with the planned and actual ground time since its aircraft's previous flight.

    ``status`` is ``first``, ``overlap`` (scheduled to depart before the previous leg arrives),
    ``connected`` (departs from the previous leg's destination) or ``broken``.
    """
    legs = flights.select(
        *FLIGHT_KEY,
        "TailNum",
        "ScheduledDepTime",
        "ScheduledElapsedTime",
        "DepDelay",
        "ArrDelay",
    )
    return union_by_name(
        map(_turnarounds, _ROTATION.split(legs, max_group_rows, census))
    )


def _delay_chains(flights: DataFrame) -> DataFrame:
    legs = _AIRCRAFT_DAY.with_previous(
        flights, "before", ["Dest", "DepDelay", "ArrDelay"]
    )
    is_knock_on = (
        is_late("before.DepDelay")
        & is_late("before.ArrDelay")
        & (F.col("before.Dest") == F.col("Origin"))
    )
    late_legs = legs.filter(is_late("DepDelay")).withColumn(
        "is_root", violates(is_knock_on)
    )
    is_root = F.col("is_root")
    root_flight = F.when(is_root, F.struct(*FLIGHT_KEY, "TailNum", "DepDelay"))
    return (
        _AIRCRAFT_DAY.with_running_sum(late_legs, "chain", is_root.cast("int"))
        .groupBy(*_AIRCRAFT_DAY.group, "chain")
        .agg(
            F.max(root_flight).alias("root"),
            F.count_if(~is_root).alias("knock_on_flights"),
            F.sum(F.when(is_root, 0).otherwise(F.col("DepDelay"))).alias(
                "knock_on_minutes"
            ),
        )
        .select("root.*", "knock_on_flights", "knock_on_minutes")
    )


def knock_on_delay_chains(
    flights: DataFrame,
    max_group_rows: int = MAX_GROUP_ROWS,
    census: DataFrame | None = None,
) -> DataFrame:
    """Return each root-cause late departure with its knock-on flight count and delay minutes.

    A late departure is a knock-on delay if the aircraft's previous leg that day departed late and
    arrived late at this flight's origin. Any other late departure is a root cause.
    """
    legs = flights.select(
        *FLIGHT_KEY, "TailNum", "ScheduledDepTime", "DepDelay", "ArrDelay"
    )
    return union_by_name(
        map(_delay_chains, _AIRCRAFT_DAY.split(legs, max_group_rows, census))
    )


def _ground_stays(flights: DataFrame) -> DataFrame:
    """Return intervals from a scheduled arrival to the aircraft's next departure, if later and at the same airport."""
    with_arrivals = flights.withColumn(
        "lands", F.when(F.col("ScheduledElapsedTime") > 0, arrival_epoch_seconds())
    )
    legs = _ROTATION.with_previous(
        with_arrivals, "before", ["Dest", "lands"]
    ).withColumn("leaves", departure_epoch_seconds())
    is_ground_stay = (F.col("before.Dest") == F.col("Origin")) & (
        F.col("before.lands") < F.col("leaves")
    )
    return legs.filter(is_ground_stay & has_text(F.col("Origin"))).select(
        "Origin", "before.lands", "leaves"
    )


def _daily_balances(movements: DataFrame) -> DataFrame:
    """Compute net aircraft change (``balance``) and its peak since midnight (``most_gained``) per airport and ``day``.

    Movements are shuffled once, by airport and hour, to spread a busy day across tasks. Later stages read only
    the hourly aggregates.
    """
    second_of_hour = F.pmod("second", F.lit(HOUR))
    bucketed = movements.withColumns(
        {"hour": F.col("second") - second_of_hour, "second": second_of_hour}
    )
    per_second = (
        bucketed.repartition("airport", "hour")
        .groupBy("airport", "hour", "second")
        .sum("change")
    )
    running_change = F.sum("sum(change)").over(
        Window.partitionBy("airport", "hour").orderBy("second")
    )
    hourly = (
        per_second.withColumn("gained", running_change)
        .groupBy("airport", "hour")
        .agg(
            F.sum("sum(change)").alias("change"),
            F.max("gained").alias("gained"),
            F.min("second").alias("first"),
        )
        .selectExpr("airport", "change", "gained", "hour + least(first, 1) AS start")
        .withColumn(
            "day", F.date_from_unix_date(div_floor(F.col("start"), DAY).cast("int"))
        )
    )
    prior_change = F.sum("change").over(
        Window.partitionBy("airport", "day").orderBy("start")
    ) - F.col("change")
    midnight_baseline = F.when(F.min(F.pmod("start", F.lit(DAY))) > 0, 0)
    return (
        hourly.withColumn("gained", prior_change + F.col("gained"))
        .groupBy("airport", "day")
        .agg(
            F.sum("change").alias("balance"),
            F.greatest(F.max("gained"), midnight_baseline).alias("most_gained"),
        )
    )


def _fill_inactive_days(active_days: DataFrame, flights: DataFrame) -> DataFrame:
    """Forward-fill positive overnight aircraft counts onto the feed dates between an airport's ``active_days``."""
    feed_dates = flights.select(
        F.col("FlightDate").alias("day"), F.lit(1).alias("flown")
    )
    dates = (
        union_by_name([feed_dates, active_days.select("day")])
        .groupBy("day")
        .agg(F.max(F.zeroifnull("flown")).alias("flown"))
    )
    date_index = staged(
        dates.withColumn("number", F.sum("flown").over(Window.orderBy("day"))),
        "feed-dates",
    )
    gap_end = F.lead(F.col("number") - F.col("flown")).over(
        Window.partitionBy("airport").orderBy("day")
    )
    gaps = (
        active_days.join(date_index, "day")
        .withColumn("last", gap_end)
        .filter("overnight_aircraft > 0 AND last > number")
    )
    exploded = gaps.selectExpr(
        "airport", "overnight_aircraft", "explode(sequence(number + 1, last)) AS number"
    )
    inactive_days = exploded.join(date_index.filter("flown = 1"), "number")
    return inactive_days.selectExpr(
        "airport", "day", "overnight_aircraft AS peak_aircraft", "overnight_aircraft"
    )


def aircraft_on_ground(
    flights: DataFrame,
    max_group_rows: int = MAX_GROUP_ROWS,
    census: DataFrame | None = None,
) -> DataFrame:
    """Compute scheduled stand demand: the peak number of aircraft parked at once, per airport and day.

    ``overnight_aircraft`` is the count at the end of the day. A day has a row if a ground stay starts
    or ends on it, or if aircraft are parked all day and the feed has flights on that date, so an outlier
    date cannot generate decades of rows. The running total per airport uses only daily balances.
    """
    legs = flights.select(
        *FLIGHT_KEY, "TailNum", "ScheduledDepTime", "ScheduledElapsedTime"
    )
    ground_stays = union_by_name(
        map(_ground_stays, _ROTATION.split(legs, max_group_rows, census))
    )
    movements = ground_stays.selectExpr(
        "Origin AS airport", "stack(2, lands, 1, leaves, -1) AS (second, change)"
    )
    balances = _daily_balances(movements)
    closing_balance = F.sum("balance").over(
        Window.partitionBy("airport").orderBy("day")
    )
    peak = closing_balance - F.col("balance") + F.col("most_gained")
    occupancy = balances.select(
        "airport",
        "day",
        peak.alias("peak_aircraft"),
        closing_balance.alias("overnight_aircraft"),
    )
    active_days = staged(occupancy, "stands")
    return active_days.unionByName(
        _fill_inactive_days(active_days, flights if census is None else census)
    )
