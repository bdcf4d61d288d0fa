"""Streaming aggregations by airport and time window."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.analytics.common import is_late
from airledger.functions.clock import HOUR, MINUTE, add_seconds
from airledger.maintenance.merge import recompute_periods, replace_rows
from airledger.maintenance.updates import get_valid_messages
from airledger.operators.columns import union_by_name
from airledger.schema import FLIGHT_KEY, MESSAGE_ID, MESSAGE_TIME
from airledger.sources.datasets import Dataset
from airledger.sources.scratch import Workspace
from airledger.streaming.live import StreamingDataset, upsert_messages

WINDOW_SECONDS = HOUR
SLIDE_SECONDS = 15 * MINUTE

# Maximum gap between consecutive messages in one disruption episode.
EPISODE_GAP_SECONDS = 2 * HOUR


class HourlyDepartures(StreamingDataset):
    """Departure report counts and delays per airport, over a one-hour window that slides every 15 minutes.

    A report is stored under every date on which one of its windows starts, so reports just after
    midnight are stored twice. Each date's windows can then be recomputed from that date's reports alone.
    """

    name = "hourly_departures"
    source = "raw_flight_updates"

    def apply(self, batch_df: DataFrame) -> None:
        sent_at = F.col(MESSAGE_TIME)
        dates = F.array(
            add_seconds(sent_at, F.lit(SLIDE_SECONDS - WINDOW_SECONDS)).cast("date"),
            sent_at.cast("date"),
        )
        reports = (
            get_valid_messages(batch_df)
            .dropna(subset=["Origin", MESSAGE_TIME, "ActualDepTime"])
            .filter(F.isnull("ActualArrTime"))
            .select(MESSAGE_ID, MESSAGE_TIME, "Origin", "DepDelay")
            .withColumn("filed_on", F.explode(F.array_distinct(dates)))
        )
        state = self._state("reports", "filed_on")
        recompute_periods(
            state,
            self._result("window_start"),
            upsert_messages(state, reports),
            self._windows,
        )

    @staticmethod
    def _windows(reports: DataFrame) -> DataFrame:
        window = F.window(
            MESSAGE_TIME, f"{WINDOW_SECONDS} seconds", f"{SLIDE_SECONDS} seconds"
        )
        return (
            reports.withColumn("window_start", window["start"])
            .filter(F.col("window_start").cast("date") == F.col("filed_on"))
            .groupBy("Origin", "window_start")
            .agg(
                F.count("*").alias("reports"),
                F.count_if(is_late("DepDelay")).alias("late_reports"),
                F.avg("DepDelay").alias("mean_dep_delay"),
                F.max("DepDelay").alias("max_dep_delay"),
            )
        )


def _find_overlapping_intervals(
    dataset: Dataset, changes: DataFrame, margin: int, is_short: bool
) -> DataFrame:
    """Return the stored intervals within ``margin`` seconds of the time range of their airport's changes.

    Intervals are partitioned by ``last_report``, so earlier partitions are pruned, as are later ones if ``is_short``.
    """
    since = add_seconds(F.min("first_report"), F.lit(-margin))
    until = add_seconds(F.max("last_report"), F.lit(margin))
    ranges = changes.groupBy("Origin").agg(since.alias("since"), until.alias("until"))
    calendar = dataset.calendar
    boundary_periods = calendar.periods_in(
        ranges.selectExpr("explode(array(since, until)) AS last_report")
    )
    sorted_periods = sorted(dataset.periods() | boundary_periods, key=calendar.position)
    indices = sorted(map(sorted_periods.index, boundary_periods))
    periods = (
        sorted_periods[indices[0] : indices[-1] + 1 if is_short else None]
        if boundary_periods
        else []
    )
    overlapping = (
        dataset.read(periods)
        .join(ranges, "Origin")
        .filter("last_report >= since AND first_report <= until")
    )
    return overlapping.drop("since", "until")


class DisruptionEpisodes(StreamingDataset):
    """Late-departure messages sessionized into episodes per airport, with a gap of ``EPISODE_GAP_SECONDS``.

    An episode at a hub can last for months, so its messages are never collected into one group. They
    are pre-aggregated into slots: tumbling windows as long as the gap, whose messages always belong
    to the same episode. Episodes are built by merging those aggregates. A micro-batch recomputes
    only the episodes it can affect, and reads no earlier partitions.
    """

    name = "disruption_episodes"
    source = "raw_flight_updates"

    def apply(self, batch_df: DataFrame) -> None:
        delayed = (
            get_valid_messages(batch_df)
            .dropna(subset=["Origin", MESSAGE_TIME])
            .filter(is_late("DepDelay"))
        )
        messages = delayed.select(*FLIGHT_KEY, MESSAGE_ID, MESSAGE_TIME, "DepDelay")
        state = self._state("messages")
        slots = self._state("slots", "last_report")
        join_keys = ["FlightDate", "Origin"]
        stored_messages = state.read(upsert_messages(state, messages))
        affected_messages = stored_messages.join(
            messages.select(*join_keys).distinct(), join_keys, "left_semi"
        )
        with Workspace(self.spark, "episodes") as workspace:
            new_slots = workspace.stage(self._slots(affected_messages))
            replace_rows(slots, new_slots, new_slots, [*join_keys, "slot"])

            episodes = self._result("last_report")
            overlapping = (
                _find_overlapping_intervals(
                    episodes, new_slots, EPISODE_GAP_SECONDS, is_short=False
                )
                if episodes.exists()
                else new_slots
            )
            outdated = workspace.stage(overlapping)
            merged = self._episodes(
                _find_overlapping_intervals(
                    slots, union_by_name([new_slots, outdated]), 0, is_short=True
                )
            )
            replace_rows(
                episodes, workspace.stage(merged), outdated, ["Origin", "first_report"]
            )

    @staticmethod
    def _totals() -> list:
        return [
            F.min("first_report").alias("first_report"),
            F.max("last_report").alias("last_report"),
            F.sum("messages").alias("messages"),
            F.sum("flights").alias("flights"),
            F.max("max_dep_delay").alias("max_dep_delay"),
        ]

    def _slots(self, messages: DataFrame) -> DataFrame:
        """Aggregate messages by slot and by each flight's previous slot, so an episode counts a flight only once."""
        slot = F.window(MESSAGE_TIME, f"{EPISODE_GAP_SECONDS} seconds")["start"].alias(
            "slot"
        )
        per_flight = messages.groupBy(*FLIGHT_KEY, slot).agg(
            F.min(MESSAGE_TIME).alias("first_report"),
            F.max(MESSAGE_TIME).alias("last_report"),
            F.count("*").alias("messages"),
            F.lit(1).alias("flights"),
            F.max("DepDelay").alias("max_dep_delay"),
        )
        previous_slot = F.lag("slot").over(
            Window.partitionBy(*FLIGHT_KEY).orderBy("slot")
        )
        with_previous_slot = per_flight.withColumn("slot_before", previous_slot)
        return with_previous_slot.groupBy(
            "FlightDate", "Origin", "slot", "slot_before"
        ).agg(*self._totals())

    def _episodes(self, slots: DataFrame) -> DataFrame:
        airport_window = Window.partitionBy("Origin").orderBy(
            "first_report", "FlightDate", "slot_before"
        )
        previous_report_time = F.max("last_report").over(
            airport_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_within_gap = F.col("first_report") <= add_seconds(
            previous_report_time, F.lit(EPISODE_GAP_SECONDS)
        )
        is_already_counted = F.col("slot_before") >= F.col("episode")
        return (
            slots.withColumn(
                "opening", F.when(~is_within_gap.eqNullSafe(True), F.col("slot"))
            )
            .withColumn("episode", F.max("opening").over(airport_window))
            .withColumn(
                "flights", F.when(is_already_counted, 0).otherwise(F.col("flights"))
            )
            .groupBy("Origin", "episode")
            .agg(*self._totals())
            .drop("episode")
        )
