"""Streaming datasets with one row per flight."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.analytics.common import derive_flight_status
from airledger.cleaning.enrich import Dimensions, enrich_by_period
from airledger.cleaning.flights import (
    flight_grouping_keys,
    convert_clock_times,
    deduplicate_reports,
    valid_reports,
)
from airledger.functions.clock import HOUR, add_seconds
from airledger.maintenance.merge import recompute_periods, merge_into
from airledger.maintenance.updates import get_valid_messages
from airledger.schema import FLIGHT_KEY, MESSAGE_ID, MESSAGE_TIME
from airledger.sources.datasets import BY_DAY, DatePartitioning
from airledger.streaming.live import StreamingDataset, upsert_messages

# Maximum time allowed between a departure report and the arrival report.
ARRIVAL_ALLOWANCE_SECONDS = 12 * HOUR


class EnrichedFlights(StreamingDataset):
    """Enriched flights, deduplicated across all reports received for each flight.

    Partitions affected by a micro-batch are re-enriched in full, using the given dimensions.
    """

    name = "live_flights_enriched"
    source = "raw_flights"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        dimensions: Dimensions,
        calendar: DatePartitioning = BY_DAY,
    ):
        super().__init__(spark, output_dir, calendar)
        self.dimensions = dimensions

    def apply(self, batch_df: DataFrame) -> None:
        merge_into(
            self._result(),
            convert_clock_times(valid_reports(batch_df)),
            None,
            self._enriched,
            regroup=False,
        )

    def _enriched(self, reports: DataFrame) -> DataFrame:
        return enrich_by_period(
            deduplicate_reports(reports, by_date=True), self.dimensions, self.calendar
        )


class StatusBoard(StreamingDataset):
    """The latest status and distinct message count for each flight."""

    name = "flight_status"
    source = "raw_flight_updates"

    _SHOWN = ("status", "TailNum", "DepDelay", "ArrDelay", MESSAGE_ID, MESSAGE_TIME)

    def apply(self, batch_df: DataFrame) -> None:
        messages = (
            get_valid_messages(batch_df)
            .select("*", derive_flight_status())
            .select(*FLIGHT_KEY, *self._SHOWN)
        )
        state = self._state("messages")
        recompute_periods(
            state,
            self._result(),
            upsert_messages(state, messages),
            self._board,
            messages.select(*FLIGHT_KEY),
        )

    def _board(self, messages: DataFrame) -> DataFrame:
        latest = F.max_by(F.struct(*self._SHOWN), F.struct(MESSAGE_TIME, MESSAGE_ID))
        flights = messages.groupBy(*flight_grouping_keys()).agg(
            latest.alias("latest"), F.count("*").alias("messages")
        )
        return flights.select(*FLIGHT_KEY, "latest.*", "messages")


class OverdueArrivals(StreamingDataset):
    """Flights with a departure report but no arrival report within ``ARRIVAL_ALLOWANCE_SECONDS``.

    Deadlines are compared with the feed's maximum event time. Each micro-batch rechecks the partitions
    it affects and those with pending deadlines; no other partitions are read.
    """

    name = "overdue_arrivals"
    source = "raw_flight_updates"

    def apply(self, batch_df: DataFrame) -> None:
        sent_at = F.col(MESSAGE_TIME)
        reports = (
            get_valid_messages(batch_df)
            .filter(sent_at.isNotNull())
            .select(
                *FLIGHT_KEY,
                F.when(F.isnotnull("ActualDepTime"), sent_at).alias(
                    "departure_reported"
                ),
                F.when(F.isnotnull("ActualArrTime"), sent_at).alias("arrival_reported"),
                sent_at.alias("last_heard"),
            )
        )
        progress = self._state("progress")
        alerts = self._result()
        previous_metadata = alerts.notes()
        periods = merge_into(progress, reports, FLIGHT_KEY, self._progress) | set(
            previous_metadata.get("waiting", [])
        )

        flights = progress.read(periods)
        max_time_expr = F.greatest(
            F.max("last_heard"),
            F.lit(previous_metadata.get("clock")).cast("timestamp_ntz"),
        )
        max_event_time = flights.agg(max_time_expr.cast("string")).first()[0]
        deadline = add_seconds(
            F.col("departure_reported"), F.lit(ARRIVAL_ALLOWANCE_SECONDS)
        )
        expired = deadline < F.lit(max_event_time).cast("timestamp_ntz")
        unconfirmed = flights.filter(
            F.isnull("arrival_reported") | (F.col("arrival_reported") > deadline)
        )
        metadata = {
            "clock": max_event_time,
            "waiting": sorted(
                progress.calendar.periods_in(unconfirmed.filter(~expired))
            ),
        }
        alerts.replace_periods(
            unconfirmed.filter(expired).drop("last_heard"), periods, metadata
        )

    @staticmethod
    def _progress(reports: DataFrame) -> DataFrame:
        return reports.groupBy(*FLIGHT_KEY).agg(
            F.min("departure_reported").alias("departure_reported"),
            F.min("arrival_reported").alias("arrival_reported"),
            F.max("last_heard").alias("last_heard"),
        )
