"""Base class and helpers for datasets maintained by a Structured Streaming query."""

from abc import ABC, abstractmethod
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from airledger.maintenance.merge import merge_into
from airledger.schema import MESSAGE_ID
from airledger.sources.datasets import BY_DAY, DatePartitioning, Dataset
from airledger.sources.raw import validate_micro_batch, create_empty_raw, stream_raw

FILES_PER_TRIGGER = 10_000


def upsert_messages(state: Dataset, messages: DataFrame) -> set[str]:
    """Upsert messages into ``state``, dropping duplicates, and return the affected partitions."""
    return merge_into(state, messages, [MESSAGE_ID], lambda df: df.distinct())


class StreamingDataset(ABC):
    """A dataset named ``name`` that is updated incrementally from the raw table ``source``.

    It is stored in ``output_dir``, next to a directory holding its state and the streaming checkpoint.
    While running, it deletes files that it wrote for one micro-batch once a later one replaces them.
    """

    name: str
    source: str

    def __init__(
        self, spark: SparkSession, output_dir: str, calendar: DatePartitioning = BY_DAY
    ):
        self.spark = spark
        self.calendar = calendar
        self.path = f"{output_dir}/{self.name}"
        self._own_files: set[str] = set()

    @abstractmethod
    def apply(self, batch_df: DataFrame) -> None:
        """Process a micro-batch of raw rows. Must be idempotent, including when retried after a partial failure."""

    def read(self) -> DataFrame:
        """Read the result as of the last completed micro-batch."""
        return Dataset(self.spark, self.path).read()

    def start(
        self,
        data_dir: str,
        every: str | None = None,
        files_per_delivery: int = FILES_PER_TRIGGER,
    ) -> StreamingQuery:
        """Resume from the checkpoint, triggering at the interval ``every`` (e.g. ``"1 minute"``) or once if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            stream_raw(self.spark, data_dir, self.source, files_per_delivery)
            .writeStream.foreachBatch(
                lambda batch_df, _: self.apply(validate_micro_batch(batch_df))
            )
            .option("checkpointLocation", f"{self.path}_state/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(
        self, data_dir: str, files_per_delivery: int = FILES_PER_TRIGGER
    ) -> DataFrame:
        """Process the files that arrived since the last run and return the result."""
        self.start(data_dir, files_per_delivery=files_per_delivery).awaitTermination()
        if not Dataset(self.spark, self.path).exists():
            self.apply(create_empty_raw(self.spark, self.source))
        return self.read()

    def _result(self, date_column: str = "FlightDate") -> Dataset:
        return self._dataset(self.path, date_column)

    def _state(self, name: str, date_column: str = "FlightDate") -> Dataset:
        return self._dataset(f"{self.path}_state/{name}", date_column)

    def _dataset(self, path: str, date_column: str) -> Dataset:
        return Dataset(
            self.spark,
            path,
            replace(self.calendar, date_column=date_column),
            self._own_files,
        )
