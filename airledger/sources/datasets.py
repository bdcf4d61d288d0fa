"""Plain Parquet datasets that can be safely overwritten in full or by monthly or daily partition."""

from collections.abc import Collection, Mapping
from dataclasses import astuple, dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airledger.functions.clock import date_between
from airledger.operators.columns import quoted
from airledger.session import overridden
from airledger.sources.files import escape_glob
from airledger.sources.versions import VersionStore

_PARTITION_LEVELS = {"Year": F.year, "Month": F.month, "Day": F.dayofmonth}
DATA_FILE_GLOB = "part-*.parquet"

# Parquet row group size: bounds the write buffer per open file and is the smallest split a task can read.
ROW_GROUP_BYTES = 8 * 1024 * 1024
# Maximum concurrent file writers per task. Beyond this, Spark sorts the remaining rows by partition.
_OPEN_FILES = 32


@dataclass(frozen=True)
class DatePartitioning:
    """A partitioning scheme on a date column. A period is a date partition, named by its path: ``Year=2024/Month=3``.

    ``subfolders`` lists optional subpartition columns, and ``order`` lists optional sort columns for each file.
    """

    date_column: str
    levels: tuple[str, ...]
    subfolders: tuple[str, ...] = ()
    order: tuple[str, ...] = ()

    def columns(self) -> dict[str, Column]:
        """Return the expression for each date partition column."""
        return {
            level: _PARTITION_LEVELS[level](F.col(self.date_column).cast("date"))
            for level in self.levels
        }

    def period(self, *values: int | str) -> str:
        """Build a partition path from its values (year, month and so on)."""
        return "/".join(
            f"{level}={value}" for level, value in zip(self.levels, values, strict=True)
        )

    @staticmethod
    def position(partition: str) -> tuple[int, ...]:
        """Parse a partition path into a sortable tuple of values (year, month and so on)."""
        return tuple(int(segment.partition("=")[2]) for segment in partition.split("/"))

    def periods_in(self, rows: DataFrame) -> set[str]:
        """Return the distinct date partitions present in ``rows``."""
        return {
            self.period(*values)
            for values in rows.select(*self.columns().values()).distinct().collect()
        }

    def overlaps(
        self, partition: str, start_date: date | None, end_date: date | None
    ) -> bool:
        """Return whether a partition overlaps an inclusive date range. ``None`` means unbounded."""
        values = self.position(partition)
        lower, upper = (
            bound.timetuple()[: len(values)] if bound else values
            for bound in (start_date, end_date)
        )
        return lower <= values <= upper

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Add partition columns and shuffle for writing: small partitions get one task, large ones get several."""
        rows = rows.withColumns(self.columns())
        keys = (*self.levels, *self.subfolders, *self.order)
        if self.order:
            return rows.repartitionByRange(*keys)
        return rows.hint("rebalance", *keys)

    def regroup(self, rows: DataFrame) -> DataFrame:
        """Repartition as in `arrange`, then drop the date partition columns."""
        return self.arrange(rows).drop(*self.levels)

    def write(self, rows: DataFrame, path: str, regroup: bool) -> None:
        """Write ``rows`` to a new path as partitioned Parquet."""
        output_df = self.arrange(rows) if regroup else rows.withColumns(self.columns())
        if self.order:
            output_df = output_df.sortWithinPartitions(
                *self.levels, *self.subfolders, *self.order
            )
            # Rows expand to dozens of times their on-disk size during sorting, so keep input splits small.
            setting = "spark.sql.files.maxPartitionBytes", ROW_GROUP_BYTES
        else:
            setting = "spark.sql.maxConcurrentOutputFileWriters", _OPEN_FILES
        writer = output_df.write.partitionBy(*self.levels, *self.subfolders)
        with overridden(rows.sparkSession, *setting):
            writer.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
                path, compression="zstd"
            )


BY_MONTH = DatePartitioning("FlightDate", ("Year", "Month"))
BY_DAY = DatePartitioning("FlightDate", ("Year", "Month", "Day"))


def _file_pattern(
    calendar: DatePartitioning | None, partition: str | None = None
) -> str:
    segments = (
        [f"{name}=*" for name in (*calendar.levels, *calendar.subfolders)]
        if calendar
        else []
    )
    if partition:
        segments[: len(calendar.levels)] = [partition]
    return "/".join([*segments, DATA_FILE_GLOB])


class Dataset:
    """A table readable with ``spark.read.parquet(path)``, optionally partitioned by date.

    ``calendar`` sets the partitioning for the next full overwrite and defaults to the stored partitioning. A job
    may derive new rows from the stored ones, but a DataFrame from `read` is only valid until the next write.

    A job that writes repeatedly can pass an ``own_files`` set to track the files it creates. When it
    replaces those files, their storage is reclaimed instead of retained.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        calendar: DatePartitioning | None = None,
        own_files: set[str] | None = None,
    ):
        self.spark = spark
        self._own_files = own_files
        self._versions = VersionStore(spark, path)
        self.path = self._versions.folder.path
        self.calendar = calendar or self._stored_calendar()

    def exists(self) -> bool:
        """Return whether the dataset has a committed version."""
        return bool(self._versions.current())

    def version(self) -> str | None:
        """Return the current version ID, which changes with every write."""
        return self._versions.current().get("run")

    def notes(self) -> dict:
        """Return the metadata that writers stored with the dataset."""
        return self._versions.current().get("notes", {})

    def periods(self) -> set[str]:
        """Return the date partitions that exist in storage."""
        return set(
            self._versions.folder.glob(
                self.calendar.period(*"*" * len(self.calendar.levels))
            )
        )

    def periods_between(
        self, start_date: date | None, end_date: date | None
    ) -> set[str]:
        """Return the stored partitions that overlap an inclusive date range."""
        return {
            partition
            for partition in self.periods()
            if self.calendar.overlaps(partition, start_date, end_date)
        }

    def read(
        self, partitions: Collection[str] | None = None, condition: Column | None = None
    ) -> DataFrame:
        """Read the dataset with its original columns.

        ``partitions`` restricts file listing to those directories. ``condition`` may reference partition columns.
        """
        manifest = self._versions.require_current()
        folder = self._versions.folder
        calendar = self._stored_calendar()
        schema = StructType.fromJson(manifest["schema"])
        columns = list(map(quoted, schema.names))
        for level in calendar.levels if calendar else ():
            schema.add(level, "integer")
        all_dirs = folder.glob(f"{calendar.levels[0]}=*") if calendar else [""]
        selected_dirs = (
            all_dirs if partitions is None else filter(folder.has, sorted(partitions))
        )
        reader = self.spark.read.schema(schema).options(
            basePath=self.path, pathGlobFilter=DATA_FILE_GLOB
        )
        df = reader.parquet(
            *[escape_glob(f"{self.path}/{name}") for name in selected_dirs]
        )
        return (df if condition is None else df.filter(condition)).selectExpr(*columns)

    def read_between(self, start_date: date | None, end_date: date | None) -> DataFrame:
        """Read the rows in an inclusive date range, using partition pruning."""
        calendar = self._stored_calendar() or DatePartitioning("FlightDate", ())
        condition = date_between(
            F.col(calendar.date_column).cast("date"), start_date, end_date
        )
        for bound, comparison in ((start_date, ">="), (end_date, "<=")):
            if bound and calendar.levels:
                values = ", ".join(map(str, bound.timetuple()[: len(calendar.levels)]))
                condition &= F.expr(
                    f"array({', '.join(calendar.levels)}) {comparison} array({values})"
                )
        return self.read(condition=condition)

    def publish(
        self, rows: DataFrame, notes: Mapping | None = None, regroup: bool = True
    ) -> "Dataset":
        """Overwrite the entire dataset. Pass ``regroup=False`` if rows are already clustered by partition."""
        old_files = self._files(
            self._stored_calendar() if self.exists() else self.calendar
        )
        if old_files and not self.exists():
            raise FileExistsError(
                f"{self.path} holds Parquet files that were not published as a dataset"
            )
        return self._write(rows, old_files, set(), dict(notes or {}), regroup)

    def replace_periods(
        self,
        rows: DataFrame,
        partitions: Collection[str],
        notes: Mapping | None = None,
        regroup: bool = True,
    ) -> "Dataset":
        """Overwrite ``partitions`` with ``rows``. Other partitions and metadata keys not in ``notes`` are preserved."""
        if self.calendar is None or (
            self.exists() and self._stored_calendar() != self.calendar
        ):
            raise ValueError(
                f"{self.path} is not split by the calendar given: {self.calendar}"
            )
        if not (manifest := self._versions.current()):
            return self.publish(rows, notes, regroup)
        if (
            StructType.fromJson(manifest["schema"]).simpleString()
            != rows.schema.simpleString()
        ):
            raise ValueError(
                f"{self.path} has other columns than {rows.schema.simpleString()}"
            )
        old_files = [
            name
            for partition in partitions
            for name in self._files(self.calendar, partition)
        ]
        return self._write(
            rows,
            old_files,
            self.periods() - set(partitions),
            {**manifest["notes"], **(notes or {})},
            regroup,
        )

    def annotate(self, notes: Mapping) -> None:
        """Merge ``notes`` into the dataset's metadata without rewriting any data."""
        manifest = self._versions.require_current()
        layout = {name: manifest[name] for name in ("calendar", "schema")}
        self._versions.commit(
            self._versions.new_run(manifest),
            [],
            notes={**manifest["notes"], **notes},
            **layout,
        )

    def _stored_calendar(self) -> DatePartitioning | None:
        date_column, *column_groups = self._versions.current().get("calendar") or [None]
        return (
            DatePartitioning(date_column, *map(tuple, column_groups))
            if date_column
            else None
        )

    def _files(
        self, calendar: DatePartitioning | None, partition: str | None = None
    ) -> list[str]:
        return self._versions.folder.glob(_file_pattern(calendar, partition))

    def _write(
        self,
        rows: DataFrame,
        old_files: list[str],
        retained_partitions: set[str],
        notes: dict,
        regroup: bool,
    ) -> "Dataset":
        manifest = self._versions.current()
        calendar = self.calendar
        run = self._versions.new_run(manifest)
        if calendar is None:
            rows.write.parquet(run.draft.path)
        else:
            calendar.write(rows, run.draft.path, regroup)
            if conflicts := sorted(
                retained_partitions.intersection(
                    run.draft.glob(calendar.period(*"*" * len(calendar.levels)))
                )
            ):
                raise ValueError(
                    f"rows lie in periods of {self.path} that are not being replaced: {conflicts}"
                )
        partition_spec = calendar and astuple(calendar)
        new_files = run.draft.glob(_file_pattern(calendar))
        self._versions.commit(
            run,
            old_files,
            calendar=partition_spec,
            notes=notes,
            schema=rows.schema.jsonValue(),
        )
        if self._own_files is not None:
            for name in self._own_files.intersection(old_files):
                self._versions.folder.discard_file(f"_runs/{run.name}/replaced/{name}")
            self._own_files.difference_update(old_files)
            self._own_files.update(new_files)
        return self
