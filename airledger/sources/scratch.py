"""Intermediate results, materialized on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from airledger.session import ARROW_BATCH_LIMIT

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_LOW_RESOURCE_SETTINGS = {
    # Delete a query's shuffle files when it ends instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    **dict([ARROW_BATCH_LIMIT]),
}


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="airledger-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this application's scratch directory."""
    return f"{get_scratch_root(spark)}/airledger/{spark.sparkContext.applicationId}/{label}-{uuid.uuid4().hex[:12]}"


def staged(table: DataFrame, label: str) -> DataFrame:
    """Materialize a table as Parquet and read it back, enabling pushdown and accurate size statistics."""
    spark = table.sparkSession
    path = new_scratch_path(spark, label)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def checkpoint_table(table: DataFrame) -> DataFrame:
    """Truncate a table's lineage with a reliable checkpoint, which is cheaper than staging for iterative state."""
    spark = table.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(get_scratch_root(spark))
    return table.checkpoint()


@contextmanager
def frugal_queries(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply settings that reduce disk and memory usage without affecting query results."""
    original_settings = {name: spark.conf.get(name) for name in _LOW_RESOURCE_SETTINGS}
    try:
        for setting in _LOW_RESOURCE_SETTINGS.items():
            spark.conf.set(*setting)
        yield
    finally:
        for setting in original_settings.items():
            spark.conf.set(*setting)


class Workspace:
    """Context manager that stages a computation's intermediate tables and deletes them on exit.

    Each table gets a new directory under the scratch root, and only those directories are ever deleted.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._label = label
        self._made: list[tuple[DataFrame, str]] = []

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        self.release(*[table for table, _ in self._made])

    def stage(self, table: DataFrame) -> DataFrame:
        """Materialize a table for use within the ``with`` block."""
        path = new_scratch_path(self._spark, self._label)
        staged_df = self._store(table, path)
        self._made.append((staged_df, path))
        return staged_df

    def keep(self, table: DataFrame) -> DataFrame:
        """Materialize a result that is retained after the ``with`` block exits."""
        return self._store(table, new_scratch_path(self._spark, self._label))

    def release(self, *tables: DataFrame) -> None:
        """Delete staged tables that are no longer needed. Tables not staged by this workspace are ignored."""
        paths_to_delete = [
            path
            for staged_df, path in self._made
            if any(staged_df is table for table in tables)
        ]
        self._made = [
            (staged_df, path)
            for staged_df, path in self._made
            if path not in paths_to_delete
        ]
        for path in paths_to_delete:
            folder = self._spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(
                self._spark._jsparkSession.sessionState().newHadoopConf()
            ).delete(folder, True)

    def _store(self, table: DataFrame, path: str) -> DataFrame:
        with frugal_queries(self._spark):
            table.write.parquet(path)
        return self._spark.read.schema(table.schema).parquet(path)
