"""Spark session configuration tuned for these jobs. Results do not depend on these settings."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Each Arrow batch sent to Python has several off-heap copies, so cap its size to limit memory use with wide rows.
ARROW_BATCH_LIMIT = ("spark.sql.execution.arrow.maxBytesPerBatch", "4m")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Hub airports and placeholder tail numbers can skew shuffle joins, so always split skewed partitions.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column expression slows plan building noticeably.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs share most of their cleaning code; caching the generated classes also preserves JIT optimizations.
    "spark.sql.codegen.cache.maxEntries": "1000",
    **dict([ARROW_BATCH_LIMIT]),
}

# Local mode runs batch workloads in a single JVM. On a cluster, JVM options are left to the administrator.
LOCAL_SETTINGS = {
    "spark.driver.extraJavaOptions": "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Active overrides: (session, config key) -> (reference count, original value).
_overrides: dict[tuple[SparkSession, str], tuple[int, str]] = {}
_overrides_lock = Lock()


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to ``spark-submit``."""
    local_settings = LOCAL_SETTINGS if master and master.startswith("local") else {}
    builder = SparkSession.builder.appName("airledger").config(
        map={**SETTINGS, **local_settings, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, func: Callable, items: Iterable) -> list:
    """Apply ``func`` to independent items in a thread pool, so small Spark jobs don't queue behind large ones."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


@contextmanager
def overridden(spark: SparkSession, name: str, value: int) -> Iterator[None]:
    """Temporarily override a Spark setting that does not affect results.

    If several contexts override the same setting, the last to exit restores the original value.
    """
    with _overrides_lock:
        ref_count, original = _overrides.get((spark, name), (0, spark.conf.get(name)))
        spark.conf.set(name, value)
        _overrides[spark, name] = ref_count + 1, original
    try:
        yield
    finally:
        with _overrides_lock:
            ref_count, original = _overrides.pop((spark, name))
            if ref_count > 1:
                _overrides[spark, name] = ref_count - 1, original
            else:
                spark.conf.set(name, original)
