"""Spark session setup and helpers for running concurrent jobs."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Avoid generated methods that are too large for the JVM to JIT-compile.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Jobs run many queries with similar plans, so cache the generated code and reuse it across streams.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

CONCURRENT_JOBS = 8

# Exceptions raised by a failed Spark job.
JOB_ERRORS = (PySparkException, Py4JJavaError)


def start_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Results do not depend on these settings."""
    builder = SparkSession.builder.appName("watchlist").config(
        map=SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def session_settings(
    spark: SparkSession, settings: dict[str, object]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def map_concurrently(
    spark: SparkSession, job: Callable, items: Iterable
) -> list[Future]:
    """Run one Spark job per item concurrently and wait for all of them to finish.

    Returns the completed futures in input order, so the caller decides whether an error aborts
    the run (``result()``) or fails only that item (``get_failure_reason``).
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        return [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]


def run_concurrently(spark: SparkSession, *jobs: Callable) -> list:
    """Run independent Spark jobs concurrently and return their results."""
    return [
        future.result() for future in map_concurrently(spark, lambda job: job(), jobs)
    ]


def get_failure_reason(future: Future) -> str | None:
    """Return a completed job's one-line error message for the run report, or None if it succeeded.

    Only data and storage errors are reported. Any other exception indicates a bug and propagates.
    """
    try:
        future.result()
    except (*JOB_ERRORS, OSError, ValueError) as error:
        cause = error.java_exception if isinstance(error, Py4JJavaError) else error
        return str(cause).strip().partition("\n")[0] or type(error).__name__
    return None
