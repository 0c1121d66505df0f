"""Spark session configuration and helpers for running concurrent actions in one session."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

REQUIRED_SETTINGS = {
    # Timestamps are stored without a time zone and interpreted as UTC.
    "spark.sql.session.timeZone": "UTC",
    # Duplicate keys in a JSON object are valid; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Defaults for sessions created by the library. Callers can override them.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every expression adds significant overhead when building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the required settings to an existing session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. If `master` is omitted, it is taken from `spark-submit`."""
    builder = SparkSession.builder.appName("playstats").config(
        map=SESSION_DEFAULTS | dict(settings or {})
    )
    if master:
        builder = builder.master(master)
    return configure_session(builder.getOrCreate())


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply `settings` within the block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently to make use of idle cores.

    Waits for all actions to finish before returning or raising the first error.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
