"""Spark session helpers. Jobs can run in any session, but the one built here is tuned for them."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock, RLock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column makes plans much slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs share most of their generated code. These settings let it be compiled and warmed up once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}

MAX_CONCURRENT_ACTIONS = 8

_SETTINGS_LOCK = RLock()

# Number of active contexts using each (session, setting) override.
_OVERRIDE_REF_COUNTS: Counter[tuple[SparkSession, str]] = Counter()
_OVERRIDE_LOCK = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, it is taken from spark-submit."""
    builder = SparkSession.builder.appName("wardhouse").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    with _SETTINGS_LOCK:
        unset_names = [name for name in settings if spark.conf.get(name, None) is None]
        for name in unset_names:
            spark.conf.set(name, settings[name])
        try:
            yield
        finally:
            for name in unset_names:
                spark.conf.unset(name)


@contextmanager
def tuned(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Like ``default_settings``, for a setting that affects only speed and memory. Contexts may run concurrently."""
    key = (spark, name)
    with _OVERRIDE_LOCK:
        should_override = (
            key in _OVERRIDE_REF_COUNTS or spark.conf.get(name, None) is None
        )
        if should_override:
            spark.conf.set(name, value)
            _OVERRIDE_REF_COUNTS[key] += 1
    try:
        yield
    finally:
        if should_override:
            with _OVERRIDE_LOCK:
                _OVERRIDE_REF_COUNTS[key] -= 1
                if not _OVERRIDE_REF_COUNTS[key]:
                    del _OVERRIDE_REF_COUNTS[key]
                    spark.conf.unset(name)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark action per item concurrently, and return the results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently, and return their results in input order."""
    return map_concurrently(spark, lambda step: step(), steps)
