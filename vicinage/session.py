"""SparkSession helpers and recommended settings. The jobs also run on any other session."""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, use the launcher's or Spark's default."""
    builder = SparkSession.builder.appName("vicinage").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` within a ``with`` block and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object together with its code, which executors may not have installed.

    Each Python worker deserializes it once, so any cache it holds is shared by that worker's tasks.
    """

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def task_count(spark: SparkSession) -> int:
    """Return the target parallelism: the larger of the core and shuffle partition counts.

    In local mode, Spark's default of 200 partitions only adds overhead, so it is ignored.
    """
    conf_key = "spark.sql.shuffle.partitions"
    partitions = (
        spark.conf.get(conf_key, "1") if is_local(spark) else spark.conf.get(conf_key)
    )
    return max(spark.sparkContext.defaultParallelism, int(partitions))
