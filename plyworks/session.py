"""Spark session configuration tuned for these jobs. Results do not depend on these settings."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Each game explodes into about 70 positions after the shuffle, so even small partitions justify a task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Recording the Python call site of every column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Most jobs share their parsing code, so a larger codegen cache avoids recompiling it.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_lock = Lock()
_previous_conf_values: WeakKeyDictionary[SparkSession, dict[str, list[str]]] = (
    WeakKeyDictionary()
)


def session_builder() -> SparkSession.Builder:
    """A builder with `SETTINGS`. Master, memory and `spark.checkpoint.dir` are left to the deployment."""
    return SparkSession.builder.appName("plyworks").config(map=SPARK_CONF)


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session config within a `with` block. If threads overlap, the last to exit restores the original."""
    with _lock:
        previous_values = _previous_conf_values.setdefault(spark, {}).setdefault(
            key, []
        )
        previous_values.append(spark.conf.get(key))
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _lock:
            spark.conf.set(key, previous_values.pop())
