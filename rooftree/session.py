"""Spark configuration and session setup for the CLI. Library functions work with any SparkSession."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

# Keep the last value of a duplicate JSON key instead of failing to parse the whole response.
JSON_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

# With this locale, executors can parse JSON without the workaround in `functions.unicode`.
STARTUP_SETTINGS = {"spark.executorEnv.LC_ALL": "C.UTF-8", "spark.ui.enabled": "false"}

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
}

# Streaming queries never drop late rows, so their state outgrows the heap. RocksDB keeps it on disk.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_CONF_OVERRIDE_LOCK = Lock()


def get_or_create_session(app_name: str) -> SparkSession:
    """Return the active session, or create one from the `spark-submit` config with recommended defaults and no UI."""
    if spark := SparkSession.getActiveSession():
        return spark
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=STARTUP_SETTINGS)
        .getOrCreate()
    )
    set_defaults(spark, RECOMMENDED_SETTINGS)
    return spark


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply each setting that is not already set on the session."""
    for setting, value in settings.items():
        if spark.conf.get(setting, None) is None:
            spark.conf.set(setting, value)


@contextmanager
def briefly_set(spark: SparkSession, setting: str, value: object) -> Iterator[None]:
    """Temporarily override a setting while starting streaming queries, which keep a copy of the session config."""
    with _CONF_OVERRIDE_LOCK:
        previous_value = spark.conf.get(setting)
        spark.conf.set(setting, value)
        try:
            yield
        finally:
            spark.conf.set(setting, previous_value)
