"""Spark session setup with recommended settings for these jobs. The library also works with any other session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import RLock

from pyspark.sql import SparkSession

# Flight data expands to about 20x its Parquet size in memory, and a task must hold its split to group or sort it.
SMALL_SPLIT_CONFIG = {"spark.sql.files.maxPartitionBytes": "16m"}

RECOMMENDED_CONFIG = {
    **SMALL_SPLIT_CONFIG,
    # Large enough for decades of daily precipitation. AQE checks the runtime size and shuffles larger tables instead.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "256m",
    # Split skewed join partitions even if that costs an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Only takes effect at application startup.
_STARTUP_CONFIG = {"spark.cleaner.referenceTracking.cleanCheckpoints": "true"}

_config_override_lock = RLock()


def open_session(
    app_name: str = "rainroute", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` and cluster configuration take precedence over the recommended values."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=_STARTUP_CONFIG | dict(settings or {}))
        .getOrCreate()
    )
    apply_default_settings(spark, RECOMMENDED_CONFIG)
    return spark


def apply_default_settings(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply the settings that are not already set on the session."""
    for key, value in get_unset_settings(spark, settings).items():
        spark.conf.set(key, value)


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the settings that are not already set on the session."""
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings and restore them on exit. Overrides from other threads block until then."""
    with _config_override_lock:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
