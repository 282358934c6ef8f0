"""SparkSession creation and default configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Clean up checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column doubles the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
    event_log_dir: str | None = None,
) -> SparkSession:
    """Get or create a session with the project defaults. Jobs also accept any other session.

    Master, memory, shuffle partitions and ``spark.checkpoint.dir`` are left to ``spark-submit``
    unless specified. ``event_log_dir`` must be an existing directory for Spark's event log.
    """
    conf = {**DEFAULT_SETTINGS, **(settings or {})}
    if master:
        conf["spark.master"] = master
    if event_log_dir:
        conf |= {"spark.eventLog.enabled": "true", "spark.eventLog.dir": event_log_dir}
    return SparkSession.builder.appName("riskloom").config(map=conf).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
