"""SparkSession setup for the CLI, and helpers to read or temporarily override its config."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "lessontrail", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession; ``settings`` override the library defaults."""
    conf = {**_STARTUP_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the shuffle partition count. Passing it explicitly prevents AQE coalescing."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def get_unbuffered_partitions(df: DataFrame) -> int:
    """Cap ``get_shuffle_partitions`` at the bypass merge threshold so tasks do not buffer rows."""
    bypass_threshold = df.sparkSession.conf.get(
        "spark.shuffle.sort.bypassMergeThreshold", "200"
    )
    return min(get_shuffle_partitions(df), int(bypass_threshold))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override SQL settings for queries started in this block, then restore the previous values."""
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
