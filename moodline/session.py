"""SparkSession setup. Jobs run in any session: none depends on its time zone or leaves its config changed."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from moodline.models.hosted import HostedModel


def build_session(
    app_name: str = "moodline", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions come from spark-submit or `settings`."""
    defaults = {
        "spark.ui.enabled": "false",
        # Recording the Python call site of every Column operation makes plan building several times slower.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**defaults, **(settings or {})})
        .getOrCreate()
    )


def get_configured_model(spark: SparkSession) -> HostedModel | None:
    """The hosted model that the `spark.moodline.model.*` settings describe, or None if there is no `url`."""
    prefix = "spark.moodline.model"
    if not (url := spark.conf.get(f"{prefix}.url", None)):
        return None
    return HostedModel(
        url=url,
        name=spark.conf.get(f"{prefix}.name"),
        requests_per_second=float(spark.conf.get(f"{prefix}.requestsPerSecond")),
        key_variable=spark.conf.get(f"{prefix}.keyVariable", None),
        tasks=int(spark.conf.get(f"{prefix}.tasks", str(HostedModel.tasks))),
        threads=int(spark.conf.get(f"{prefix}.threads", str(HostedModel.threads))),
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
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


@contextmanager
def halved_splits(spark: SparkSession, times: int = 1) -> Iterator[None]:
    """Temporarily divide the input split size by `2**times` and size Parquet row groups to fit those splits."""
    split_bytes = spark._jconf.filesMaxPartitionBytes() // 2**times
    settings = {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "parquet.block.size": str(split_bytes // 4),
    }
    with session_settings(spark, settings):
        yield
