"""Spark session settings that the jobs rely on."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings that affect results.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # JSON objects may contain duplicate keys; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Settings that only affect performance. Values set by the cluster or the caller take precedence.
DEFAULT_SETTINGS = {
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Push per-group limits as large as the message cap down before the shuffle.
    "spark.sql.optimizer.windowGroupLimitThreshold": "100000",
    # Appends create many small files, so pack hundreds into each task instead of 32.
    "spark.sql.files.openCostInBytes": str(256 * 1024),
    # Unlike the default INT96, this type has column statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Keep streaming state in RocksDB so that it can exceed the heap, unless the session is configured otherwise.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Settings for sessions created by this package.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # A job run generates several hundred classes, which a stream would otherwise recompile for every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs about a dozen JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# The defaults, 200 and 10,000, suit a cluster. In local mode both are set to the number of cores.
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALL_BATCH_BYTES = 2 * 1024 * 1024


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, with all tasks on the driver's machine."""
    return spark.sparkContext.master.startswith("local")


def parallelism(spark: SparkSession) -> int:
    """Return the task count for work whose size Spark cannot estimate. A cluster may not have scaled up yet."""
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_single_machine(spark)
        else max(cores, int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)))
    )


def apply_default_settings(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply each setting unless the session already has a value for it."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def small_python_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches to 2 MB for actions run in this context, unless the session already sets a size.

    File contents and pixel data fill Spark's default 64 MB batches, and a worker holds several copies at once.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is not None:
        yield
        return
    spark.conf.set(_ARROW_BATCH_BYTES_KEY, str(_SMALL_BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.unset(_ARROW_BATCH_BYTES_KEY)


def configure(spark: SparkSession) -> SparkSession:
    """Configure an existing session. Called automatically when a dataset, lake or store is opened."""
    apply_default_settings(spark, DEFAULT_SETTINGS)
    if is_single_machine(spark):
        apply_default_settings(
            spark,
            dict.fromkeys(
                (_SHUFFLE_PARTITIONS_KEY, _LISTING_PARALLELISM_KEY),
                str(parallelism(spark)),
            ),
        )
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a configured session. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("feedmart").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())
