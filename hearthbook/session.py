"""Spark session setup, with the settings that the jobs are tuned for."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Numeric overflow in a total must fail the job rather than produce null.
    "spark.sql.ansi.enabled": "true",
    # One household can account for a large share of any table, so always split skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Bank exports are a few kilobytes each; the default open cost would pack only 32 of them into a task.
    "spark.sql.files.openCostInBytes": str(128 * 1024),
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Loads and graph iterations repeat the same plans, so enlarge the codegen cache to avoid recompiling them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("hearthbook").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def wider_shuffles(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Temporarily use ``partitions`` shuffle partitions, without AQE coalescing, if the session has fewer.

    Unlike a repartition, this preserves map-side partial aggregation before a group-by shuffle.
    """
    overrides = {
        "spark.sql.shuffle.partitions": partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    should_override = partitions > int(spark.conf.get("spark.sql.shuffle.partitions"))
    original_settings = {
        key: spark.conf.get(key) for key in overrides if should_override
    }
    try:
        for key in original_settings:
            spark.conf.set(key, overrides[key])
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
