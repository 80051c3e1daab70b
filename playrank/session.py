"""Spark session configuration for the jobs."""

import re

from pyspark.sql import SparkSession

SQL_DEFAULTS = {
    # Optimize skewed joins even when doing so introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows with a hot key compress very well, so a skewed partition's size understates its processing cost.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # A rating takes about three bytes in Parquet, so even a file of a few megabytes benefits from several tasks.
    "spark.sql.files.openCostInBytes": "1m",
}

# JSON with duplicate keys is still valid; the last value is used. This setting affects job results.
_LENIENT_JSON_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

# These can only be set at session startup. They reduce the overhead of jobs with many short stages.
STARTUP_DEFAULTS = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a builder with `STARTUP_DEFAULTS`. The caller or `spark-submit` sets the master and resources."""
    return SparkSession.builder.appName(app_name).config(map=STARTUP_DEFAULTS)


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply `SQL_DEFAULTS` and lenient JSON parsing where not already configured. Jobs never do this implicitly."""
    return _set_conf_if_missing(spark, SQL_DEFAULTS | _LENIENT_JSON_CONF)


def allow_duplicate_json_keys(spark: SparkSession) -> SparkSession:
    """Allow duplicate JSON keys unless configured otherwise. This is the only setting that jobs require."""
    return _set_conf_if_missing(spark, _LENIENT_JSON_CONF)


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes; negative if automatic broadcasting is disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").lower()
    number, unit = re.match(r"\s*(-?\d+)([kmgtp]?)", threshold).groups()
    return int(number) * 1024 ** " kmgtp".index(unit)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions or the number of task slots, whichever is greater."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), task_slots(spark))


def _set_conf_if_missing(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
