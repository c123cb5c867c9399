"""Session tuning that keeps task size stable as the logs grow.

Spark sizes scans and coalesces shuffle partitions by compressed size. A log row is about ten bytes compressed, but up
to a few kilobytes in the sorts and hash tables that build its features. With the defaults, a task would hold gigabytes.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

from vouchercast.sources.storage import bytes_below, glob_paths
from vouchercast.sources.tables import Source, get_table_path

# Target compressed shuffle bytes per task. File scan tasks read twice this amount.
TASK_BYTES = 2**22
# Spark decides whether to broadcast a stored table by file size. A table of counts is 20x larger on the driver.
MAX_BROADCAST_FILE_BYTES = 2**19
# Maximum partitions a task writes concurrently, buffering one row group each. Above this it falls back to sorting.
MAX_OPEN_FILES = 8

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def sized_for(spark: SparkSession, source: Source, *tables: str) -> SparkSession:
    """Return a session configured to read and process ``tables`` in tasks of about ``TASK_BYTES``."""
    return get_session_for_files(
        spark, *(get_table_path(spark, source, table) for table in tables)
    )


def get_session_for_files(spark: SparkSession, *patterns: str) -> SparkSession:
    """Return a session sized for all files at or under the paths matching the glob ``patterns``."""
    paths = (path for pattern in patterns for path in glob_paths(spark, pattern))
    return get_session_for_tasks(
        spark, math.ceil(sum(bytes_below(spark, path) for path in paths) / TASK_BYTES)
    )


def get_session_for_tasks(spark: SparkSession, tasks: int) -> SparkSession:
    """Return a session sized for the given number of ``tasks``.

    Small workloads reuse ``spark``. Larger ones get a new session that shares its executors and inherits its
    settings, except for task and broadcast sizes. The caller's session and its other queries are unaffected.
    """
    shuffle_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING))
    if tasks <= min(shuffle_partitions, spark.sparkContext.defaultParallelism):
        return spark
    tuned_session = spark.newSession()
    broadcast_threshold = spark._jconf.autoBroadcastJoinThreshold()
    defaults = {
        # AQE uses uncompressed shuffle statistics, so the caller's threshold still applies.
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(broadcast_threshold),
        "spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES),
        "spark.sql.parquet.compression.codec": "zstd",
    }
    overrides = {
        _SHUFFLE_PARTITIONS_SETTING: str(max(tasks, shuffle_partitions)),
        "spark.sql.autoBroadcastJoinThreshold": str(
            min(broadcast_threshold, MAX_BROADCAST_FILE_BYTES)
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TASK_BYTES),
        "spark.sql.files.maxPartitionBytes": str(2 * TASK_BYTES),
        # Row groups are not splittable, so cap their size or one task's large output would be read by a single task.
        "parquet.block.size": str(2 * TASK_BYTES),
    }
    settings = defaults | spark.conf.getAll | overrides
    for name, value in settings.items() - tuned_session.conf.getAll.items():
        tuned_session.conf.set(name, value)
    return tuned_session
