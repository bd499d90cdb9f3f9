"""Spark session setup and concurrent job submission."""

import contextvars
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 16

# Skip the pre-write sort in tasks that write to only a few table partitions.
CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}

# On a cluster, store streaming state on executor disks instead of the JVM heap.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Split skewed partitions in joins that shuffle both sides.
SKEW_JOIN_CONF = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

# Settings the jobs rely on at scale. Master, memory and cores are left to spark-submit.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    **SKEW_JOIN_CONF,
    **CONCURRENT_WRITERS_CONF,
}

# These speed up query planning and can only be set before a session starts.
STARTUP_CONF = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    conf: dict[str, str] | None = None, hive: bool = False
) -> SparkSession:
    """Get or create a session. ``conf`` and spark-submit override the recommended settings."""
    builder = SparkSession.builder.appName("shelfmate").config(
        map=STARTUP_CONF | (conf or {})
    )
    spark = (builder.enableHiveSupport() if hive else builder).getOrCreate()
    set_conf_defaults(spark, RECOMMENDED_CONF)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all tasks share the driver's file system."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def preferring(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the settings in ``conf`` that are not already set on the session."""
    applied_keys = set_conf_defaults(spark, conf)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently and return their results in order.

    Waits for all steps before returning or raising, so no writer is left running after a failure.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(step)
            )
            for step in steps
        ]
    return [future.result() for future in futures]


def set_conf_defaults(spark: SparkSession, conf: Mapping[str, str]) -> list[str]:
    """Apply the settings in ``conf`` that are not already set, and return their keys."""
    unset_keys = [key for key in conf if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, conf[key])
    return unset_keys
