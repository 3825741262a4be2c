"""Spark session configuration and a helper for running actions concurrently."""

import os
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # One city can hold a third of all rows, so splitting skewed partitions is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # These tables compress about 10x in Parquet; without this, Spark underestimates their size.
    "spark.sql.sources.fileCompressionFactor": "10",
    # A delivery has many small files, so list and read them in larger batches than the default.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # A refresh generates more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression slows down building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Unix domain sockets halve the overhead of a Python task, and one boosted model runs hundreds of
# tasks. They stay disabled on clusters, where temp directories often exceed the socket path limit.
LOCAL_SETTINGS = {
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.python.unix.domain.socket.dir": "/tmp",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. These settings affect performance only, not results."""
    is_local = os.name == "posix" and (master or "").startswith("local")
    spark_conf = {
        **SETTINGS,
        **(LOCAL_SETTINGS if is_local else {}),
        **(settings or {}),
    }
    builder = SparkSession.builder.appName("rentlens").config(map=spark_conf)
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that their small stages overlap.

    Actions inherit the caller's job group and scratch scope. All finish before any error is raised.
    """
    # Wrap each action separately: each call copies the job properties, which threads must not share.
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]
