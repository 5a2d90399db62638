"""Spark session setup and parallelism helpers."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let a join on home and away team reuse an existing partitioning by away team.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # A single job generates more classes than the default cache size of 100, and evicted classes repeat JIT warm-up.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

MAX_CONCURRENT_ACTIONS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a Spark session tuned for these jobs. The tuning does not affect their results."""
    builder = SparkSession.builder.appName("turnstile").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def task_count(num_rows: int, rows_per_task: int, num_cores: int) -> int:
    """Return the smallest positive multiple of `num_cores` that gives each task at most `rows_per_task` rows."""
    return num_cores * max(1, math.ceil(num_rows / (num_cores * rows_per_task)))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan so that expensive row parsing runs on every core.

    A scan with more partitions than cores is returned unchanged to avoid shuffling a large table.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() > num_cores else df.repartition(num_cores)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order.

    Overlapping the jobs keeps executors from sitting idle while one job's last tasks finish.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
