"""Spark session utilities used by every job: configuration, shared storage and concurrent actions."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8

# Static settings that Spark reads only at startup.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. They give the same results on any other session."""
    builder = SparkSession.builder.appName("tallystar").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    _set_if_unset(spark, _get_tuning_settings(spark))
    return spark


@contextmanager
def tuned(
    spark: SparkSession, settings: Mapping[str, str] | None = None
) -> Iterator[None]:
    """Apply the tuning defaults and ``settings`` within a ``with`` block, without overriding values already set."""
    applied_keys = _set_if_unset(
        spark, {**_get_tuning_settings(spark), **(settings or {})}
    )
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _get_tuning_settings(spark: SparkSession) -> dict[str, str]:
    """Return performance settings that never affect results."""
    return {
        # One concurrent writer per bridge avoids the sort before a partitioned write.
        "spark.sql.maxConcurrentOutputFileWriters": "16",
        # Split skewed join partitions even if that introduces an extra shuffle.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Answers compress very well and fan out to dozens of bridge rows, so even small partitions are expensive.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        "spark.sql.files.openCostInBytes": "512k",
        **cap_tasks_to_cores(
            spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism"
        ),
    }


def cap_tasks_to_cores(spark: SparkSession, config_key: str) -> dict[str, str]:
    """Return a setting that caps tasks at the core count in local mode. Clusters may scale up, so are not capped."""
    return {config_key: str(get_core_count(spark))} if _is_local_mode(spark) else {}


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def _set_if_unset(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


def get_core_count(spark: SparkSession) -> int:
    """Return the number of tasks that the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors reach, named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder that ends with the process.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not _is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="tallystar-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        shared_dir = temp_dir.name
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, so that it survives executor loss, and clean up its shuffle files."""
    get_shared_folder(df.sparkSession)
    with tuned(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        # The projection gets its own query execution, so cleanup skips shuffles already run by the caller's DataFrame.
        return df.select("*").checkpoint()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle."""
    with tuned(spark), ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
