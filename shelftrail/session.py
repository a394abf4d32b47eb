"""Spark session setup and job utilities: shared scratch space, checkpointing and concurrency."""

from __future__ import annotations

import sys
import tempfile
import threading
import warnings
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from shelftrail.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Settings that only take effect when a session starts.
STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs run many short queries. These two settings let them share Spark's codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Settings that spark-submit or the caller may override.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Feed files are small; by default a task would read only 32 of them.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# In local mode, a parallel partition discovery job costs more than listing partitions on the driver.
SINGLE_MACHINE_DEFAULTS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "2000"
}

Item = TypeVar("Item")
Result = TypeVar("Result")

_checkpoint_dir_lock = threading.Lock()


def build_session(
    master: str | None = None, configs: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session with the library's defaults; if ``master`` is omitted, it comes from spark-submit."""
    builder = SparkSession.builder.appName("shelftrail").config(
        map={**STARTUP_SETTINGS, **(configs or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    set_default_configs(
        spark, SQL_DEFAULTS | (SINGLE_MACHINE_DEFAULTS if is_local_mode(spark) else {})
    )
    return spark


def set_default_configs(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply the configs that are not already set on the session, and return their keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not is_local_mode(spark):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="shelftrail-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(checkpoint_dir)
    if sc.getCheckpointDir().startswith("file:") and not is_local_mode(spark):
        warnings.warn(
            f"{CHECKPOINT_SETTING} is a local path, which works only if all executors mount it",
            stacklevel=1,
        )
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a directory on shared storage that is deleted when the application exits."""
    return files.create_temp_dir(spark, get_checkpoint_dir(spark), prefix)


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, or a new scratch directory if none was given."""
    return output_dir or create_scratch_dir(spark, "output")


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` on shared storage, so that it can be reused even after executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_to_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Like :func:`checkpoint`, but as Parquet, which is far smaller and supports column pruning."""
    path = f"{create_scratch_dir(df.sparkSession, prefix)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to all items in a thread pool; wait for all calls, then raise the first failure, if any."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Like :func:`map_concurrently`, but for independent zero-argument callables."""
    return map_concurrently(spark, lambda step: step(), steps)


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
