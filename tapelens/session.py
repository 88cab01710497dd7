"""Spark session setup, the shared working directory, and helpers for running jobs."""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from math import ceil
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Skewed joins and writes rely on adaptive query execution to split large partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the default INT96, this type has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streams and caches run in cloned sessions; these settings let them share the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column costs several calls to the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Result = TypeVar("Result")

_settings_lock = threading.Lock()
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. Sizing is left to ``spark-submit``."""
    builder = SparkSession.builder.appName("tapelens")
    builder = builder.config(map={**SESSION_SETTINGS, **(settings or {})})
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session.

    Contexts may overlap across threads. Each setting is reference counted and is unset when the
    last context using it exits.
    """
    with _settings_lock:
        applied_keys = [
            key
            for key in settings
            if _setting_ref_counts[spark, key] or not spark.conf.get(key, None)
        ]
        for key in applied_keys:
            spark.conf.set(key, str(settings[key]))
            _setting_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _settings_lock:
            for key in applied_keys:
                _setting_ref_counts[spark, key] -= 1
                if not _setting_ref_counts[spark, key]:
                    del _setting_ref_counts[spark, key]
                    spark.conf.unset(key)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tapelens-"))
    return sc.getCheckpointDir()


def new_workspace_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory for a query's intermediate tables."""
    return f"{get_shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def checkpoint_to_shared_dir(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    return rows.checkpoint()


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared directory so they survive executor loss.

    Unlike a checkpoint, the table is compressed, supports column pruning and gives the planner
    size statistics. Upstream shuffle files are cleaned up as soon as the write completes.
    """
    spark = rows.sparkSession
    path = new_workspace_path(spark, name)
    with default_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def materialize_bucketed(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Materialize ``rows`` like ``stored``, but bucketed by ``key``.

    A join or cogroup on ``key`` then shuffles only the other side. The write itself does not
    shuffle: each task writes one file per bucket it has rows for, so each input partition should
    contain few keys. The bucket count matches the number of shuffle partitions.
    """
    spark = rows.sparkSession
    table_name = f"tapelens_{uuid.uuid4().hex}"
    limit_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    writer = rows.write.bucketBy(
        min(int(spark.conf.get(limit_key)) for limit_key in limit_keys), key
    )
    writer.saveAsTable(
        table_name, "parquet", path=new_workspace_path(spark, name), compression="zstd"
    )
    try:
        return spark.table(table_name)
    finally:
        # Spark reads bucket metadata only from a catalog. The files and plan survive the drop.
        spark.sql(f"DROP TABLE {table_name}")


def compute_num_tasks(spark: SparkSession, total: int, per_task: int) -> int:
    """Return ``total / per_task``, rounded up to a positive multiple of the core count."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, ceil(total / (cores * per_task)))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context. Lost partitions are recomputed from their lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent jobs concurrently. Once all finish, return their results or raise."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
