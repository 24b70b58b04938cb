"""Spark session setup and helpers for shared storage, checkpointing, caching and parallelism."""

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
# A Parquet split of this size holds about a million readings, or roughly 300 MB in memory.
_SMALL_SPLIT_BYTES = 16 * 2**20
# A stored message (sequence number, timestamp and measurements) is rarely smaller than one bigint.
_MIN_ROW_BYTES = 8

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The streaming service generates several hundred classes and reuses them in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Leave ``master`` unset under ``spark-submit``, which supplies it."""
    builder = SparkSession.builder.appName("gridflow")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, initializing it from ``spark.checkpoint.dir`` if needed.

    The directory must be accessible to every executor. Only a local session may leave it unset, in
    which case it falls back to a temporary directory that is removed when the process exits.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured_dir or _get_temp_dir(sc.master))
    return configured_dir or sc.getCheckpointDir()


def _get_temp_dir(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="gridflow-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def fresh_folder(spark: SparkSession) -> str:
    """Return a unique directory path on shared storage."""
    return f"{get_checkpoint_dir(spark)}/gridflow-{uuid.uuid4().hex}"


def reliable_checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition ``rows`` across all cores before expensive per-row processing.

    Text compresses so well that a few input splits can take hours to tokenize. An input that
    already has enough partitions is returned unchanged.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if 2 * rows.rdd.getNumPartitions() <= parallelism
        else rows
    )


def estimate_row_count(rows: DataFrame) -> int:
    """Estimate the number of full messages in ``rows`` from source file sizes, erring high.

    Counting a micro-batch would decode every column, so ``count()`` is only a fallback for sources
    without size statistics, such as a broker. The estimate is meant for sizing tasks and is not
    valid for joins.
    """
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    total_bytes = sum(
        int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
    )
    default_bytes = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    # Spark scales even its default for an unknown size by the width of the selected columns.
    return (
        rows.count()
        if total_bytes >= default_bytes // 1000
        else total_bytes // _MIN_ROW_BYTES
    )


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Cap the session's input split size for the duration of a ``with`` block.

    A task that shuffles into more than 200 partitions buffers all its rows. A default-sized split
    of full readings does not fit in memory and would spill to disk before the shuffle write.
    """
    original_size = spark.conf.get(_MAX_PARTITION_BYTES_KEY)
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    if parse_bytes(original_size) <= _SMALL_SPLIT_BYTES:
        yield
        return
    spark.conf.set(_MAX_PARTITION_BYTES_KEY, _SMALL_SPLIT_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_MAX_PARTITION_BYTES_KEY, original_size)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. No-op if already cached."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so that short ones do not leave cores idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
