"""Import path and memory management for the Python workers that run some operators."""

import ctypes
import os
import sys
from pathlib import Path

import pyarrow as pa
from pyspark.sql import SparkSession

_C_LIBRARY = ctypes.CDLL(None) if sys.platform == "linux" else None


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Add this library's local path to the workers' ``PYTHONPATH``, in case it is not installed.

    Remote executors still need it installed or shipped with ``--py-files``.
    """
    environment = spark.sparkContext.environment
    root = str(Path(__file__).parents[2])
    paths = [*filter(None, environment.get("PYTHONPATH", "").split(os.pathsep)), root]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(paths))


def release_memory() -> None:
    """Release unused memory held by the Arrow and C allocators.

    Workers are reused across tasks and would otherwise retain the peak memory of each task type.
    """
    pa.default_memory_pool().release_unused()
    if hasattr(_C_LIBRARY, "malloc_trim"):
        _C_LIBRARY.malloc_trim(0)
