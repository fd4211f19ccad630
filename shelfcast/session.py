"""Helpers for creating a Spark session or configuring an existing one."""

import io
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from shelfcast.sources import folders

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Generated code for hundreds of day columns takes a second to recompile and warm up.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording each column expression's Python call site doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 * 2**20

_shipped_contexts = weakref.WeakSet()
_ship_lock = threading.Lock()


def get_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Resource sizing is left to ``spark-submit`` or ``conf``."""
    builder = SparkSession.builder.appName("shelfcast").config(
        map=DEFAULTS | (conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors so they can import it without installing it."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        package_dir = Path(__file__).parent
        if (
            package_dir.is_dir()
        ):  # Otherwise it is in an archive that Spark already distributes.
            archive = io.BytesIO()
            with zipfile.ZipFile(archive, "w") as zip_file:
                for source in set(package_dir.rglob("*.py")) - set(
                    package_dir.rglob("*_sql.py")
                ):
                    zip_file.writestr(
                        str(source.relative_to(package_dir.parent)), source.read_bytes()
                    )
            path = f"{folders.create_temp_folder(spark)}/{package_dir.name}-{uuid.uuid4().hex}.zip"
            folders.write_bytes(spark, path, archive.getvalue())
            spark.sparkContext.addPyFile(path)
        _shipped_contexts.add(spark.sparkContext)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a size.

    By default, each task first copies up to 64 MB into buffers that grow by doubling, while its
    Python worker is idle. Small batches reuse their buffers and keep both the JVM and Python busy.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def run_concurrently(
    spark: SparkSession, func: Callable, items: Iterable, max_workers: int = 4
) -> list:
    """Apply ``func`` to each item in a thread pool so their Spark jobs run concurrently."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
