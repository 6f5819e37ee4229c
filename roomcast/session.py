"""Spark session configuration and the shared scratch space that jobs use to truncate lineage."""

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import SparkSession

from roomcast.sources.storage import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
LIBRARY_ARCHIVE = "roomcast-library.zip"
_ship_library_lock = threading.Lock()
_scratch_exit_stack: ContextVar[ExitStack | None] = ContextVar(
    "scratch_lifetime", default=None
)

# Applied to every session that the library reads or writes with.
PERFORMANCE_SETTINGS = {
    # Spark's default, INT96, has no statistics, so timestamp filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Telemetry compresses 10x, so estimates based on file size alone would broadcast large tables.
    "spark.sql.sources.fileCompressionFactor": "10",
    # Let AQE coalesce the partitions of small cached results, as it does for other shuffles.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Uploads are a few kilobytes each, and the default would pack only 32 files into a task.
    "spark.sql.files.openCostInBytes": "256k",
    # One row can hold a whole series, and a Python worker keeps several copies of its batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

# Applied to sessions created by the library. RocksDB keeps per-device streaming state off-heap,
# and changelog checkpointing persists only the changes.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session for the library's jobs. Under ``spark-submit``, leave ``master`` unset."""
    base_conf = {
        "spark.ui.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName("roomcast").config(
        map=base_conf | dict(settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    return apply_performance_settings(_set_conf_defaults(spark, SESSION_DEFAULTS))


def apply_performance_settings(spark: SparkSession) -> SparkSession:
    """Apply the library's performance settings without overriding any that are already set."""
    # Cap file listing at one wave of tasks instead of launching one task per folder.
    parallelism = str(spark.sparkContext.defaultParallelism)
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism
    }
    return _set_conf_defaults(spark, PERFORMANCE_SETTINGS | listing_conf)


def set_active_session(spark: SparkSession) -> None:
    """Set the active session for the current thread.

    Without this, Spark uses defaults for some settings in a new thread and misses cached data.
    """
    getattr(spark._jvm, "org.apache.spark.sql.SparkSession").setActiveSession(
        spark._jsparkSession
    )


def _set_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary folder that all executors can access.

    The folder is created under ``spark.checkpoint.dir``, which is required except in local mode.
    It is deleted when the enclosing ``scratch_scope`` exits, or on application exit if unscoped.
    """
    return _create_temp_folder(spark, label, _scratch_exit_stack.get())


@contextmanager
def scratch_scope(keeper: ExitStack | None = None) -> Iterator[None]:
    """Clean up only the scratch folders that the current thread creates inside the block.

    They are deleted when the block exits or, if ``keeper`` is given, when that stack closes.
    DataFrames that read from them become invalid, so write out the results first.
    """
    with ExitStack() as local_stack:
        token = _scratch_exit_stack.set(keeper or local_stack)
        local_stack.callback(_scratch_exit_stack.reset, token)
        yield


def register_scratch_cleanup(callback: Callable[[], object]) -> None:
    """Register ``callback`` to run when the enclosing ``scratch_scope``, if any, is cleaned up."""
    if exit_stack := _scratch_exit_stack.get():
        exit_stack.callback(callback)


def _create_temp_folder(
    spark: SparkSession, label: str, exit_stack: ExitStack | None = None
) -> str:
    base_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        base_dir = tempfile.gettempdir()
    return Folder(spark, base_dir).make_temporary(
        f"roomcast-{label}-{uuid.uuid4().hex}", exit_stack
    )


def ship_library(spark: SparkSession) -> None:
    """Distribute this package so Python workers can import it even where it is not installed."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _ship_library_lock:
        is_shipped = any(file.endswith(LIBRARY_ARCHIVE) for file in sc.listFiles)
        # If the package was imported from an archive, spark-submit has already distributed it.
        if package_dir.is_dir() and not is_shipped:
            folder = Folder(spark, _create_temp_folder(spark, "library"))
            folder.write_bytes(LIBRARY_ARCHIVE, _zip_package(package_dir))
            sc.addPyFile(f"{folder.uri}/{LIBRARY_ARCHIVE}")


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source_file in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                str(source_file.relative_to(package_dir.parent)),
                source_file.read_bytes(),
            )
    return buffer.getvalue()
