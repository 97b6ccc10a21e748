"""Spark session setup and shared scratch storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from pathlib import Path
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from orderloom.sources.filesystem import WITHOUT_SUCCESS_FILE, FileSystem

T = TypeVar("T")

# These settings do not affect results. They split skewed joins and avoid repeating code
# compilation and call-site capture in every micro-batch.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scratch_cleanup: ContextVar[ExitStack | None] = ContextVar(
    "scratch_cleanup", default=None
)
_scratch_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(app_name: str = "orderloom") -> SparkSession:
    """Return a session with ``SESSION_SETTINGS``. Master and sizing come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``, which every executor can reach."""
    return f"{_get_checkpoint_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back to truncate their lineage.

    The result survives executor loss. The optimizer sees only its compressed size, so use
    ``hint_shuffle_if_large`` when joining a large result. The files are deleted when the enclosing
    ``scratch_scope`` exits, or at application exit if there is no scope.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "scratch")
    rows.write.options(**WITHOUT_SUCCESS_FILE).parquet(path)
    fs = FileSystem(spark, path)
    cleanup = _scratch_cleanup.get()
    if cleanup:
        cleanup.callback(fs.remove, path)
    else:
        fs.remove_at_exit(path)
    materialized = spark.read.schema(rows.schema).parquet(path)
    _scratch_folders[materialized] = path
    return materialized


def discard(materialized: DataFrame) -> None:
    """Delete a ``materialize`` result early. Call only when no remaining action depends on it."""
    path = _scratch_folders.pop(materialized)
    FileSystem(materialized.sparkSession, path).remove(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete data materialized in the block on exit, so long-running jobs don't accumulate it."""
    with ExitStack() as cleanup:
        cleanup.callback(_scratch_cleanup.reset, _scratch_cleanup.set(cleanup))
        yield


@contextmanager
def stored(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` in shared storage for the duration of the block."""
    with scratch_scope():
        yield materialize(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently. Wait for all, then raise the first failure."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = Path(tempfile.mkdtemp(prefix="orderloom-")).as_uri()
    FileSystem(spark, temp_dir).remove_at_exit(temp_dir)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()
