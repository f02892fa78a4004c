"""Scratch storage shared by all executors, and helpers for jobs with multiple actions.

Intermediate results are written under ``spark.checkpoint.dir`` so that they survive executor
loss.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from cohortflow.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8

Result = TypeVar("Result")
_checkpoint_dir_lock = threading.Lock()
_active_scope: ContextVar["ScratchScope | None"] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, creating a temporary one in local mode if none is set."""
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        if not folder:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder all executors can reach"
                )
            temp_dir = f"file:{tempfile.gettempdir()}/cohortflow-{uuid.uuid4().hex}"
            files.make_temporary_folder(spark, temp_dir)
            sc.setCheckpointDir(temp_dir)
            folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def get_run_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def _get_input_folders(rows: DataFrame) -> set[str]:
    return {name for path in rows.inputFiles() for name in path.split("/")[:-1]}


class ScratchScope:
    """Context manager that deletes the scratch folders created inside it on exit."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folders: list[str] = []
        self._kept: set[str] = set()

    def keep(self, df: DataFrame) -> DataFrame:
        """Retain the tables that ``df`` scans. Ownership passes to the enclosing scope, if any."""
        self._kept |= _get_input_folders(df)
        return df

    def free_all_but(self, *required_dfs: DataFrame) -> None:
        """Immediately delete the folders that are neither kept nor scanned by ``required_dfs``."""
        retained_names = self._kept.union(*map(_get_input_folders, required_dfs))
        for folder in list(self.folders):
            if folder.rpartition("/")[2] not in retained_names:
                self.folders.remove(folder)
                files.remove_owned_folder(self.spark, folder)

    def __enter__(self) -> "ScratchScope":
        self._token = _active_scope.set(self)
        return self

    def __exit__(self, *_) -> None:
        _active_scope.reset(self._token)
        self.free_all_but()
        for folder in self.folders:
            _register_in_scope(folder)


def _register_in_scope(folder: str) -> None:
    if scope := _active_scope.get():
        scope.folders.append(folder)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder with the lifetime of the active scope, or of the application if none."""
    folder = get_run_folder(spark, "scratch")
    files.make_temporary_folder(spark, folder)
    _register_in_scope(folder)
    return folder


def frees_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to delete its scratch tables on exit, except those that its result scans."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with ScratchScope(spark) as scratch:
            return scratch.keep(job(spark, *args, **kwargs))

    return wrapper


def materialize(
    rows: DataFrame, *, by: Sequence[str] = (), reader: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and return a DataFrame that reads it back.

    Unlike a cache, the table uses no executor memory, survives executor loss, and gives the
    optimizer accurate size statistics. It is partitioned on the ``by`` columns to allow partition
    pruning. The result is bound to the ``reader`` session, which defaults to that of ``rows``.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark)
    rows.write.mode("append").partitionBy(*by).parquet(folder)
    return (reader or spark).read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` only within a ``with`` block, so long-running streams don't leak cache."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently to improve cluster utilization."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
