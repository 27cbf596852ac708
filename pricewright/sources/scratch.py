"""Intermediate tables in the cluster's shared checkpoint folder.

A result used by several downstream steps is materialized once as Parquet. Unlike cached blocks, such a table
survives executor loss, supports column pruning, and gives the planner accurate size statistics, so Spark
broadcasts it only when it is small and can otherwise apply skew join optimization.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from pricewright.sources.filesystem import OwnedFolder, escape_glob

_scope: ContextVar[list[OwnedFolder] | None] = ContextVar("scratch_scope", default=None)

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per session with shuffle cleanup enabled: the active write count, and the setting to restore when it reaches zero.
_shuffle_cleanup_state: dict[SparkSession, tuple[int, str | None]] = {}
_shuffle_cleanup_lock = threading.Lock()


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    root = OwnedFolder(
        spark, f"file:{tempfile.gettempdir()}/pricewright-{uuid.uuid4().hex}"
    )
    sc.setCheckpointDir(root.uri)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared folder scoped to the enclosing ``scratch_scope``, or otherwise to the application."""
    return _create_owned_folder(spark, label).uri


def _create_owned_folder(spark: SparkSession, label: str) -> OwnedFolder:
    folder = OwnedFolder(
        spark, f"{shared_root(spark)}/pricewright-{label}-{uuid.uuid4().hex}"
    )
    scoped_folders = _scope.get()
    if scoped_folders is not None:
        scoped_folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block on exit. Save any results needed later before exiting."""
    scoped_folders: list[OwnedFolder] = []
    token = _scope.set(scoped_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scoped_folders:
            folder.remove()


def stage(
    rows: DataFrame, label: str, options: Mapping[str, int] | None = None
) -> DataFrame:
    """Materialize ``rows`` and read them back, truncating lineage. ``options`` are passed to the Parquet writer."""
    return _write_and_read_back(
        rows, create_scratch_folder(rows.sparkSession, label), options
    )


def stage_result(
    spark: SparkSession, label: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the result of ``compute`` and delete any intermediate tables it staged."""
    folder = create_scratch_folder(spark, label)
    with scratch_scope():
        return _write_and_read_back(compute(), folder)


class RollingStage:
    """Stages the result of each loop iteration, deleting the previous one once the new one is written."""

    def __init__(self, label: str):
        self._label, self._folder = label, None

    def advance(self, rows: DataFrame) -> DataFrame:
        previous_folder, self._folder = self._folder, _create_owned_folder(
            rows.sparkSession, self._label
        )
        staged = _write_and_read_back(rows, self._folder.uri)
        if previous_folder:
            previous_folder.remove()
        return staged


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily have Spark delete a query's shuffle files when it finishes. Safe to enter from multiple threads.

    Without this, each step's shuffle files stay on the executors until its plan is garbage collected.
    """
    with _shuffle_cleanup_lock:
        ref_count, original = _shuffle_cleanup_state.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None),
        )
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        _shuffle_cleanup_state[spark] = ref_count + 1, original
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            ref_count, original = _shuffle_cleanup_state.pop(spark)
            if ref_count > 1:
                _shuffle_cleanup_state[spark] = ref_count - 1, original
            elif original is None:
                spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_SETTING, original)


def _write_and_read_back(
    rows: DataFrame, folder: str, options: Mapping[str, int] | None = None
) -> DataFrame:
    with _shuffle_cleanup_enabled(rows.sparkSession):
        rows.write.mode("append").options(**(options or {})).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(folder))
