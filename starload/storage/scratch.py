"""Scratch space in the cluster's shared folder, which survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starload.session import is_local
from starload.storage.files import NewFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_open_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="starload-"))
    return context.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder that is deleted when the application exits."""
    folder = _new_folder(spark, label)
    folder.remove_at_exit()
    return folder.path


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Eagerly write `rows` to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage and allows column pruning on later reads. The table is deleted when
    the enclosing `scratch_scope` exits or, without one, when the application exits.
    """
    spark = rows.sparkSession
    folder = _new_folder(spark, label)
    if scope := _open_scope.get():
        scope.callback(folder.remove)
    else:
        folder.remove_at_exit()
    path = f"{folder.path}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables materialized inside a block or decorated function when it exits."""
    with ExitStack() as scope:
        scope.callback(_open_scope.reset, _open_scope.set(scope))
        yield


def _new_folder(spark: SparkSession, label: str) -> NewFolder:
    return NewFolder(spark, shared_folder(spark), f"starload-{label}")
