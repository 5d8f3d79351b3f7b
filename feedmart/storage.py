"""File system helpers for shared storage, and scratch space for intermediate results.

Scratch space is located under `spark.checkpoint.dir`, so its data survives executor loss.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from feedmart.session import is_single_machine

_scope_folders: ContextVar[list[str] | None] = ContextVar("scope_folders", default=None)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with scheme and authority, as Spark reports it for input files."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def supports_unicode_paths(spark: SparkSession, path: str) -> bool:
    """Return whether Spark can open non-ASCII file names under `path`. Local disks require a UTF-8 locale."""
    is_local = qualify_path(spark, path).startswith("file:")
    return not is_local or spark._jvm.System.getProperty("sun.jnu.encoding") == "UTF-8"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in a small directory (e.g. one entry per day). Return an empty list if it is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def make_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def make_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists. The file appears atomically on any file system."""
    make_file(spark, path, b"")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single machine may fall back on a local one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not is_single_machine(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="feedmart-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return _add_to_scope(
        f"{get_shared_folder(spark).rstrip('/')}/feedmart-{purpose}-{uuid.uuid4().hex}"
    )


def _add_to_scope(folder: str) -> str:
    if (folders := _scope_folders.get()) is not None:
        folders.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created in this context on exit, invalidating DataFrames that read them."""
    folders: list[str] = []
    token = _scope_folders.set(folders)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for folder in folders:
            fs, hadoop_path = _resolve_hadoop_path(spark, folder)
            fs.delete(hadoop_path, True)


def scratch_table(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a temporary Parquet table, which provides column pruning and size statistics."""
    folder = new_scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a checkpoint, which is cheaper to write than a table."""
    get_shared_folder(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    # PySpark does not expose the checkpoint path, but the scratch scope needs it for cleanup.
    _add_to_scope(checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get())
    return checkpointed_df


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and compute aggregate metrics over all rows in the same pass."""
    observation = Observation()
    checkpointed_df = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return checkpointed_df, observation.get
