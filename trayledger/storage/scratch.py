"""Working folders under ``spark.checkpoint.dir``, which outlive the loss of any executor."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, partial
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from trayledger.storage.files import Folder, TemporaryFolder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


@cache
def _get_local_root() -> str:
    return f"file://{tempfile.mkdtemp(prefix='trayledger-')}"


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return _get_local_root()


def create_shared_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty shared directory for a job's output and return its path."""
    path = f"{get_shared_root(spark)}/{prefix}-{uuid4().hex}"
    Folder(spark, path).create()
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a shared Parquet table that lasts until the application exits.

    This truncates the lineage like a checkpoint. Unlike a checkpoint, the result has size
    statistics for join planning and supports column pruning.
    """
    spark = rows.sparkSession
    folder = TemporaryFolder(spark, get_shared_root(spark))
    if cleanup := _cleanup_stack.get():
        cleanup.callback(folder.remove)
    path = f"{folder.path}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Like `materialize`, but also return an aggregate metric observed during the write."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get["measure"]


@contextmanager
def short_lived_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the tables that this thread materialized inside the block.

    Yields a variant of `materialize` that is exempt from this cleanup, for the block's result.
    """
    outer_context = copy_context()
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup))
        yield partial(outer_context.run, materialize)
