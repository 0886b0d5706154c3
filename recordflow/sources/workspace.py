"""Working folders and intermediate tables, kept in the shared folder that ``spark.checkpoint.dir`` names.

Nothing is held only in an executor's memory or on its disk, so losing an executor costs only its running tasks.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from recordflow.config import ConfigError
from recordflow.session import spark_settings
from recordflow.sources.hadoop import HadoopPath

_scope_folders: ContextVar[list[str] | None] = ContextVar("scope_folders", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ConfigError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="recordflow-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory, including the URI scheme so that tasks can open it too."""
    return HadoopPath(
        spark, f"{get_checkpoint_folder(spark)}/recordflow/{prefix}-{uuid.uuid4().hex}"
    ).qualified()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path for intermediate data. The enclosing ``scratch_scope``, if any, deletes it on exit."""
    path = new_folder_path(spark, "scratch")
    if (scratch_paths := _scope_folders.get()) is not None:
        scratch_paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch directories on exit. Results must be written elsewhere before the block ends."""
    scratch_paths: list[str] = []
    token = _scope_folders.set(scratch_paths)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for path in scratch_paths:
            HadoopPath(spark, path).remove()


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path``, which must not exist yet, and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once. The result has no lineage, a known size, and the same values on every read.

    Its shuffle files are no longer needed, so they are cleaned up immediately instead of at garbage collection.
    """
    with spark_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return write_parquet(df, new_scratch_path(df.sparkSession))
