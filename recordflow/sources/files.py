"""Per-file operations for Spark tasks, using Arrow file systems (local, HDFS, S3, GCS and Azure).

Spark's writers generate their own file names, and its readers skip empty files and names that start with an
underscore or a dot. Feeds need to control output names and read every file, hence these helpers. Each is idempotent,
so task retries are safe.
"""

import hashlib
import re
import shutil
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from datetime import datetime
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from recordflow.functions.times import to_naive_utc

COPY_BUFFER_BYTES = 1 << 20
FILE_STATS_SCHEMA = "line_count bigint, byte_count bigint, content_sha256 string"

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_filesystem_cache: dict[str, tuple[fs.FileSystem, str]] = {}


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path (not percent-encoded) to an Arrow file system and the path within it."""
    remote_match = re.fullmatch(r"(?!file:)(\w+)://([^/]*)(.*)", path, re.DOTALL)
    if remote_match is None:
        return fs.LocalFileSystem(), re.sub("^file:(//)?", "", path)
    base_uri = (
        f"{_ARROW_SCHEMES.get(remote_match[1], remote_match[1])}://{remote_match[2]}/"
    )
    if base_uri not in _filesystem_cache:
        _filesystem_cache[base_uri] = fs.FileSystem.from_uri(base_uri)
    filesystem, root = _filesystem_cache[base_uri]
    return filesystem, root.rstrip("/") + remote_match[3]


def make_folder(path: str) -> None:
    """Create a folder and its parents if they don't exist."""
    filesystem, fs_path = resolve_filesystem(path)
    filesystem.create_dir(fs_path)


def list_files(folder: str) -> list[fs.FileInfo]:
    """List the files in a folder non-recursively. Return an empty list if the folder doesn't exist."""
    filesystem, fs_path = resolve_filesystem(folder)
    return [
        info
        for info in filesystem.get_file_info(
            fs.FileSelector(fs_path, allow_not_found=True)
        )
        if info.is_file
    ]


def get_file_size(path: str) -> int | None:
    """Return the file size in bytes, or None if the file doesn't exist."""
    filesystem, fs_path = resolve_filesystem(path)
    return filesystem.get_file_info(fs_path).size


def modified_at(path: str) -> datetime | None:
    """Return the modification time as a naive UTC datetime, or None if the file doesn't exist."""
    filesystem, fs_path = resolve_filesystem(path)
    mtime = filesystem.get_file_info(fs_path).mtime
    return mtime and to_naive_utc(mtime)


def open_file(path: str, compression: str | None = None) -> pa.NativeFile:
    """Open a file for reading. The stream is seekable unless ``compression`` is set."""
    filesystem, fs_path = resolve_filesystem(path)
    return (
        filesystem.open_input_stream(fs_path, compression)
        if compression
        else filesystem.open_input_file(fs_path)
    )


def create_file(path: str) -> pa.NativeFile:
    """Open a new file for writing, creating its parent folder if needed."""
    make_folder(path.rpartition("/")[0])
    filesystem, fs_path = resolve_filesystem(path)
    return filesystem.open_output_stream(fs_path, compression=None)


@contextmanager
def whole_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically by writing to a temporary file and renaming it on success."""
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft"
    filesystem, temp_fs_path = resolve_filesystem(temp_path)
    try:
        with create_file(temp_path) as output:
            yield output
        filesystem.move(temp_fs_path, resolve_filesystem(path)[1])
    except BaseException:
        with suppress(OSError):
            filesystem.delete_file(temp_fs_path)
        raise


def write_file(path: str, contents: bytes) -> None:
    """Write a small file atomically."""
    with whole_file(path) as output:
        output.write(contents)


def copy_file(source: str, target: str) -> None:
    """Copy a file in constant memory."""
    with open_file(source) as stream, whole_file(target) as output:
        shutil.copyfileobj(stream, output, COPY_BUFFER_BYTES)


def move_file(source: str, target: str) -> None:
    """Move a file within its file system. This is a no-op if the file has already been moved."""
    make_folder(target.rpartition("/")[0])
    filesystem, fs_path = resolve_filesystem(source)
    try:
        filesystem.move(fs_path, resolve_filesystem(target)[1])
    except OSError as error:
        if get_file_size(source) is not None:
            raise
        if get_file_size(target) is None:
            raise FileNotFoundError(source) from error


def compute_file_stats(path: str, compression: str | None = None) -> dict[str, Any]:
    """Compute a file's line count, byte count and SHA-256 checksum (``FILE_STATS_SCHEMA``) in constant memory."""
    line_count = 0
    byte_count = 0
    digest = hashlib.sha256()
    with open_file(path, compression) as stream:
        while block := stream.read(COPY_BUFFER_BYTES):
            line_count += block.count(b"\n")
            byte_count += len(block)
            digest.update(block)
    return {
        "line_count": line_count,
        "byte_count": byte_count,
        "content_sha256": digest.hexdigest(),
    }


def repartition_files(files: DataFrame, *key: str) -> DataFrame:
    """Repartition rows that are expensive to process to balance the load across the cluster.

    Uses hash partitioning on ``key`` rather than round-robin, so a row lands in the same partition on a stage retry,
    even if its other columns have changed.
    """
    return files.repartition(files.sparkSession.sparkContext.defaultParallelism, *key)


def map_files(
    files: DataFrame,
    key: str | list[str],
    func: Callable[[dict], dict | None],
    result_ddl: str = "",
) -> DataFrame:
    """Repartition by ``key``, apply ``func`` to each row and append its results as the columns in ``result_ddl``.

    The transformation is lazy and is recomputed on every action, so write or ``run`` the result only once.
    """
    result_schema = StructType.fromDDL(result_ddl) if result_ddl else StructType()
    arrow_schema = to_arrow_schema(result_schema)
    output_schema = StructType([*files.schema, *result_schema])

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = pa.RecordBatch.from_pylist(
                [func(row) or {} for row in batch.to_pylist()], arrow_schema
            )
            yield pa.RecordBatch.from_arrays(
                batch.columns + results.columns, output_schema.names
            )

    return repartition_files(
        files, *([key] if isinstance(key, str) else key)
    ).mapInArrow(map_partition, output_schema)


def run(df: DataFrame) -> None:
    """Evaluate ``df`` for its side effects by writing to the ``noop`` sink."""
    df.write.format("noop").mode("append").save()
