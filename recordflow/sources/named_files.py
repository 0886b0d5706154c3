"""Write and compress files of any size with explicit file names, which Spark's writers don't support.

Tasks build file *parts* in parallel, each writing to its own *spool file* in a shared scratch folder. Only the final
concatenation of a file's parts runs in a single task, which copies bytes in constant memory.

Each task attempt has its own spool file, and Spark only passes on the output of successful attempts, so failed or
retried tasks can't corrupt a file.
"""

import gzip
import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from recordflow.sources.files import (
    create_file,
    open_file,
    run,
    repartition_files,
    whole_file,
)
from recordflow.sources.workspace import new_scratch_path, scratch_scope, write_parquet

GZIP_PIECE_BYTES = 1 << 24

_GZIP_LEVEL = 6
_FILES_PER_BATCH = 1000

# Splits a partition's record batches into file parts, yielding (metadata, contents) for each.
_BatchSplitter = Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[dict, bytes]]]


def write_lines(
    lines: DataFrame, targets: DataFrame, skip_shuffle: bool = False
) -> DataFrame:
    """Write a UTF-8 file to each target's ``path`` and return ``targets`` with a ``line_count`` column.

    Each file starts with the target's ``heading``, if not null, followed by the ``text`` of the ``lines`` that match
    on ``file_id`` and ``kind``. Lines are ordered by their integer ``position`` and terminated with a line feed.

    ``stretch`` identifies a chunk of a file that is processed by one task, and must be non-decreasing with
    ``position``. Set ``skip_shuffle`` if each chunk's lines are already in a single partition.
    """
    key = ["file_id", "kind"]
    part_key = [*key, "stretch"]

    def serialize_parts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[dict, bytes]]:
        for part in _split_batches_by_key(batches, part_key):
            metadata = {name: part[name][0].as_py() for name in (*key, "position")}
            yield {**metadata, "size": len(part)}, _join_lines(part["text"])

    # Spark optimizes this shuffle away if the lines are already partitioned by chunk.
    sorted_df = (
        lines if skip_shuffle else lines.repartition("file_id", "stretch")
    ).sortWithinPartitions(*key, "position")
    encoded_df = sorted_df.select(*part_key, "position", F.col("text").cast("binary"))
    result_path = new_scratch_path(lines.sparkSession)
    with scratch_scope(lines.sparkSession):
        written_df = _assemble_files(
            targets, _spool_parts(encoded_df, key, serialize_parts), key
        )
        return write_parquet(
            written_df.drop("heading").withColumnRenamed("size", "line_count"),
            result_path,
        )


def gzip_files(files: DataFrame) -> None:
    """Gzip each file at ``original`` (``byte_count`` bytes long) to ``path``, preserving its exact contents.

    Parts are compressed independently; concatenated gzip members decompress as a single file.
    """
    part_bytes = GZIP_PIECE_BYTES

    def compress_parts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[dict, bytes]]:
        for split in _rows(batches):
            with open_file(split["original"]) as source:
                contents = source.read_at(
                    min(part_bytes, source.size() - split["position"]),
                    split["position"],
                )
            yield {**split, "size": len(contents)}, gzip.compress(
                contents, _GZIP_LEVEL, mtime=0
            )

    offsets = F.sequence(
        F.lit(0), F.greatest(F.col("byte_count") - 1, F.lit(0)), F.lit(part_bytes)
    )
    splits = repartition_files(
        files.select("original", F.explode(offsets).alias("position")),
        "original",
        "position",
    )
    with scratch_scope(files.sparkSession):
        run(
            _assemble_files(
                files.select("original", "path"),
                _spool_parts(splits, ["original"], compress_parts),
                ["original"],
            )
        )


def _spool_parts(
    df: DataFrame, key: Sequence[str], splitter: _BatchSplitter
) -> DataFrame:
    """Split ``df`` into parts, spool them and return each part's ``key``, ``position``, ``size`` and location."""
    spool_folder = new_scratch_path(df.sparkSession)
    metadata_schema = StructType.fromDDL(
        "position bigint, size bigint, spool string, offset bigint, length bigint"
    )
    schema = StructType([*(df.schema[name] for name in key), *metadata_schema])
    arrow_schema = to_arrow_schema(schema)

    def spool_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spool_path = f"{spool_folder}/{uuid.uuid4().hex}"
        parts = []
        with create_file(spool_path) as output:
            for metadata, contents in splitter(batches):
                parts.append(
                    {
                        **metadata,
                        "spool": spool_path,
                        "offset": output.tell(),
                        "length": len(contents),
                    }
                )
                output.write(contents)
        yield pa.RecordBatch.from_pylist(parts, arrow_schema)

    return df.mapInArrow(spool_partition, schema)


def _assemble_files(
    targets: DataFrame, parts: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return ``targets`` with the total ``size`` of their parts. Evaluating a row writes its file as a side effect."""
    schema = StructType([*targets.schema, parts.schema["size"]])
    arrow_schema = to_arrow_schema(schema)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (
            _concatenate_parts(group)
            for _, group in groupby(_rows(batches), itemgetter(*key))
        )
        for written_files in batched(filter(None, files), _FILES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(written_files, arrow_schema)

    # Target rows have a null position, so they sort before their parts.
    combined_df = repartition_files(
        targets.unionByName(parts, allowMissingColumns=True), *key
    )
    return combined_df.sortWithinPartitions(*key, "position").mapInArrow(
        write_partition, schema
    )


def _concatenate_parts(rows: Iterator[dict]) -> dict | None:
    """Write a file from a target row followed by its part rows. Parts without a target are skipped."""
    target, total_size = next(rows), 0
    if target["spool"]:
        return None
    with whole_file(target["path"]) as output:
        output.write((target.get("heading") or "").encode())
        for part in rows:
            with open_file(part["spool"]) as spool_file:
                output.write(spool_file.read_at(part["length"], part["offset"]))
            total_size += part["size"]
    return {**target, "size": total_size}


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch], key: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Split sorted batches at key boundaries."""
    for batch in filter(len, batches):
        key_changed = np.any(
            [
                np.asarray(pc.not_equal(batch[name][1:], batch[name][:-1]))
                for name in key
            ],
            axis=0,
        )
        for start, end in pairwise(
            [0, *(np.flatnonzero(key_changed) + 1).tolist(), len(batch)]
        ):
            yield batch[start:end]


def _join_lines(lines: pa.Array) -> bytes:
    """Concatenate the lines, terminating each with a line feed."""
    list_array = pa.ListArray.from_arrays([0, len(lines)], lines)
    return pc.binary_join(list_array, pa.scalar(b"\n", lines.type))[0].as_py() + b"\n"
