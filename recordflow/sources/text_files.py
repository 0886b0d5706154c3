"""Read text files of any size or name in place, adding line numbers and preserving each line's exact bytes.

Spark's text source is unsuitable for feeds: it skips empty files and some file names, strips byte order marks, and
provides no line numbers. This module treats only LF and CRLF as line terminators.

Files are read in chunks, indexed by the ``stretch`` column. Each holds the lines that start within a fixed byte range.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordflow.functions.text import WHITESPACE
from recordflow.sources.files import (
    COPY_BUFFER_BYTES,
    map_files,
    open_file,
    repartition_files,
)

STRETCH_BYTES = 4 << 20

_LINE_TYPE = "struct<line_no bigint, line_text binary>"
_SUMMARY_SCHEMA = f"line_count bigint, filled_count bigint, opening array<{_LINE_TYPE}>, closing {_LINE_TYPE}, digest string"


def with_byte_counts(files: DataFrame) -> DataFrame:
    """Add or replace the ``byte_count`` of the file at each ``path``."""

    def get_file_size(file: dict) -> dict:
        with open_file(file["path"]) as handle:
            return {"byte_count": handle.size()}

    return map_files(
        files.drop("byte_count"), "file_id", get_file_size, "byte_count bigint"
    )


def split_into_chunks(files: DataFrame) -> DataFrame:
    """Scan files with a ``file_id``, ``path`` and ``byte_count`` once, and return one row per chunk (``stretch``).

    Every file has a chunk 0. Besides the columns that ``read_non_blank_lines`` needs, each row gets file-level
    metadata: the non-blank line count as ``file_size``, the first, second and last non-blank lines as ``header``,
    ``names`` and ``trailer``, and a ``content_digest`` of all the file's bytes.
    """
    chunk_size = STRETCH_BYTES
    offsets = F.sequence(
        F.lit(0), F.greatest(F.col("byte_count") - 1, F.lit(0)), F.lit(chunk_size)
    )
    chunks = files.select(
        "*",
        F.lit(chunk_size).alias("length"),
        F.posexplode(offsets).alias("stretch", "offset"),
    )
    file_window = Window.partitionBy("file_id")
    lines_before, non_blank_before = (
        F.sum(name).over(file_window.orderBy("stretch")) - F.col(name)
        for name in ("line_count", "filled_count")
    )

    def get_last_in_file(line: Column) -> Column:
        line_no = line.line_no + F.col("lines_before")
        text = F.make_valid_utf8(line.line_text.cast("string"))
        numbered_line = F.struct(line_no.alias("line_no"), text.alias("line_text"))
        return F.max(F.when(line.isNotNull(), numbered_line)).over(file_window)

    digests = F.sort_array(
        F.collect_list(F.struct("stretch", "digest")).over(file_window)
    )["digest"]
    header_lines_before = F.least("filled_before", F.lit(2)).cast("int")
    file_metadata = {
        "file_size": F.sum("filled_count").over(file_window),
        "header": get_last_in_file(F.get("opening", 0 - header_lines_before)),
        "names": get_last_in_file(F.get("opening", 1 - header_lines_before)),
        "trailer": get_last_in_file(F.col("closing")),
        "content_digest": F.sha2(F.array_join(digests, ""), 256),
    }
    return (
        map_files(chunks, ["file_id", "stretch"], _summarize_chunk, _SUMMARY_SCHEMA)
        .withColumns({"lines_before": lines_before, "filled_before": non_blank_before})
        .withColumns(file_metadata)
        .drop(*StructType.fromDDL(_SUMMARY_SCHEMA).names)
    )


def read_non_blank_lines(chunks: DataFrame, *extra_columns: str) -> DataFrame:
    """Read non-blank lines as ``line_text``, with a 1-based ``line_no`` and ``place`` (position among non-blank lines).

    Rows also include ``file_id``, ``stretch`` and ``extra_columns``. All lines of a chunk are in the same partition.
    """
    passthrough = chunks.select("file_id", "stretch", *extra_columns).schema
    schema = StructType(
        [
            *passthrough,
            *StructType.fromDDL("line_no bigint, place bigint, line_text binary"),
        ]
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, chunk in enumerate(batch.to_pylist()):
                _, lines, non_blank = _read_chunk(chunk)
                numbers = (
                    chunk["lines_before"] + non_blank + 1,
                    chunk["filled_before"] + np.arange(len(non_blank)) + 1,
                )
                repeated = (
                    pa.repeat(batch[name][index], len(non_blank))
                    for name in passthrough.names
                )
                yield pa.record_batch(
                    [*repeated, *numbers, lines.take(non_blank)], schema.names
                )

    input_df = chunks.select(
        *passthrough.names, "path", "offset", "length", "lines_before", "filled_before"
    )
    lines = repartition_files(input_df, "file_id", "stretch").mapInArrow(
        read_partition, schema
    )
    return lines.withColumn("line_text", F.col("line_text").cast("string"))


def read_lines(files: DataFrame, *extra_columns: str) -> DataFrame:
    """Split files that have a ``file_id`` and a ``path`` into chunks, and read them with ``read_non_blank_lines``."""
    return read_non_blank_lines(
        split_into_chunks(with_byte_counts(files.select("file_id", "path"))),
        *extra_columns,
    )


def _read_chunk(stretch: dict) -> tuple[bytes, pa.Array, np.ndarray]:
    """Return a chunk's raw bytes, its lines, and the indexes of its non-blank lines."""
    start = stretch["offset"]
    with open_file(stretch["path"]) as file:
        file.seek(max(start - 1, 0))
        data = file.read(min(start + stretch["length"], file.size()) - file.tell())
        parts = [data.partition(b"\n")[2] if start else data]
        while parts[-1] and not parts[-1].endswith(b"\n"):
            parts.append(b"".join(file.read(COPY_BUFFER_BYTES).partition(b"\n")[:2]))
    data = b"".join(parts)
    text = pa.array(
        [data.replace(b"\r\n", b"\n").removesuffix(b"\n")] if data else [], pa.binary()
    )
    lines = pc.split_pattern(text, "\n").flatten()
    return (
        data,
        lines,
        np.flatnonzero(pc.match_substring_regex(lines, f"[^{WHITESPACE}]")),
    )


def _summarize_chunk(stretch: dict) -> dict:
    data, lines, non_blank = _read_chunk(stretch)

    def get_line(index: int) -> dict:
        return {"line_no": index + 1, "line_text": lines[index].as_py()}

    return {
        "line_count": len(lines),
        "filled_count": len(non_blank),
        "opening": [get_line(index) for index in non_blank[:2]],
        "closing": get_line(non_blank[-1]) if len(non_blank) else None,
        "digest": hashlib.sha256(data).hexdigest(),
    }
