"""Vectorized text processing on executors, in blocks of a few megabytes and without a Python loop over words.

Task memory depends on the block size, or on the longest text if that is larger, rather than on the partition size.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from recordflow.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    segment_positions,
    run_length_encode,
    mix64,
)

BLOCK_BYTES = 2 << 20

# Each text is padded with line feeds so that words and rolling hashes never cross text boundaries.
PADDING_BYTES = 64

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Spans(NamedTuple):
    """Byte ranges within a block, and the number of ranges per text."""

    starts: np.ndarray
    ends: np.ndarray
    sizes: np.ndarray


class TextBlock:
    """Texts packed into one UTF-8 byte array, ``data``, with each text's offsets in ``starts`` and ``ends``."""

    def __init__(self, texts: pa.Array):
        self.texts: list[bytes] = (
            texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        )
        self.data = np.frombuffer(
            (b"\n" * PADDING_BYTES).join([b"", *self.texts, b""]), np.uint8
        )
        lengths = np.array([len(text) for text in self.texts], np.int64)
        self.ends = np.cumsum(lengths + PADDING_BYTES)
        self.starts = self.ends - lengths

    def __len__(self) -> int:
        return len(self.texts)

    @cached_property
    def folded(self) -> np.ndarray:
        """``data`` with ASCII letters lowercased."""
        return self.data + (self.data - ord("A") < 26).view(np.uint8) * np.uint8(32)

    @cached_property
    def words(self) -> Spans:
        """The word spans, delimited by ASCII whitespace."""
        return self.spans(
            (self.data != ord(" ")) & (self.data - ord("\t") > ord("\r") - ord("\t"))
        )

    @cached_property
    def word_hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, ignoring ASCII case."""
        return span_hashes(self.folded, self.words.starts, self.words.ends)

    def spans(self, mask: np.ndarray) -> Spans:
        """Return the contiguous byte ranges where ``mask`` is true. It must be false for line feeds."""
        starts, ends = (
            (np.flatnonzero(mask[1:] != mask[:-1]) + 1).reshape(-1, 2).T.copy()
        )
        return Spans(
            starts, ends, np.diff(np.searchsorted(starts, self.ends), prepend=0)
        )


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range in a block's ``data``, reading eight bytes at a time."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    num_reads = (ends - starts + 7) >> 3
    positions = np.repeat(starts, num_reads) + (segment_positions(num_reads) << 3)
    remaining = np.repeat(ends, num_reads) - positions
    terms = mix64(
        (uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
        + remaining.view(np.uint64) * GOLDEN_RATIO_64
    )
    return np.diff(
        np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])[
            sizes_to_offsets(num_reads)
        ]
    )


def ngram_hashes(tokens: np.ndarray, positions: np.ndarray, order: int) -> np.ndarray:
    """Hash the n-gram of ``order`` tokens ending at each token, using fewer at the first ``positions`` of a text."""
    keys = tokens
    for lag in range(1, order):
        keys = keys * GOLDEN_RATIO_64 + np.roll(tokens, lag) * (positions >= lag)
    return mix64(keys)


def arrow_layout(schema: str) -> pa.Schema:
    """Convert a Spark DDL ``schema`` to the Arrow schema for a task's output."""
    return to_arrow_schema(StructType.fromDDL(schema))


def split_into_blocks(texts: pa.Array | pa.ChunkedArray) -> list[slice]:
    """Return slices that split ``texts`` into blocks of about ``BLOCK_BYTES``."""
    starts = sizes_to_offsets(
        pc.binary_length(texts).fill_null(0).to_numpy() + PADDING_BYTES
    )[:-1]
    return [
        slice(start, end)
        for start, end in pairwise(run_length_encode(starts // BLOCK_BYTES)[1].tolist())
    ]


def map_texts(
    text: Column, block_fn: Callable[[TextBlock], Sequence], schema: str
) -> Column:
    """Map each ``text`` to a struct of ``schema``. ``block_fn`` takes a block and returns one array per field."""
    arrow_schema = arrow_layout(schema)

    def apply(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(block_fn(TextBlock(texts[rows])), schema=arrow_schema)
            for rows in split_into_blocks(texts)
        ]
        return pa.chunked_array(
            [batch.to_struct_array() for batch in batches], pa.struct(arrow_schema)
        ).combine_chunks()

    return F.arrow_udf(apply, StructType.fromDDL(schema))(text)


def map_blocks(
    docs: DataFrame,
    block_fn: Callable[[pa.RecordBatch, TextBlock], Sequence],
    schema: str,
) -> DataFrame:
    """Map each block of ``docs`` to any number of rows. ``block_fn`` takes its rows and texts, and returns columns."""
    arrow_schema = arrow_layout(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in split_into_blocks(batch["text"]):
                yield pa.record_batch(
                    block_fn(batch[rows], TextBlock(batch["text"][rows])),
                    schema=arrow_schema,
                )

    return docs.mapInArrow(apply, schema)
