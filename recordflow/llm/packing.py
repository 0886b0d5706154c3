"""Pack documents into training sequences using first-fit decreasing, independently within random groups.

A single shuffle hash-partitions the texts into groups whose target size is independent of the corpus size. Each task
tokenizes a group, splits its documents into pieces that fit in a sequence, and packs the pieces longest first.
"""

import math
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.arrays import (
    sizes_to_offsets,
    segment_ids,
    segment_positions,
    to_blobs,
)
from recordflow.llm.blocks import arrow_layout
from recordflow.llm.frames import corpus_size, require
from recordflow.llm.tokens import TOKEN_ID_DTYPE, TokenEncoder

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

# Per-row overhead added when sizing groups, so that a group of empty texts is also bounded.
_ROW_BYTES = 64


class CapacityTree:
    """A tournament tree over bins, where each node stores the maximum remaining capacity in its subtree."""

    def __init__(self, num_bins: int, capacity: int):
        self._capacity = capacity
        self._leaves = 1 << max(num_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._leaves)

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the first bin that fits it, in logarithmic time. Return the bin ID and the item's offset."""
        remaining, node = self._room, 1
        while node < self._leaves:
            node = 2 * node + (remaining[2 * node] < length)
        placement = node - self._leaves, self._capacity - remaining[node]
        remaining[node] -= length
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return placement


def first_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin ID and offset of each item. Items of equal length are placed in input order."""
    tree = CapacityTree(len(lengths), capacity)
    order = np.argsort(-lengths, kind="stable")
    bin_ids, offsets = np.empty((2, len(lengths)), np.int64)
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        bin_ids[item], offsets[item] = tree.place(length)
    return bin_ids, offsets


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    capacity: int = 2048,
    group_bytes: int = 4 << 20,
    seed: int = 0,
) -> DataFrame:
    """Tokenize documents, append ``eos_id`` to each, and pack them into sequences of at most ``capacity`` tokens.

    Each output row is a piece of ``doc_id``: ``length`` of its ``doc_tokens`` tokens, beginning at ``start`` and placed
    at ``offset`` in ``sequence_id``. ``ids`` holds the token IDs as little-endian 32-bit integers. Only documents longer
    than a sequence are split. Sequence IDs are unique but not consecutive. Only the driver reads ``tokenizer_file``.

    Null or empty text encodes to just ``eos_id``. Rows with a null or duplicate ``doc_id`` are all packed. Ties are
    broken by ID and text, so the result is independent of partitioning. Other columns are ignored, and empty input
    gives an empty result.
    """
    require(
        capacity >= 1 and group_bytes >= 1,
        "The capacity and the group size must be positive",
    )
    num_docs, total_bytes = corpus_size(docs)
    num_groups = max(math.ceil((total_bytes + num_docs * _ROW_BYTES) / group_bytes), 1)
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )
    arrow_schema = arrow_layout(PIECE_SCHEMA)

    def pack_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = TokenEncoder(
                tokenizer_bc.value["definition"]
            )
        group = group.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        token_ids, doc_offsets = tokenizer_bc.value["encoder"].encode(
            group["text"].combine_chunks()
        )
        token_ids = np.insert(token_ids, doc_offsets[1:], eos_id)
        doc_lengths = np.diff(doc_offsets) + 1
        piece_counts = -(-doc_lengths // capacity)
        doc_indices = segment_ids(piece_counts)
        starts = segment_positions(piece_counts) * capacity
        lengths = np.minimum(doc_lengths[doc_indices] - starts, capacity)
        bin_ids, bin_offsets = first_fit_decreasing(lengths, capacity)
        sequence_ids = bin_ids * num_groups + key[0].as_py()
        blobs = to_blobs(token_ids, sizes_to_offsets(lengths))
        columns = [
            group["doc_id"].take(doc_indices),
            starts,
            lengths,
            doc_lengths[doc_indices],
            sequence_ids,
            bin_offsets,
            blobs,
        ]
        return pa.table(columns, schema=arrow_schema)

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    texts_with_group = texts.withColumn(
        "group", F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(num_groups))
    )
    return texts_with_group.groupBy("group").applyInArrow(pack_group, PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id``: ``ids`` padded to ``capacity``, unpadded ``length`` and piece ``offsets``."""
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        concatenated,
        capacity * TOKEN_ID_DTYPE.itemsize,
        F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        padded.alias("ids"),
        "length",
        F.col("pieces.offset").alias("offsets"),
    )
