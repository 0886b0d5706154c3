"""Build word shingle sets and count how many of each document's shingles also occur in other documents."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from recordflow.llm import arrays
from recordflow.llm.blocks import TextBlock, ngram_hashes, map_blocks
from recordflow.llm.frames import corpus_size, shard_count

# Bytes of input text per shard when counting shared shingles.
_SHARD_TEXT_BYTES = 8 << 20

# Partial aggregate per document: shingle set size, number of shared shingles and minimum shared shingle.
_OVERLAP_DTYPE = np.dtype(
    [(name, np.int64) for name in ("doc_id", "size", "shared", "anchor")]
)
_UNKNOWN_SENTINEL = np.iinfo(np.int64).max


def shingle_sets(block: TextBlock, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes and the number of hashes per text."""
    word_counts = block.words.sizes
    positions = arrays.segment_positions(word_counts)
    is_complete = positions >= np.repeat(
        np.minimum(word_counts, shingle_words) - 1, word_counts
    )
    shingles = ngram_hashes(block.word_hashes, positions, shingle_words)[is_complete]
    sizes = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    offsets = arrays.sizes_to_offsets(sizes)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_mask = arrays.run_start_mask(shingles)
    distinct_mask[offsets[:-1][sizes > 0]] = True
    return shingles[distinct_mask], arrays.reduce_segments(distinct_mask, offsets)


def find_overlap_candidates(
    texts: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Find each ``doc_id`` sharing at least ``min_percent`` of its shingles, with the lowest shared one as ``anchor``.

    Shingles are shuffled by hash, then overlap counts by document ID, both in packed rows. A shingle that repeats
    within a block is counted map-side and shuffled once without a document ID. Each shard deduplicates shingles one
    bounded batch at a time, so a hot key can't exhaust its memory. Shards compare 32-bit hashes; collisions can cause
    false positives but never false negatives.
    """
    num_shards = shard_count(corpus_size(texts)[1], _SHARD_TEXT_BYTES)
    batch_bytes = arrays.PORTION_BYTES

    def partition_shingles(batch: pa.RecordBatch, block: TextBlock) -> list:
        shingles, sizes = shingle_sets(block, shingle_words)
        doc_ids = batch["doc_id"].to_numpy()
        order = np.argsort(shingles)
        distinct, bounds = arrays.run_length_encode(shingles[order])
        hashes32 = distinct.astype(np.uint32)
        shard_ids = arrays.hash_to_range(distinct, num_shards)
        is_singleton = np.diff(bounds) == 1
        singleton_doc_ids = np.repeat(doc_ids, sizes)[order[bounds[:-1][is_singleton]]]

        anchors = np.empty(len(shingles), np.int64)
        offsets = arrays.sizes_to_offsets(sizes)
        anchors[order] = np.repeat(
            np.where(
                is_singleton, _UNKNOWN_SENTINEL, _encode_anchors(hashes32, shard_ids)
            ),
            np.diff(bounds),
        )
        shared_counts = arrays.reduce_segments(anchors != _UNKNOWN_SENTINEL, offsets)
        overlaps = _merge_overlap_records(
            _build_overlap_records(
                doc_ids,
                sizes,
                shared_counts,
                arrays.reduce_segments(anchors, offsets, np.minimum),
            )[sizes > 0]
        )
        return _serialise_by_shard(
            (hashes32[is_singleton], shard_ids[is_singleton]),
            (singleton_doc_ids, shard_ids[is_singleton]),
            (hashes32[~is_singleton], shard_ids[~is_singleton]),
            (overlaps, arrays.hash_to_range(_hash_doc_ids(overlaps), num_shards)),
        )

    def count_overlaps(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        state = {
            "single": np.zeros(0, np.uint32),
            "owners": np.zeros(0, np.int64),
            "repeated": np.zeros(0, np.uint32),
        }
        for batch in arrays.coalesce_batches(batches, batch_bytes):
            singletons, doc_ids, repeated = (
                np.append(x, arrays.from_blobs(batch[n], x.dtype))
                for n, x in state.items()
            )
            distinct, counts = arrays.count_by_key(
                np.concatenate([singletons, repeated, repeated])
            )
            is_shared = arrays.find_sorted(singletons, distinct[counts > 1]) >= 0
            state = {
                "single": singletons[~is_shared],
                "owners": doc_ids[~is_shared],
                "repeated": distinct[counts > 1],
            }
            new_overlaps = _build_overlap_records(
                doc_ids[is_shared],
                _UNKNOWN_SENTINEL,
                1,
                _encode_anchors(singletons[is_shared], key[0].as_py()),
            )
            overlaps = _merge_overlap_records(
                np.concatenate(
                    [new_overlaps, arrays.from_blobs(batch["credits"], _OVERLAP_DTYPE)]
                )
            )
            output_columns = _serialise_by_shard(
                (overlaps, arrays.hash_to_range(_hash_doc_ids(overlaps), num_shards))
            )
            yield pa.record_batch(output_columns, ["shard", "credits"])

    def select_candidates(table: pa.Table) -> pa.Table:
        overlaps = _merge_overlap_records(
            arrays.from_blobs(table["credits"], _OVERLAP_DTYPE)
        )
        meets_threshold = 100 * overlaps["shared"] >= min_percent * overlaps["size"]
        return pa.table(
            {name: overlaps[name][meets_threshold] for name in ("doc_id", "anchor")}
        )

    sharded = map_blocks(
        texts.dropna(),
        partition_shingles,
        "shard long, single binary, owners binary, repeated binary, credits binary",
    )
    partial_overlaps = sharded.groupBy("shard").applyInArrow(
        count_overlaps, "shard long, credits binary"
    )
    return partial_overlaps.groupBy("shard").applyInArrow(
        select_candidates, "doc_id long, anchor long"
    )


def _encode_anchors(hashes32: np.ndarray, shard: np.ndarray | int) -> np.ndarray:
    return (hashes32.astype(np.int64) << 30) ^ shard


def _build_overlap_records(*fields: np.ndarray | int) -> np.ndarray:
    return np.asarray(np.rec.fromarrays(np.broadcast_arrays(*fields), _OVERLAP_DTYPE))


def _hash_doc_ids(overlaps: np.ndarray) -> np.ndarray:
    return arrays.mix64(overlaps["doc_id"].view(np.uint64))


def _merge_overlap_records(overlaps: np.ndarray) -> np.ndarray:
    """Aggregate to one overlap record per document ID, ordered by shard."""
    overlaps = overlaps[np.argsort(_hash_doc_ids(overlaps))]
    doc_ids, offsets = arrays.run_length_encode(overlaps["doc_id"])
    reducers = {"size": np.minimum, "shared": np.add, "anchor": np.minimum}
    return _build_overlap_records(
        doc_ids,
        *(
            arrays.reduce_segments(overlaps[name], offsets, reducer)
            for name, reducer in reducers.items()
        )
    )


def _serialise_by_shard(*payloads: tuple[np.ndarray, np.ndarray]) -> list:
    """Serialise ``(values, sorted shard IDs)`` pairs into a column of distinct shard IDs and a blob column per pair."""
    used_shards = np.unique(
        np.concatenate(
            [arrays.run_length_encode(shard_ids)[0] for _, shard_ids in payloads]
        )
    )
    shard_offsets = (
        np.append(np.searchsorted(shard_ids, used_shards), len(shard_ids))
        for _, shard_ids in payloads
    )
    return [
        used_shards,
        *(
            arrays.to_blobs(values, offsets)
            for (values, _), offsets in zip(payloads, shard_offsets)
        ),
    ]
