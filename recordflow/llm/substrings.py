"""Substring deduplication using content-defined chunking.

A rolling gear hash is computed over the bytes, and a chunk starts at the minimum hash in each window of a few words.
Boundaries depend only on nearby bytes, so a passage yields the same chunks regardless of its offset or the preceding
text. Each chunk is extended with the following words to a minimum length before hashing, so common phrases aren't
flagged as duplicates. Only digests and offsets are shuffled.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.llm.arrays import (
    GOLDEN_RATIO_64,
    segment_positions,
    run_length_encode,
    mix64,
    count_by_key,
)
from recordflow.llm.blocks import TextBlock, map_blocks, span_hashes
from recordflow.llm.frames import materialize_for_hash_join, require, text_hash
from recordflow.sources.workspace import materialize

# Each window is split at its minimum hash, so duplicate passages share a boundary within their first window.
WINDOW_BYTES = 24

_GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64) * GOLDEN_RATIO_64).astype(
    np.uint16
)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + gear[byte]`` at every byte. The 16-bit hash depends only on the last 16 bytes."""
    hashes = _GEAR_TABLE.take(data)
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    return hashes


def chunk_bounds(block: TextBlock) -> np.ndarray:
    """Return the sorted byte offsets of a block's chunk boundaries. A boundary never splits a UTF-8 character."""
    hashes, word_starts, fallbacks = (
        gear_hashes(block.data)[15:],
        block.words.starts,
        _find_fallback_boundaries(block),
    )
    # Rank each offset by the 16 bytes after it, so the text before a passage doesn't affect its ranks.
    ranks = np.full(len(hashes), 1 << 16, np.int32)
    ranks[word_starts], ranks[fallbacks] = hashes[word_starts], hashes[fallbacks]
    selected_ranks = _sliding_extremum(np.maximum, _sliding_extremum(np.minimum, ranks))
    word_starts, fallbacks = (
        offsets[ranks[offsets] == selected_ranks[offsets - WINDOW_BYTES + 1]]
        for offsets in (word_starts, fallbacks)
    )
    return count_by_key(
        np.concatenate(
            [
                block.starts,
                word_starts,
                _thin_tied_boundaries(fallbacks, hashes),
                block.ends,
            ]
        )
    )[0]


def _sliding_extremum(reducer: np.ufunc, values: np.ndarray) -> np.ndarray:
    """Return the minimum or maximum of each full sliding window of ``WINDOW_BYTES`` values, indexed by window start."""
    width = 1
    while step := min(width, WINDOW_BYTES - width):
        values = reducer(values[:-step], values[step:])
        width = width + step
    return values


def _find_fallback_boundaries(block: TextBlock) -> np.ndarray:
    """Find extra split points: character offsets with no word boundary in the next ``WINDOW_BYTES`` bytes."""
    is_word_boundary = np.zeros(len(block.data), bool)
    is_word_boundary[block.words.starts] = is_word_boundary[block.words.ends] = True
    offsets = np.flatnonzero(~_sliding_extremum(np.maximum, is_word_boundary))
    offsets = offsets[block.data[offsets] >> 6 != 0b10]
    return offsets[
        np.searchsorted(block.starts, offsets, "right")
        > np.searchsorted(block.ends, offsets, "right")
    ]


def _thin_tied_boundaries(boundaries: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Thin out runs of ``boundaries`` with equal hashes, such as those in a row of dashes.

    The remaining boundaries are spaced by as many whole periods as fit in ``WINDOW_BYTES``. Counting from the end of a
    run keeps them stable wherever in the run a passage begins.
    """
    gaps = np.diff(boundaries, append=boundaries[-1:] + WINDOW_BYTES)
    periods = np.where(
        hashes[boundaries] == hashes[boundaries + gaps],
        np.minimum(gaps, WINDOW_BYTES),
        WINDOW_BYTES,
    )
    sizes = np.diff(run_length_encode(periods)[1])
    return boundaries[
        (np.repeat(sizes, sizes) - segment_positions(sizes)) % (WINDOW_BYTES // periods)
        == 0
    ]


def chunk_spans(
    block: TextBlock, min_bytes: int, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return chunk start and end offsets, extending each to ``min_bytes`` or ``min_words``, whichever comes first.

    Chunks too close to the end of their text are merged into a single span, which is extended backwards.
    """
    bounds = chunk_bounds(block)
    words = block.words
    data_end = len(block.data)
    split_points = np.concatenate(
        [
            [0],
            block.starts,
            words.starts,
            _find_fallback_boundaries(block),
            words.ends,
            block.ends,
            [data_end],
        ]
    )
    split_points.sort(kind="stable")
    starts = bounds[:-1]
    last_words = np.searchsorted(words.ends, starts, "right") + min_words - 1
    ends = np.minimum(
        split_points.take(
            np.searchsorted(split_points, starts + min_bytes), mode="clip"
        ),
        np.append(words.ends, data_end).take(last_words, mode="clip"),
    ).clip(min=bounds[1:])
    tail_starts = np.maximum(
        split_points.take(
            np.searchsorted(split_points, block.ends - min_bytes, "right") - 1,
            mode="clip",
        ),
        np.append(0, words.starts).take(
            np.cumsum(words.sizes) - min_words + 1, mode="clip"
        ),
    )
    spans = ((starts << 32) + ends)[
        ends <= block.ends[np.searchsorted(block.ends, starts)]
    ]
    tail_spans = ((tail_starts << 32) + block.ends)[tail_starts >= block.starts]
    return np.divmod(count_by_key(np.concatenate([spans, tail_spans]))[0], 1 << 32)


def chunk_digests(docs: DataFrame, min_bytes: int, min_words: int) -> DataFrame:
    """Compute the ``digest`` of bytes ``start`` to ``end`` for each span from ``chunk_spans``.

    The ``again`` column flags spans that duplicate an earlier span in the same text.
    """

    def hash_chunks(batch: pa.RecordBatch, block: TextBlock) -> list:
        starts, ends = chunk_spans(block, min_bytes, min_words)
        doc_indices = np.searchsorted(block.ends, starts)
        digests = span_hashes(block.data, starts, ends)
        _, first_indices, inverse = np.unique(
            digests + doc_indices.view(np.uint64) * GOLDEN_RATIO_64,
            return_index=True,
            return_inverse=True,
        )
        is_duplicate = _duplicate_span_mask(block, starts, ends, first_indices[inverse])
        doc_keys = batch.select(["doc_id", "text_hash"]).take(doc_indices)
        doc_starts = block.starts[doc_indices]
        return [
            *doc_keys.columns,
            digests.view(np.int64),
            starts - doc_starts,
            ends - doc_starts,
            is_duplicate,
        ]

    texts = docs.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), text_hash(), "text"
    )
    return map_blocks(
        texts,
        hash_chunks,
        "doc_id long, text_hash long, digest long, start int, end int, again boolean",
    )


def _duplicate_span_mask(
    block: TextBlock, starts: np.ndarray, ends: np.ndarray, first_indices: np.ndarray
) -> np.ndarray:
    """Flag spans that duplicate their first occurrence, given by ``first_indices``.

    A span isn't flagged if the two overlap, or if both lie in one word and repeat a short pattern, such as dashes.
    """
    is_duplicate = starts >= ends[first_indices]
    word_indices = np.searchsorted(block.words.starts, starts, "right")
    candidates = np.flatnonzero(
        is_duplicate & (word_indices == word_indices[first_indices])
    )
    for period in range(1, WINDOW_BYTES + 1):
        candidates = candidates[
            is_duplicate[candidates] & (ends[candidates] - starts[candidates] > period)
        ]
        start, end = starts[candidates], ends[candidates]
        is_duplicate[candidates] = span_hashes(
            block.data, start, end - period
        ) != span_hashes(block.data, start + period, end)
    return is_duplicate


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 128, min_words: int = 40
) -> DataFrame:
    """Remove spans of at least ``min_bytes`` or ``min_words`` from ``text`` if they occur earlier in the corpus.

    At most 11 words precede a passage's first boundary, so a duplicate of ``min_words + 11`` words is always detected.

    Occurrences are ordered by ``doc_id``, then by offset, and the first is kept. Partial chunks at either end of a
    passage are also kept. All rows and columns are preserved, and ``removed_bytes`` and ``removed_spans`` (UTF-8 byte
    offsets into the original text) are added or replaced.

    Null texts, short texts and rows with a null ID are unchanged. Rows with the same ID aren't deduplicated against
    each other. Empty input returns an empty result.
    """
    require(min_bytes >= 1, "min_bytes must be positive")
    require(min_words >= 1, "min_words must be positive")
    chunks = materialize(chunk_digests(docs, min_bytes, min_words))
    # Process the digests in two halves so only half of the shuffle data is on disk at a time.
    duplicates = _find_duplicate_chunks(chunks.filter("digest < 0")).union(
        _find_duplicate_chunks(chunks.filter("digest >= 0"))
    )
    spans = duplicates.groupBy("doc_id", "text_hash").agg(
        F.sort_array(F.collect_list("start")).alias("starts"),
        F.sort_array(F.collect_list("end")).alias("ends"),
    )
    merged_spans = materialize_for_hash_join(
        spans.select("doc_id", "text_hash", _merge_spans().alias("spans"))
    )

    joined = docs.select("doc_id", text_hash(), F.struct("*").alias("document")).join(
        merged_spans, merged_spans.columns[:2], "left"
    )
    removed = F.coalesce("spans", F.array())
    document = (
        F.col("document")
        .withField(
            "text",
            F.coalesce(
                _remove_spans(F.col("document.text"), F.col("spans")), "document.text"
            ),
        )
        .withField(
            "removed_bytes",
            F.aggregate(
                removed, F.lit(0).cast("long"), lambda acc, s: acc + s.end - s.start
            ),
        )
        .withField("removed_spans", removed)
    )
    return joined.select(document.alias("document")).select("document.*")


def _find_duplicate_chunks(chunks: DataFrame) -> DataFrame:
    """Materialize the spans of ``chunks`` whose digest occurs earlier in the corpus."""
    doc_id_ranges = chunks.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    shared_digests = materialize(doc_id_ranges.filter("first < last").drop("last"))
    duplicates = chunks.join(shared_digests, "digest", "left").filter(
        "again OR doc_id > first"
    )
    return materialize(duplicates.select("doc_id", "text_hash", "start", "end"))


def _merge_spans() -> Column:
    """Merge overlapping or adjacent spans, given the sorted ``starts`` and ``ends`` columns.

    There is a gap wherever ``starts[i] > ends[i - 1]``, because all earlier spans have ended by then.
    """
    candidate_gaps = F.zip_with(
        F.array_prepend("ends", -1),
        "starts",
        lambda end, start: F.struct(end.alias("end"), start.alias("start")),
    )
    gaps = F.filter(
        candidate_gaps, lambda gap: gap.start.isNull() | (gap.start > gap.end)
    )
    spans = F.zip_with(
        gaps,
        F.slice(gaps, 2, F.size("starts")),
        lambda prev_gap, next_gap: F.struct(
            prev_gap.start.alias("start"), next_gap.end.alias("end")
        ),
    )
    return F.filter(spans, lambda span: span.start.isNotNull())


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the sorted byte ``spans`` from ``text``. Return null if ``spans`` is null."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.octet_length(text))

    def concat_remaining(data: Column) -> Column:
        parts = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )
        return F.array_join(parts, "")

    # Wrap the text in a one-element array so it is cast to binary once rather than once per part.
    return F.when(
        spans.isNotNull(),
        F.transform(F.array(text.cast("binary")), concat_remaining)[0],
    )
