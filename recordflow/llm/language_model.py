"""Text scoring with an n-gram language model stored in a log-frequency Bloom filter.

The filter is from Talbot and Osborne, "Smoothed Bloom Filter Language Models" (2007). An n-gram's count is quantised to
a level on a logarithmic scale, and the n-gram is inserted once for every level up to that one. A lookup probes
successive levels until the first miss, so it can overestimate the quantised count but never underestimate it.

A text is tokenised into words, with ASCII letters lowercased, followed by one end token.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from recordflow.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    segment_positions,
    hash_to_range,
    mix64,
    reduce_segments,
)
from recordflow.llm.blocks import TextBlock, ngram_hashes
from recordflow.llm.counting import (
    MAX_BROADCAST_BYTES,
    CountTable,
    ExactCounts,
    count_keys,
    with_counts,
)
from recordflow.llm.frames import require

_END_TOKEN = GOLDEN_RATIO_64
_BLOOM_NUM_HASHES = 4


class LogFrequencyBloomFilter:
    """A sharded, blocked Bloom filter. An entry's bits share one 64-bit word, so a probe costs one memory read."""

    key_type = np.uint32

    def __init__(self, base: float, bits_per_entry: int):
        require(
            base >= 1.1 and bits_per_entry >= 4,
            "The base must be at least 1.1, and an entry at least 4 bits",
        )
        self._bits_per_entry = bits_per_entry
        self._floors = np.unique(
            np.ceil(base ** np.arange(np.log(2.0**63) / np.log(base)))
        )
        self._estimates = np.concatenate(
            [[0], np.sqrt(self._floors[:-1] * (self._floors[1:] - 1))]
        )
        self._salts = np.arange(1, len(self._floors), dtype=np.uint64) * GOLDEN_RATIO_64

    def write(self, keys: np.ndarray, counts: np.ndarray) -> bytes:
        levels = np.searchsorted(self._floors, counts, "right")
        words = np.zeros(levels.sum() * self._bits_per_entry // 64 + 1, np.uint64)
        for level in range(levels.max(initial=0)):
            keys = keys[levels > level]
            levels = levels[levels > level]
            np.bitwise_or.at(words, *self._entries(keys, level, len(words)))
        return words.tobytes()

    def read(self, shard: bytes, keys: np.ndarray) -> np.ndarray:
        words = np.frombuffer(shard, np.uint64)
        levels = np.zeros(len(keys), np.int64)
        hit_indices = np.arange(len(keys))
        for level in range(len(self._salts)):
            word_indices, masks = self._entries(keys[hit_indices], level, len(words))
            hit_indices = hit_indices[words[word_indices] & masks == masks]
            if not len(hit_indices):
                break
            levels[hit_indices] = level + 1
        return self._estimates[levels]

    def _entries(
        self, keys: np.ndarray, level: int, n_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        hashes = mix64(keys.astype(np.uint64) + self._salts[level])
        masks = np.uint64(0)
        for shift in range(0, 6 * _BLOOM_NUM_HASHES, 6):
            masks = masks | (np.uint64(1) << ((hashes >> shift) & 63))
        return hash_to_range(hashes, n_words), masks


@dataclass(frozen=True)
class NgramModel:
    """The quantised ``counts`` of all n-grams of up to ``order`` tokens."""

    counts: CountTable
    order: int


def train_ngram_model(
    docs: DataFrame, order: int = 3, base: float = 2.0, bits_per_entry: int = 8
) -> NgramModel:
    """Count all n-grams in ``text`` and store them in a Bloom filter sized to keep the false positive rate constant.

    Quantisation levels grow by a factor of ``base``. At 8 ``bits_per_entry`` the false positive rate is about 3%.
    A null text contributes only an end token, and duplicate rows are counted each time.
    """
    require(order >= 1, "The order must be positive")

    def extract_ngrams(block: TextBlock) -> np.ndarray:
        tokens = _token_hashes(block)
        positions = segment_positions(block.words.sizes + 1)
        return np.concatenate(
            [ngram_hashes(tokens, positions, length) for length in range(1, order + 1)]
        )

    return NgramModel(
        count_keys(docs, extract_ngrams, LogFrequencyBloomFilter(base, bits_per_entry)),
        order,
    )


def score_texts(
    docs: DataFrame,
    model: NgramModel,
    prior: float = 300.0,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add ``n_tokens``, the text's log10 probability ``score``, and its ``perplexity``.

    Each order is interpolated with the next lower order, which is weighted as ``prior`` occurrences of the context.
    Out-of-vocabulary words are treated as a single word with count 1. Each n-gram's count is capped at the counts of
    its prefix and suffix (n-1)-grams, which eliminates most of the filter's false positives.

    A null or empty text is scored as a single end token. A model trained on empty input gives every text score 0. All
    rows and columns are preserved, except that existing columns with the three output names are overwritten.
    """
    require(prior > 0, "The prior must be positive")
    order = model.order
    n_documents = model.counts.documents
    total_tokens = model.counts.total // model.order

    def score_block(block: TextBlock, counts: np.ndarray) -> list:
        sizes = block.words.sizes + 1
        offsets = sizes_to_offsets(sizes)
        lower_order_counts, *higher_order_counts = counts.reshape(order, -1)
        probabilities = np.minimum(
            np.maximum(lower_order_counts, 1) / (total_tokens + 1), 1
        )
        for ngram_counts in higher_order_counts:
            context_counts = np.roll(lower_order_counts, 1)
            context_counts[offsets[:-1]] = n_documents
            lower_order_counts = np.minimum(
                ngram_counts, np.minimum(lower_order_counts, context_counts)
            )
            probabilities = (lower_order_counts + prior * probabilities) / (
                context_counts + prior
            )
        scores = reduce_segments(np.log10(probabilities), offsets)
        return [sizes, scores, 10 ** (-scores / sizes)]

    schema = "n_tokens long, score double, perplexity double"
    return with_counts(docs, model.counts, score_block, schema, max_broadcast_bytes)


def count_tokens(docs: DataFrame) -> CountTable:
    """Compute exact token counts, keyed by 64-bit hash."""
    return count_keys(docs, _token_hashes, ExactCounts())


def score_unigrams(
    docs: DataFrame, counts: CountTable, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add ``base_score``, the log10 probability under a unigram baseline with add-one smoothing, and ``n_known``."""
    denominator = counts.total + counts.distinct + 1

    def score_block(block: TextBlock, token_counts: np.ndarray) -> list:
        offsets = sizes_to_offsets(block.words.sizes + 1)
        return [
            reduce_segments(token_counts > 0, offsets),
            reduce_segments(np.log10((token_counts + 1) / denominator), offsets),
        ]

    return with_counts(
        docs,
        counts,
        score_block,
        "n_known long, base_score double",
        max_broadcast_bytes,
    )


def _token_hashes(block: TextBlock) -> np.ndarray:
    return np.insert(block.word_hashes, np.cumsum(block.words.sizes), _END_TOKEN)
