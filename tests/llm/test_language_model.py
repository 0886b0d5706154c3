"""Tests for the Bloom filter language model against a reference that applies the same smoothing to exact counts."""

import math
from collections import Counter

import numpy as np
import pytest

from recordflow.llm.language_model import (
    LogFrequencyBloomFilter,
    count_tokens,
    score_texts,
    score_unigrams,
    train_ngram_model,
)
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import documents, lowercase_words, edge_case_rows, generate_text

TRAINING_ROWS = [
    *((i, generate_text(i % 25, 60)) for i in range(60)),
    *edge_case_rows(),
]
SCORING_ROWS = [
    *((i, generate_text(i, 60)) for i in range(20, 30)),
    (40, "unheard of"),
    *edge_case_rows(),
]


def trigrams(text: str | None) -> list[tuple]:
    tokens = [" start", " start", *lowercase_words(text), " end"]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def quantize_count(count: int) -> float:
    lower_bound = 1 << count.bit_length() >> 1
    return math.sqrt(lower_bound * (2 * lower_bound - 1))


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    bloom_filter = LogFrequencyBloomFilter(2, 8)
    keys = np.arange(40_000, dtype=np.uint32)
    counts = np.random.default_rng(0).zipf(1.8, 20_000)
    estimates = bloom_filter.read(bloom_filter.write(keys[:20_000], counts), keys)
    expected = np.append(
        [quantize_count(count) for count in counts.tolist()], np.zeros(20_000)
    )
    assert (estimates >= expected - 1e-9).all()
    assert 0 < (estimates > expected + 1e-9).mean() < 0.04


def test_scores_match_smoothed_quantized_counts(spark):
    counts = Counter(
        ngram[start:]
        for row in TRAINING_ROWS
        for ngram in trigrams(row[1])
        for start in range(3)
    )
    total_tokens = counts.total() // 3

    def compute_expected_score(text: str | None) -> float:
        score = 0
        context_counts = [len(TRAINING_ROWS)] * 2
        for ngram in trigrams(text):
            ngram_counts = [quantize_count(counts[ngram[2:]])]
            probability = max(ngram_counts[0], 1) / (total_tokens + 1)
            for start, context_count in zip((1, 0), context_counts):
                ngram_counts.append(
                    min(
                        quantize_count(counts[ngram[start:]]),
                        ngram_counts[-1],
                        context_count,
                    )
                )
                probability = (ngram_counts[-1] + 10 * probability) / (
                    context_count + 10
                )
            score = score + math.log10(probability)
            context_counts = ngram_counts
        return score

    model = train_ngram_model(documents(spark, TRAINING_ROWS), bits_per_entry=512)
    scored_rows = score_texts(documents(spark, SCORING_ROWS), model, prior=10).collect()
    assert len(scored_rows) == len(SCORING_ROWS)
    for row in scored_rows:
        assert (row.n_tokens, row.score) == (
            len(trigrams(row.text)),
            pytest.approx(compute_expected_score(row.text), rel=1e-4),
        )
    perplexity = {row.doc_id: row.perplexity for row in scored_rows}
    assert perplexity[20] < perplexity[29] < perplexity[40]


def test_unigram_scores_are_exact(spark):
    assert_unigram_scores_are_exact(spark)


def test_counts_are_aggregated_across_batches(spark, small_portions):
    assert_unigram_scores_are_exact(spark)


def assert_unigram_scores_are_exact(spark):
    counts = Counter(ngram[2] for row in TRAINING_ROWS for ngram in trigrams(row[1]))
    actual_counts = count_tokens(documents(spark, TRAINING_ROWS))
    assert (actual_counts.total, actual_counts.distinct) == (
        counts.total(),
        len(counts),
    )
    for row in score_unigrams(documents(spark, SCORING_ROWS), actual_counts).collect():
        token_counts = [counts[ngram[2]] for ngram in trigrams(row.text)]
        score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        assert (row.n_known, row.base_score) == (
            sum(count > 0 for count in token_counts),
            pytest.approx(score),
        )


def test_shuffle_and_broadcast_scoring_match(spark, at_scale):
    model = train_ngram_model(documents(spark, TRAINING_ROWS))
    docs = documents(spark, SCORING_ROWS)
    shuffled_df = score_texts(docs, model, max_broadcast_bytes=0)
    assert shuffled_df.columns == score_texts(docs, model).columns
    assert collect_sorted_rows(shuffled_df) == collect_sorted_rows(
        score_texts(docs, model)
    )


def test_empty_tables(spark):
    empty_df = documents(spark, [])
    model = train_ngram_model(empty_df)
    counts = count_tokens(empty_df)
    assert score_texts(score_unigrams(empty_df, counts), model).collect() == []
    scored_df = score_texts(
        score_unigrams(documents(spark, [(1, "two words")]), counts), model
    )
    assert collect_sorted_rows(
        scored_df, "n_tokens", "n_known", "base_score", "score"
    ) == [(3, 0, 0.0, 0.0)]
