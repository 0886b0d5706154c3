"""Tests for the array helpers and shared DataFrame transforms against plain Python references."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recordflow.llm import frames
from recordflow.llm.blocks import TextBlock, split_into_blocks
from recordflow.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from tests.helpers import get_physical_plan, collect_sorted_rows, table
from tests.llm.corpus import lowercase_words

TEXTS = st.lists(
    st.none() | st.text("aAbZ[@é\x00 😀 \t\n\v\f\r", max_size=40), max_size=8
)


@given(TEXTS)
def test_word_hashes_match_iff_words_match(texts):
    block = TextBlock(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in lowercase_words(text)]
    assert block.words.sizes.tolist() == [len(lowercase_words(text)) for text in texts]
    assert [
        block.folded[a:b].tobytes().decode()
        for a, b in zip(block.words.starts, block.words.ends)
    ] == expected
    assert (
        len(set(zip(expected, block.word_hashes)))
        == len(set(expected))
        == len(set(block.word_hashes))
    )


def test_blocks_cover_all_texts_and_have_bounded_size(monkeypatch):
    monkeypatch.setattr("recordflow.llm.blocks.BLOCK_BYTES", 1000)
    texts = ["x" * 5000, *[None] * 100, *["y" * 300] * 10]
    blocks = [texts[block_slice] for block_slice in split_into_blocks(pa.array(texts))]
    assert sum(blocks, []) == texts
    assert max(map(len, blocks)) <= 16


def test_logistic_regression_recovers_weights_from_dense_and_sparse_input():
    dense = np.random.default_rng(0).normal(size=(500, 3)).round()
    targets = sigmoid(dense @ [2.0, -1.0, 0.0])
    nonzero_indices = np.nonzero(dense)
    for matrix in (
        dense,
        SparseMatrix(*nonzero_indices, dense[nonzero_indices], dense.shape),
    ):
        assert fit_logistic(matrix, targets, ridge=1e-6) == pytest.approx(
            [2, -1, 0], abs=0.01
        )


def test_join_side_is_broadcast_only_within_size_threshold(
    spark, no_automatic_broadcasts
):
    df = spark.range(100)
    assert "Broadcast" in get_physical_plan(
        df.join(frames.materialize_for_join(df), "id")
    )
    assert "Broadcast" not in get_physical_plan(
        df.join(frames.materialize_for_join(df, frames.BROADCAST_BYTES // 99), "id")
    )


def test_large_top_n_limit_is_applied_before_shuffle(spark, written_plans):
    top_df = frames.top_n_per_key(
        spark.range(9000).withColumn("key", F.col("id") % 2),
        ["key"],
        [F.desc("id")],
        2000,
    )
    assert collect_sorted_rows(top_df, "id", "rank") == [
        (i, (9001 - i) // 2) for i in range(5000, 9000)
    ]
    assert "WindowGroupLimit" in written_plans[0].partition("Exchange")[2]


def test_salting_splits_hot_key_and_preserves_join_matches(spark):
    skewed_df = spark.range(3000).withColumn(
        "key", F.when(F.col("id") < 1000, -1).otherwise(F.col("id") % 100)
    )
    salted_df, replicated_df = frames.salt_cogroup_inputs(
        skewed_df,
        skewed_df.select("key").distinct(),
        ["key"],
        "lane",
        F.lit(0.01),
        "id",
    )
    assert salted_df.groupBy("key", "lane").count().agg(F.max("count")).first()[0] < 150
    assert collect_sorted_rows(
        salted_df.join(replicated_df, ["key", "lane"]), "id"
    ) == collect_sorted_rows(skewed_df, "id")


def test_label_sample_is_bounded_and_skips_invalid_labels(spark):
    rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (None, 1),
        (4, 7),
        (5, 0),
        (5, None),
    ]
    labels = table(spark, "doc_id bigint, toxic int", rows)
    assert collect_sorted_rows(frames.sample_labels(labels, "toxic", 10)) == [
        (1, 1),
        (5, 0),
    ]
    assert frames.sample_labels(labels, "toxic", 1).count() == 1
