"""Tests for the co-trained quality classifier using held-out accuracy. Low-quality documents are synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from recordflow.llm.quality_classifier import classify_quality, page_metadata_features
from tests.helpers import collect_sorted_rows, table
from tests.llm.corpus import documents, edge_case_rows, generate_text

LABELS_SCHEMA = "doc_id bigint, quality int"


def page(doc_id: int) -> tuple:
    """Build a document row. Odd IDs come from two low-quality sources, with symbol noise below 200, else digits."""
    text = generate_text(doc_id, 40 + doc_id % 50)
    if doc_id % 2:
        text = text.replace(" ", "### " if doc_id < 200 else " 1 ")
    return doc_id, text, "aa", ("news", "spam", "books", "ads")[doc_id % 4]


def test_co_training_learns_unlabelled_noise_pattern_from_metadata_view(spark):
    docs = documents(spark, [page(i) for i in range(800)])
    labels = table(spark, LABELS_SCHEMA, [(i, 1 - i % 2) for i in range(200)])

    def compute_accuracy(n_rounds: int) -> tuple:
        held_out_df = classify_quality(
            docs, labels, [F.col("source")], n_rounds, confidence=0.9
        ).filter("doc_id >= 200")
        correct_flags = (
            ((F.col(score_col) >= 0.5) == (F.col("doc_id") % 2 == 0))
            for score_col in ("content_score", "score")
        )
        return tuple(
            held_out_df.agg(
                *(F.avg(is_correct.cast("int")) for is_correct in correct_flags)
            ).first()
        )

    assert compute_accuracy(0)[0] < 0.9
    assert compute_accuracy(3) == (1.0, 1.0)


def test_handles_edge_case_rows_and_labels(spark):
    rows = [*map(page, range(200)), *edge_case_rows()]
    labels = [
        *((i, 1 - i % 2) for i in range(100)),
        (0, 1),
        (1, 1),
        (2, None),
        (None, 0),
        (9000, 0),
        (9007, 1),
    ]
    predictions = classify_quality(
        documents(spark, rows),
        table(spark, LABELS_SCHEMA, labels),
        page_metadata_features(),
    ).collect()
    assert Counter(row.doc_id for row in predictions) == Counter(row[0] for row in rows)
    assert all(
        0 <= row.score <= 1 and row.kept == (row.score >= 0.5) for row in predictions
    )
    assert all(
        row.kept == (row.doc_id % 2 == 0)
        for row in predictions
        if row.doc_id in range(200)
    )
    assert all(row.kept for row in predictions if row.doc_id in (9005, 9007, 9008))


@pytest.mark.parametrize("rows", [[], [(1, "some words"), (2, None)]])
def test_keeps_all_documents_when_labels_are_empty(spark, rows):
    predictions_df = classify_quality(
        documents(spark, rows),
        table(spark, LABELS_SCHEMA, []),
        page_metadata_features(),
        exchanges=1,
    )
    assert collect_sorted_rows(predictions_df, "doc_id", "round(score, 9)", "kept") == [
        (row[0], 0.5, True) for row in rows
    ]
