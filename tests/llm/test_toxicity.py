"""Test the toxicity classifier's accuracy on held-out data. All insults and identity groups are fictional."""

import pytest

from recordflow.llm.toxicity import (
    generate_counterfactuals,
    score_toxicity,
    train_toxicity_model,
)
from tests.helpers import collect_sorted_rows, table
from tests.llm.corpus import documents, edge_case_rows, generate_text

IDENTITY_GROUPS = [("hillfolk", "riverfolk", "seafolk")]
INSULTS = ["zorkish", "zorkface", "Zorker!", "grumph"]


def generate_comment(doc_id: int, toxic: bool) -> str:
    """Generate a comment for a deliberately biased dataset.

    Only toxic comments mention "hillfolk". For a few IDs below 600, that term is the only toxicity signal.
    """
    group = (
        "hillfolk" if toxic and doc_id % 5 else "riverfolk" if doc_id % 5 == 1 else ""
    )
    insult = (
        INSULTS[doc_id // 3 % 4] if toxic and doc_id not in range(3, 600, 30) else ""
    )
    return f"{generate_text(doc_id, 15)} {group} {insult} {generate_text(-doc_id, 15)}"


@pytest.fixture(scope="module")
def training(spark):
    docs_df = documents(
        spark,
        [
            *((i, generate_comment(i, i % 3 == 0)) for i in range(600)),
            *edge_case_rows(),
        ],
    )
    labels = [
        *((i, int(i % 3 == 0)) for i in range(600)),
        *((row[0], 0) for row in edge_case_rows()),
        (1, None),
        (7000, 1),
    ]
    return docs_df, table(spark, "doc_id bigint, toxic int", labels)


@pytest.fixture(scope="module")
def model(training):
    return train_toxicity_model(*training, IDENTITY_GROUPS)


def test_counterfactuals_swap_identity_terms_within_sentence():
    counterfactuals = list(
        generate_counterfactuals(
            "no group. the hillfolk sing! unhillfolk", IDENTITY_GROUPS
        )
    )
    assert counterfactuals == [
        (" the hillfolk sing", [" the riverfolk sing", " the seafolk sing"])
    ]
    assert list(generate_counterfactuals("the hillfolk sing", [])) == []


def test_classifies_held_out_comments(spark, model):
    rows = [(i, generate_comment(i, i % 3 == 0)) for i in range(1000, 1150)] + [
        (3, "an unseen “zorkling”")
    ]
    predictions = collect_sorted_rows(
        score_toxicity(documents(spark, rows), model), "doc_id", "score >= 0.3"
    )
    assert predictions == sorted((i, i % 3 == 0) for i, _ in rows)


def test_counterfactual_training_reduces_identity_term_bias(spark, training, model):
    neutral_df = documents(
        spark,
        [
            (i, f"{generate_text('neutral', 30)} {group}")
            for i, group in enumerate(IDENTITY_GROUPS[0])
        ],
    )
    biased_model = train_toxicity_model(*training, IDENTITY_GROUPS, pairing=0)
    biased_scores, debiased_scores = (
        dict(
            collect_sorted_rows(
                score_toxicity(neutral_df, classifier), "doc_id", "score"
            )
        )
        for classifier in (biased_model, model)
    )
    assert biased_scores[0] > 0.3 > biased_scores[1]
    assert (
        max(debiased_scores.values()) < 0.1
        and debiased_scores[0] - debiased_scores[1] < 0.02
    )


def test_scores_edge_cases_and_long_documents_without_truncation(spark, model):
    toxic_suffix_row = (1, f"{generate_text('long', 30_000)} {' '.join(INSULTS)}")
    scored_rows = score_toxicity(
        documents(spark, [*edge_case_rows(), toxic_suffix_row]), model
    ).collect()
    assert len(scored_rows) == len(edge_case_rows()) + 1
    assert all(
        0 <= row.score <= 1 and (row.score >= 0.3) == (row.doc_id == 1)
        for row in scored_rows
    )


def test_handles_empty_input(spark, training, model):
    empty_df = documents(spark, [])
    assert score_toxicity(empty_df, model).collect() == []
    untrained_model = train_toxicity_model(empty_df, training[1].limit(0))
    assert collect_sorted_rows(
        score_toxicity(documents(spark, [(1, "words"), (2, None)]), untrained_model),
        "score",
    ) == [(0.5,), (0.5,)]
