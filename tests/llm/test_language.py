"""Tests for language identification using held-out accuracy and a hand-computed distance."""

import pytest

from recordflow.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_profiles,
)
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import SYLLABLES, documents, edge_case_rows, generate_text


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (i, generate_text(i, 200, lang), lang) for lang in SYLLABLES for i in range(20)
    ]
    return train_language_profiles(documents(spark, [*rows, *edge_case_rows()]))


def test_identifies_held_out_texts_regardless_of_case(spark, profiles):
    rows = [
        (i, generate_text(f"new{i}", 6 + i, lang), lang)
        for lang in SYLLABLES
        for i in range(40)
    ]
    rows += [(i, text.upper(), lang) for i, text, lang in rows]
    predictions = identify_languages(documents(spark, rows), profiles).collect()
    assert len(predictions) == len(rows)
    assert all(
        row.lang_pred == row.lang and 0.3 < row.score <= 1 for row in predictions
    )


def test_prediction_uses_full_text_not_just_prefix(spark, profiles):
    text = f"{generate_text(1, 3000, 'aa')} {generate_text(2, 60_000, 'cc')}"
    assert (
        identify_languages(documents(spark, [(1, text)]), profiles).first().lang_pred
        == "cc"
    )


def test_score_is_based_on_out_of_place_distance(spark):
    trained_profiles = train_language_profiles(
        documents(spark, [(1, "a" * 20, "yy"), (2, "a" * 20, "xx")]), size=3
    )
    predictions_df = identify_languages(
        documents(spark, [(1, "A" * 9), (2, "b" * 9), (3, "ab ca dae f g")]),
        trained_profiles,
        2,
    )
    # Both profiles are "a", "aa", "aaa". The third text's top n-grams are " " (in neither) and "a" (one rank lower).
    expected = [
        (1, "xx", 1.0),
        (2, "xx", 0.0),
        (3, "xx", pytest.approx(1 - (3 + 1) / (3 + 3))),
    ]
    assert (
        collect_sorted_rows(predictions_df, "doc_id", "lang_pred", "score") == expected
    )


def test_texts_without_letters_are_undetermined(spark, profiles):
    predictions = identify_languages(
        documents(spark, [*edge_case_rows(), (1, "́²")]), profiles
    ).collect()
    assert len(predictions) == len(edge_case_rows()) + 1 and all(
        0 <= row.score <= 1 and row.kept == "extra" for row in predictions
    )
    undetermined = {
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    }
    assert undetermined == {
        (doc_id, 0.0) for doc_id in (1, 9000, 9001, 9002, 9003, None)
    }


def test_unknown_and_mislabelled_languages_are_rejected(spark, profiles):
    text = generate_text("kept", 50, "bb")
    docs = documents(
        spark,
        [
            (1, text, "bb"),
            (2, text, None),
            (3, text, "aa"),
            (4, "αβγ δεζη θικλμ", None),
            (5, ""),
        ],
    )
    assert collect_sorted_rows(
        filter_by_language(docs, profiles)
    ) == collect_sorted_rows(docs.filter("doc_id <= 2"))


def test_bilingual_text_is_accepted_with_either_language_label(spark, profiles):
    text = f"{generate_text('own', 300, 'aa')} {generate_text('quoted', 300, 'bb')}"
    docs = documents(spark, [(i, text, lang) for i, lang in enumerate(SYLLABLES)])
    assert collect_sorted_rows(filter_by_language(docs, profiles), "lang") == [
        ("aa",),
        ("bb",),
    ]


def test_empty_tables(spark, profiles):
    empty_df = documents(spark, [])
    assert identify_languages(empty_df, profiles).collect() == []
    predictions_df = identify_languages(
        documents(spark, [(1, "some words")]), train_language_profiles(empty_df)
    )
    assert collect_sorted_rows(predictions_df, "lang_pred", "score") == [("und", 0.0)]
