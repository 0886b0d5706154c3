"""Tests for text statistics against a Python reference, and for robust distances against a known distribution."""

import re
from collections import Counter

import numpy as np
import pytest

from recordflow.llm.quality_rules import flag_outliers, text_statistics
from recordflow.llm.robust import RobustCovariance, chi_square_quantile
from tests.helpers import collect_sorted_rows, table
from tests.llm.corpus import documents, edge_case_rows, generate_text, words


def expected_text_stats(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_python_reference(spark):
    ngram = "a b c d e f g h"
    rng = np.random.default_rng(0)
    texts = [
        "a " * 8,
        "a " * 9,
        f"{ngram} x {ngram}",
        f"{ngram} {ngram.upper()}",
        "l\nl\n \n \nl \nl\r\nl",
        "<#|😀>",
    ]
    texts += [" ".join(rng.choice(["a", "b", "ab"], 150)) for _ in range(20)]
    rows = [*enumerate(texts), *edge_case_rows()]
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    actual = collect_sorted_rows(text_statistics(documents(spark, rows)), *columns)
    assert Counter(actual) == Counter(
        (row[0], *expected_text_stats(row[1])) for row in rows
    )


def test_chi_square_quantiles_match_reference_values():
    quantiles = [
        chi_square_quantile(0.95, 1),
        chi_square_quantile(0.5, 2),
        chi_square_quantile(0.999, 6),
    ]
    assert quantiles == pytest.approx([3.841, 1.386, 22.458], abs=1e-3)


def test_location_and_covariance_are_robust_to_outlier_cluster(spark, at_scale):
    rng = np.random.default_rng(0)
    transform = np.array([[20.0, 18, 0], [0, 6, 3], [0, 0, 10]])
    normal_samples = rng.normal(size=(3000, 3))
    # The outliers are not extreme in any single column; they only violate the correlation between x and y.
    points = np.vstack(
        [normal_samples @ transform, rng.normal([30, -30, 0], 2, (700, 3))]
    )
    rows = [
        (scope, i, *(point * scope + 100 * scope).tolist())
        for scope in (1, 3)
        for i, point in enumerate(points)
    ]
    df = table(spark, "scope bigint, id int, x double, y double, z double", rows)
    covariance = RobustCovariance("xyz", 0.7)
    actual = collect_sorted_rows(
        df.join(covariance.fit(df), "scope"), "scope", "id", covariance.squared_distance
    )
    for distances in np.sqrt([row[2] for row in actual]).reshape(2, -1):
        assert distances[:3000] == pytest.approx(
            np.linalg.norm(normal_samples, axis=1), abs=0.3
        )
        assert distances[3000:].min() > 7


def test_outliers_are_flagged_relative_to_their_group(spark):
    # Synthetic data: uppercase text is normal in one source and an outlier in all others.
    rows = [(i, generate_text(i, 200), "aa", "web") for i in range(60)]
    rows += [
        (i, generate_text(i, 200).upper(), "aa", "telegrams") for i in range(100, 140)
    ]
    rows += [
        (i, generate_text(i, 200, "bb"), None, f"site{i}") for i in range(200, 240)
    ]
    outliers = [
        (300, generate_text(300, 200).upper(), "aa", "web"),
        (301, generate_text(301, 200), "aa", "telegrams"),
        (302, generate_text(302, 200, "bb").replace(" ", "## "), None, None),
        (303, generate_text(303, 200).replace(" ", " | "), "rare", "web"),
    ]
    rule_violations = [
        (310, generate_text(310, 19)),
        (311, f"{generate_text(311, 30)} " * 2),
    ]
    actual = flag_outliers(
        documents(spark, [*rows, *outliers, *rule_violations, *edge_case_rows()]),
        min_group=30,
    ).collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        row[0] for row in [*rows, *outliers, *rule_violations, *edge_case_rows()]
    )
    flags_by_id = {row.doc_id: (row.base_failed, row.kept) for row in actual}
    assert {flags_by_id[row[0]] for row in rows} | {flags_by_id[9005]} == {
        (False, True)
    }
    assert {flags_by_id[row[0]] for row in outliers} == {(False, False)}
    assert {flags_by_id[doc_id] for doc_id in (310, 311, 9000, 9001, 9006)} == {
        (True, False)
    }


@pytest.mark.parametrize(
    "rows, kept",
    [
        ([], []),
        ([(1, generate_text(1, 50)), (2, generate_text(1, 50))], [(True,), (True,)]),
    ],
)
def test_empty_input_and_identical_texts_have_no_outliers(spark, rows, kept):
    assert collect_sorted_rows(flag_outliers(documents(spark, rows)), "kept") == kept
