"""Tests for approximate nearest neighbour search against brute force."""

import math
from itertools import product

import numpy as np
import pytest

from recordflow.llm.neighbours import nearest_neighbours
from recordflow.llm.stable_hashing import PStableLSHTables, perturbations
from tests.helpers import collect_sorted_rows, table
from tests.llm.corpus import with_conflicting_columns


def embeddings(spark, rows):
    return with_conflicting_columns(
        table(spark, "vec_id bigint, embedding array<double>", list(rows))
    )


def test_perturbations_cover_all_adjacent_buckets_in_likelihood_order():
    masks = perturbations(3, 1000)
    assert sorted(map(tuple, masks[:, :3] - masks[:, :2:-1])) == sorted(
        product((-1, 0, 1), repeat=3)
    )
    boundary_distances = np.sort(
        np.random.default_rng(0).random((200_000, 3)) / 2, axis=1
    )
    costs = masks @ (
        np.hstack([boundary_distances, 1 - boundary_distances[:, ::-1]]) ** 2
    ).mean(axis=0)
    assert (np.diff(costs) > -0.005).all()


def test_more_probes_improve_recall_with_few_false_positives():
    rng = np.random.default_rng(0)
    queries, unrelated_vectors = rng.normal(size=(2, 500, 32))
    neighbours = queries + rng.normal(size=(500, 32)) * 0.3
    single_probe, multi_probe = (
        PStableLSHTables(32, 2, 8, 6.0, probes, 0) for probes in (1, 64)
    )
    assert (
        single_probe.recall(queries, neighbours) < 0.5
        and multi_probe.recall(queries, neighbours) > 0.9
    )
    assert multi_probe.recall(queries, unrelated_vectors) < 0.05


def test_recall_scores_and_ties_with_heavily_duplicated_vector(spark, at_scale):
    rng = np.random.default_rng(0)
    points = (
        rng.normal(size=(30, 16))[np.arange(900) % 30]
        + rng.normal(size=(900, 16)) * 0.2
    ) * 3
    points[1::3], points[500] = points[1], rng.normal(size=16)
    vectors = embeddings(spark, enumerate(points.tolist()))
    actual = collect_sorted_rows(
        nearest_neighbours(vectors.filter("vec_id % 2 = 0"), vectors, probes=32)
    )
    assert [row[:2] for row in actual] == list(product(range(0, 900, 2), range(1, 6)))
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))

    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - 9 * np.eye(900)
    assert [row[3] for row in actual] == pytest.approx(
        [cosines[row[0], row[2]] for row in actual], abs=1e-12
    )
    exact_neighbours = np.argsort(-cosines.round(10), axis=1, kind="stable")[:, :5]
    assert np.mean([row[2] in exact_neighbours[row[0]] for row in actual]) >= 0.9
    assert [row[2] for row in actual if row[0] == 4] == [1, 7, 10, 13, 16]


def test_invalid_vectors_are_excluded(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [0.0, 1e300]),
        (3, [-1e-300, 0.0]),
        (None, [1.0, 1.0]),
    ]
    vectors = embeddings(spark, [*rows, *enumerate(invalid_vectors, 10)])
    assert collect_sorted_rows(nearest_neighbours(vectors, vectors)) == [
        (1, 1, 2, 0.0),
        (1, 2, 3, -1.0),
        (2, 1, 1, 0.0),
        (2, 2, 3, 0.0),
        (3, 1, 2, 0.0),
        (3, 2, 1, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_neighbours_without_candidates(spark, rows):
    assert (
        nearest_neighbours(embeddings(spark, rows), embeddings(spark, rows)).collect()
        == []
    )
