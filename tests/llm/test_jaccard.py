"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter

import pytest

from recordflow.llm import jaccard
from recordflow.llm.jaccard import drop_near_duplicates, similarity_components
from recordflow.llm.shingles import find_overlap_candidates
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import documents, lowercase_words, edge_case_rows, generate_text

COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def brute_force_components(
    rows: list[tuple], shingle_size: int = 5, threshold_pct: int = 80
) -> Counter:
    word_lists = [lowercase_words(row[1]) for row in rows]
    shingles = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
            if words
        }
        for words in word_lists
    ]
    valid_indices = [
        i for i, row in enumerate(rows) if row[0] is not None and shingles[i]
    ]
    adjacency = {
        i: [
            j
            for j in valid_indices
            if i != j
            and 100 * len(shingles[i] & shingles[j])
            >= threshold_pct * len(shingles[i] | shingles[j])
        ]
        for i in valid_indices
    }
    result = Counter()
    for i, row in enumerate(rows):
        component = [i]
        for node in component:
            component += [
                neighbour
                for neighbour in adjacency.get(node, [])
                if neighbour not in component
            ]
        result[
            row[0],
            len(shingles[i]),
            min(rows[node][0] for node in component),
            len(adjacency.get(i, [])),
        ] += 1
    return result


def apply_word_edits(text: str, n_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(["", "new", f"new{seed} word"])
    return " ".join(words)


def edge_case_corpus() -> list[tuple]:
    numbered_words = [f"w{i}" for i in range(400)]
    passage = generate_text("passage", 100)
    texts = [
        *(apply_word_edits(generate_text("crowd", 150), i % 5, i) for i in range(50)),
        *(apply_word_edits(generate_text(i // 3, 90), i % 3, i) for i in range(45)),
        *(f"{passage} {generate_text(f'own{i}', 3 * i)}" for i in range(20)),
        *(" ".join(numbered_words[start : start + 104]) for start in range(0, 290, 11)),
        *(" ".join(f"t{i}" for i in range(length)) for length in (104, 84, 67)),
        *[generate_text("copy", 40)] * 30,
        *[
            "One two",
            "one\n\tTWO ",
            "one two three",
            "É",
            "é",
            "a a a a a",
            "a a a a a a a a",
            "a a a a",
        ],
        apply_word_edits(generate_text("long", 30_000), 200, 0),
        generate_text("nameless", 50),
        generate_text("other", 70),
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *edge_case_rows()]


def test_components_and_edge_counts_match_brute_force(spark):
    rows = edge_case_corpus()
    assert Counter(
        collect_sorted_rows(similarity_components(documents(spark, rows)), *COLUMNS)
    ) == brute_force_components(rows)


@pytest.mark.parametrize("size, percent", [(5, 80), (2, 50)])
def test_finds_all_edges_across_split_groups(spark, at_scale, size, percent):
    rows = edge_case_corpus()
    components_df = similarity_components(documents(spark, rows), size, percent)
    assert Counter(
        collect_sorted_rows(components_df, *COLUMNS)
    ) == brute_force_components(rows, size, percent)


def test_finds_overlap_candidates_across_batches(spark, small_portions):
    texts = [
        *(generate_text(i % 30, 50) for i in range(90)),
        *(f"{generate_text(i, 50)} {generate_text(-i, 50)}" for i in range(1, 30)),
    ]
    candidates_df = find_overlap_candidates(
        documents(spark, list(enumerate(texts))).select("doc_id", "text"), 5, 80
    )
    assert collect_sorted_rows(candidates_df, "doc_id") == [(i,) for i in range(90)]


def test_deduplication_keeps_one_document_per_component(spark):
    text = generate_text("original", 200)
    docs = documents(
        spark,
        [
            (3, text),
            (1, apply_word_edits(text, 1, 0)),
            (2, text.upper()),
            *edge_case_rows(),
        ],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(collect_sorted_rows(deduped_df, "doc_id", "text")) == Counter(
        {(1, apply_word_edits(text, 1, 0)), *(r[:2] for r in edge_case_rows())}
    )


@pytest.mark.parametrize("size, percent", [(5, 80), (2, 50)])
def test_skipping_connected_sets_preserves_components(spark, at_scale, size, percent):
    rows = edge_case_corpus()[: -len(edge_case_rows())]
    deduped_df = drop_near_duplicates(documents(spark, rows), size, percent)
    assert collect_sorted_rows(deduped_df, "doc_id") == sorted(
        {(row[2],) for row in brute_force_components(rows, size, percent)}
    )


def test_large_duplicate_cluster_needs_at_most_one_probe_per_document(
    spark, at_scale, monkeypatch
):
    probe_counts, original_fn = [], jaccard._opened

    def count_probes(hosts, sets, probes, threshold_pct):
        probe_counts.append(probes.count())
        return original_fn(hosts, sets, probes, threshold_pct)

    monkeypatch.setattr(jaccard, "_opened", count_probes)
    near_duplicates = [
        (i, f"{generate_text('template', 100)} number{i}") for i in range(300)
    ]
    assert collect_sorted_rows(
        drop_near_duplicates(documents(spark, near_duplicates)), "doc_id"
    ) == [(0,)]
    assert 0 < sum(probe_counts) <= len(near_duplicates)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, "")]])
def test_corpus_without_words_has_no_edges(spark, rows):
    assert Counter(
        collect_sorted_rows(similarity_components(documents(spark, rows)), *COLUMNS)
    ) == brute_force_components(rows)
