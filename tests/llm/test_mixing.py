"""Tests for source mixing against iteratively redistributed targets."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from recordflow.functions.columns import switch
from recordflow.llm.mixing import mix_sources
from recordflow.llm.queries import build_training_mix
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import documents, edge_case_rows, generate_text, words

SOURCES = ["hot"] * 6 + ["b", "b", "Z", "é", "tiny"]
ROWS = [
    (
        i,
        generate_text(i, 5 if SOURCES[i % 11] == "tiny" else 20 + i % 90),
        "aa",
        SOURCES[i % 11],
    )
    for i in range(220)
]


def expected_redistributed_targets(rows: list[tuple]) -> dict:
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(words(text))
    weights = {
        s: (3, 1, 2)[i % 3]
        for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))
    }
    capped = {}
    while True:
        words_per_weight = (1.5 * sizes.total() - sum(capped.values())) / sum(
            w for s, w in weights.items() if s not in capped
        )
        newly_capped = {
            s: 2 * sizes[s]
            for s in sizes
            if s not in capped and words_per_weight * weights[s] > 2 * sizes[s]
        }
        if not newly_capped:
            return {s: capped.get(s, words_per_weight * weights[s]) for s in sizes}
        capped |= newly_capped


def test_every_source_meets_its_target_with_edge_case_rows(spark):
    rows = [*ROWS, *edge_case_rows(), (500, "", "aa", "wordless")]
    usage = build_training_mix(documents(spark, rows)).usage().collect()
    assert Counter((row.doc_id, row.size) for row in usage) == Counter(
        (row[0], len(words(row[1]))) for row in rows
    )
    assert all(0 <= row.taken <= 2 * row.size for row in usage)
    for source, target in expected_redistributed_targets(rows).items():
        source_rows = [row for row in usage if row.source == source]
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert sum(row.taken for row in source_rows) == pytest.approx(target, abs=0.5)


def test_slots_hold_fixed_size_blocks_and_every_prefix_approximates_mix_ratios(
    spark, at_scale
):
    docs = documents(spark, ROWS)
    weight = switch(F.col("source"), {"hot": 5, "b": 3, "Z": 1, "é": 1, "tiny": -1})
    columns = ("slot", "offset", "words", "source", "doc_id", "first_word", "epoch")
    segments = collect_sorted_rows(
        mix_sources(docs, weight, block_words=16).pieces, *columns
    )
    assert segments == collect_sorted_rows(
        mix_sources(docs.repartition(5), weight, block_words=16).pieces, *columns
    )

    words_by_slot = defaultdict(int)
    source_by_slot = {}
    for slot, offset, length, source, *_ in segments:
        assert (offset, source) == (
            words_by_slot[slot],
            source_by_slot.setdefault(slot, source),
        )
        words_by_slot[slot] += length
    totals = Counter(source_by_slot.values())
    running_counts = Counter()
    assert set(totals) == {"hot", "b", "Z", "é"}
    for count, (slot, source) in enumerate(source_by_slot.items(), 1):
        running_counts[source] += 1
        assert words_by_slot[slot] == 16 or running_counts[source] == totals[source]
        assert all(
            abs(running_counts[name] - count * totals[name] / len(source_by_slot)) < 4
            for name in totals
        )


def test_sampled_documents_are_intact_and_repeat_once_per_epoch(spark):
    rows = [*ROWS, *edge_case_rows()]
    mix = mix_sources(documents(spark, rows), F.lit(1), budget=5)
    sampled_rows = collect_sorted_rows(
        mix.documents().select("document.*"),
        "doc_id",
        "text",
        "lang",
        "source",
        "target",
    )
    assert Counter(sampled_rows) == Counter(
        [(*row, "extra") for row in rows if words(row[1])] * 2
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    mix = build_training_mix(documents(spark, rows))
    assert collect_sorted_rows(mix.usage(), "doc_id", "target", "taken") == [
        (row[0], 0.0, 0) for row in rows
    ]
    assert mix.documents().isEmpty()
