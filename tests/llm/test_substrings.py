"""Tests for passage deduplication against a bytewise rolling hash and a substring search for removed spans."""

import random
from collections import Counter
from itertools import pairwise
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from recordflow.llm.blocks import TextBlock
from recordflow.llm.substrings import (
    chunk_bounds,
    gear_hashes,
    remove_repeated_passages,
)
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import documents, edge_case_rows, generate_text

# Synthetic CJK text with no spaces.
UNSPACED_TEXT = "".join(chr(0x4E00 + i * i % 1999) for i in range(400))


def chunks(text: str, *preceding_texts: str) -> list[str]:
    block = TextBlock(pa.array([*preceding_texts, text]))
    bounds = chunk_bounds(block)
    return [
        block.data[a:b].tobytes().decode()
        for a, b in pairwise(bounds[bounds >= block.starts[-1]])
    ]


@given(st.binary(min_size=1, max_size=100))
def test_gear_hashes_match_rolling_hash_reference(data):
    rolling_hash, expected = 0, []
    for byte in data:
        rolling_hash = (
            (rolling_hash << 1) + int(gear_hashes(np.array([byte], np.uint8))[0])
        ) & 0xFFFF
        expected.append(rolling_hash)
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


@given(st.text(max_size=400), st.text(max_size=100))
def test_chunking_is_lossless_and_independent_of_preceding_text(text, preceding_text):
    assert "".join(chunks(text)) == text
    assert chunks(text, preceding_text) == chunks(text)


def test_insertion_changes_only_nearby_chunks():
    text = generate_text("shift", 2000)
    assert len(chunks(text)) > 200
    assert (
        len(set(chunks(text)) - set(chunks(f"{text[:3001]}inserted{text[3001:]}"))) <= 3
    )


def corpus_with_duplicate_spans() -> dict[int, str]:
    passages = [
        generate_text(f"passage{i}", 51, ("aa", "bb", "cc")[i % 3]) for i in range(60)
    ]
    texts = {
        i: f"{generate_text(i, 10 + i % 40)} {passages[i % 60]} {generate_text(-i - 1, i % 30)}"
        for i in range(180)
    }
    texts |= {
        200 + i: f"{generate_text(f'clean{i}', 300)}\nAll rights reserved."
        for i in range(20)
    }
    repeated_passage = generate_text("inner", 70)
    return texts | {
        300: f"{repeated_passage} between {repeated_passage}",
        301: texts[200],
        302: f"一{UNSPACED_TEXT}",
        303: f"二三{UNSPACED_TEXT}四",
    }


def assert_later_occurrences_are_removed(spark):
    texts = corpus_with_duplicate_spans()
    rows_by_id = {
        row.doc_id: row
        for row in remove_repeated_passages(
            documents(spark, list(texts.items()))
        ).collect()
    }
    assert {i for i, row in rows_by_id.items() if row.removed_bytes} == {
        *range(60, 180),
        300,
        301,
        303,
    }
    assert rows_by_id[301].text == ""
    for doc_id, row in rows_by_id.items():
        data, bounds = texts[doc_id].encode(), [
            0,
            *(offset for span in row.removed_spans for offset in span),
            None,
        ]
        assert row.text.encode() == b"".join(
            data[a:b] for a, b in zip(bounds[::2], bounds[1::2])
        )
        assert row.removed_bytes == len(data) - len(row.text.encode())
        preceding_bytes = "".join(
            text for other_id, text in texts.items() if other_id < doc_id
        ).encode()
        assert all(
            data[start:end] in preceding_bytes + data[:start]
            for start, end in row.removed_spans
        )


def test_removes_later_occurrences_and_preserves_unique_texts(spark):
    assert_later_occurrences_are_removed(spark)


def test_removes_later_occurrences_without_broadcasts(spark, at_scale):
    assert_later_occurrences_are_removed(spark)


def test_deduplicates_periodic_passages_regardless_of_length(spark):
    # Synthetic spam: a word, a phrase or a few characters repeated many times.
    patterns = ["spam ", "buy it now ", "a ", "=", "xyz", "哈"]
    first_texts = {
        i: f"{generate_text(i, 30)} {pattern * 400} {generate_text(-i - 1, 30)}"
        for i, pattern in enumerate(patterns)
    }
    later_texts = {
        10 + i: f"Other{i} {pattern * (220 // len(pattern.encode()))} end{i}"
        for i, pattern in enumerate(patterns)
    }
    deduped_texts = dict(
        collect_sorted_rows(
            remove_repeated_passages(
                documents(spark, list((first_texts | later_texts).items()))
            ),
            "doc_id",
            "text",
        )
    )
    for i, pattern in enumerate(patterns):
        assert deduped_texts[i].startswith(
            f"{generate_text(i, 30)} {pattern * (78 // len(pattern.encode()))}"
        )
        assert deduped_texts[i].endswith(generate_text(-i - 1, 30))
        assert (
            (pattern * (220 // len(pattern)) not in deduped_texts[i])
            if " " in pattern
            else (deduped_texts[i] == first_texts[i])
        )
        assert deduped_texts[10 + i].startswith(f"Other{i} ") and deduped_texts[
            10 + i
        ].endswith(f"end{i}")
        assert len(deduped_texts[10 + i].encode()) < 100


def test_chunk_sizes_are_bounded_without_word_boundaries():
    for pattern in ("=", "ab", "哈", "abcdefghijklm", " "):
        sizes = [len(chunk.encode()) for chunk in chunks(pattern * 3000)]
        assert max(sizes) <= 72 and np.mean(sizes) >= 12


def test_detects_all_duplicate_passages_of_51_short_words(spark):
    rng, n_passages = random.Random(0), 5000

    def generate_words(n_words: int, max_length: int) -> str:
        # Build synthetic words from random letters.
        return " ".join(
            "".join(rng.choices(ascii_lowercase, k=rng.randint(1, max_length)))
            for _ in range(n_words)
        )

    passages = [generate_words(51, 1 + i % 8) for i in range(n_passages)]
    rows = [
        (
            i,
            f"{generate_words(i % 13, 8)} {passages[i % n_passages]} {generate_words(i % 7, 8)}",
        )
        for i in range(2 * n_passages)
    ]
    removed_bytes = dict(
        collect_sorted_rows(
            remove_repeated_passages(documents(spark, rows)), "doc_id", "removed_bytes"
        )
    )
    assert not any(removed_bytes[i] for i in range(n_passages))
    assert all(
        removed_bytes[n_passages + i] > 0.7 * len(passage)
        for i, passage in enumerate(passages)
    )


def test_edge_case_rows_pass_through_unchanged(spark):
    rows = [*edge_case_rows(), (None, generate_text("one", 60), "aa", "web")]
    deduped_df = remove_repeated_passages(documents(spark, rows))
    columns = ("doc_id", "text", "lang", "source", "spans", "removed_bytes")
    assert Counter(collect_sorted_rows(deduped_df, *columns)) == Counter(
        (*row, "extra", 0) for row in rows
    )
    assert remove_repeated_passages(documents(spark, [])).collect() == []
