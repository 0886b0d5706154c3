"""Tests for sequence packing using a linear first-fit reference and an exact token ID round trip."""

import os
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from recordflow.llm.packing import (
    assemble_sequences,
    first_fit_decreasing,
    pack_documents,
)
from recordflow.llm.tokens import TokenEncoder
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import SYLLABLES, documents, edge_case_rows, generate_text

BY_WORD = "word_bpe_49k.json"
BY_BYTE = "byte_bpe_50k.json"

EDGE_CASE_FRAGMENTS = [*"aB1.' \t\n\v\f\r\x1c\x85 ́İΣ😀", "'s", "<|endoftext|>"]


def path_of(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def encoders(name: str) -> tuple[TokenEncoder, Tokenizer]:
    return TokenEncoder(Path(path_of(name)).read_text("utf-8")), Tokenizer.from_file(
        path_of(name)
    )


@given(st.lists(st.integers(1, 20), max_size=60))
def test_first_fit_decreasing_matches_linear_search(lengths):
    bin_loads, expected = [0] * len(lengths), {}
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        bin_index = next(
            i for i, load in enumerate(bin_loads) if load + lengths[item] <= 20
        )
        expected[item] = (bin_index, bin_loads[bin_index])
        bin_loads[bin_index] += lengths[item]
    assert (
        dict(enumerate(zip(*first_fit_decreasing(np.array(lengths, int), 20))))
        == expected
    )


@pytest.mark.parametrize("name", [BY_WORD, BY_BYTE])
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_encoder_matches_reference_tokenizer(name, texts):
    encoder, tokenizer = encoders(name)
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_batch_encoding_preserves_token_ids_per_word():
    encoder, tokenizer = encoders(BY_WORD)
    texts = [
        f"{generate_text(i, 300, lang).title()} İstanbul, Aİ. ΟΔΟΣ. a!? a1. ?! b:)"
        for i, lang in enumerate(SYLLABLES)
    ]
    expected = [
        token_id
        for text in texts
        for token_id in tokenizer.encode(text, add_special_tokens=False).ids
    ]
    assert encoder.encode(pa.array(texts))[0].tolist() == expected


def test_segments_contain_every_token_once_and_fill_sequences(spark):
    rows = [
        *((i, generate_text(i, 3 + i * 7 % 150)) for i in range(400)),
        *edge_case_rows(),
    ]
    docs = documents(spark, rows)
    tokenizer = encoders(BY_WORD)[1]
    segments_df = pack_documents(
        docs, path_of(BY_WORD), 1, capacity=256, group_bytes=200_000
    )
    assert collect_sorted_rows(segments_df) == collect_sorted_rows(
        pack_documents(docs.repartition(7), path_of(BY_WORD), 1, 256, 200_000)
    )

    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        expected.update(
            (doc_id, start, len(ids), ids[start : start + 256].tobytes())
            for start in range(0, len(ids), 256)
        )
    assert (
        Counter(
            collect_sorted_rows(segments_df, "doc_id", "start", "doc_tokens", "ids")
        )
        == expected
    )

    sequences = defaultdict(bytes)
    for sequence_id, offset, length, ids in collect_sorted_rows(
        segments_df, "sequence_id", "offset", "length", "ids"
    ):
        assert (4 * offset, 4 * length) == (
            len(sequences[sequence_id]),
            len(ids),
        ) and offset + length <= 256
        sequences[sequence_id] += ids
    assert sum(map(len, sequences.values())) > 0.98 * 4 * 256 * len(sequences)
    padded = [
        (sequence_id, ids.ljust(4 * 256, b"\0"), len(ids) // 4)
        for sequence_id, ids in sequences.items()
    ]
    assert (
        collect_sorted_rows(
            assemble_sequences(segments_df, 256), "sequence_id", "ids", "length"
        )
        == padded
    )


def test_empty_table_produces_no_segments(spark):
    assert pack_documents(documents(spark, []), path_of(BY_WORD), 1).collect() == []
