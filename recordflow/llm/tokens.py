"""Encode texts as token IDs using a vocabulary file from the ``tokenizers`` library."""

import os
from collections.abc import Sequence
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from recordflow.llm.arrays import sizes_to_offsets

TOKEN_ID_DTYPE = np.dtype("<u4")

# Each worker caches words and their token IDs until the cache reaches this size. Entries are never evicted.
MAX_CACHE_BYTES = 48 << 20

_TEXTS_AT_ONCE, _WORDS_AT_ONCE = 1000, 64
_PROBE_TEXT = " It's  2\tplain words,\nplain  words \r\n(été) "
_PROBE_PARTS = ["It's", "2", "plain", "words", ",", "plain", "words", "(été)"]

# Punctuation that is tokenized separately from the preceding letters.
_PUNCTUATION = "!#$%&)*,.:;?"


class TokenEncoder:
    """Encodes texts without special tokens.

    If the tokenizer drops whitespace and splits letters from punctuation, a text's token IDs are the concatenated IDs
    of those parts. Each distinct part is then encoded only once, which is several times faster. Other tokenizers fall
    back to encoding whole texts.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._by_word = bool(suffix) and self._encoded([_PROBE_TEXT]) == [
            b"".join(self._encoded(_PROBE_PARTS))
        ]
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self._known = pa.schema(
            {"word": pa.large_string(), "ids": pa.large_binary()}
        ).empty_table()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of ``texts`` and each text's offset into them."""
        texts = texts.cast(pa.large_string()).fill_null("")
        if not self._by_word:
            return _flatten_token_blobs(
                pa.array(self._encoded(texts.to_pylist()), pa.large_binary())
            )
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        parts = pa.concat_arrays(
            _split_trailing_punctuation(dict_encoded.dictionary)
        ).dictionary_encode()
        part_blobs = self._remembered(parts.dictionary).take(parts.indices)
        num_words = len(dict_encoded.dictionary)
        word_blobs = pc.binary_join_element_wise(
            part_blobs[:num_words],
            part_blobs[num_words:],
            pa.scalar(b"", part_blobs.type),
        )
        ids, offsets = _flatten_token_blobs(word_blobs.take(dict_encoded.indices))
        return ids, offsets[sizes_to_offsets(words.value_lengths().to_numpy())]

    def _encoded(self, texts: Sequence[str]) -> list[bytes]:
        return [
            np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()
            for batch in batched(texts, _TEXTS_AT_ONCE)
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]

    def _encoded_letters(self, words: Sequence[str]) -> list[bytes]:
        """Encode alphabetic words. It is faster to encode them as one text and split at the end-of-word tokens."""
        [joined] = self._encoded([" ".join(words)])
        ends = (
            np.flatnonzero(self._ends_word[np.frombuffer(joined, TOKEN_ID_DTYPE)]) + 1
        ) * TOKEN_ID_DTYPE.itemsize
        if len(ends) != len(words):
            return self._encoded(words)
        return [joined[start:end] for start, end in pairwise([0, *ends.tolist()])]

    def _remembered(self, distinct_words: pa.Array) -> pa.Array:
        indices = pc.index_in(self._known["word"], value_set=distinct_words)
        hits = indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(distinct_words)), hits)
        is_alpha = pc.utf8_is_alpha(distinct_words.take(misses)).to_numpy(
            zero_copy_only=False
        )
        misses = np.concatenate([misses[is_alpha], misses[~is_alpha]])
        num_alpha = is_alpha.sum()
        words = distinct_words.take(misses)
        batches = batched(
            words[:num_alpha].to_numpy(zero_copy_only=False), _WORDS_AT_ONCE
        )
        ids = [
            *chain.from_iterable(map(self._encoded_letters, batches)),
            *self._encoded(words[num_alpha:].to_pylist()),
        ]
        new_entries = pa.table([words, ids], schema=self._known.schema)
        entries = pa.concat_tables(
            [self._known.filter(indices.is_valid()), new_entries]
        )
        if len(new_entries) and self._known.nbytes < MAX_CACHE_BYTES:
            self._known = pa.concat_tables([self._known, new_entries])
        return (
            entries["ids"]
            .combine_chunks()
            .take(np.argsort(np.concatenate([hits, misses])))
        )


def _split_trailing_punctuation(words: pa.Array) -> list[pa.Array]:
    """Split each word into its letters and trailing punctuation. Any other word stays whole, with an empty suffix.

    The last letter must be ASCII, since others may normalise to end in an accent that merges with the punctuation.
    """
    trimmed = pc.ascii_rtrim(words, _PUNCTUATION)
    can_split = pc.and_(
        pc.utf8_is_alpha(trimmed),
        pc.ascii_is_alpha(pc.utf8_slice_codeunits(trimmed, -1)),
    )
    prefixes = pc.if_else(can_split, trimmed, words)
    has_suffix = pc.not_equal(prefixes, words)
    suffixes = pc.replace_substring_regex(
        words.filter(has_suffix), f"^[^{_PUNCTUATION}]+", "", max_replacements=1
    )
    return [
        prefixes,
        pc.replace_with_mask(
            pa.repeat(pa.scalar("", words.type), len(words)), has_suffix, suffixes
        ),
    ]


def _flatten_token_blobs(blobs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    offsets = sizes_to_offsets(
        pc.binary_length(blobs).to_numpy() // TOKEN_ID_DTYPE.itemsize
    )
    return (
        np.frombuffer(blobs.buffers()[2] or b"", TOKEN_ID_DTYPE, offsets[-1]),
        offsets,
    )
