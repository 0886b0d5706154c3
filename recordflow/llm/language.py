"""Language identification by rank-order profiles, after Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994).

A profile lists the most frequent character n-grams in descending order of frequency. A document's distance to a
language is the out-of-place measure: the sum of the rank differences of all n-grams in the document's profile.
"""

import unicodedata
from dataclasses import dataclass
from functools import cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.arrays import find_sorted, segment_ids, count_by_key
from recordflow.llm.blocks import TextBlock, map_blocks, map_texts
from recordflow.llm.frames import require, top_n_per_key

UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 5

# Broadcast size limit for the rank matrix, which has one cell per language and distinct n-gram across all profiles.
MAX_MODEL_BYTES = 512 << 20

# Letters and marks all lie in the first four planes of Unicode, apart from variation selectors.
_CODE_POINT_LIMIT = 0x40000
_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageProfiles:
    """``ranks[i, j]`` is the rank of ``grams[i]`` in ``languages[j]``, or -1. The last row is for unknown n-grams."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int


def train_language_profiles(docs: DataFrame, size: int = 1000) -> LanguageProfiles:
    """Build a profile for each ``lang`` from the ``size`` most frequent n-grams across all of its texts.

    Rows with a null ``lang`` or no letters are ignored, and duplicate rows are counted each time. Frequency ties are
    broken by n-gram hash.
    """
    require(1 <= size < 1 << 15, "A profile must have between 1 and 32,767 n-grams")
    letter_table = _build_letter_table()

    def count_ngrams(batch: pa.RecordBatch, block: TextBlock) -> list:
        encoded_langs = batch["lang"].dictionary_encode()
        rows_by_lang = (
            np.flatnonzero(encoded_langs.indices.to_numpy() == code)
            for code in range(len(encoded_langs.dictionary))
        )
        counts_by_lang = [
            count_by_key(
                np.concatenate(
                    [
                        _hash_char_ngrams(block.texts[row], letter_table)
                        for row in lang_rows
                    ]
                )
            )
            for lang_rows in rows_by_lang
        ]
        languages = encoded_langs.dictionary.take(
            segment_ids(np.array([len(grams) for grams, _ in counts_by_lang]))
        )
        return [languages, *map(np.concatenate, zip(*counts_by_lang))]

    labelled = (
        docs.select("lang", "text")
        .filter("lang IS NOT NULL")
        .filter(F.col("text").rlike(r"\p{L}"))
    )
    counts = (
        map_blocks(labelled, count_ngrams, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .sum("n")
    )
    profiles = top_n_per_key(
        counts.toDF("lang", "gram", "n"), ["lang"], [F.desc("n"), "gram"], size
    )
    n_cells = profiles.agg(F.count_distinct("lang") * F.count_distinct("gram")).first()[
        0
    ]
    require(
        2 * n_cells <= MAX_MODEL_BYTES,
        "The profiles are too large to broadcast: use fewer languages or n-grams",
    )

    profile_table = profiles.toArrow()
    languages, columns = np.unique(
        profile_table["lang"].to_numpy(), return_inverse=True
    )
    grams, rows = np.unique(profile_table["gram"].to_numpy(), return_inverse=True)
    ranks = np.full((len(grams) + 1, len(languages)), -1, np.int16)
    ranks[rows, columns] = profile_table["rank"].to_numpy() - 1
    return LanguageProfiles(languages.tolist(), grams, ranks, size)


def identify_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    document_grams: int = 300,
    tolerance: float = 0.1,
) -> DataFrame:
    """Add the predicted language, ``lang_pred``, and a ``score`` from 0 (no shared n-grams) to 1 (identical ranks).

    ``candidates`` lists all languages within ``tolerance`` of the best score; mixed-language texts have several.

    Only ``text`` is read. Its ``document_grams`` most frequent n-grams are compared, and an n-gram missing from a
    language's profile incurs a penalty equal to the profile size. Ties go to the language that sorts first. Null texts,
    texts without letters, and all texts if the profiles are empty, get ``und`` with score 0 and no candidates. All rows
    (including duplicates) and columns are preserved, except that existing columns with the three output names are
    overwritten. Empty input gives empty output.
    """
    require(
        document_grams >= 1 and tolerance >= 0,
        "document_grams must be positive, and the tolerance not negative",
    )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (profiles.grams, profiles.ranks, _build_letter_table())
    )
    languages = profiles.languages
    penalty = profiles.size

    def predict_language(text: bytes) -> tuple[str, float, list[str]]:
        vocabulary, ranks, letter_table = broadcast_model.value
        grams, counts = count_by_key(_hash_char_ngrams(text, letter_table))
        if not len(grams) or not languages:
            return UNDETERMINED, 0.0, []
        sort_keys = grams - (counts << 32)
        if len(sort_keys) > document_grams:
            sort_keys = np.partition(sort_keys, document_grams)[:document_grams]
        language_ranks = ranks[find_sorted(np.sort(sort_keys) & 0xFFFFFFFF, vocabulary)]
        rank_diffs = np.minimum(
            np.abs(language_ranks - np.arange(len(sort_keys))[:, None]), penalty
        )
        scores = 1 - np.where(language_ranks < 0, penalty, rank_diffs).sum(axis=0) / (
            penalty * len(sort_keys)
        )
        best = scores.argmax()
        return (
            languages[best],
            scores[best],
            list(compress(languages, scores >= scores[best] - tolerance)),
        )

    def predict_block(block: TextBlock) -> list:
        return [list(column) for column in zip(*map(predict_language, block.texts))]

    text_with_letters = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    prediction = map_texts(
        text_with_letters,
        predict_block,
        "lang_pred string, score double, candidates array<string>",
    )
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "candidates")}
    )


def filter_by_language(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = 0.2
) -> DataFrame:
    """Keep rows that score at least ``min_score`` and whose ``lang``, if not null, is among their candidate languages.

    This keeps texts that quote another language at length, but drops those clearly written in another language.
    """
    predictions = identify_languages(
        docs.select("text", "lang", F.struct("*").alias("document")), profiles
    )
    lang_matches = F.array_contains("candidates", F.coalesce("lang", "lang_pred"))
    return predictions.filter(lang_matches & (F.col("score") >= min_score)).select(
        "document.*"
    )


@cache
def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and marks, and maps everything else to a space."""
    characters = map(chr, range(_CODE_POINT_LIMIT))
    return np.array(
        [
            ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else _SPACE
            for c in characters
        ],
        "<u4",
    )


def _hash_char_ngrams(text: bytes, letter_table: np.ndarray) -> np.ndarray:
    """Return a 32-bit hash of each character n-gram, with runs of letters separated and padded by single spaces."""
    padded = f" {text.decode(errors='replace')} ".encode("utf-32-le")
    code_points = letter_table.take(np.frombuffer(padded, "<u4"), mode="clip")
    is_letter = code_points != _SPACE
    if not is_letter.any():
        return code_points[:0]
    code_points = code_points[np.concatenate([[True], is_letter[1:] | is_letter[:-1]])]
    grams = [code_points * _HASH_MULTIPLIER]
    for length in range(1, MAX_NGRAM_LENGTH):
        prefix_hashes = grams[-1][:-1]
        grams.append(
            (prefix_hashes ^ (prefix_hashes >> 15) ^ code_points[length:])
            * _HASH_MULTIPLIER
        )
    return np.concatenate(grams)
