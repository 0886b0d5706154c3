"""A toxicity classifier regularised with counterfactual logit pairing.

Identity terms are overrepresented in abusive text, so a naive classifier learns to flag them. Following Garg et al.,
"Counterfactual Fairness in Text Classification through Robustness" (2019), each labelled sentence containing an
identity term is paired with copies that substitute another one, and training penalises the difference in log odds.

The model is a logistic regression on the log-scaled counts of a text's words and word stems, and on its length.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.llm import arrays
from recordflow.llm.blocks import TextBlock, map_blocks, map_texts, span_hashes
from recordflow.llm.frames import sample_labels, require
from recordflow.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from recordflow.operators.keyed import first_per_key
from recordflow.sources.workspace import materialize

# Terms for demographic groups. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("female", "male", "nonbinary", "transgender"),
    ("gay", "lesbian", "bisexual", "queer", "straight"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "sikh", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "sikhs", "atheists"),
    ("black", "white", "asian", "latino", "arab", "indigenous"),
    ("african", "american", "chinese", "european", "indian", "mexican"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("blind", "deaf", "disabled", "autistic"),
    ("elderly", "young"),
)

_STEM_BYTES = (4, 5, 7)
_RIDGE, _LASSO = 0.01, 0.3
_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")
_PREFILTER_SIZE = 1 << 18
_TRAINING_SCHEMA = (
    "columns array<int>, values array<double>, target double, importance double"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted hashes of ``terms``, and ``weights`` for each term, the text length and the intercept."""

    terms: np.ndarray
    weights: np.ndarray


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    pairing: float = 10.0,
    max_labels: int = 20_000,
    max_terms: int = 2048,
) -> ToxicityModel:
    """Train on the full text of at most ``max_labels`` documents, using the ``toxic`` column of ``labels``.

    The model keeps the ``max_terms`` terms most associated with toxicity and regularises weaker terms more heavily.
    ``pairing`` is the total weight of one sentence's counterfactuals relative to a labelled document; 0 disables them.
    Identical pairs are merged, and at most ``max_labels`` distinct pairs are used. Texts are deduplicated, and null or
    conflicting labels are ignored. With no labels, every text scores 0.5.
    """
    require(
        pairing >= 0 and max_labels >= 1 and max_terms >= 1,
        "The pairing weight and the bounds must be positive",
    )
    labelled = docs.select("doc_id", "text").join(
        sample_labels(labels, "toxic", max_labels), "doc_id"
    )
    deduplicated = first_per_key(labelled, ["doc_id"], ["text"])
    sample = materialize(
        deduplicated.select(_lowercase_text().alias("text"), "label").distinct()
    )
    terms, term_scores = _select_discriminative_terms(sample, max_terms)
    pairs = _build_counterfactual_rows(sample, terms, identity_terms).limit(max_labels)
    weighted = _build_labelled_rows(sample, terms).unionByName(
        pairs.withColumn("importance", F.col("importance") * pairing)
    )
    rows = weighted.withColumn("order", F.xxhash64("*")).toArrow().sort_by("order")

    scales = np.append(term_scores, [1, 1])
    lasso = np.append(np.full(len(terms), _LASSO), [0, 0])
    (columns, sizes), (values, _) = arrays.from_lists(
        rows["columns"]
    ), arrays.from_lists(rows["values"])
    matrix = SparseMatrix(
        arrays.segment_ids(sizes),
        columns,
        values * scales[columns],
        (len(rows), len(scales)),
    )
    weights = fit_logistic(
        matrix, rows["target"].to_numpy(), rows["importance"].to_numpy(), _RIDGE, lasso
    )
    return ToxicityModel(terms, weights * scales)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score``, the probability that ``text`` is toxic. All rows and other columns are preserved.

    The score depends only on the text, so duplicates score the same. Null or empty text is treated as having no known
    terms.
    """

    def score_block(block: TextBlock) -> list:
        return [sigmoid(_build_feature_matrix(block, model.terms) @ model.weights)]

    return docs.withColumn(
        "score", map_texts(_lowercase_text(), score_block, "score double")["score"]
    )


def generate_counterfactuals(
    text: str, identity_terms: Sequence[Sequence[str]]
) -> Iterator[tuple[str, list[str]]]:
    """Yield each sentence of lowercase ``text`` that contains an identity term, with all its single-term swaps."""
    alternatives = {
        term.lower(): [alt.lower() for alt in group if alt != term]
        for group in identity_terms
        for term in group
    }
    pattern = re.compile(
        rf"\b(?:{'|'.join(map(re.escape, sorted(alternatives, reverse=True)))})\b"
    )
    for sentence in (
        _SENTENCE_PATTERN.findall(text) if alternatives and pattern.search(text) else []
    ):
        swaps = [
            (term, alt)
            for term in sorted(set(pattern.findall(sentence)))
            for alt in alternatives[term]
        ]
        if swaps:
            yield sentence, [
                alt.join(re.split(rf"\b{re.escape(term)}\b", sentence))
                for term, alt in swaps
            ]


def _lowercase_text() -> Column:
    return F.lower(F.make_valid_utf8("text"))


def _extract_terms(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index and hash of every word and stem, and each document's log-scaled length."""
    data = block.data
    is_word_byte = (data - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
    # These UTF-8 lead bytes start Latin-1 symbols and general punctuation, such as curly quotes and dashes.
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        is_word_byte[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = (
            False
        )
    starts, ends, sizes = block.spans(is_word_byte)
    doc_indices = arrays.segment_ids(sizes)
    term_arrays = [(doc_indices, span_hashes(data, starts, ends))]
    for length in _STEM_BYTES:
        longer = np.flatnonzero(ends - starts > length)
        term_arrays.append(
            (
                doc_indices[longer],
                ~span_hashes(data, starts[longer], starts[longer] + length),
            )
        )
    return *map(np.concatenate, zip(*term_arrays)), np.log1p(sizes / 100)


def _build_feature_matrix(block: TextBlock, terms: np.ndarray) -> SparseMatrix:
    """Build a matrix with one row per text and columns for each of ``terms``, the text length and the intercept."""
    doc_indices, hashes, lengths = _extract_terms(block)
    prefilter = np.zeros(_PREFILTER_SIZE, bool)
    prefilter[arrays.hash_to_range(terms, _PREFILTER_SIZE)] = True
    candidates = np.flatnonzero(
        prefilter[arrays.hash_to_range(hashes, _PREFILTER_SIZE)]
    )
    term_indices = arrays.find_sorted(hashes[candidates], terms)
    num_features = len(terms) + 2
    intercept_cells = np.arange(1, len(block) + 1) * num_features - 1
    term_cells = (doc_indices[candidates] * num_features + term_indices)[
        term_indices >= 0
    ]
    cells, counts = arrays.count_by_key(
        np.concatenate([term_cells, intercept_cells - 1, intercept_cells])
    )
    rows, columns = np.divmod(cells, num_features)
    values = np.where(columns == len(terms), lengths[rows], 1 + np.log(counts))
    return SparseMatrix(rows, columns, values, (len(block), num_features))


def _select_discriminative_terms(
    sample: DataFrame, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms most overrepresented in toxic documents, with association scores scaled to at most 1."""

    def count_terms(batch: pa.RecordBatch, block: TextBlock) -> list:
        doc_indices, hashes, _ = _extract_terms(block)
        terms, term_indices = np.unique(hashes, return_inverse=True)
        doc_indices, term_indices = np.divmod(
            arrays.count_by_key((doc_indices << 32) + term_indices)[0], 1 << 32
        )
        return [
            terms.view(np.int64),
            np.bincount(term_indices),
            np.bincount(term_indices, batch["label"].to_numpy()[doc_indices]),
        ]

    base_rate = sample.agg(F.avg("label")).first()[0] or 0.0
    counts = map_blocks(
        sample, count_terms, "term long, documents long, toxic double"
    ).groupBy("term")
    excess = (F.sum("toxic") - base_rate * F.sum("documents")) / F.sqrt(
        F.sum("documents")
    )
    scored = counts.agg(excess.alias("excess"), F.sum("toxic").alias("toxic")).filter(
        "excess > 0 AND toxic > 1"
    )
    top_terms = scored.orderBy(F.desc("excess"), "term").limit(max_terms).toArrow()
    terms = top_terms["term"].to_numpy().view(np.uint64)
    scores = top_terms["excess"].to_numpy()
    return np.sort(terms), scores[np.argsort(terms)] / scores.max(initial=1)


def _build_labelled_rows(sample: DataFrame, terms: np.ndarray) -> DataFrame:
    def extract_features(batch: pa.RecordBatch, block: TextBlock) -> list:
        matrix = _build_feature_matrix(block, terms)
        offsets = np.searchsorted(matrix.rows, np.arange(len(block) + 1))
        feature_lists = [
            arrays.to_lists(part, offsets) for part in (matrix.columns, matrix.values)
        ]
        return [*feature_lists, batch["label"], np.ones(len(block))]

    return map_blocks(sample, extract_features, _TRAINING_SCHEMA)


def _build_counterfactual_rows(
    sample: DataFrame, terms: np.ndarray, identity_terms: Sequence[Sequence[str]]
) -> DataFrame:
    """Return the feature differences between sentences and their counterfactuals, most common first.

    With a target of 0.5, a row's loss is minimised when both sentences score the same, and grows like the absolute
    difference of their log odds.
    """

    def compute_feature_diffs(_: pa.RecordBatch, block: TextBlock) -> list:
        columns, values, weights = [], [], []
        for sentence, counterfactuals in generate_counterfactuals(
            b"\n".join(block.texts).decode(), identity_terms
        ):
            features = _build_feature_matrix(
                TextBlock(pa.array([sentence, *counterfactuals])), terms
            ).dense()
            for diff in features[1:] - features[0]:
                columns.append(np.flatnonzero(diff).tolist())
                values.append(diff[columns[-1]].tolist())
                weights.append(1 / len(counterfactuals))
        return [columns, values, [0.5] * len(weights), weights]

    diffs = map_blocks(sample, compute_feature_diffs, _TRAINING_SCHEMA).filter(
        F.size("columns") > 0
    )
    merged = diffs.groupBy("columns", "values", "target").agg(
        F.round(F.sum("importance"), 6).alias("importance")
    )
    return merged.orderBy(F.desc("importance"), "columns", "values")
