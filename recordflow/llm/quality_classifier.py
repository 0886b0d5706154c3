"""A quality classifier trained by co-training, following Blum and Mitchell (1998).

One logistic regression uses text content, the other only page metadata. In each round, both score the whole unlabelled
corpus and exchange their most confident predictions as pseudo-labels. A quarter of the labels is held out to calibrate
the two views and to learn their ensemble weights.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.llm import arrays
from recordflow.llm.blocks import PADDING_BYTES, TextBlock, ngram_hashes, map_texts
from recordflow.llm.frames import sample_labels, require, top_n_per_key
from recordflow.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from recordflow.operators.keyed import first_per_key
from recordflow.sources.workspace import materialize

VIEWS = ("content", "metadata")

_WORD_BUCKETS = 64
_LONGEST_WORD = 15
_METADATA_BUCKETS = 1 << 14
_CONTENT_TYPE = np.float16
_PSEUDO_LABEL_WEIGHT = 0.25

# Byte classes whose relative frequencies are used as features. All other bytes form one extra class.
_BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\r\n",
    b".",
    b",;:",
    b"!?",
    b"'\"",
    b"()[]{}<>",
    b"#$%&*@^~",
    b"|/\\_=+-",
)
_REPEAT_NGRAM_ORDERS = (1, 3)
_NUM_CONTENT_FEATURES = (
    len(_BYTE_CLASSES)
    + 1
    + _LONGEST_WORD
    + _WORD_BUCKETS
    + len(_REPEAT_NGRAM_ORDERS)
    + 2
)


@dataclass(frozen=True)
class ViewModel:
    """Logistic regression ``weights`` for one ``view``, with its ``calibration`` slope and intercept."""

    view: str
    weights: np.ndarray
    calibration: np.ndarray

    def log_odds(self, features: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Return the calibrated log odds that each document is high quality."""
        return (
            _build_feature_matrix(self.view, features) @ self.weights
        ) * self.calibration[0] + self.calibration[1]


def page_metadata_features() -> list[Column]:
    """Return categorical features that ignore a page's wording: source, language, size, layout and title format."""
    title = F.substring_index("text", "\n", 1)
    num_lines = F.size(F.split("text", "\n"))
    sizes = [
        F.col("n_chars"),
        num_lines,
        F.try_divide("n_chars", num_lines),
        F.length(title),
    ]
    return [
        F.col("source"),
        F.col("lang"),
        *(F.floor(2 * F.log2(size + 1.0)) for size in sizes),
        title.rlike(r"\p{Ll}"),
        F.regexp_extract(title, r"[^\p{L}\p{N}\s]", 0),
    ]


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column],
    exchanges: int = 3,
    labels_per_exchange: int = 300,
    confidence: float = 0.95,
    max_labels: int = 20_000,
    threshold: float = 0.5,
) -> DataFrame:
    """Return each input row's ``doc_id``, its probability of being high quality (``score``) and a ``kept`` flag.

    ``content_score`` and ``metadata_score`` are the per-view probabilities. ``labels`` has ``doc_id`` and ``quality``
    (0 or 1); at most ``max_labels`` documents are sampled from it, and the rest are treated as unlabelled. ``metadata``
    columns are treated as categorical. Each co-training round lets a view pseudo-label ``labels_per_exchange`` more
    documents per class, provided their probability is at least ``confidence``. Ties are broken by ID.

    Null text is treated as empty, and null metadata as its own category. Null and conflicting labels are ignored; with
    no labels, all scores are 0.5. Rows with a null or duplicate ID are scored normally, but labelled rows are
    deduplicated by ID for training. Other columns are ignored, and empty input gives an empty result.
    """
    require(
        exchanges >= 0 and labels_per_exchange >= 1 and max_labels >= 1,
        "The exchanges and bounds must be positive",
    )
    require(0.5 <= confidence < 1, "The confidence must be at least 0.5 and under 1")
    feature_indices = [
        F.pmod(F.hash(F.lit(i), x), F.lit(_METADATA_BUCKETS))
        for i, x in enumerate([F.lit(0), *metadata])
    ]
    content = map_texts(F.col("text"), _content_features, "content binary")["content"]
    doc_features = docs.select(
        "doc_id", content.alias("content"), F.array(*feature_indices).alias("metadata")
    )
    features = materialize(
        doc_features.join(
            sample_labels(labels, "quality", max_labels), "doc_id", "left"
        )
    )

    labelled = first_per_key(features.filter("label IS NOT NULL"), ["doc_id"], VIEWS)
    sample = (
        labelled.withColumn("apart", F.hash("doc_id") % 4 == 0)
        .toArrow()
        .sort_by("doc_id")
    )
    holdout, training = (
        sample.filter(pc.field("apart") == is_holdout) for is_holdout in (True, False)
    )
    models = [_fit_view(view, training, training[:0], holdout) for view in VIEWS]
    for exchange in range(1, exchanges + 1):
        pseudo_labelled = _select_pseudo_labels(
            features.filter("label IS NULL"),
            models,
            exchange * labels_per_exchange,
            confidence,
        )
        models = [
            _fit_view(
                view,
                training,
                pseudo_labelled.filter(pc.field("teacher") != view),
                holdout,
            )
            for view in VIEWS
        ]
    ensemble_weights = _calibrate(
        [model.log_odds(holdout[model.view]) for model in models], holdout
    ).tolist()

    log_odds = [_predict_log_odds(model) for model in models]
    combined = (
        ensemble_weights[0] * log_odds[0]
        + ensemble_weights[1] * log_odds[1]
        + ensemble_weights[2]
    )
    score, *view_scores = (1 / (1 + F.exp(-value)) for value in (combined, *log_odds))
    view_columns = [
        value.alias(f"{view}_score") for view, value in zip(VIEWS, view_scores)
    ]
    return features.select(
        "doc_id",
        score.alias("score"),
        (score >= threshold).alias("kept"),
        *view_columns,
    )


def _content_features(block: TextBlock) -> list:
    """Compute square-root frequencies of byte classes, word lengths, hashed words and repeated n-grams, plus length."""
    words = block.words
    doc_indices = arrays.segment_ids(words.sizes)
    positions = arrays.segment_positions(words.sizes)

    def count_per_doc(
        row_indices: np.ndarray, values: np.ndarray, num_bins: int
    ) -> np.ndarray:
        return np.bincount(
            row_indices * num_bins + values, minlength=len(block) * num_bins
        ).reshape(len(block), num_bins)

    byte_to_class = np.zeros((256, len(_BYTE_CLASSES) + 1))
    for class_index, class_bytes in enumerate(_BYTE_CLASSES):
        byte_to_class[list(class_bytes), class_index] = 1
    byte_to_class[:, -1] = 1 - byte_to_class.sum(axis=1)
    byte_counts = count_per_doc(
        arrays.segment_ids(block.ends - block.starts + PADDING_BYTES),
        block.data[PADDING_BYTES:],
        256,
    )
    byte_counts[:, ord("\n")] -= PADDING_BYTES
    histograms = [
        byte_counts @ byte_to_class,
        count_per_doc(
            doc_indices,
            np.minimum(words.ends - words.starts, _LONGEST_WORD) - 1,
            _LONGEST_WORD,
        ),
        count_per_doc(
            doc_indices,
            arrays.hash_to_range(block.word_hashes, _WORD_BUCKETS),
            _WORD_BUCKETS,
        ),
    ]
    frequencies = [
        counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        for counts in histograms
    ]
    for order in _REPEAT_NGRAM_ORDERS:
        keys = np.sort(
            (doc_indices << 32)
            + arrays.hash_to_range(
                ngram_hashes(block.word_hashes, positions, order), 1 << 32
            )
        )
        frequencies.append(
            np.bincount(doc_indices[~arrays.run_start_mask(keys)], minlength=len(block))
            / np.maximum(words.sizes, 1)
        )
    features = np.column_stack(
        [*map(np.sqrt, frequencies), np.log1p(words.sizes) / 10, np.ones(len(block))]
    )
    return [
        arrays.to_blobs(
            features.astype(_CONTENT_TYPE).ravel(),
            np.arange(len(block) + 1) * _NUM_CONTENT_FEATURES,
        )
    ]


def _build_feature_matrix(
    view: str, features: pa.Array | pa.ChunkedArray
) -> np.ndarray | SparseMatrix:
    if view == "content":
        return (
            arrays.from_blobs(features, _CONTENT_TYPE)
            .reshape(-1, _NUM_CONTENT_FEATURES)
            .astype(np.float64)
        )
    feature_indices, sizes = arrays.from_lists(features)
    return SparseMatrix(
        arrays.segment_ids(sizes),
        feature_indices,
        np.ones(len(feature_indices)),
        (len(sizes), _METADATA_BUCKETS),
    )


def _fit_view(
    view: str, training: pa.Table, pseudo_labelled: pa.Table, holdout: pa.Table
) -> ViewModel:
    examples = pa.concat_tables(
        [table.select([view, "label"]) for table in (training, pseudo_labelled)],
        promote_options="permissive",
    )
    sample_weights = np.repeat(
        [1, _PSEUDO_LABEL_WEIGHT], [len(training), len(pseudo_labelled)]
    )
    # Frequencies vary far less than one-hot features, so they need weaker regularisation to allow larger weights.
    ridge = 0.02 if view == "content" else 1.0
    weights = fit_logistic(
        _build_feature_matrix(view, examples[view]),
        examples["label"].to_numpy(),
        sample_weights,
        ridge,
    )
    return ViewModel(
        view,
        weights,
        _calibrate([_build_feature_matrix(view, holdout[view]) @ weights], holdout),
    )


def _calibrate(log_odds: list[np.ndarray], holdout: pa.Table) -> np.ndarray:
    """Fit Platt scaling on smoothed labels, returning one slope per array in ``log_odds`` and an intercept.

    Two synthetic rows act as a prior that the inputs are already calibrated, stabilising the fit when labels are scarce.
    """
    labels = holdout["label"].to_numpy()
    prior_log_odds = np.array([-3.0, 3.0])
    num_positive = labels.sum()
    num_negative = len(labels) - labels.sum()
    targets = np.append(
        np.where(
            labels == 1, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
        ),
        sigmoid(prior_log_odds),
    )
    matrix = np.column_stack(
        [
            *(np.append(values, prior_log_odds) for values in log_odds),
            np.ones(len(targets)),
        ]
    )
    return fit_logistic(matrix, targets, ridge=0.01)


def _predict_log_odds(model: ViewModel) -> Column:
    def predict(features: pa.Array) -> pa.Array:
        return pa.array(model.log_odds(features))

    return F.arrow_udf(predict, "double")(model.view)


def _select_pseudo_labels(
    unlabelled: DataFrame, models: list[ViewModel], limit: int, confidence: float
) -> pa.Table:
    """Return the features of up to ``limit`` highest-confidence documents for each ``teacher`` and ``label``."""
    predictions = [
        F.struct(
            F.lit(model.view).alias("teacher"),
            _predict_log_odds(model).alias("log_odds"),
        )
        for model in models
    ]
    high_confidence = (
        unlabelled.select("doc_id", *VIEWS, F.inline(F.array(*predictions)))
        .filter(F.abs("log_odds") >= float(np.log(confidence / (1 - confidence))))
        .withColumn("label", (F.col("log_odds") > 0).cast("int"))
    )
    pseudo_labelled = top_n_per_key(
        high_confidence,
        ["teacher", "label"],
        [F.abs("log_odds").desc(), "doc_id"],
        limit,
    )
    return pseudo_labelled.toArrow().sort_by(
        [("label", "ascending"), ("rank", "ascending")]
    )
