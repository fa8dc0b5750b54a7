"""Toxicity detection with a chain of linear classifiers (Read et al., "Classifier Chains", 2011).

Each classifier predicts one category from a text's hashed word features and the probabilities of
the preceding categories; the last one predicts the overall label. Classifiers are trained on
*out-of-fold* predictions of their predecessors, which match the uncertainty on unseen texts.

The chain is trained on a bounded sample of labelled rows and scores any number of rows without a
shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from types import MappingProxyType
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playworth.llm.documents import document_id
from playworth.llm.features import CsrMatrix, TokenisedWords
from playworth.llm.training import (
    collect_examples,
    sample_labelled_docs,
    score_column,
    sigmoid,
)
from playworth.sources import files

MAX_TRAINING_ROWS = 12_000
THRESHOLD = 0.5

# English keywords that assign a category to a text already labelled toxic. They only provide
# training labels when per-category labels are missing; no text is ever flagged by this list.
CATEGORY_KEYWORDS = MappingProxyType(
    {
        "insult": ("dumb", "fool", "idiot", "imbecile", "loser", "moron", "stupid"),
        "contempt": (
            "disgusting",
            "filth",
            "garbage",
            "scum",
            "trash",
            "vermin",
            "worthless",
        ),
        "threat": ("hurt", "kill", "murder", "shoot", "stab", "strangle"),
    }
)
FALLBACK_CATEGORY = "other_abuse"

_FEATURE_BITS = 22
_STEM_BYTES = (5, 7)
_NUM_FOLDS = 3
# Feature selection: the minimum in-category to out-of-category frequency ratio, the minimum
# z-score, and the maximum number of features per classifier (the most significant are kept).
_MIN_RATIO = 8.0
_MIN_SIGNIFICANCE = 3.0
_MAX_FEATURES = 20_000
_CHAINED_FEATURE_SCALE = 2.0
_REG_PARAM = 0.05
_NUM_ITERATIONS = 150


@dataclass(frozen=True)
class CategoryClassifier:
    """A logistic model over selected features; chained probabilities follow the hashed features."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def probabilities(self, matrix: CsrMatrix) -> np.ndarray:
        """Return the probability of this classifier's category for each row."""
        matrix = _slice_features(matrix, self.features)
        return sigmoid(
            self.bias + matrix.row_sums(self.weights[matrix.columns] * matrix.values)
        )


@dataclass(frozen=True)
class ToxicityChain:
    """Classifiers keyed by category, in the order they are applied."""

    links: dict[str, CategoryClassifier]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a chain written by :meth:`save`."""
        classifiers = {
            name: CategoryClassifier(
                np.array(features, np.int64), np.array(weights), bias
            )
            for name, (features, weights, bias) in files.read_json(spark, path).items()
        }
        return cls(classifiers)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the chain as a JSON file, so it can filter other corpora without retraining."""
        serialised = {
            name: (
                classifier.features.tolist(),
                classifier.weights.tolist(),
                classifier.bias,
            )
            for name, classifier in self.links.items()
        }
        files.write_json(spark, path, serialised)

    def probabilities(self, texts: pa.Array) -> pa.StructArray:
        """Return the per-category probabilities for each text."""
        matrix = _extract_text_features(texts)
        predictions = []
        matrix = matrix.among(
            np.concatenate([clf.features for clf in self.links.values()])
        )
        for position, clf in enumerate(self.links.values()):
            predictions.append(clf.probabilities(matrix))
            matrix = _append_probability_feature(matrix, position, predictions[-1])
        return pa.StructArray.from_arrays(predictions, list(self.links))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    categories: Sequence[str] | Mapping[str, Sequence[str]] = CATEGORY_KEYWORDS,
    max_rows: int = MAX_TRAINING_ROWS,
) -> ToxicityChain:
    """Train a classifier chain ending in ``label_col`` on at most ``max_rows`` labelled documents.

    ``categories`` lists additional 0/1 columns of ``labels`` in chain order, with null treated as
    0. If there are no such columns, pass a mapping of category to keywords instead: a toxic text is
    assigned every category whose keywords it contains, or ``other_abuse`` if none match. Rows with
    a null ``label_col`` are ignored. A chain trained without any toxic text flags nothing.
    """
    use_keywords = isinstance(categories, Mapping)
    flags = (
        []
        if use_keywords
        else [F.col(name).cast("int").eqNullSafe(1) for name in categories]
    )
    sample = sample_labelled_docs(
        docs, labels, label_col, max_rows, given=F.array(*flags)
    )
    names = (
        [*categories, FALLBACK_CATEGORY, label_col]
        if use_keywords
        else [*categories, label_col]
    )
    targets_col = F.array_append(
        _keyword_category_flags(categories) if use_keywords else "given", F.col("label")
    )
    examples = sample.rows.select("doc_id", targets_col.alias("label"), "text")
    matrix, label_rows = collect_examples(
        examples, lambda chunk: _extract_text_features(chunk["text"])
    )
    targets = np.array(label_rows, bool).reshape(-1, len(names))
    classifiers = fit_chain(matrix, targets, sample.weights(targets[:, -1]))
    return ToxicityChain(dict(zip(names, classifiers, strict=True)))


def score_toxicity(
    docs: DataFrame, chain: ToxicityChain, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id``, ``score``, ``toxic`` flag and scores for all ``categories``.

    Empty or null text is scored like text with none of the selected features. See
    :mod:`.documents` for how other edge cases are handled.
    """
    scored = docs.select(
        document_id(), _predict_probabilities(docs, chain).alias("categories")
    )
    score = F.col("categories")[list(chain.links)[-1]]
    return scored.select(
        "doc_id",
        score.alias("score"),
        (score >= threshold).alias("toxic"),
        "categories",
    )


def drop_toxic(
    docs: DataFrame, chain: ToxicityChain, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter out the rows that :func:`score_toxicity` flags, keeping all columns."""
    return docs.where(
        _predict_probabilities(docs, chain)[list(chain.links)[-1]] < threshold
    )


def fit_chain(
    matrix: CsrMatrix, targets: np.ndarray, weights: np.ndarray
) -> list[CategoryClassifier]:
    """Fit a classifier per ``targets`` column, using earlier ones' out-of-fold predictions."""
    classifiers = []
    folds = np.arange(len(matrix)) % _NUM_FOLDS
    chained_features = CsrMatrix.dense(0, np.empty((len(matrix), 0)))
    for position, target in enumerate(targets.T):
        # One training mask per held-out fold, plus a final mask that includes every row.
        train_masks = [folds != fold for fold in range(_NUM_FOLDS + 1)]
        selections = [
            _select_discriminative_features(matrix, target, mask)
            for mask in train_masks
        ]
        reduced = matrix.among(
            np.concatenate([features for features, _ in selections])
        ).beside(chained_features)
        *fold_models, full_model = (
            _fit_classifier(
                reduced,
                np.r_[features, 2**_FEATURE_BITS + np.arange(position)],
                np.r_[log_ratios, np.full(position, _CHAINED_FEATURE_SCALE)],
                target,
                weights * mask,
            )
            for (features, log_ratios), mask in zip(
                selections, train_masks, strict=True
            )
        )
        out_of_fold = np.choose(
            folds, [model.probabilities(reduced) for model in fold_models]
        )
        chained_features = _append_probability_feature(
            chained_features, position, out_of_fold
        )
        classifiers.append(full_model)
    return classifiers


def _keyword_category_flags(categories: Mapping[str, Sequence[str]]) -> Column:
    """Return a flag per keyword category plus a no-match flag; all are false for non-toxic text."""
    words = F.split(F.lower("text"), r"\P{L}+")
    matches = F.array(
        *[
            F.arrays_overlap(words, F.lit(list(keywords)))
            for keywords in categories.values()
        ]
    )
    flags = F.array_append(matches, ~F.array_contains(matches, True))
    return F.when(F.col("label"), flags).otherwise(
        F.lit([False] * (len(categories) + 1))
    )


def _predict_probabilities(docs: DataFrame, chain: ToxicityChain) -> Column:
    fields = ", ".join(f"`{name}`: double" for name in chain.links)
    return score_column(docs.sparkSession, chain.probabilities, f"struct<{fields}>")


def _extract_text_features(texts: pa.Array) -> CsrMatrix:
    """Return hashed word and stem counts, partially normalised by text length.

    This lets two insults count in a short text without an isolated word flagging a long one.
    """
    words = TokenisedWords(texts)
    counts = words.counts(_FEATURE_BITS, _STEM_BYTES)
    length_norm = counts.per_entry(np.sqrt(1 + words.per_text / 100).astype(np.float32))
    return CsrMatrix(
        counts.offsets, counts.columns, np.sqrt(counts.values / length_norm)
    )


def _append_probability_feature(
    matrix: CsrMatrix, position: int, probability: np.ndarray
) -> CsrMatrix:
    return matrix.beside(
        CsrMatrix.dense(2**_FEATURE_BITS + position, probability[:, None])
    )


def _slice_features(matrix: CsrMatrix, features: np.ndarray) -> CsrMatrix:
    """Select the columns in ``features``, which must be ascending, and reindex them from 0."""
    matrix = matrix.among(features)
    return CsrMatrix(
        matrix.offsets, np.searchsorted(features, matrix.columns), matrix.values
    )


def _select_discriminative_features(
    matrix: CsrMatrix, target: np.ndarray, train_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features strongly over-represented in a category, and their log-count ratios."""
    pos_freqs, neg_freqs = (
        _document_frequencies(matrix, train_mask & mask) for mask in (target, ~target)
    )
    if not pos_freqs.any() or not neg_freqs.any():
        return np.empty(0, np.int64), np.empty(0)
    features = np.flatnonzero(pos_freqs > 1)
    pos_counts = pos_freqs[features]
    neg_counts = neg_freqs[features]
    odds = pos_freqs.sum() / neg_freqs.sum()
    z_scores = (pos_counts - odds * neg_counts) / np.sqrt(
        (pos_counts + neg_counts) * odds
    )
    meets_min_ratio = pos_counts >= _MIN_RATIO * odds * neg_counts
    candidates = np.flatnonzero(meets_min_ratio & (z_scores >= _MIN_SIGNIFICANCE))
    top = np.sort(
        candidates[np.argsort(-z_scores[candidates], kind="stable")[:_MAX_FEATURES]]
    )
    return features[top], np.log((pos_counts[top] + 2) / (odds * neg_counts[top] + 2))


def _document_frequencies(matrix: CsrMatrix, row_mask: np.ndarray) -> np.ndarray:
    counts = np.zeros(2**_FEATURE_BITS, np.int32)
    for row in np.flatnonzero(row_mask).tolist():
        counts[matrix.columns[matrix.offsets[row] : matrix.offsets[row + 1]]] += 1
    return counts


def _fit_classifier(
    matrix: CsrMatrix,
    features: np.ndarray,
    feature_scales: np.ndarray,
    target: np.ndarray,
    weights: np.ndarray,
) -> CategoryClassifier:
    """Fit an L2-regularised logistic regression with AdaGrad, starting from the prior log-odds.

    Features are multiplied by ``feature_scales``, so those that may be noise are penalised most
    (Wang and Manning, "Baselines and Bigrams", ACL 2012).
    """
    matrix = _slice_features(matrix, features)
    values = matrix.values * feature_scales[matrix.columns]
    prior_log_odds = np.log(
        (weights[target].sum() + 0.5) / (weights[~target].sum() + 1)
    )
    parameters = np.r_[np.zeros(len(features)), prior_log_odds]
    squared_grad_sum = np.ones(len(parameters))
    for _ in range(_NUM_ITERATIONS):
        margins = parameters[-1] + matrix.row_sums(parameters[matrix.columns] * values)
        errors = (sigmoid(margins) - target) * weights
        loss_gradient = np.bincount(
            matrix.columns, matrix.per_entry(errors) * values, len(features)
        )
        gradient = np.r_[loss_gradient + _REG_PARAM * parameters[:-1], errors.sum()]
        squared_grad_sum += np.square(gradient)
        parameters -= gradient / np.sqrt(squared_grad_sum)
    return CategoryClassifier(
        features, parameters[:-1] * feature_scales, float(parameters[-1])
    )
