"""Quality scoring with a factorisation machine (Rendle, "Factorization Machines", ICDM 2010).

Each feature (a hashed word, a structural statistic or a metadata value) has a weight and a
low-dimensional vector of latent factors. The interaction between two features is the dot product
of their vectors, and the sum over all pairs is computed in linear time as half of

    (sum of x * v) ** 2 - sum of (x * v) ** 2.

The model is trained on a bounded sample of labelled rows, and scores any number of rows without a
shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playworth.llm.documents import document_id
from playworth.llm.features import (
    NUM_STRUCTURE_FEATURES,
    CsrMatrix,
    TokenisedWords,
    compute_structure_features,
)
from playworth.llm.training import (
    collect_examples,
    sample_labelled_docs,
    score_column,
    sigmoid,
)
from playworth.sources import files

MAX_TRAINING_ROWS = 8_000
QUALITY_THRESHOLD = 0.5

# Metadata derived from the text alone: its log2 size bucket, whether it is plain ASCII, and
# whether it contains a URL.
TEXT_METADATA_EXPRS = (
    "floor(log2(1 + coalesce(octet_length(text), 0)))",
    "coalesce(octet_length(text) = length(text), true)",
    "coalesce(contains(text, '://'), false)",
)

_WORD_HASH_BITS = 16
_NUM_METADATA_FEATURES = 2**12
_METADATA_OFFSET = 2**_WORD_HASH_BITS
_STRUCTURE_OFFSET = _METADATA_OFFSET + _NUM_METADATA_FEATURES
_NUM_FEATURES = _STRUCTURE_OFFSET + NUM_STRUCTURE_FEATURES
_MAX_Z_SCORE = 4

_STEPS, _BATCH_ROWS = 400, 48
_LEARNING_RATE = 0.2
_PENALTY = 1e-4
_INITIAL_SPREAD = 0.02


@dataclass(frozen=True)
class FactorisationMachine:
    """A bias and one row of ``parameters`` per feature: its weight, then its latent factors."""

    bias: float
    parameters: np.ndarray

    def margins(self, matrix: CsrMatrix) -> np.ndarray:
        """Return the log odds of label 1 for each row."""
        return _forward(self.bias, self.parameters, matrix)[0]


@dataclass(frozen=True)
class QualityModel:
    """A factorisation machine with its metadata expressions and feature scaling parameters."""

    machine: FactorisationMachine
    metadata: tuple[str, ...]
    centre: np.ndarray
    spread: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        payload = files.read_json(spark, path)
        parameters, mean, std = (
            np.array(values, np.float32) for values in payload["arrays"]
        )
        machine = FactorisationMachine(payload["bias"], parameters)
        return cls(machine, tuple(payload["metadata"]), mean, std)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a JSON file so it can score other corpora without retraining."""
        arrays = [
            values.tolist()
            for values in (self.machine.parameters, self.centre, self.spread)
        ]
        payload = {
            "bias": self.machine.bias,
            "metadata": self.metadata,
            "arrays": arrays,
        }
        files.write_json(spark, path, payload)

    def scores(self, texts: pa.Array, metadata_indices: pa.ListArray) -> pa.Array:
        """Return the probability of label 1 for each text, given its hashed metadata features."""
        matrix = _standardise_features(
            _extract_features(texts, metadata_indices), self.centre, self.spread
        )
        return pa.array(sigmoid(self.machine.margins(matrix).astype(np.float64)))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    metadata: Sequence[str] = TEXT_METADATA_EXPRS,
    rank: int = 8,
    max_rows: int = MAX_TRAINING_ROWS,
) -> QualityModel:
    """Train a model with ``rank`` latent factors on at most ``max_rows`` labelled documents.

    ``metadata`` lists SQL expressions over ``docs``, such as column names. Each distinct value,
    including null, becomes a feature. Rows with no value in ``label_col`` are ignored. If there are
    no labelled rows, every document scores 0.5 and passes the default threshold.
    """
    sample = sample_labelled_docs(
        docs,
        labels,
        label_col,
        max_rows,
        _metadata_feature_indices(metadata).alias("tags"),
    )
    matrix, label_values = collect_examples(
        sample.rows, lambda batch: _extract_features(batch["text"], batch["tags"])
    )
    y_true = np.array(label_values, bool)
    statistics = matrix.values[matrix.columns >= _STRUCTURE_OFFSET].reshape(
        -1, NUM_STRUCTURE_FEATURES
    )
    statistics = (
        statistics if len(matrix) else np.zeros((1, NUM_STRUCTURE_FEATURES), np.float32)
    )
    mean = statistics.mean(axis=0)
    std = np.maximum(statistics.std(axis=0), 0.05)
    matrix = _standardise_features(matrix, mean, std)
    machine = fit_factorisation_machine(
        matrix, y_true, sample.weights(y_true), _NUM_FEATURES, rank
    )
    return QualityModel(machine, tuple(metadata), mean, std)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the predicted probability of label 1.

    Empty and null texts are scored on their statistics like any other text. See :mod:`.documents`
    for other edge cases.
    """
    return docs.select(document_id(), _score(docs, model).alias("score"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep the rows that score at least ``threshold``, preserving all columns."""
    return docs.where(_score(docs, model) >= threshold)


def fit_factorisation_machine(
    matrix: CsrMatrix, y_true: np.ndarray, weights: np.ndarray, features: int, rank: int
) -> FactorisationMachine:
    """Minimise logistic loss with AdaGrad, using mini-batches sampled by weight with a fixed seed."""
    bias = 0.0
    parameters = np.zeros((features, 1 + rank), np.float32)
    if not len(matrix):
        return FactorisationMachine(bias, parameters)
    rng = np.random.default_rng(0)
    seen_features = np.flatnonzero(np.bincount(matrix.columns))
    parameters[seen_features, 1:] = rng.normal(
        0, _INITIAL_SPREAD, (len(seen_features), rank)
    )
    bias_grad_sq_sum = 1.0
    grad_sq_sums = np.ones_like(parameters)
    for batch_indices in rng.choice(
        len(matrix), (_STEPS, _BATCH_ROWS), p=weights / weights.sum()
    ):
        batch = matrix.take(batch_indices)
        margins, terms, sums = _forward(bias, parameters, batch)
        errors = (sigmoid(margins) - y_true[batch_indices]).astype(np.float32)
        # Before scaling by error and feature value, a factor's gradient is the sum of the other
        # features' terms, and a weight's gradient is 1.
        entry_grads = batch.per_entry(sums) - terms
        entry_grads[:, 0] = 1
        entry_grads *= (batch.per_entry(errors) * batch.values)[:, None]
        active_features, inverse = np.unique(batch.columns, return_inverse=True)
        gradient = np.column_stack(
            [np.bincount(inverse, grad) for grad in entry_grads.T]
        )
        gradient += _PENALTY * _BATCH_ROWS * parameters[active_features]
        grad_sq_sums[active_features] += np.square(gradient)
        parameters[active_features] -= (
            _LEARNING_RATE * gradient / np.sqrt(grad_sq_sums[active_features])
        )
        bias_grad_sq_sum += errors.sum() ** 2
        bias -= float(_LEARNING_RATE * errors.sum() / np.sqrt(bias_grad_sq_sum))
    return FactorisationMachine(bias, parameters)


def _forward(
    bias: float, parameters: np.ndarray, matrix: CsrMatrix
) -> tuple[np.ndarray, ...]:
    """Return the row margins, the per-entry terms (value times parameters) and their row sums."""
    terms = parameters.take(matrix.columns, axis=0) * matrix.values[:, None]
    sums = matrix.row_sums(terms)
    sum_of_squares = matrix.row_sums(np.einsum("ef,ef->e", terms[:, 1:], terms[:, 1:]))
    return (
        bias + sums[:, 0] + (np.square(sums[:, 1:]).sum(axis=1) - sum_of_squares) / 2,
        terms,
        sums,
    )


def _metadata_feature_indices(metadata: Sequence[str]) -> Column:
    """Hash each metadata expression and its value to a feature index."""
    hashes = [F.hash(F.lit(expr), F.expr(expr).cast("string")) for expr in metadata]
    indices = [
        _METADATA_OFFSET + F.pmod(value, F.lit(_NUM_METADATA_FEATURES))
        for value in hashes
    ]
    return F.array(*indices).cast("array<int>")


def _score(docs: DataFrame, model: QualityModel) -> Column:
    return score_column(
        docs.sparkSession,
        model.scores,
        "double",
        _metadata_feature_indices(model.metadata),
    )


def _extract_features(texts: pa.Array, metadata_indices: pa.ListArray) -> CsrMatrix:
    """Build a feature matrix from word frequencies, metadata and structural statistics.

    Word features are square roots of relative frequencies, so their L2 norm is 1 at any text length.
    """
    words = TokenisedWords(texts)
    counts = words.counts(_WORD_HASH_BITS)
    sqrt_frequencies = np.sqrt(
        counts.values / counts.per_entry(words.per_text.astype(np.float32))
    )
    statistics = compute_structure_features(texts, words, counts)
    return (
        CsrMatrix(counts.offsets, counts.columns, sqrt_frequencies)
        .beside(
            CsrMatrix.dense(
                metadata_indices.flatten().to_numpy().reshape(len(texts), -1), 1.0
            )
        )
        .beside(
            CsrMatrix.dense(np.arange(_STRUCTURE_OFFSET, _NUM_FEATURES), statistics)
        )
    )


def _standardise_features(
    matrix: CsrMatrix, mean: np.ndarray, std: np.ndarray
) -> CsrMatrix:
    values = matrix.values.copy()
    is_statistic = matrix.columns >= _STRUCTURE_OFFSET
    z_scores = (values[is_statistic].reshape(-1, NUM_STRUCTURE_FEATURES) - mean) / std
    values[is_statistic] = z_scores.clip(-_MAX_Z_SCORE, _MAX_Z_SCORE).ravel()
    return CsrMatrix(matrix.offsets, matrix.columns, values)
