"""A quality classifier: a support vector machine on naive Bayes features (Wang and Manning, 2012).

Binary n-gram features are scaled by their log-count ratio between good and bad documents. A linear
model with hinge loss is fitted to them by dual coordinate descent (Hsieh et al., 2008), and Platt scaling
calibrates its margin into a probability (Platt, 1999).
"""

from dataclasses import dataclass, replace
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, coalesce, col, lit, xxhash64

from spikewatch.llm.features import SparseRows, map_slices, token_ngrams
from spikewatch.llm.rows import text_or_empty
from spikewatch.llm.sampling import bounded_sample

FEATURE_BITS = 20
MAX_TRAINING_ROWS = 8_000
MAX_TRAINING_BYTES = 24 << 20
MIN_SCORE = 0.3

_TEXT_BATCH_SIZE = 64
_FOLDS = 3
_MAX_EPOCHS = 50
_TOLERANCE = 0.1
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier: log-count ``ratios`` and ``weights`` per hashed n-gram, plus Platt scaling parameters."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def margins(self, ngrams: SparseRows) -> np.ndarray:
        vectors = ngrams.normalised(self.ratios[ngrams.columns])
        return vectors.sums(vectors.values * self.weights[vectors.columns]) + self.bias

    def probability(self, text: Column) -> Column:
        """Return the probability that the full text is good quality.

        Null or empty text has no n-grams, so its margin is just the bias.
        """

        @arrow_udf("double")
        def quality_scores(texts: pa.Array) -> pa.Array:
            margins = map_slices(token_ngrams(texts, FEATURE_BITS), self.margins)
            return pa.array(_sigmoid(self.slope * margins + self.shift))

        return quality_scores(coalesce(text, lit("")))

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a ``score`` column with values from 0 to 1."""
        return documents.withColumn("score", self.probability(col("text")))

    def keep_good(
        self, documents: DataFrame, min_score: float = MIN_SCORE
    ) -> DataFrame:
        """Filter to documents that score at least ``min_score``."""
        return documents.filter(self.probability(col("text")) >= min_score)


def fit(
    documents: DataFrame,
    labels: DataFrame,
    cost: float = 1.0,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> QualityModel:
    """Fit the classifier on the documents that ``labels`` (doc_id, quality) marks 1 for good or 0 for bad.

    Training uses a deterministic sample of distinct labelled texts, capped at ``max_rows`` rows and
    ``max_bytes`` bytes. Other label values and null ids are ignored; an id with both labels counts for both.
    With only one class, all texts score near that class. With no labels, all texts score 0.5.
    """
    valid_labels = labels.filter(
        col("quality").isin(0, 1) & col("doc_id").isNotNull()
    ).select("doc_id", "quality")
    matched_labels = valid_labels.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    ).distinct()
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "quality").limit(
        max_rows
    )
    examples = documents.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    sample = bounded_sample(
        examples.select("text", "quality"), max_rows, max_bytes
    ).toArrow()
    if not len(sample):
        return QualityModel(*np.zeros((2, 1 << FEATURE_BITS), np.float32), bias=0.0)
    sort_indices = np.argsort(sample["draw"].to_numpy())
    index_batches = np.array_split(
        sort_indices, -(-len(sort_indices) // _TEXT_BATCH_SIZE)
    )
    text_batches = (
        pa.array([sample["text"][row] for row in rows]) for rows in index_batches
    )
    ngrams = [
        batch for texts in text_batches for batch in token_ngrams(texts, FEATURE_BITS)
    ]
    is_positive = sample["quality"].to_numpy()[sort_indices] == 1

    # Margins on training examples are overconfident, so calibrate the sigmoid on out-of-fold margins.
    folds = np.arange(len(is_positive)) % _FOLDS
    margins = np.zeros(len(is_positive))
    for held_out in (folds == fold for fold in range(_FOLDS)):
        margins[held_out] = map_slices(
            ngrams, _fit_margin(ngrams, is_positive, ~held_out, cost).margins
        )[held_out]
    slope, shift = _fit_sigmoid(margins, is_positive)
    return replace(
        _fit_margin(ngrams, is_positive, np.ones_like(is_positive), cost),
        slope=slope,
        shift=shift,
    )


def log_count_ratios(
    ngrams: list[SparseRows], is_positive: np.ndarray, train_mask: np.ndarray
) -> np.ndarray:
    """Compute the log ratio of each n-gram's smoothed relative frequency in positive versus negative rows.

    Only rows in ``train_mask`` are counted. N-grams absent from both classes carry no signal and get zero.
    """
    counts = np.zeros((2, 1 << FEATURE_BITS), np.float32)
    for (columns, _), label in compress(
        zip((row for batch in ngrams for row in batch.rows()), is_positive), train_mask
    ):
        counts[int(label), columns] += 1
    seen = counts.any(axis=0)
    negative_freqs, positive_freqs = (
        (count + 1) / float(count.sum() + seen.sum() + 1) for count in counts
    )
    return np.log(positive_freqs / negative_freqs) * seen


def dual_coordinate_descent(
    examples: list[tuple[np.ndarray, np.ndarray]],
    signs: list[int],
    width: int,
    cost: float,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise half their squared L2 norm plus ``cost`` times the hinge loss.

    Each step solves exactly for one example's Lagrange multiplier, clipped to [0, cost]. ``examples`` are
    sparse (columns, values) pairs.
    """
    weights = np.zeros(width, np.float32)
    bias = 0.0
    multipliers = [0.0] * len(examples)
    hessian_diag = [float(values @ values) + 1 for _, values in examples]
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_violation = 0.0
        for row in rng.permutation(len(examples)).tolist():
            columns, values = examples[row]
            gradient = signs[row] * (float(weights.take(columns) @ values) + bias) - 1
            step = (
                min(max(multipliers[row] - gradient / hessian_diag[row], 0.0), cost)
                - multipliers[row]
            )
            if step:
                multipliers[row] += step
                weights[columns] += step * signs[row] * values
                bias += step * signs[row]
                max_violation = max(max_violation, abs(step) * hessian_diag[row])
        if max_violation < _TOLERANCE:
            break
    return weights, bias


def _fit_margin(
    ngrams: list[SparseRows],
    is_positive: np.ndarray,
    train_mask: np.ndarray,
    cost: float,
) -> QualityModel:
    ratios = log_count_ratios(ngrams, is_positive, train_mask)
    examples = list(
        compress(
            (
                row
                for batch in ngrams
                for row in batch.normalised(ratios[batch.columns]).rows()
            ),
            train_mask,
        )
    )
    signs = np.where(is_positive[train_mask], 1, -1).tolist()
    return QualityModel(
        ratios, *dual_coordinate_descent(examples, signs, len(ratios), cost)
    )


def _fit_sigmoid(margins: np.ndarray, is_positive: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression on the margins by Newton's method. Label smoothing keeps the coefficients finite."""
    targets = np.where(
        is_positive,
        (is_positive.sum() + 1) / (is_positive.sum() + 2),
        1 / ((~is_positive).sum() + 2),
    )
    design = np.column_stack([margins, np.ones_like(margins)])
    ridge = np.diag([1e-2, 1e-6])
    coefficients = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(design @ coefficients)
        hessian = (design.T * probs * (1 - probs)) @ design + ridge
        coefficients -= np.linalg.solve(
            hessian, design.T @ (probs - targets) + ridge @ coefficients
        )
    return float(coefficients[0]), float(coefficients[1])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
