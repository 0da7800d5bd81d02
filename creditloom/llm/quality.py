"""A quality classifier: kernel ridge regression on document statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel. This makes the fit
linear, so each partition only has to compute a fixed-size partial sum of the normal equations.
"""

from __future__ import annotations

import math
import operator
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    stddev_pop,
)

from creditloom.llm.learning import (
    Calibration,
    lists_to_matrix,
    fit_isotonic,
    aggregate_labels,
    sum_over_partitions,
)
from creditloom.llm.rows import column
from creditloom.llm.texts import apply_row_udf, to_utf8_bytes
from creditloom.runtime import fits_broadcast, materialize

_SENTENCE_ENDS = b".!?"
_PUNCTUATION = ".,;:'\"-()?"
_SYMBOLS = set(string.punctuation) - set(_PUNCTUATION)
_CHARACTER_CLASSES = np.array(
    [
        [
            chr(byte) in char_class
            for char_class in (
                string.ascii_uppercase,
                string.digits,
                _PUNCTUATION,
                _SYMBOLS,
            )
        ]
        for byte in range(256)
    ],
    dtype=float,
)
_SHORT_WORD_BYTES = 3
_ROWS_PER_TASK = 20_000
_ROWS_PER_BATCH = 2048


def text_statistics(text: bytes) -> list[float]:
    """Compute length, repetition and prose-likeness statistics for a text. All are 0 for an empty text."""
    words = text.split()
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    word_counts = Counter(words)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    char_class_ratios = (
        np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        @ _CHARACTER_CLASSES
        / max(len(text), 1)
    )
    return [
        math.log1p(len(words)),
        math.log1p(len(words) / n_lines),
        math.log1p(word_lengths.sum() / n_words),
        np.count_nonzero(word_lengths <= _SHORT_WORD_BYTES) / n_words,
        (len(words) - len(word_counts)) / n_words,
        (max(word_counts.values(), default=1) - 1) / n_words,
        sum(map(operator.eq, words, words[1:])) / n_words,
        (len(lines) - len(set(lines))) / n_lines,
        sum(line[-1] in _SENTENCE_ENDS for line in lines) / n_lines,
        *np.sqrt(char_class_ratios),
    ]


_N_STATISTICS = len(text_statistics(b""))


@dataclass(frozen=True)
class FourierFeatureMap:
    """Random Fourier features whose inner products approximate a Gaussian kernel on standardized statistics."""

    centre: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, centre: np.ndarray, bandwidths: np.ndarray, n_features: int, seed: int
    ) -> FourierFeatureMap:
        """Sample a feature map for a kernel with the given bandwidth (standard deviation) for each statistic."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(centre), n_features)) / bandwidths[:, None]
        )
        return cls(centre, frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        return math.sqrt(2 / len(self.phases)) * np.cos(
            (statistics - self.centre) @ self.frequencies + self.phases
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. Out-of-distribution texts fall back to ``base_rate``, the fraction of good examples."""

    features: FourierFeatureMap
    weights: np.ndarray
    base_rate: float
    calibration: Calibration

    def score(self, text_column: str = "text") -> Column:
        """Return the probability that a text is good, using the full text and no shuffle. Null is treated as empty."""

        def predict_probability(text: bytes) -> float:
            ridge_score = (
                self.base_rate
                + self.features(np.array(text_statistics(text))) @ self.weights
            )
            return float(self.calibration(ridge_score - 0.5))

        return apply_row_udf(predict_probability, "DOUBLE", to_utf8_bytes(text_column))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
    n_features: int = 512,
    ridge: float = 0.1,
    seed: int = 42,
) -> QualityModel:
    """Fit a quality model on all documents that ``labels`` marks as good (1) or bad (0).

    Duplicate documents each count as an example; for duplicate and null labels see ``aggregate_labels``.
    With no labelled documents, every text scores 0.5. The calibration is fitted to leave-one-out
    scores, which ridge regression gives in closed form, so no holdout set is needed.
    """
    examples_df = _build_training_examples(
        docs,
        materialize(aggregate_labels(labels, label_column, id_column), "labels"),
        id_column,
        text_column,
    )
    statistics = [col("statistics")[index] for index in range(_N_STATISTICS)]
    moments = (
        array(*(coalesce(agg_fn(stat), lit(0.0)) for stat in statistics))
        for agg_fn in (avg, stddev_pop)
    )
    n_rows, base_rate, means, stddevs = examples_df.agg(
        count("*"), avg("label"), *moments
    ).first()
    bandwidths = math.sqrt(_N_STATISTICS) * np.where(
        np.array(stddevs) > 1e-6, stddevs, 1.0
    )
    feature_map = FourierFeatureMap.draw(np.array(means), bandwidths, n_features, seed)
    if not n_rows:
        return QualityModel(
            feature_map, np.zeros(n_features), 0.5, Calibration([0.0], [0.5])
        )

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
                chunk = batch.slice(start, _ROWS_PER_BATCH)
                yield feature_map(lists_to_matrix(chunk["statistics"])), chunk[
                    "label"
                ].to_numpy()

    def sum_normal_equations(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        products = (
            z.T @ np.column_stack([z, y - base_rate])
            for z, y in featurize_batches(batches)
        )
        return sum(products, np.zeros((n_features, n_features + 1)))

    n_partitions = math.ceil(n_rows / _ROWS_PER_TASK)
    examples_df = examples_df.repartition(n_partitions)
    equations = sum_over_partitions(
        examples_df, n_partitions, sum_normal_equations
    ).reshape(n_features, -1)
    # Avoid LU decomposition: OpenBLAS's threaded version can deadlock in a process that has forked, as PySpark's has.
    eigenvalues, eigenvectors = np.linalg.eigh(equations[:, :-1])
    inverse = eigenvectors / (eigenvalues + ridge) @ eigenvectors.T
    weights = inverse @ equations[:, -1]

    def compute_leave_one_out_margins(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for z, y in featurize_batches(batches):
            leverage = np.sum(z @ inverse * z, axis=1)
            loo_scores = y - (y - base_rate - z @ weights) / (1 - leverage)
            yield pa.record_batch(
                {"margin": loo_scores - 0.5, "label": y, "weight": np.ones(len(y))}
            )

    margins_df = examples_df.mapInArrow(
        compute_leave_one_out_margins, "margin DOUBLE, label DOUBLE, weight DOUBLE"
    )
    return QualityModel(feature_map, weights, base_rate, fit_isotonic(margins_df))


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return the ``statistics`` and ``label`` of each labelled document.

    A small label table is broadcast, so statistics are computed only for labelled texts. Otherwise
    they are computed for all texts before the join. Neither path shuffles the text.
    """
    texts_df = docs.select(
        column(id_column).alias("id"), to_utf8_bytes(text_column).alias("text")
    )
    statistics = apply_row_udf(text_statistics, "ARRAY<FLOAT>", col("text")).alias(
        "statistics"
    )
    if fits_broadcast(labels):
        examples_df = texts_df.join(broadcast(labels), "id").select(statistics, "label")
    else:
        examples_df = texts_df.select("id", statistics).join(labels, "id").drop("id")
    return materialize(examples_df, "quality-examples")
