"""Language identification with a softmax classifier over averaged hashed-subword embeddings (Joulin et al., 2017).

Each task runs stochastic gradient descent on its partition of the documents, and the model replicas
are averaged after every epoch (McDonald, Hall and Mann, 2010).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from creditloom.llm.learning import sum_over_partitions
from creditloom.llm.rows import column, pack_rows, uniform, unpack_rows
from creditloom.llm.texts import apply_row_udf, to_utf8_bytes
from creditloom.runtime import collect_bounded, create_local_dataframe, materialize

UNDETERMINED = "und"

_BUCKET_BITS = 16
_DIMENSIONS = 16
_MAX_SUBWORD_CHARS = 4
_CHUNK_CHARS = 2**16
# Fibonacci hashing: multiplying by 2**32 / golden ratio distributes values evenly over the high bits.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

_MAX_LANGUAGES = 1000
_TEXTS_PER_TASK = 4000
_MIN_STEPS = 10_000
_EMBEDDING_RATE, _OUTPUT_RATE = 8.0, 0.02
# Range of subwords sampled from the whole document per step. The size varies so the model also learns short texts.
_FEWEST_DRAWN, _MOST_DRAWN = 12, 512
_CALIBRATION_SHARE = 0.15
_MIN_TEXTS_TO_CALIBRATE = 20
_MAX_CALIBRATION_ROWS = 10_000


def _hash_subwords(text: str) -> np.ndarray:
    code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
    in_word = (code_points > 127) | (
        (code_points >= ord("a")) & (code_points <= ord("z"))
    )
    code_points = np.where(in_word, code_points, np.uint32(ord(" ")))
    hashes = code_points * _HASH_MULTIPLIER
    ngram_hashes = [hashes[in_word]]
    valid_mask = in_word[:-1] | in_word[1:]
    for length in range(2, _MAX_SUBWORD_CHARS + 1):
        hashes = (
            hashes[:-1] ^ hashes[:-1] >> 15 ^ code_points[length - 1 :]
        ) * _HASH_MULTIPLIER
        ngram_hashes.append(hashes[valid_mask])
        valid_mask = valid_mask[:-1] & in_word[length - 1 : -1]
    return np.concatenate(ngram_hashes) >> (32 - _BUCKET_BITS)


def _pieces(text: str) -> Iterator[str]:
    """Split text into chunks at spaces to keep intermediate arrays small."""
    start = 0
    while (end := text.find(" ", start + _CHUNK_CHARS)) >= 0:
        yield text[start:end]
        start = end
    yield text[start:]


def count_subwords(text: bytes) -> tuple[np.ndarray, np.ndarray] | None:
    """Return a text's subword hash buckets and their counts, or None if it has no letters.

    A subword is a character n-gram (n = 1 to 4) of a lowercased word padded with a space on each side.
    """
    normalized = text.decode(errors="replace").lower()
    if not any(map(str.isalpha, normalized)):
        return None
    if len(normalized) <= _CHUNK_CHARS:
        buckets, counts = np.unique(_hash_subwords(normalized), return_counts=True)
    else:
        totals = sum(
            np.bincount(_hash_subwords(chunk), minlength=2**_BUCKET_BITS)
            for chunk in _pieces(normalized)
        )
        buckets = np.flatnonzero(totals)
        counts = totals[totals > 0]
    return buckets.astype(np.int32), counts.astype(np.float32)


def _build_training_example(text: bytes) -> tuple[bytes, float] | None:
    """Return a systematic sample of a text's subwords, capped at the per-step maximum, and its total subword count."""
    if not (bag := count_subwords(text)):
        return None
    cumulative_counts = np.cumsum(bag[1], dtype=float)
    sample_size = int(min(cumulative_counts[-1], _MOST_DRAWN))
    indices = cumulative_counts.searchsorted(
        (np.arange(sample_size) + 0.5) * cumulative_counts[-1] / sample_size
    )
    return bag[0][indices].astype(np.uint16).tobytes(), float(cumulative_counts[-1])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    Logits are scaled by up to ``sharpness``; the factor is halved for a text of ``half_evidence``
    subwords. A prediction is rejected if its probability is below ``min_score``, or if most of the
    text's subwords were not seen in training (e.g. an unknown script).
    """

    languages: list[str]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    half_evidence: float = 0.0
    min_score: float = 0.5

    def logits(self, buckets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return one uncalibrated logit per language for a bag of subwords."""
        return counts @ self.embeddings[buckets] / counts.sum() @ self.output

    def probabilities(
        self, logits: np.ndarray, n_subwords: np.ndarray | float
    ) -> np.ndarray:
        """Convert logits to calibrated probabilities, given each text's subword count."""
        return _softmax(
            logits.astype(float)
            * self.sharpness
            * n_subwords
            / (n_subwords + self.half_evidence)
        )

    def identify(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add the most likely language ``lang_pred``, its probability ``score`` and a ``rejected`` flag.

        Uses the full text and requires no shuffle. Ties resolve to the first language in code point
        order. Text that is null or has no letters is labelled ``und`` with score 0 and rejected, as is
        every text if the model has no languages.
        """

        def predict(text: bytes) -> tuple[str, float, bool]:
            if not self.languages or not (bag := count_subwords(text)):
                return UNDETERMINED, 0.0, True
            buckets, counts = bag
            probs = self.probabilities(
                self.logits(buckets, counts), float(counts.sum())
            )
            mostly_unseen = (
                2 * counts[self.embeddings[buckets, 0] == 0].sum() > counts.sum()
            )
            score = float(probs.max())
            return (
                self.languages[probs.argmax()],
                score,
                score < self.min_score or bool(mostly_unseen),
            )

        prediction = apply_row_udf(
            predict,
            "lang_pred STRING, score DOUBLE, rejected BOOLEAN",
            to_utf8_bytes(text_column),
        )
        return unpack_rows(
            pack_rows(docs, found=prediction).select("row", "found.*"),
            "lang_pred",
            "score",
            "rejected",
        )


def fit_language_model(
    docs: DataFrame,
    language_column: str = "lang",
    text_column: str = "text",
    texts_per_language: int = 5000,
    epochs: int = 3,
    target_precision: float = 0.995,
    seed: int = 42,
) -> LanguageModel:
    """Train a language classifier on labelled documents that contain at least one letter.

    Languages with more than ``texts_per_language`` rows are downsampled to about that many, and
    texts are deduplicated. Up to 10,000 held-out texts are used to calibrate the probabilities and
    to choose the score threshold that achieves ``target_precision``. Raises an error if there are
    more than 1,000 languages.
    """
    labelled = docs.select(
        column(language_column).cast("string").alias("language"),
        to_utf8_bytes(text_column).alias("text"),
    )
    labelled = labelled.filter("language IS NOT NULL")
    language_counts = sorted(
        collect_bounded(
            labelled.groupBy("language").count(), _MAX_LANGUAGES, "languages"
        )
    )
    sampling_rates = create_local_dataframe(
        docs.sparkSession,
        (
            (language, label, texts_per_language / n_rows)
            for label, (language, n_rows) in enumerate(language_counts)
        ),
        "language STRING, label INT, rate DOUBLE",
    )
    keyed = labelled.join(broadcast(sampling_rates), "language").withColumn(
        "key", xxhash64("text", lit(seed))
    )
    sampled = keyed.filter(uniform(col("key")) < col("rate"))
    example = apply_row_udf(
        _build_training_example, "subwords BINARY, n_subwords DOUBLE", col("text")
    ).alias("example")
    examples = (
        sampled.select("key", "label", example)
        .select("key", "label", "example.*")
        .distinct()
    )
    examples = materialize(examples, "language-examples").filter("subwords IS NOT NULL")

    rng = np.random.default_rng(seed)
    output = rng.standard_normal(
        (_DIMENSIONS, len(language_counts)), np.float32
    ) / np.float32(math.sqrt(_DIMENSIONS))
    embeddings = np.zeros((2**_BUCKET_BITS, _DIMENSIONS), np.float32)
    model = LanguageModel(
        [language for language, _ in language_counts], embeddings, output
    )
    if not (label_counts := dict(examples.groupBy("label").count().collect())):
        return replace(model, languages=[])
    has_enough_texts = col("label").isin(
        [label for label, n in label_counts.items() if n >= _MIN_TEXTS_TO_CALIBRATE]
    )
    is_calibration_row = has_enough_texts & (
        uniform(col("key"), lit(seed)) < _CALIBRATION_SHARE
    )
    n_tasks = math.ceil(sum(label_counts.values()) / _TEXTS_PER_TASK)
    model = _train(model, examples.filter(~is_calibration_row), n_tasks, epochs, seed)
    return _calibrate(model, examples.filter(is_calibration_row), target_precision)


def _train(
    model: LanguageModel, examples: DataFrame, n_tasks: int, epochs: int, seed: int
) -> LanguageModel:
    partitioned = examples.repartitionById(n_tasks, F.hash("key")).sortWithinPartitions(
        "key", "label"
    )
    for epoch in range(epochs):
        run_epoch = partial(
            _run_sgd_epoch,
            model,
            (1 - epoch / epochs, 1 - (epoch + 1) / epochs),
            seed + epoch,
        )
        mean_weights = (
            (sum_over_partitions(partitioned, n_tasks, run_epoch) / n_tasks)
            .astype(np.float32)
            .reshape(-1, _DIMENSIONS)
        )
        embeddings, output = np.split(mean_weights, [len(model.embeddings)])
        model = replace(model, embeddings=embeddings, output=output.T)
    return model


def _run_sgd_epoch(
    model: LanguageModel,
    pace: tuple[float, float],
    seed: int,
    batches: Iterator[pa.RecordBatch],
) -> np.ndarray:
    """Run one SGD epoch on a partition and return the embeddings stacked on the transposed output weights.

    The learning rate multiplier decays linearly between the two values in ``pace``.
    """
    rows = (row for batch in batches for row in batch.to_pylist())
    examples = [
        (row["label"], np.frombuffer(row["subwords"], np.uint16)) for row in rows
    ]
    embeddings = model.embeddings.copy()
    output = model.output.copy()
    rng = np.random.default_rng(seed)
    order = (
        rng.permutation(max(len(examples), _MIN_STEPS)) % len(examples)
        if examples
        else []
    )
    sample_sizes = np.geomspace(_FEWEST_DRAWN, _MOST_DRAWN, len(order)).astype(int)
    for index, n, lr_scale in zip(
        order,
        rng.permutation(sample_sizes),
        np.linspace(*pace, len(order)),
        strict=True,
    ):
        label, subwords = examples[index]
        buckets, counts = np.unique(
            subwords[rng.integers(len(subwords), size=n)], return_counts=True
        )
        mean_embedding = counts @ embeddings[buckets] / n
        error = _softmax(mean_embedding @ output)
        error[label] -= 1
        embeddings[buckets] -= np.outer(
            counts * (lr_scale * _EMBEDDING_RATE / n), output @ error
        )
        output -= lr_scale * _OUTPUT_RATE * np.outer(mean_embedding, error)
    return np.vstack([embeddings, output.T])


def _calibrate(
    model: LanguageModel, examples: DataFrame, target_precision: float
) -> LanguageModel:
    """Grid-search logit scaling by held-out log loss, then pick the lowest threshold meeting the target precision."""
    rows = (
        examples.orderBy("key", "label")
        .limit(_MAX_CALIBRATION_ROWS)
        .toArrow()
        .to_pydict()
    )
    if not (n_rows := len(rows["label"])):
        return model
    bags = (
        np.unique(np.frombuffer(subwords, np.uint16), return_counts=True)
        for subwords in rows["subwords"]
    )
    labels = np.array(rows["label"])
    logits = np.array([model.logits(*bag) for bag in bags])
    n_subwords = np.array(rows["n_subwords"])[:, None]
    # Label smoothing with one pseudo-count stops a perfectly classified sample from driving probabilities to 1.
    targets = (
        n_rows * np.eye(len(model.languages))[labels] + 1 / len(model.languages)
    ) / (n_rows + 1)

    def log_loss(candidate: LanguageModel) -> float:
        return -np.sum(
            targets * np.log(candidate.probabilities(logits, n_subwords) + 1e-300)
        )

    grid = product(np.geomspace(0.25, 8, 16).tolist(), (0.0, 10.0, 30.0, 100.0, 300.0))
    best = min(
        (
            replace(model, sharpness=sharpness, half_evidence=half)
            for sharpness, half in grid
        ),
        key=log_loss,
    )
    probs = best.probabilities(logits, n_subwords)
    order = np.argsort(-probs.max(axis=1), kind="stable")
    cumulative_correct = np.cumsum(probs.argmax(axis=1)[order] == labels[order])
    n_accepted = (
        np.flatnonzero(
            cumulative_correct >= target_precision * np.arange(1, n_rows + 1)
        ).max(initial=-1)
        + 1
    )
    max_rejected_score = probs[order[n_accepted]].max() if n_accepted < n_rows else 0.0
    return replace(
        best, min_score=max(float(np.nextafter(max_rejected_score, 1)), best.min_score)
    )
