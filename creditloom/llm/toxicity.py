"""A toxicity classifier that compares a text's likelihood under two Kneser-Ney bigram models.

Independently trained models would differ by chance on every rare word, and that noise would outweigh the
few abusive words in a long text. The toxic and non-toxic models therefore share their discounted and backoff
counts, and split each n-gram's count by its toxic rate. That rate also backs off, from a bigram to
its last word, from a word to its stem, and from a stem to the whole corpus, unless the n-gram's own counts
are strong evidence of a different rate. As in Kneser-Ney smoothing, that evidence counts distinct contexts
rather than occurrences, so duplicate and repetitive documents do not inflate it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    broadcast,
    col,
    count,
    inline,
    lit,
    pmod,
    shiftleft,
    shiftright,
    xxhash64,
)

from creditloom.llm.learning import Calibration, fit_isotonic, aggregate_labels
from creditloom.llm.rows import column, uniform
from creditloom.llm.texts import (
    apply_row_udf,
    tokenize_words,
    to_utf8_bytes,
    hash_words,
)
from creditloom.runtime import create_local_dataframe, materialize

Counts = dict[str, np.ndarray]

_DISCOUNT = 0.75
_STEM_BYTES = 5
# The high bits of a word id identify its stem. Clearing the low bits gives the id shared by that stem's rare words.
_WORD_BITS = 24
_BOUNDARY_ID = 0
_UNKNOWN_ID = -1
# Prior log-odds against an n-gram being associated with either class.
_PRIOR_STRENGTH = 6.0
# Contexts within a document are not independent, so the effective sample size saturates at this value.
_MAX_EVIDENCE = 50
_CALIBRATION_SHARE = 0.2
# Pseudo-observations for calibrating with few labels: equal likelihoods are non-toxic, 5% higher per word is toxic.
_CALIBRATION_ANCHORS = (0.0, 0.0, 1.0), (0.05, 1.0, 1.0)


def word_ids(text: bytes) -> np.ndarray:
    """Encode lowercased words as ids, with a boundary token at each end."""
    words = tokenize_words(
        text if text.isascii() else text.decode(errors="replace").lower().encode()
    )
    stem_hashes = hash_words([word[:_STEM_BYTES] for word in words])
    ids = np.full(len(words) + 2, _BOUNDARY_ID, np.int64)
    ids[1:-1] = stem_hashes << _WORD_BITS | hash_words(words) % 2**_WORD_BITS | 1
    return ids


def _to_stem_ids(ids: np.ndarray) -> np.ndarray:
    return ids >> _WORD_BITS << _WORD_BITS


def _lookup_indices(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return each key's index in ``sorted_keys``, or the reserved index 0 if it is not found."""
    indices = np.minimum(sorted_keys.searchsorted(keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == keys, indices, 0)


def _smoothed_toxic_rate(counts: Counts, prior_rate: np.ndarray | float) -> np.ndarray:
    """Estimate the toxic fraction of each n-gram's count, shrinking to ``prior_rate`` when evidence is weak."""
    rate = counts["toxic"] / np.maximum(counts["contexts"], 1)
    effective_n = counts["contexts"] / (1 + counts["contexts"] / _MAX_EVIDENCE)
    posterior_rate = (effective_n * rate + prior_rate) / (effective_n + 1)
    log_likelihood_ratio = effective_n * (
        rate * np.log(posterior_rate / prior_rate)
        + (1 - rate) * np.log((1 - posterior_rate) / (1 - prior_rate))
    )
    weight = 1 / (1 + np.exp(_PRIOR_STRENGTH - log_likelihood_ratio))
    return weight * posterior_rate + (1 - weight) * prior_rate


@dataclass(frozen=True)
class ClassModels:
    """Per-class bigram language models. Each probability table has a non-toxic and a toxic column.

    P(word | previous) is the bigram's ``discounted`` probability plus the previous word's ``backoff``
    weight times the word's ``continuation`` probability.
    """

    vocabulary: np.ndarray
    continuation: np.ndarray
    backoff: np.ndarray
    pairs: np.ndarray
    discounted: np.ndarray

    @classmethod
    def estimate(
        cls, stems: Counts, words: Counts, bigrams: Counts, n_pair_types: int
    ) -> ClassModels:
        """Estimate probabilities from frequent n-gram counts. The mass of pruned n-grams goes to the backoff."""
        global_rate = (stems["toxic"].sum() + 1) / (stems["contexts"].sum() + 2)
        stem_ids = np.append(_UNKNOWN_ID, stems["id"])
        stem_rates = np.append(global_rate, _smoothed_toxic_rate(stems, global_rate))
        stem_indices = _lookup_indices(stem_ids, _to_stem_ids(words["id"]))
        stem_contexts = np.append(
            n_pair_types - stems["contexts"].sum(), stems["contexts"]
        )
        residual_contexts = (
            stem_contexts
            + _DISCOUNT
            - np.bincount(stem_indices, words["contexts"] - _DISCOUNT, len(stem_ids))
        )

        vocabulary, source_indices = np.unique(
            np.concatenate([words["id"], stem_ids]), return_index=True
        )
        toxic_rates = np.concatenate(
            [_smoothed_toxic_rate(words, stem_rates[stem_indices]), stem_rates]
        )[source_indices]
        contexts = np.concatenate([words["contexts"] - _DISCOUNT, residual_contexts])[
            source_indices
        ]
        occurrences = np.concatenate([words["n"], np.ones(len(stem_ids))])[
            source_indices
        ]
        class_contexts = contexts[:, None] * np.column_stack(
            [1 - toxic_rates, toxic_rates]
        )
        class_sizes = class_contexts.sum(axis=0)

        prev_indices, word_indices = _lookup_indices(
            vocabulary, bigrams["previous"]
        ), _lookup_indices(vocabulary, bigrams["id"])
        in_vocabulary = (prev_indices > 0) & (word_indices > 0)
        bigram_rates = _smoothed_toxic_rate(bigrams, toxic_rates[word_indices])[
            in_vocabulary
        ]
        prev_indices, word_indices = (
            prev_indices[in_vocabulary],
            word_indices[in_vocabulary],
        )
        pooled_probs = (bigrams["n"][in_vocabulary] - _DISCOUNT) / occurrences[
            prev_indices
        ]
        backoff = 1 - np.bincount(prev_indices, pooled_probs, len(vocabulary))[:, None]
        discounted = (
            pooled_probs[:, None]
            * np.column_stack([1 - bigram_rates, bigram_rates])
            * contexts.sum()
            / class_sizes
        )
        totals = backoff + np.column_stack(
            [
                np.bincount(prev_indices, class_probs, len(vocabulary))
                for class_probs in discounted.T
            ]
        )
        return cls(
            vocabulary,
            class_contexts / class_sizes,
            backoff / totals,
            np.append(_UNKNOWN_ID, prev_indices * len(vocabulary) + word_indices),
            np.vstack([np.zeros(2), discounted / totals[prev_indices]]),
        )

    def probabilities(
        self, prev_indices: np.ndarray, word_indices: np.ndarray
    ) -> np.ndarray:
        """Return P(word | previous) under both models for the given vocabulary indices."""
        bigram_indices = _lookup_indices(
            self.pairs, prev_indices * len(self.vocabulary) + word_indices
        )
        return (
            self.discounted[bigram_indices]
            + self.backoff[prev_indices] * self.continuation[word_indices]
        )

    def margin(self, text: bytes) -> float | None:
        """Return the per-word log-likelihood ratio of toxic to non-toxic, or None if the text has no words."""
        ids = word_ids(text)
        indices = _lookup_indices(self.vocabulary, ids)
        indices[indices == 0] = _lookup_indices(
            self.vocabulary, _to_stem_ids(ids[indices == 0])
        )
        non_toxic_log_prob, toxic_log_prob = np.log(
            self.probabilities(indices[:-1], indices[1:])
        ).mean(axis=0)
        return float(toxic_log_prob - non_toxic_log_prob) if len(ids) > 2 else None


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier."""

    models: ClassModels
    calibration: Calibration

    def score(self, text_column: str = "text") -> Column:
        """Return the toxicity probability of the full text, without a shuffle; 0 if it is null or has no words."""

        def predict_probability(text: bytes) -> float:
            margin = self.models.margin(text)
            return 0.0 if margin is None else float(self.calibration(margin))

        return apply_row_udf(predict_probability, "DOUBLE", to_utf8_bytes(text_column))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    id_column: str = "doc_id",
    text_column: str = "text",
    max_labels_per_class: int = 10_000,
    max_expressions: int = 500_000,
    seed: int = 42,
) -> ToxicityModel:
    """Fit a classifier on the documents that ``labels`` marks as toxic (1) or non-toxic (0).

    At most ``max_labels_per_class`` ids are sampled per class. Of their texts, 20% are held out for
    calibration, reweighted to the original class sizes, and the rest are used for training. The model
    keeps up to ``max_expressions`` each of the most frequent stems, words and bigrams, which limits its
    size to about 120 bytes times that number. Rarer n-grams are scored through the backoff.

    Documents are not deduplicated; see ``aggregate_labels`` for duplicate and null labels. If only one
    class is labelled, all texts with words score close to that label. With no labels, they score about 0.
    """
    sampled_labels_df = _sample_labels(
        aggregate_labels(labels, label_column, id_column), max_labels_per_class, seed
    )
    texts_df = docs.select(
        column(id_column).alias("id"), to_utf8_bytes(text_column).alias("text")
    )
    is_calibration = (uniform(col("text"), lit(seed)) < _CALIBRATION_SHARE).alias(
        "calibrates"
    )
    labelled_df = texts_df.join(broadcast(sampled_labels_df), "id").select(
        "text", "label", "weight", is_calibration
    )
    examples_df = materialize(labelled_df, "toxicity-examples")

    models = _fit_class_models(examples_df.filter("NOT calibrates"), max_expressions)
    min_label, max_label = examples_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return ToxicityModel(models, Calibration([0.0], [min_label or 0.0]))
    margin = apply_row_udf(
        lambda text: models.margin(text) or 0.0, "DOUBLE", col("text")
    )
    anchors_df = create_local_dataframe(
        docs.sparkSession,
        _CALIBRATION_ANCHORS,
        "margin DOUBLE, label DOUBLE, weight DOUBLE",
    )
    margins_df = anchors_df.union(
        examples_df.filter("calibrates").select(margin, "label", "weight")
    )
    return ToxicityModel(models, fit_isotonic(margins_df))


def _sample_labels(labels: DataFrame, max_per_class: int, seed: int) -> DataFrame:
    """Sample up to ``max_per_class`` labels per class, adding the inverse sampling rate as ``weight``."""
    labels = materialize(labels, "labels")

    def sample_class(class_df: DataFrame) -> DataFrame:
        sampled_df = class_df.orderBy(xxhash64("id", lit(seed)), "id").limit(
            max_per_class
        )
        return sampled_df.withColumn(
            "weight", lit(max(class_df.count() / max_per_class, 1.0))
        )

    return sample_class(labels.filter("label < 0.5")).unionByName(
        sample_class(labels.filter("label >= 0.5"))
    )


def _fit_class_models(examples_df: DataFrame, max_expressions: int) -> ClassModels:
    """Fit both models from n-gram counts: occurrences ``n``, distinct left ``contexts``, and ``toxic`` contexts."""
    ids_df = examples_df.select(
        "label", apply_row_udf(word_ids, "ARRAY<BIGINT>", col("text")).alias("ids")
    )
    aligned_df = ids_df.selectExpr(
        "label",
        f"slice(array_prepend(ids, {_BOUNDARY_ID}L), 1, size(ids) - 1) AS before",
        "slice(ids, 1, size(ids) - 1) AS previous",
        "slice(ids, 2, size(ids) - 1) AS id",
    )
    occurrences_df = aligned_df.select(
        "label", inline(arrays_zip("before", "previous", "id"))
    )
    # 1,024 hash buckets distinguish contexts well enough and cap the row count of even the most frequent bigram.
    context_bucket = pmod(xxhash64("before"), lit(2**10)).alias("context")
    trigrams_df = occurrences_df.groupBy(context_bucket, "previous", "id").agg(
        count("*").alias("n"), avg("label").alias("rate")
    )

    agg_exprs = (
        F.sum("n").alias("n"),
        count("*").alias("contexts"),
        F.sum("rate").alias("toxic"),
    )
    bigrams_df = materialize(
        trigrams_df.groupBy("previous", "id").agg(*agg_exprs), "word-pairs"
    )
    words_df = materialize(
        bigrams_df.selectExpr("id", "n", "toxic / contexts AS rate")
        .groupBy("id")
        .agg(*agg_exprs),
        "words",
    )
    stem_id = shiftleft(shiftright("id", _WORD_BITS), _WORD_BITS).alias("id")
    stems_df = words_df.groupBy(stem_id).agg(
        *(F.sum(name).alias(name) for name in ("n", "contexts", "toxic"))
    )
    frequent_ngrams = (
        _collect_frequent_ngrams(counts_df, max_expressions)
        for counts_df in (stems_df, words_df, bigrams_df)
    )
    return ClassModels.estimate(*frequent_ngrams, n_pair_types=bigrams_df.count())


def _collect_frequent_ngrams(counts_df: DataFrame, max_rows: int) -> Counts:
    """Collect n-grams above the lowest count cutoff that fits ``max_rows``, sorted by id and excluding singletons."""
    cutoff, n_rows = 1, 0
    for frequency, n_ngrams in sorted(
        counts_df.filter("n > 1").groupBy("n").count().collect(), reverse=True
    ):
        if (n_rows := n_rows + n_ngrams) > max_rows:
            cutoff = frequency
            break
    table = counts_df.filter(col("n") > cutoff).toArrow()
    table = table.sort_by(
        [
            (name, "ascending")
            for name in ("previous", "id")
            if name in counts_df.columns
        ]
    )
    return {name: table[name].to_numpy() for name in counts_df.columns}
