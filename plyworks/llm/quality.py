"""Filter documents by quality with heuristic rules and a calibrated logistic regression over hashed n-grams.

Features are the relative frequencies of word unigrams, word bigrams and short UTF-8 byte n-grams, hashed into
a fixed number of buckets. A text's score is therefore based on mean weights and does not scale with length.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyworks.llm.arrays import (
    splitmix64,
    owners,
    concat_ranges,
    rolling_hashes,
    segment_sums,
)
from plyworks.llm.frames import Batches, map_batches, with_computed_columns
from plyworks.llm.texts import Texts, Words, is_space

WORD_NGRAM_SIZES = (1, 2)
CHAR_NGRAM_SIZES = (2, 3, 4)
SYMBOLS = b"#*$%&|<>"

_FEATURE_HASH_BITS = 18
_PADDING_INDEX = (
    1 << _FEATURE_HASH_BITS
)  # Feature index for n-grams that cross a text boundary; its weight stays 0
_BIAS_INDEX = _PADDING_INDEX + 1
_NUM_FOLDS = 5
_LEARNING_RATE = 1.0

_METRICS_SCHEMA = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5


def _count_duplicate_lines(words: Words) -> np.ndarray:
    texts = words.texts
    boundaries = np.union1d(np.flatnonzero(texts.data == ord("\n")) + 1, texts.offsets)
    has_word = np.diff(np.searchsorted(words.starts, boundaries)) > 0
    starts = boundaries[:-1][has_word]
    ends = boundaries[1:][has_word]
    offsets = np.searchsorted(starts, texts.offsets)
    line_hashes = texts.hash_slices(
        starts, ends - (texts.data[ends - 1] == ord("\n"))
    ) + splitmix64(owners(offsets))
    return segment_sums(pd.Index(line_hashes).duplicated(), offsets)


def _count_repeated_words(words: Words, hashes: np.ndarray) -> np.ndarray:
    trigram_counts = np.maximum(words.counts - 2, 0)
    starts = concat_ranges(words.offsets[:-1], trigram_counts)
    is_repeated = np.zeros(len(hashes), bool)
    trigram_hashes = rolling_hashes(hashes, 3)[starts] + np.repeat(
        splitmix64(np.arange(len(trigram_counts))), trigram_counts
    )
    is_repeated[
        starts[pd.Index(trigram_hashes).duplicated(keep=False), None] + np.arange(3)
    ] = True
    return segment_sums(is_repeated, words.offsets)


def _compute_metrics(words: Words, hashes: np.ndarray) -> list[np.ndarray]:
    data = words.texts.data
    offsets = words.texts.offsets
    char_counts = segment_sums(~is_space(data) & (data & 0xC0 != 0x80), offsets)
    symbol_counts = segment_sums(
        np.logical_or.reduce([data == symbol for symbol in SYMBOLS]), offsets
    )
    return [
        words.counts,
        char_counts,
        symbol_counts,
        _count_duplicate_lines(words),
        _count_repeated_words(words, hashes),
    ]


def _extract_hashed_features(
    words: Words, hashes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram type, yield the feature index at each word or byte position, and the per-text offsets."""

    def mask_boundary_ngrams(
        indices: np.ndarray, offsets: np.ndarray, ngram_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        tail_lengths = np.minimum(np.diff(offsets), ngram_size - 1)
        indices[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = (
            _PADDING_INDEX
        )
        return indices, offsets

    for ngram_size in WORD_NGRAM_SIZES:
        indices = (
            rolling_hashes(np.pad(hashes, (0, ngram_size - 1)), ngram_size)
            >> 64 - _FEATURE_HASH_BITS
        )
        yield mask_boundary_ngrams(indices.view(np.int64), words.offsets, ngram_size)
    data = words.texts.data
    byte_windows = np.ndarray(
        len(data), "<u4", np.pad(data, (0, 4)), strides=(1,)
    ).copy()
    for ngram_size in CHAR_NGRAM_SIZES:
        indices = (byte_windows & (1 << 8 * ngram_size) - 1) * np.uint32(
            0x9E3779B1
        ) >> 32 - _FEATURE_HASH_BITS
        yield mask_boundary_ngrams(indices, words.texts.offsets, ngram_size)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept that map held-out margins to log-odds (Platt, 1999), using damped Newton steps."""
    num_positive = labels.sum()
    num_negative = (1 - labels).sum()
    targets = labels * (num_positive + 1) / (num_positive + 2) + (1 - labels) / (
        num_negative + 2
    )
    inputs = np.stack([margins, np.ones(len(margins))], axis=1)
    coefficients = np.zeros(2)
    for _ in range(100):
        probabilities = _sigmoid(inputs @ coefficients)
        hessian = inputs.T * (
            probabilities * (1 - probabilities)
        ) @ inputs + 1e-6 * np.eye(2)
        coefficients -= (
            np.linalg.solve(hessian, inputs.T @ (probabilities - targets)) / 2
        )
    return coefficients


def _fit_adagrad(batches: Batches, epochs: int) -> Iterator[list]:
    """Train one model per cross-validation fold with AdaGrad on a stream of examples, each holding out its fold.

    After the last epoch, one more pass scores each example with its out-of-fold model for calibration.
    """
    weights = np.zeros((_BIAS_INDEX + 1, _NUM_FOLDS))
    grad_sq_sums = np.full((_BIAS_INDEX + 1, _NUM_FOLDS), 1e-8)
    held_out = []
    for example in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        epoch, fold, label = (
            example[name][0].as_py() for name in ("epoch", "fold", "quality")
        )
        words = Texts.of(example["text"]).words()
        feature_groups = [
            np.array([_BIAS_INDEX]),
            *(
                indices
                for indices, _ in _extract_hashed_features(words, words.hashes())
                if len(indices)
            ),
        ]
        codes, indices = pd.factorize(np.concatenate(feature_groups))
        occurrence_weights = np.concatenate(
            [np.full(len(group), 1 / len(group)) for group in feature_groups]
        )
        frequencies = np.bincount(codes, occurrence_weights) * (
            indices != _PADDING_INDEX
        )

        active_weights = weights.take(indices, axis=0)
        margins = frequencies @ active_weights
        if epoch == epochs:
            held_out.append((margins[fold], label))
            continue
        gradients = np.outer(
            frequencies, (_sigmoid(margins) - label) * (np.arange(_NUM_FOLDS) != fold)
        )
        grad_sq_sums[indices] = active_sq_sums = (
            grad_sq_sums.take(indices, axis=0) + gradients**2
        )
        weights[indices] = active_weights - _LEARNING_RATE * gradients / np.sqrt(
            active_sq_sums
        )

    slope, intercept = _fit_platt_scaling(*np.array(held_out).reshape(-1, 2).T)
    calibrated = slope * weights.mean(axis=1)
    calibrated[_BIAS_INDEX] += intercept
    yield [[calibrated.astype(np.float32).tobytes()]]


@dataclass(frozen=True)
class QualityModel:
    """Hashed feature weights and a bias term, calibrated to give the log-odds that a text is high quality."""

    weights: np.ndarray

    def probabilities(self, words: Words, hashes: np.ndarray) -> np.ndarray:
        margins = np.full(len(words.texts), self.weights[_BIAS_INDEX], np.float64)
        for indices, offsets in _extract_hashed_features(words, hashes):
            margins += segment_sums(
                self.weights.take(indices), offsets, np.float64
            ) / np.maximum(np.diff(offsets), 1)
        return _sigmoid(margins)


def _assess_batch(
    batch: pa.RecordBatch, model: QualityModel, rules: QualityRules
) -> list:
    words = Texts.of(batch["text"]).words()
    hashes = words.hashes()
    metrics = _compute_metrics(words, hashes)
    probabilities = model.probabilities(words, hashes)
    fails_rules = (words.counts < rules.min_words) | (
        100 * metrics[-1] > rules.max_repeat_percent * words.counts
    )
    return [
        *metrics,
        fails_rules,
        ~fails_rules & (probabilities >= rules.min_probability),
        probabilities,
    ]


def assess_quality(
    docs_df: DataFrame, model: QualityModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add text quality metrics and a `kept` flag to each row.

    - `n_words`: number of words, split on ASCII whitespace. `word_chars`: number of code points in them.
    - `n_symbols`: number of characters in `SYMBOLS`. `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: number of words covered by a trigram that occurs more than once.
    - `base_failed`: the text has too few words or too many repeated words. Null and empty texts fail.
    - `kept`: the text passes the rules and its `quality_probability` is at least `rules.min_probability`.

    Long texts are never truncated, and empty input returns no rows. Duplicate rows and rows with a null id are
    preserved, as are other columns unless an output column has the same name.
    """
    schema = f"{_METRICS_SCHEMA}, base_failed boolean, kept boolean, quality_probability double"
    return with_computed_columns(
        docs_df, partial(_assess_batch, model=model, rules=rules), schema
    )


def train_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    rules: QualityRules = QualityRules(),
    max_examples: int = 2000,
    epochs: int = 2,
) -> QualityModel:
    """Train a model on the full texts of at most `max_examples` rows of `labels_df` (doc_id, quality 0 or 1).

    Examples are sampled by id hash and streamed through a single task, so memory use depends on the model size.
    Texts that fail the heuristic rules are excluded, since they are rejected regardless of the model. Null
    labels and ids are ignored, and multiple labels for a document are averaged. With no examples, the model
    predicts a probability of 0.5 for every text.
    """
    doc_labels_df = labels_df.select("doc_id", F.col("quality").cast("double")).dropna()
    doc_labels_df = doc_labels_df.groupBy("doc_id").agg(
        F.avg("quality").alias("quality")
    )
    sample_df = doc_labels_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    examples_df = docs_df.select("doc_id", "text").join(
        F.broadcast(sample_df), "doc_id"
    )
    examples_df = examples_df.groupBy("doc_id", "quality").agg(
        F.max("text").alias("text")
    )

    untrained_model = QualityModel(np.zeros(_BIAS_INDEX + 1, np.float32))
    valid_df = assess_quality(examples_df, untrained_model, rules).where(
        ~F.col("base_failed")
    )
    fold = F.pmod(F.xxhash64("text"), F.lit(_NUM_FOLDS)).alias("fold")
    train_df = valid_df.select("doc_id", "quality", "text", fold).repartition(1)
    train_df = train_df.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs)))
    )
    train_df = train_df.sortWithinPartitions(
        "epoch", F.xxhash64("epoch", "doc_id"), "doc_id"
    )
    model_rows = map_batches(
        train_df, partial(_fit_adagrad, epochs=epochs), "weights binary"
    ).collect()
    return (
        QualityModel(np.frombuffer(model_rows[0].weights, np.float32))
        if model_rows
        else untrained_model
    )
