"""Language identification using averaged subword embeddings and a linear softmax classifier.

Implements the fastText classifier (Joulin et al., 2017) on hashed character n-grams. The model is
fitted on a bounded sample and has a fixed size of about 8 MB. Prediction is a single pass with no
shuffle, and averages over every subword in the text.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from shoplake.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_bounds,
    chunked_udf,
    unpack_code_points,
    group_sums,
    make_list_array,
    pack_bytes,
    make_struct_array,
    find_true_runs,
    unpack_bytes,
)
from shoplake.llm.corpus import document_key, valid_utf8_text
from shoplake.llm.fitting import collect_stratified_sample, find_precision_threshold

UNDETERMINED = "und"
BUCKET_BITS = 17
DIMENSIONS = 16
MAX_NGRAM_LENGTH = 4
CHUNK_BYTES = 1 << 20
MAY_BE_LETTER = np.array([byte > 127 or chr(byte).isalpha() for byte in range(256)])

# Each training text is represented by subwords sampled evenly across it. Smaller subsamples
# simulate short texts, both for training and for calibrating the model's confidence on them.
NUM_SAMPLED_SUBWORDS = 256
SUBWORD_SAMPLE_SIZES = (4, 16, 64, NUM_SAMPLED_SUBWORDS)
BATCH_SIZE = 16
MIN_STEPS = 600
EPOCHS = 3
LEARNING_RATE = 2.0
CALIBRATION_FRACTION = 0.2


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    `sharpness` holds the calibrated inverse temperature for each of the `SUBWORD_SAMPLE_SIZES`.
    """

    languages: list[str]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: tuple[float, ...] = (1.0,) * len(SUBWORD_SAMPLE_SIZES)
    least_score: float = 0.5

    def probabilities(
        self, mean_embeddings: np.ndarray, subword_counts: np.ndarray
    ) -> np.ndarray:
        scale = np.interp(
            np.log(np.maximum(subword_counts, 1)),
            np.log(SUBWORD_SAMPLE_SIZES),
            self.sharpness,
        )
        return _softmax(mean_embeddings @ self.output * np.reshape(scale, (-1, 1)))

    def classify(self, texts: pa.Array) -> pa.Array:
        subwords = _Subwords(texts)
        sums = np.column_stack(
            [subwords.sum_per_text(dimension) for dimension in self.embeddings]
        )
        counts = np.diff(subwords.text_offsets)
        probs = self.probabilities(sums / np.maximum(counts, 1)[:, None], counts)
        predicted_langs = pa.array(self.languages).take(probs.argmax(axis=1))
        return make_struct_array(lang=predicted_langs, score=probs.max(axis=1))


def fit_language_model(
    documents: DataFrame,
    sample_size: int = 10_000,
    precision: float = 0.99,
    seed: int = 0,
) -> LanguageModel | None:
    """Fit a model predicting `lang` from `text` on at most `sample_size` class-balanced rows.

    A fifth of the sample is held out to calibrate the scores and choose a rejection threshold at
    which accepted predictions reach the target `precision`. Rows with a null language or no letters
    are excluded, and duplicate rows count once. Returns None if no rows remain.
    """
    labelled_df = documents.filter(col("lang").isNotNull() & _has_letter()).select(
        document_key().alias("key"),
        col("lang").alias("label"),
        valid_utf8_text().alias("text"),
    )
    subwords_udf = chunked_udf(
        lambda texts: _Subwords(texts).draw_evenly(NUM_SAMPLED_SUBWORDS),
        "array<int>",
        CHUNK_BYTES,
    )
    sample = collect_stratified_sample(
        labelled_df, subwords_udf(col("text")), sample_size
    )
    if not len(sample):
        return None
    languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
    features = (
        pc.list_flatten(sample["features"]).to_numpy().reshape(-1, NUM_SAMPLED_SUBWORDS)
    )

    is_holdout = np.zeros(len(labels), bool)
    for label in range(len(languages)):
        indices = np.flatnonzero(labels == label)
        is_holdout[indices[: int(len(indices) * CALIBRATION_FRACTION)]] = True
    rng = np.random.default_rng(seed)
    model = _train_sgd(
        languages.tolist(), features[~is_holdout], labels[~is_holdout], rng
    )
    if not is_holdout.any():
        return model
    return _calibrate(
        model, rng.permuted(features[is_holdout], axis=1), labels[is_holdout], precision
    )


def identify_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Return `doc_id`, `lang_pred`, its calibrated `score`, and a low-confidence flag `rejected`.

    Predictions depend only on the text, so ids may be null or duplicated, and other columns are
    ignored. Ties go to the first language in code point order. Null texts and texts without letters
    are rejected as `und` with score 0, as is every text if `model` is None. Long texts are not
    truncated, and empty input returns no rows.
    """
    prediction = struct(lit(UNDETERMINED).alias("lang"), lit(0.0).alias("score"))
    if model:
        classify_udf = chunked_udf(
            model.classify, "struct<lang: string, score: double>", CHUNK_BYTES
        )
        prediction = when(_has_letter(), classify_udf(valid_utf8_text())).otherwise(
            prediction
        )
    return documents.select("doc_id", prediction.alias("guess")).select(
        "doc_id",
        col("guess.lang").alias("lang_pred"),
        "guess.score",
        (col("guess.score") < (model.least_score if model else 1.0)).alias("rejected"),
    )


def _has_letter():
    return valid_utf8_text().rlike(r"\p{L}")


class _Subwords:
    """Hashed character n-grams for a batch of texts, computed once per distinct word."""

    def __init__(self, texts: pa.Array):
        data, bounds = unpack_bytes(texts)
        is_letter = MAY_BE_LETTER.take(data)
        starts, stops = find_true_runs(is_letter, bounds)
        words = pack_bytes(
            data[is_letter], counts_to_bounds(stops - starts), pa.string()
        ).dictionary_encode()
        padded_words = pc.binary_join_element_wise(
            "<", pc.utf8_lower(words.dictionary), ">", ""
        )
        self._buckets, self._word_bounds = _hash_ngrams(
            *unpack_code_points(padded_words)
        )
        self._sequence = words.indices.to_numpy().astype(np.int64)
        self._text_bounds = np.searchsorted(starts, bounds)
        self._word_offsets = counts_to_bounds(
            np.diff(self._word_bounds)[self._sequence]
        )
        self.text_offsets = self._word_offsets[self._text_bounds]

    def sum_per_text(self, bucket_values: np.ndarray) -> np.ndarray:
        word_sums = group_sums(bucket_values.take(self._buckets), self._word_bounds)
        return group_sums(word_sums.take(self._sequence), self._text_bounds)

    def draw_evenly(self, count: int) -> pa.ListArray:
        """Sample `count` evenly spaced subwords per text. Every text must have at least one."""
        offsets = np.diff(self.text_offsets)[:, None] * np.arange(count) // count
        positions = (self.text_offsets[:-1, None] + offsets).ravel()
        word_indices = np.searchsorted(self._word_offsets, positions, "right") - 1
        ngram_indices = (
            self._word_bounds[self._sequence[word_indices]]
            + positions
            - self._word_offsets[word_indices]
        )
        return make_list_array(
            self._buckets[ngram_indices].astype(np.int32),
            np.arange(0, len(positions) + 1, count),
        )


def _hash_ngrams(
    code_points: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram hash buckets and their per-word bounds, excluding boundary-marker unigrams."""
    remaining_chars = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(
        len(code_points)
    )
    is_valid = remaining_chars[:, None] > np.arange(MAX_NGRAM_LENGTH)
    is_valid[bounds[:-1], 0] = is_valid[bounds[1:] - 1, 0] = False
    buckets = np.empty(is_valid.shape, np.int64)
    hashes = np.zeros(len(code_points), np.uint64)
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (hashes + np.roll(code_points, -offset)) * GOLDEN_GAMMA
        buckets[:, offset] = hashes >> (64 - BUCKET_BITS)
    counts = group_sums(np.minimum(remaining_chars, MAX_NGRAM_LENGTH), bounds) - 2
    return buckets[is_valid], counts_to_bounds(counts)


def _train_sgd(
    languages: list[str],
    features: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> LanguageModel:
    """Train with SGD on the cross-entropy loss, decaying the learning rate linearly to zero.

    Embeddings are initialized to zero. Unseen subwords keep a zero embedding and pull predictions
    towards the uniform distribution, so unfamiliar scripts get low scores.
    """
    embeddings = np.zeros((1 << BUCKET_BITS, DIMENSIONS), np.float32)
    output_weights = rng.normal(
        0, DIMENSIONS**-0.5, (DIMENSIONS, len(languages))
    ).astype(np.float32)
    num_steps = max(MIN_STEPS, EPOCHS * len(labels) // BATCH_SIZE)
    for step in range(num_steps):
        lr = LEARNING_RATE * (1 - step / num_steps)
        num_subwords = SUBWORD_SAMPLE_SIZES[1 + step % 2]
        batch = rng.integers(len(labels), size=BATCH_SIZE)
        subword_ids = features[
            batch[:, None],
            rng.integers(NUM_SAMPLED_SUBWORDS, size=(BATCH_SIZE, num_subwords)),
        ]
        mean_embeddings = embeddings[subword_ids].mean(axis=1)
        logit_grads = _softmax(mean_embeddings @ output_weights)
        logit_grads[np.arange(BATCH_SIZE), labels[batch]] -= 1
        np.subtract.at(
            embeddings,
            subword_ids,
            (lr / num_subwords * logit_grads @ output_weights.T)[:, None],
        )
        output_weights -= lr / BATCH_SIZE * mean_embeddings.T @ logit_grads
    return LanguageModel(languages, np.ascontiguousarray(embeddings.T), output_weights)


def _calibrate(
    model: LanguageModel, features: np.ndarray, labels: np.ndarray, precision: float
) -> LanguageModel:
    """Apply temperature scaling for each subword sample size and set the rejection threshold.

    Label smoothing keeps the optimal scale finite when every prediction is correct.
    """
    num_classes = len(model.languages)
    targets = (np.eye(num_classes)[labels] * len(labels) + 1) / (
        len(labels) + num_classes
    )
    scales = np.geomspace(0.02, 50, 80)
    best_scales, probs_by_size = [], []
    for size in SUBWORD_SAMPLE_SIZES:
        mean_embeddings = np.column_stack(
            [row[features[:, :size]].mean(axis=1) for row in model.embeddings]
        )
        logits = mean_embeddings @ model.output
        losses = [
            -(targets * np.log(_softmax(logits * s) + 1e-300)).sum() for s in scales
        ]
        best_scales.append(float(scales[np.argmin(losses)]))
        probs_by_size.append(_softmax(logits * best_scales[-1]))
    probs = np.concatenate(probs_by_size)
    is_correct = probs.argmax(axis=1) == np.tile(labels, len(SUBWORD_SAMPLE_SIZES))
    min_score = find_precision_threshold(probs.max(axis=1), is_correct, precision)
    return replace(model, sharpness=tuple(best_scales), least_score=min_score)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
