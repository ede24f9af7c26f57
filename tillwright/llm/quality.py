"""Document quality grading with a cumulative-link model (McCullagh, "Regression Models for Ordinal Data", 1980).

A linear model over hashed text features gives each document a single score. Increasing thresholds convert the score
to the probability of reaching each grade: P(grade >= g) = sigmoid(score - threshold of g).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.llm.batches import (
    flatten_bytes,
    mix_hash64,
    sliding_byte_view,
    chunk_texts,
)
from tillwright.llm.frames import checkpoint_and_release_shuffle, text_bytes

FEATURE_BITS = 18

_CHUNK_BYTES = 1 << 18
_SPACE, _MARK, _DIGIT, _UPPER, _LOWER = range(5)
_BYTE_CLASSES = np.array(
    [
        (
            _SPACE
            if byte <= " "
            else (
                _DIGIT
                if "0" <= byte <= "9"
                else (
                    _UPPER
                    if "A" <= byte <= "Z"
                    else _LOWER if "a" <= byte <= "z" or byte >= "\x80" else _MARK
                )
            )
        )
        for byte in map(chr, range(256))
    ],
    np.uint8,
)


@dataclass(frozen=True)
class GradeModel:
    """A fitted ordinal regression model. `thresholds[j]` is the score at which P(grade >= `grades[j + 1]`) is 0.5."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sparse feature matrix of the texts as (row, feature, value) arrays, sorted by row.

    Tokens are words and runs of punctuation. Each yields three hashed features: its lowercase form, its prefix stem,
    and its shape paired with the previous token's. Values are the square root of a feature's count per token.
    """
    data, offsets = flatten_bytes(texts)
    classes = _BYTE_CLASSES[data]
    is_boundary = (
        np.diff(np.minimum(classes, _DIGIT), prepend=np.uint8(0), append=np.uint8(0))
        != 0
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    tokens = np.flatnonzero(classes[boundaries[:-1]] != _SPACE)
    starts = boundaries[tokens]
    ends = boundaries[tokens + 1]
    rows = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets)))
    lengths = (ends - starts).astype(np.uint64)
    words = sliding_byte_view(
        np.pad(data | (classes == _UPPER).view(np.uint8) << 5, (0, 8)), "<u8"
    )
    unused_bits = 64 - 8 * np.minimum(lengths, 8)
    prefixes, suffixes = (
        words[pos] << unused_bits >> unused_bits
        for pos in (starts, np.maximum(ends - 8, starts))
    )
    token_hashes = mix_hash64(mix_hash64(prefixes) + suffixes) + lengths
    shapes = classes[starts].astype(np.uint64) * 5 + classes[ends - 1]
    shapes[1:] += (
        (rows[1:] == rows[:-1])
        * (shapes[:-1] * 2 + (token_hashes[1:] == token_hashes[:-1]))
        * 25
    )
    feature_ids = (
        mix_hash64(np.stack([token_hashes, prefixes & 0xFF_FFFF_FFFF, ~shapes]))
        >> 64 - FEATURE_BITS
    )
    entries, counts = np.unique(
        rows << FEATURE_BITS | feature_ids.view(np.int64), return_counts=True
    )
    entry_rows = entries >> FEATURE_BITS
    return (
        entry_rows,
        entries & (1 << FEATURE_BITS) - 1,
        np.sqrt(counts / np.bincount(rows)[entry_rows]),
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunks = []
        for texts in chunk_texts(batch["text"], _CHUNK_BYTES):
            rows, features, values = _extract_features(texts)
            offsets = np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32)
            columns = (features.astype(np.int32), values.astype(np.float32))
            chunks.append(
                [pa.ListArray.from_arrays(offsets, column) for column in columns]
            )
        features, values = map(pa.concat_arrays, zip(*chunks))
        yield pa.record_batch(
            {
                "draw": batch["draw"],
                "grade": batch["grade"],
                "features": features,
                "values": values,
            }
        )


def _sample_training_data(
    docs: DataFrame, ratings: DataFrame, max_rows: int, max_entries: int
) -> pa.Table:
    """Collect the grades and features of a deterministic sample of rated documents, selected by id hash."""
    valid_ratings = (
        ratings.select("doc_id", F.col("grade").cast("double")).dropna().distinct()
    )
    matched_ratings = valid_ratings.join(docs.select("doc_id"), "doc_id", "semi")
    sampled_ratings = matched_ratings.orderBy(F.xxhash64("doc_id"), "grade").limit(
        max_rows
    )
    texts = docs.select("doc_id", text_bytes().alias("text")).join(
        F.broadcast(sampled_ratings), "doc_id"
    )
    texts = texts.select(
        F.xxhash64("doc_id", "grade", "text").alias("draw"), "grade", "text"
    )
    featurized = checkpoint_and_release_shuffle(
        texts.mapInArrow(
            _featurize_batches,
            "draw long, grade double, features array<int>, values array<float>",
        )
    )
    sizes = (
        featurized.select("draw", F.size("features"))
        .distinct()
        .orderBy("draw")
        .take(max_rows)
    )
    num_rows = np.searchsorted(
        np.cumsum([size for _, size in sizes]), max_entries, "right"
    )
    if not num_rows:
        return featurized.limit(0).toArrow()
    return (
        featurized.filter(F.col("draw") <= sizes[num_rows - 1].draw)
        .distinct()
        .toArrow()
        .sort_by("draw")
    )


def _fit_model(sample: pa.Table, l1_penalty: float, steps: int) -> GradeModel:
    """Maximise the L1-penalised likelihood with Adam. Thresholds use a start value and log gaps to stay increasing."""
    grades, labels = np.unique(sample["grade"].to_numpy(), return_inverse=True)
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    if len(grades) < 2:
        return GradeModel(grades, np.zeros(0), weights)
    feature_lists = sample["features"].combine_chunks()
    sizes = feature_lists.value_lengths().to_numpy()
    features = feature_lists.flatten().to_numpy().astype(np.intp)
    values = sample["values"].combine_chunks().flatten().to_numpy()
    nonempty_rows = np.flatnonzero(sizes)
    starts = (np.cumsum(sizes) - sizes)[nonempty_rows]

    def to_thresholds(threshold_params: np.ndarray) -> np.ndarray:
        return np.cumsum(np.append(threshold_params[0], np.exp(threshold_params[1:])))

    def compute_gradient(
        weights: np.ndarray, threshold_params: np.ndarray
    ) -> np.ndarray:
        scores = np.zeros(len(sizes))
        scores[nonempty_rows] = np.add.reduceat(
            weights.astype(np.float32)[features] * values, starts
        )
        edges = np.concatenate([[-np.inf], to_thresholds(threshold_params), [np.inf]])
        gap_term = 1 / np.expm1(np.diff(edges))[labels]
        lower_grad = _sigmoid(edges[labels] - scores) + gap_term
        upper_grad = -_sigmoid(scores - edges[labels + 1]) - gap_term
        weight_grad = np.bincount(
            features, np.repeat(-lower_grad - upper_grad, sizes) * values, len(weights)
        )
        edge_grad = (
            np.bincount(labels, upper_grad)[:-1] + np.bincount(labels, lower_grad)[1:]
        )
        threshold_param_grad = np.cumsum(edge_grad[::-1])[::-1] * np.append(
            1, np.exp(threshold_params[1:])
        )
        return np.concatenate([weight_grad, threshold_param_grad])

    label_cdf = np.cumsum(np.bincount(labels))[:-1] / len(labels)
    logits = np.log(label_cdf / (1 - label_cdf))
    params = np.concatenate([weights, logits[:1], np.log(np.diff(logits))])
    weights, threshold_params = np.split(params, [len(weights)])
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    learning_rates = np.concatenate(
        [np.full(len(weights), 1.0), np.full(len(threshold_params), 0.05)]
    )
    for step in range(1, steps + 1):
        gradient = compute_gradient(weights, threshold_params)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        step_sizes = (
            learning_rates
            * min(1, step / 30) ** 2
            / (np.sqrt(second_moment / (1 - 0.9**step)) + l1_penalty)
        )
        params -= step_sizes * first_moment / (1 - 0.9**step)
        weights -= np.clip(
            weights,
            -l1_penalty * step_sizes[: len(weights)],
            l1_penalty * step_sizes[: len(weights)],
        )
    return GradeModel(
        grades, to_thresholds(threshold_params), weights.astype(np.float32)
    )


def train_grade_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_rows: int = 20_000,
    max_entries: int = 4_000_000,
    l1_penalty: float = 0.1,
    steps: int = 120,
) -> GradeModel:
    """Fit a model to `ratings`, which has a `doc_id` and a numeric `grade` (higher is better).

    Training uses a deterministic sample of full texts, capped at `max_rows` ratings and `max_entries` feature values
    to bound memory. Ratings with a null or with no matching document are ignored. Identical ratings are deduplicated,
    while conflicting ratings of one document are all used. `l1_penalty` is the L1 regularisation strength.
    """
    return _fit_model(
        _sample_training_data(docs, ratings, max_rows, max_entries), l1_penalty, steps
    )


def _predict_grade(model: GradeModel, min_grade: float) -> Column:
    if not len(model.grades):
        return F.struct(
            *(F.lit(None).cast("double").alias(name) for name in ("expected", "tail"))
        )

    @F.arrow_udf("expected double, tail double")
    def predict_batch(batch: pa.Array) -> pa.Array:
        scores = []
        for texts in chunk_texts(batch, _CHUNK_BYTES):
            rows, features, values = _extract_features(texts)
            scores.append(
                np.bincount(rows, model.weights[features] * values, len(texts))
            )
        tail_probs = _sigmoid(
            np.concatenate(scores)[:, None]
            - np.concatenate([[-np.inf], model.thresholds, [np.inf]])
        )
        columns = [
            -np.diff(tail_probs) @ model.grades,
            tail_probs[:, np.searchsorted(model.grades, min_grade)],
        ]
        return pa.StructArray.from_arrays(columns, ["expected", "tail"])

    return predict_batch(text_bytes())


def with_grade(docs: DataFrame, model: GradeModel, min_grade: float) -> DataFrame:
    """Add `grade`, a struct of the `expected` grade and `tail`, the probability of `min_grade` or better.

    Rows are scored independently on their full text, with no shuffle. A null or empty text has no features and scores
    0. A model trained on a single grade predicts it with probability 1, and one trained on no data returns nulls.
    """
    return docs.withColumn("grade", _predict_grade(model, min_grade))


def filter_by_grade(
    docs: DataFrame, model: GradeModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Return the documents, unmodified, whose probability of `min_grade` or better is at least `min_probability`."""
    return docs.filter(_predict_grade(model, min_grade)["tail"] >= min_probability)
