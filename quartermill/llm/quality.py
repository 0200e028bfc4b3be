"""A quality classifier based on supervised subword embeddings (Joulin et al. 2017; Bojanowski et al. 2017).

Features are hashed words, word bigrams and character n-grams. Their learned embeddings are averaged and passed through
a linear layer and a softmax. Spark selects a bounded sample and extracts its features, stochastic gradient descent
(SGD) trains the embeddings in a single task, and scoring takes one pass over the corpus without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermill.llm import ragged
from quartermill.llm.columns import (
    make_batch_udf,
    column,
    text_or_empty,
    with_struct_fields,
)
from quartermill.llm.ngrams import character_ngrams, top_bits, word_hashes
from quartermill.llm.skew import sample_by_hash
from quartermill.sources.scratch import materialize

NGRAM_SIZES = (2, 3, 4)
BUCKET_BITS = 18

# Each feature is averaged with hundreds of others, so embeddings need a far higher learning rate than the output layer.
_EMBEDDING_STEP_FACTOR = 300


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters and sample limits for training the classifier.

    The sample is the first ``max_examples`` labelled documents ordered by id hash, truncated further if their distinct
    feature counts sum to more than ``max_features`` (8 bytes per feature). This bounds memory usage during training.
    """

    max_examples: int = 4_000
    max_features: int = 10_000_000
    dimensions: int = 8
    steps: int = 12_000
    learning_rate: float = 0.05
    seed: int = 0


class QualityModel(NamedTuple):
    embeddings: np.ndarray  # One vector per hash bucket
    output: np.ndarray  # One column per label (0 and 1)
    bias: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1. The output layer is linear, so it is applied before mean pooling."""
        features = _Features(texts)
        margins = self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        mean_margin = features.sums(margins) / np.maximum(
            features.sums(np.ones_like(margins)), 1
        )
        return 0.5 + 0.5 * np.tanh((mean_margin + self.bias[1] - self.bias[0]) / 2)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Fit the classifier on documents labelled 0 or 1. Ids are used only as the join key and for sampling.

    Other labels and null ids are ignored. Multiple labels for an id are averaged, and documents are deduplicated.
    With no training examples, every text scores 0.5.
    """
    texts = docs.select(
        column(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    raw_labels = labels.select(
        column(id_col).alias("id"), column(label_col).cast("double").alias("label")
    )
    valid_labels = (
        raw_labels.filter(F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.avg("label").alias("label"))
    )
    valid_labels = materialize(
        valid_labels.join(texts.select("id").distinct(), "id"), "known-labels"
    )
    sampled_labels = sample_by_hash(
        valid_labels, F.xxhash64("id", F.lit(config.seed)), config.max_examples
    )
    features_udf = make_batch_udf(
        _feature_bags, "buckets array<int>, shares array<float>"
    )
    examples = (
        texts.join(F.broadcast(sampled_labels), "id")
        .distinct()
        .select(
            F.xxhash64("id", "text").alias("draw"),
            "label",
            features_udf("text").alias("bag"),
        )
        .select("draw", "label", "bag.*")
    )
    return _fit_in_task(
        _limit_examples(materialize(examples, "quality-examples"), config), config
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5, text_col: str = "text"
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``, otherwise 0).

    The score depends only on the text. A text with no words is scored from the output layer's bias alone.
    """

    def predict_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        scores = model.scores(texts)
        return scores, (scores >= threshold).astype(np.int32)

    return with_struct_fields(
        docs,
        make_batch_udf(predict_batch, "score double, predicted int")(
            text_or_empty(text_col)
        ),
    )


class _Features:
    """The hashed features of a batch of texts."""

    def __init__(self, texts: pa.Array):
        self.words = ragged.split_words(texts)
        self.ngrams = character_ngrams(self.words.vocabulary, NGRAM_SIZES, BUCKET_BITS)
        hashes = word_hashes(self.words.vocabulary)
        self.word_buckets = top_bits(hashes, BUCKET_BITS)

        # Hash bigrams by the difference of their word hashes, so all doubled words, even unseen ones, share a feature.
        token_hashes = hashes[self.words.indices]
        starts = self.words.offsets[:-1]
        prev_hashes = np.roll(token_hashes, 1)
        prev_hashes[starts[starts < len(prev_hashes)]] = 0
        self.pair_buckets = top_bits(
            ragged.splitmix64(token_hashes - prev_hashes), BUCKET_BITS
        )

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum the feature weights of each text, given one weight per bucket."""
        word_weights = self.ngrams.sums(weights) + weights[self.word_buckets]
        token_weights = word_weights.take(self.words.indices) + weights.take(
            self.pair_buckets
        )
        return ragged.segment_sums(token_weights, self.words.offsets)

    def of_text(self, index: int) -> np.ndarray:
        """Return the feature buckets of the text at ``index``, including duplicates."""
        text_slice = slice(*self.words.offsets[index : index + 2])
        words = self.words.indices[text_slice]
        offsets = self.ngrams.offsets
        positions = ragged.concat_ranges(
            offsets[words], offsets[words + 1] - offsets[words]
        )
        ngrams = (buckets[positions] for buckets in self.ngrams.buckets)
        all_buckets = np.concatenate(
            [self.word_buckets[words], self.pair_buckets[text_slice], *ngrams]
        )
        return all_buckets[all_buckets < 1 << BUCKET_BITS]


def _feature_bags(texts: pa.Array) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Return each text's distinct feature buckets and their relative frequencies."""
    features = _Features(texts)
    bags = [
        np.unique(features.of_text(index), return_counts=True)
        for index in range(len(texts))
    ]
    return [buckets for buckets, _ in bags], [
        (counts / counts.sum()).astype(np.float32) for _, counts in bags
    ]


def _limit_examples(examples: DataFrame, config: TrainingConfig) -> DataFrame:
    """Apply the example and feature limits, checking array sizes before any feature data is shuffled."""
    sizes = (
        examples.select("draw", F.size("buckets"))
        .orderBy("draw")
        .limit(config.max_examples)
        .collect()
    )
    num_examples = int(
        np.searchsorted(
            np.cumsum([size for _, size in sizes]), config.max_features, "right"
        )
    )
    return (
        examples.filter(F.col("draw") <= sizes[num_examples - 1].draw)
        if num_examples
        else examples.limit(0)
    )


def _fit_in_task(sample: DataFrame, config: TrainingConfig) -> QualityModel:
    """Run SGD in a single executor task and collect only the weights to the driver."""

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(
            (row for batch in batches for row in zip(*batch.columns)),
            key=lambda row: row[0].as_py(),
        )
        examples = [
            (ids.values.to_numpy(), freqs.values.to_numpy(), label.as_py())
            for _, label, ids, freqs in rows
        ]
        yield pa.record_batch(
            {"weights": [param.tobytes() for param in _train_sgd(examples, config)]}
        )

    untrained = _train_sgd([], config)
    fitted = sample.repartition(1).mapInArrow(fit_partition, "weights binary").collect()
    params = [
        np.frombuffer(row.weights, param.dtype).reshape(param.shape)
        for row, param in zip(fitted, untrained)
    ]
    return QualityModel(*params) if params else untrained


def _train_sgd(
    examples: list[tuple[np.ndarray, np.ndarray, float]], config: TrainingConfig
) -> QualityModel:
    """Minimise cross-entropy with per-example SGD, shuffled epochs and linear learning rate decay to zero."""
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((1 << BUCKET_BITS, config.dimensions), np.float32)
    output = rng.normal(0, config.dimensions**-0.5, (config.dimensions, 2)).astype(
        np.float32
    )
    bias = np.zeros(2, np.float32)
    for step in range(config.steps if examples else 0):
        if step % len(examples) == 0:
            order = rng.permutation(len(examples))
        buckets, freqs, label = examples[order[step % len(examples)]]
        vectors = embeddings.take(buckets, axis=0)
        hidden = freqs @ vectors
        logits = hidden @ output + bias
        exp_logits = np.exp(logits - logits.max())
        learning_rate = config.learning_rate * (1 - step / config.steps)
        scaled_grad = learning_rate * (
            exp_logits / exp_logits.sum() - np.array([1 - label, label], np.float32)
        )
        embeddings[buckets] = vectors - np.outer(
            freqs, _EMBEDDING_STEP_FACTOR * (output @ scaled_grad)
        )
        output -= np.outer(hidden, scaled_grad)
        bias -= scaled_grad
    return QualityModel(embeddings, output, bias)
