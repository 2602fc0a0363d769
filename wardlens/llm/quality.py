"""A fastText-style quality classifier using averaged, hashed subword embeddings.

Follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). A document is
represented by the mean of the learned embeddings of its words, word bigrams and character n-grams.
A softmax layer maps that mean to label probabilities.
"""

from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    xxhash64,
)

from wardlens.llm.rows import limit_arrow_batch_size
from wardlens.llm.words import (
    TokenizedTexts,
    extend_hashes,
    remaining_in_group,
    slice_by_bytes,
    tokenize,
)
from wardlens.runtime.workspace import materialize

SLICE_BYTES = 2**20

# This bucket occurs once per text, so its relative frequency encodes the text length.
END_OF_TEXT = 0

# Replaces a word that is identical to the previous one, so the model can learn to detect
# consecutive repetition without having seen every word repeated.
REPEAT_TOKEN = "〃〃〃".encode()


@dataclass(frozen=True)
class TrainingConfig:
    """Model and training hyperparameters.

    To bound memory use, the training sample is limited to ``max_documents`` untruncated texts and
    ``max_bytes`` in total. Training runs full epochs over the sample until it has made at least
    ``steps`` updates.
    """

    buckets: int = 2**19
    dimensions: int = 8
    gram_lengths: tuple[int, ...] = (2, 3, 4)
    steps: int = 10_000
    learning_rate: float = 2.0
    max_documents: int = 5_000
    max_bytes: int = 24 * 2**20
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier: one embedding per hash bucket and softmax weights for labels 0 and 1."""

    embeddings: np.ndarray
    output: np.ndarray
    gram_lengths: tuple[int, ...]

    def score(self, spark: SparkSession, text_col: str = "text") -> Column:
        """Return the probability of label 1 for the full text. Null is treated as empty.

        The output layer is linear, so log-odds are precomputed per bucket and averaged on the
        executors. The broadcast holds one value per bucket, regardless of corpus size.
        """
        limit_arrow_batch_size(spark)
        log_odds = self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        log_odds_bc = spark.sparkContext.broadcast(log_odds)
        ngram_lengths = self.gram_lengths

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            means = [
                _extract_features(batch, len(log_odds_bc.value), ngram_lengths).means(
                    log_odds_bc.value
                )
                for batch in slice_by_bytes(texts, SLICE_BYTES)
            ]
            return pa.array(0.5 + 0.5 * np.tanh(np.concatenate([[], *means]) / 2))

        return quality_score(text_col)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Fit a model on the documents labeled 0 or 1 in ``labels`` (``doc_id``, ``quality``).

    Null ids, other label values and ids with conflicting labels are ignored. Rows are deduplicated
    by id, keeping the maximum text. With no training examples, every text scores 0.5.
    """
    texts, targets = _sample_training_data(docs, labels, config)
    bags = [
        bag
        for batch in slice_by_bytes(texts, SLICE_BYTES)
        for bag in _extract_features(batch, config.buckets, config.gram_lengths).bags()
    ]
    return _fit_sgd(bags, targets, config)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``score`` in [0, 1], and ``predicted`` (1 if score >= threshold, else 0).

    The score depends only on the text. Null, empty and blank texts all get the same score.
    """
    scored = docs.select("doc_id", model.score(docs.sparkSession).alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep only the rows of ``docs`` for which :func:`score_quality` predicts 1."""
    return docs.filter(model.score(docs.sparkSession) >= threshold)


class _HashedFeatures(NamedTuple):
    """Feature buckets for a batch of texts. Subword buckets are computed once per distinct word."""

    subwords: np.ndarray
    subword_codes: np.ndarray
    codes: np.ndarray
    pairs: np.ndarray
    counts: np.ndarray

    def means(self, bucket_values: np.ndarray) -> np.ndarray:
        """Return the mean of ``bucket_values`` over each text's features."""
        word_sums = np.bincount(self.subword_codes, bucket_values[self.subwords])
        features_per_word = np.bincount(self.subword_codes)
        n_texts = len(self.counts)
        text_indices = np.repeat(np.arange(n_texts), self.counts)
        sums = np.bincount(
            text_indices, word_sums[self.codes] + bucket_values[self.pairs], n_texts
        )
        features_per_text = np.bincount(
            text_indices, features_per_word[self.codes] + 1, n_texts
        )
        return (sums + bucket_values[END_OF_TEXT]) / (features_per_text + 1)

    def bags(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each text's bag of features as distinct buckets and their counts."""
        offsets = np.append(0, np.cumsum(np.bincount(self.subword_codes)))
        sorted_subwords = self.subwords[np.argsort(self.subword_codes, kind="stable")]
        subwords_by_word = pa.LargeListArray.from_arrays(offsets, sorted_subwords)
        split_indices = np.cumsum(self.counts)[:-1]
        bags = []
        for codes, bigrams in zip(
            np.split(self.codes, split_indices), np.split(self.pairs, split_indices)
        ):
            features = [
                subwords_by_word.take(codes).flatten().to_numpy(),
                bigrams,
                [END_OF_TEXT],
            ]
            buckets, counts = np.unique(
                np.concatenate(features, dtype=np.int32), return_counts=True
            )
            bags.append((buckets, counts.astype(np.min_scalar_type(counts.max()))))
        return bags


def _extract_features(
    texts: pa.Array, n_buckets: int, ngram_lengths: tuple[int, ...]
) -> _HashedFeatures:
    def to_buckets(hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(n_buckets - 1)).astype(np.int32) + 1

    tokens = _with_repeat_tokens(tokenize(texts))
    vocab_hashes = tokens.hashes()
    ngram_hashes, ngram_codes = _hash_char_ngrams(tokens.vocabulary, ngram_lengths)
    token_hashes = vocab_hashes[tokens.codes]
    next_hashes = np.where(
        remaining_in_group(tokens.counts) > 1, np.roll(token_hashes, -1), np.uint64(0)
    )
    return _HashedFeatures(
        subwords=np.concatenate(
            [to_buckets(hashes) for hashes in [vocab_hashes, *ngram_hashes]]
        ),
        subword_codes=np.concatenate([np.arange(len(vocab_hashes)), *ngram_codes]),
        codes=tokens.codes,
        pairs=to_buckets(
            extend_hashes(extend_hashes(token_hashes, np.uint64(0)), next_hashes)
        ),
        counts=tokens.counts,
    )


def _with_repeat_tokens(tokens: TokenizedTexts) -> TokenizedTexts:
    is_repeated = (tokens.codes == np.roll(tokens.codes, -1)) & (
        remaining_in_group(tokens.counts) > 1
    )
    codes = np.where(np.roll(is_repeated, 1), len(tokens.vocabulary), tokens.codes)
    return TokenizedTexts([*tokens.vocabulary, REPEAT_TOKEN], codes, tokens.counts)


def _hash_char_ngrams(
    vocabulary: list[bytes], lengths: tuple[int, ...]
) -> tuple[list, list]:
    """Return, per length, the n-gram hashes of space-padded words and their vocabulary indices."""
    padded = [f" {word.decode(errors='replace')} " for word in vocabulary]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    sizes = np.fromiter(map(len, padded), np.int64, len(padded))
    codes = np.repeat(np.arange(len(padded)), sizes)
    remaining = remaining_in_group(sizes)
    hashes = np.zeros_like(code_points)
    ngram_hashes = []
    ngram_codes = []
    for length in range(1, max(lengths, default=0) + 1):
        hashes = extend_hashes(hashes, np.roll(code_points, 1 - length))
        if length in lengths:
            ngram_hashes.append(hashes[remaining >= length])
            ngram_codes.append(codes[remaining >= length])
    return ngram_hashes, ngram_codes


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> tuple[pa.Array, np.ndarray]:
    """Sample texts and labels in order of hashed id, within the document and byte limits."""
    hash_order = [xxhash64(lit(config.seed), "doc_id"), "doc_id"]
    sampled_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .filter(col("label").isin(0, 1))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(*hash_order)
        .limit(config.max_documents)
    )
    examples = materialize(
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(coalesce(F.max("text"), lit("")).alias("text"))
    )
    remaining_bytes = config.max_bytes
    skipped_ids = []
    sizes = examples.select("doc_id", octet_length("text")).orderBy(*hash_order)
    for doc_id, size in sizes.take(config.max_documents):
        if size > remaining_bytes:
            skipped_ids.append(doc_id)
        else:
            remaining_bytes -= size
    sample = (
        examples.filter(~col("doc_id").isin(skipped_ids)).toArrow().sort_by("doc_id")
    )
    return sample["text"].combine_chunks(), sample["label"].to_numpy().astype(int)


def _fit_sgd(bags: list, targets: np.ndarray, config: TrainingConfig) -> QualityModel:
    """Minimize cross-entropy loss with stochastic gradient descent, one text per step.

    Each feature has a tiny weight in a long text, so step sizes are scaled per bucket by its
    accumulated squared gradients, as in AdaGrad.
    """
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((config.buckets, config.dimensions), np.float32)
    output = (
        rng.standard_normal((config.dimensions, 2), np.float32) / config.dimensions**0.5
    )
    bucket_sq_grads = np.full(config.buckets, 1e-6, np.float32)
    output_sq_grads = 1.0
    epochs = -(-config.steps // len(bags)) if bags else 0
    for index in chain.from_iterable(rng.permutation(len(bags)) for _ in range(epochs)):
        buckets, counts = bags[index]
        frequencies = (counts / counts.sum()).astype(np.float32)
        vectors = embeddings.take(buckets, axis=0)
        mean = frequencies @ vectors
        logits = mean @ output
        error = np.exp(logits - np.logaddexp(*logits))
        error[targets[index]] -= 1

        grad_mean = output @ error
        grad_output = np.outer(mean, error)
        sq_grads = bucket_sq_grads.take(buckets) + frequencies**2 * (
            grad_mean @ grad_mean
        )
        step_sizes = config.learning_rate * frequencies / np.sqrt(sq_grads)
        bucket_sq_grads[buckets] = sq_grads
        embeddings[buckets] = vectors - np.outer(step_sizes, grad_mean)
        output_sq_grads += float(np.sum(grad_output**2))
        output -= config.learning_rate * output_sq_grads**-0.5 * grad_output
    return QualityModel(embeddings, output, config.gram_lengths)
