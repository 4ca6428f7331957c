"""A fastText-style text classifier using averaged subword embeddings, implemented in NumPy.

Based on Joulin et al., "Bag of tricks for efficient text classification", and Bojanowski et al.,
"Enriching word vectors with subword information" (both 2017). A word vector is the sum of the
embeddings of its hashed character n-grams, including word boundary markers. A text vector is the
mean of its word vectors and feeds a linear softmax classifier. Out-of-vocabulary misspellings still
share many n-grams with the intended word.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from nightshelf.llm.postings import split_words
from nightshelf.llm.tasks import offsets, segment_sums, text_slices

GRAM_SIZES = range(3, 8)

_MOMENTUM, _SCALE_MEMORY = 0.8, 0.9
_NOISE_SAMPLES = 8
_BLOCK_BYTES = 1 << 17


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and hyperparameters for full-batch Adam training.

    L1 regularization shrinks each embedding towards zero, with a strength of `lasso` times the
    gradient magnitude expected under random labels. This prevents overfitting to rare words, and
    the penalty decreases as the sample size grows.
    """

    buckets: int = 1 << 19
    dimensions: int = 4
    steps: int = 40
    embedding_rate: float = 0.5
    output_rate: float = 0.1
    lasso: float = 0.4
    seed: int = 0


@dataclass(frozen=True)
class SubwordModel:
    """Weights of a subword classifier.

    Shapes are (dimensions, buckets) for `embeddings`, (classes, dimensions) for `output` and
    (classes,) for `bias`.
    """

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def predict(self, texts: list[bytes]) -> np.ndarray:
        """Return probabilities of shape (classes, texts). Texts with no words use only the bias."""
        return self.probabilities(SubwordBags(texts, self.embeddings.shape[1]))

    def probabilities(self, bags: "SubwordBags") -> np.ndarray:
        """Return class probabilities like `predict`, for texts that are already tokenized."""
        relative_logits = np.array(
            [bags.average(weights) for weights in self._leads], float
        )
        logits = np.pad(relative_logits, ((1, 0), (0, 0))) + self.bias[:, None]
        exp_logits = np.exp(logits - logits.max(axis=0))
        return exp_logits / exp_logits.sum(axis=0)

    @cached_property
    def _leads(self) -> np.ndarray:
        """Per-bucket contribution to each class's logit, relative to the first class.

        Averaging commutes with the output layer, and softmax depends only on logit differences.
        """
        return (self.output[1:] - self.output[0]) @ self.embeddings


def fit(
    texts: list[bytes],
    labels: np.ndarray,
    class_sizes: np.ndarray,
    config: TrainingConfig = TrainingConfig(),
) -> SubwordModel:
    """Jointly train the embeddings and softmax layer with cross-entropy loss.

    Examples are weighted to match `class_sizes`, the per-class row counts of the full dataset.
    """
    num_classes = len(class_sizes)
    priors = (class_sizes + 0.5) / (class_sizes + 0.5).sum()
    weights = (priors / np.maximum(np.bincount(labels, minlength=num_classes), 1))[
        labels
    ]
    rng = np.random.default_rng(config.seed)
    output = np.linalg.qr(rng.normal(size=(config.dimensions, num_classes))).Q.T.astype(
        np.float32
    )
    embeddings = np.zeros((config.dimensions, config.buckets), np.float32)
    bias = np.log(priors)
    bags = SubwordBags(texts, config.buckets)
    targets = np.eye(num_classes)[:, labels]
    noise = _estimate_gradient_noise(bags, weights * (1 - priors[labels]), rng)
    optimizers = (
        _Adam(embeddings, config.embedding_rate),
        _Adam(output, config.output_rate),
        _Adam(bias, config.output_rate),
    )
    for step in range(config.steps):
        errors = (
            SubwordModel(embeddings, output, bias).probabilities(bags) - targets
        ) * weights
        bucket_grads = np.array([bags.spread(error) for error in errors[1:]])
        bucket_grads = np.vstack([-bucket_grads.sum(axis=0), bucket_grads])
        gradients = (
            output.T @ bucket_grads,
            bucket_grads @ embeddings.T,
            errors.sum(axis=1),
        )
        penalties = (config.lasso * np.outer(np.ptp(output, axis=0), noise), 0, 0)
        for optimizer, gradient, penalty in zip(optimizers, gradients, penalties):
            optimizer.step(gradient, penalty, pace=min(2 - 2 * step / config.steps, 1))
    return SubwordModel(embeddings, output, bias)


def _estimate_gradient_noise(
    bags: "SubwordBags", errors: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Estimate per-bucket RMS gradient under random error signs, plus the nonzero buckets' RMS."""
    signs = rng.choice([-1, 1], (_NOISE_SAMPLES, len(errors)))
    variance = sum(bags.spread(errors * sign) ** 2 for sign in signs) / _NOISE_SAMPLES
    return np.sqrt(variance) + np.sqrt(
        variance.sum() / max(int(np.count_nonzero(variance)), 1)
    )


class _Adam:
    """In-place Adam optimizer that applies L1 soft thresholding after each step."""

    def __init__(self, values: np.ndarray, learning_rate: float) -> None:
        self._values, self._rate = values, learning_rate
        self._mean = np.zeros_like(values)
        self._square = np.zeros_like(values)
        self._steps = 0

    def step(
        self, gradient: np.ndarray, penalty: np.ndarray | float, pace: float
    ) -> None:
        self._steps += 1
        self._mean += (gradient - self._mean) * self._blend(_MOMENTUM)
        self._square += (gradient**2 - self._square) * self._blend(_SCALE_MEMORY)
        step_size = self._rate * pace / (np.sqrt(self._square) + penalty + 1e-12)
        self._values -= step_size * self._mean
        self._values -= self._values.clip(-step_size * penalty, step_size * penalty)

    def _blend(self, beta: float) -> float:
        return (1 - beta) / (1 - beta**self._steps)


class SubwordBags:
    """Bag-of-subwords features as two sparse maps: buckets to distinct words, words to texts."""

    def __init__(self, texts: list[bytes], buckets: int) -> None:
        words, bounds = split_words(texts)
        encoded = words.dictionary_encode()
        text_lengths = np.diff(bounds)
        pair_ids = (
            np.repeat(np.arange(len(texts)), text_lengths) << 32
            | encoded.indices.to_numpy()
        )
        pair_ids, counts = np.unique(pair_ids, return_counts=True)
        self._text_bounds = np.searchsorted(pair_ids, np.arange(len(texts) + 1) << 32)
        self._words = pair_ids.astype(np.int32)
        self._shares = (counts / text_lengths[pair_ids >> 32]).astype(np.float32)
        # Each word has dozens of subwords, so chunk the vocabulary to keep temporary arrays small.
        chunks = list(text_slices(encoded.dictionary, _BLOCK_BYTES)) or [slice(0)]
        self._blocks = [
            (chunk, *_hash_subwords(encoded.dictionary[chunk], buckets))
            for chunk in chunks
        ]
        self._buckets = buckets

    def average(self, per_bucket: np.ndarray) -> np.ndarray:
        """Sum the bucket values for each word, then average over the words of each text."""
        sums = [
            segment_sums(per_bucket.take(ngrams), bounds)
            for _, ngrams, bounds in self._blocks
        ]
        per_word = np.concatenate(sums)
        return segment_sums(
            per_word.take(self._words) * self._shares, self._text_bounds
        )

    def spread(self, text_grads: np.ndarray) -> np.ndarray:
        """Backpropagate per-text gradients to the buckets (the transpose of `average`)."""
        pair_grads = np.repeat(text_grads, np.diff(self._text_bounds)) * self._shares
        word_grads = np.bincount(self._words, pair_grads).astype(np.float32)
        bucket_grads = np.zeros(self._buckets, np.float32)
        for chunk, ngrams, bounds in self._blocks:
            np.add.at(
                bucket_grads, ngrams, np.repeat(word_grads[chunk], np.diff(bounds))
            )
        return bucket_grads


def _hash_subwords(words: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word's character n-grams and return the flat bucket IDs and per-word offsets."""
    delimited = (
        (b"<%s>" % b"><".join(words.to_pylist())).decode(errors="replace").lower()
    )
    codepoints = np.frombuffer(
        delimited.encode("utf-32-le") if len(words) else b"", np.uint32
    )
    bounds = np.append(np.flatnonzero(codepoints == ord("<")), len(codepoints))
    remaining_chars = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(
        len(codepoints)
    )
    ngrams = np.empty((len(codepoints), len(GRAM_SIZES)), np.uint32)
    hashes = np.zeros(len(codepoints), np.uint32)
    for size in range(1, GRAM_SIZES.stop):
        hashes = (hashes ^ hashes >> 15 ^ np.roll(codepoints, 1 - size)) * np.uint32(
            0x9E3779B1
        )
        if size in GRAM_SIZES:
            ngrams[:, size - GRAM_SIZES.start] = hashes // np.uint32(
                -(-(2**32) // buckets)
            )
    ngram_counts = (remaining_chars - GRAM_SIZES.start + 1).clip(0, len(GRAM_SIZES))
    return (
        ngrams[ngram_counts[:, None] > np.arange(len(GRAM_SIZES))],
        offsets(ngram_counts)[bounds],
    )
