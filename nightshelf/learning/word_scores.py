"""Task-side scoring of a block of products by summing per-word category gains."""

import sys
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import batched
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCORES_SCHEMA = "code binary, predicted binary, behind array<double>"

_SCORES_PER_BATCH = 1 << 20


class _WordGains(NamedTuple):
    """Per-category gains for one word.

    `leaders` holds the top-k categories, `rest` the highest gain outside them, and `excess` each
    top-k category's gain minus `rest`.
    """

    categories: np.ndarray
    gains: np.ndarray
    leaders: np.ndarray
    excess: np.ndarray
    rest: float


def make_block_scorer(top_k: int, odds: float) -> Callable:
    """Return a function mapping a block's products and gains to a `SCORES_SCHEMA` row per code."""

    def score_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = pa.Table.from_batches(batches)
        labels, model = _build_model(
            block.select(["word", "category", "gain"]).drop_null(), top_k
        )
        products = defaultdict(list)
        for product in block.select(["code", "words"]).drop_null().to_pylist():
            products[product["code"]] += (
                model[word] for word in product["words"] if word in model
            )
        if not labels:
            return
        for codes in batched(products, _SCORES_PER_BATCH // len(labels) + 1):
            best_ids, gaps = zip(
                *(_ranked(products[code], len(labels), odds) for code in codes)
            )
            predicted = [labels[category_id] for category_id in best_ids]
            yield pa.record_batch(
                {"code": codes, "predicted": predicted, "behind": gaps}
            )

    return score_block


def _build_model(
    gains: pa.Table, top_k: int
) -> tuple[list[bytes], dict[str, _WordGains]]:
    """Return the sorted category labels and each word's gains by label index."""
    gains = gains.sort_by("category").sort_by(
        [("word", "ascending"), ("gain", "descending")]
    )
    labels = gains["category"].unique().sort()
    category_ids = pc.index_in(gains["category"], labels).to_numpy().astype(np.intp)
    gain_values = gains["gain"].to_numpy()
    model = {}
    end = 0
    for word in gains["word"].value_counts().to_pylist():
        start, end = end, end + word["counts"]
        categories = category_ids[start:end]
        word_gains = gain_values[start:end]
        baseline = float(word_gains[top_k]) if len(word_gains) > top_k else 0.0
        top_ids = categories[:top_k]
        excess = word_gains[:top_k] - baseline
        model[word["values"]] = _WordGains(
            categories, word_gains, top_ids, excess, baseline
        )
    return labels.to_pylist(), model


def _ranked(
    words: Sequence[_WordGains], num_labels: int, odds: float
) -> tuple[int, np.ndarray]:
    """Return a product's most likely category and each candidate category's score gap to it.

    Each word's top-k categories give upper bounds, and the exact score of the category with the
    highest bound is the pruning threshold. If a category outside every top-k could reach it, all
    categories with a gain for at least one word besides the prior also become candidates.
    """
    *arrays, baselines = zip(*words)
    categories, gains, top_ids, excess = map(np.concatenate, arrays)
    scores = np.bincount(categories, gains, num_labels)
    baseline_bound = sum(baselines)
    upper_bounds = np.full(num_labels, -np.inf)
    upper_bounds[top_ids] = baseline_bound + np.bincount(top_ids, excess)[top_ids]
    threshold = scores[num_labels - 1 - upper_bounds[::-1].argmax()]
    is_candidate = upper_bounds >= threshold - log(odds)
    if baseline_bound >= threshold:
        is_candidate |= np.bincount(categories, minlength=num_labels) > 1
    (candidates,) = is_candidate.nonzero()
    best_id = candidates[scores[candidates].argmax()]
    return best_id, scores[best_id] - scores[candidates]
