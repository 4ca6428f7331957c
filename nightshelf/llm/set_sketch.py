"""SetSketch registers (Ertl, "SetSketch: filling the gap between MinHash and HyperLogLog", 2021).

Each set element generates an exponentially distributed value per register. A register stores the
minimum, quantized to one of 65,536 exponentially spaced levels. The sketch of a union is the
register-wise maximum, and the fraction of equal registers approximates the Jaccard similarity.
"""

import numpy as np

from nightshelf.llm.tasks import mix64

BASE = 1.001
RATE = 20
TOP_LEVEL = 65_535

_STREAM_STEP = np.uint64(0x9E3779B97F4A7C15)
_BISECTIONS = 12


def sketch(hashes: np.ndarray, set_sizes: np.ndarray, num_registers: int) -> np.ndarray:
    """Compute one row of registers per set from the sets' concatenated 64-bit element `hashes`.

    Each element generates increasing values with exponential increments, each assigned to a random
    register, and stops once it exceeds all register minima of its set. A large set therefore costs
    about one draw per element rather than one per element and register. Empty sets are all zeros.
    """
    minima = np.full((len(set_sizes), num_registers), np.inf)
    set_ids = np.repeat(np.arange(len(set_sizes)), set_sizes)
    values = np.zeros(len(hashes))
    num_draws = 0
    while len(hashes):
        draw_indices = np.arange(
            num_draws, num_draws + max(num_draws // 2, 1), dtype=np.uint64
        )
        bits = mix64(hashes + draw_indices[:, None] * _STREAM_STEP)
        uniform = ((bits >> np.uint64(24)).astype(np.int64) + 0.5) / 2**40
        register_ids = (bits.astype(np.int64) & 0xFFFFFF) * num_registers >> 24
        points = np.log(uniform) / (-RATE * num_registers)
        for row in points:
            values = np.add(values, row, out=row)
        np.minimum.at(
            minima.reshape(-1),
            (set_ids * num_registers + register_ids).ravel(),
            points.ravel(),
        )
        active = np.flatnonzero(values < minima.max(axis=1)[set_ids])
        hashes = hashes[active]
        set_ids = set_ids[active]
        values = values[active]
        num_draws += len(draw_indices)
    return (
        np.floor(1 - np.log(minima) / np.log(BASE)).clip(0, TOP_LEVEL).astype(np.uint16)
    )


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(left, right)


def estimate_jaccard(
    num_greater: np.ndarray,
    num_less: np.ndarray,
    num_registers: int,
    left_size: np.ndarray,
    right_size: np.ndarray,
) -> np.ndarray:
    """Return maximum-likelihood Jaccard estimates for pairs of sets with known, positive sizes.

    `num_greater` and `num_less` count the registers where the left sketch is greater or less than
    the right. The log-likelihood is concave, so bisection on its derivative finds the maximum.
    """
    left_fraction = left_size / (left_size + right_size)
    sides = (
        (num_greater, left_fraction, 1 - left_fraction),
        (num_less, 1 - left_fraction, left_fraction),
    )
    low = np.zeros(len(num_greater))
    high = np.minimum(left_size, right_size) / np.maximum(left_size, right_size)
    for _ in range(_BISECTIONS):
        mid = (low + high) / 2
        gradient, equal_prob, equal_prob_grad = 0, 1, 0
        for count, fraction, other_fraction in sides:
            survival = 1 - (fraction - other_fraction * mid) * (1 - 1 / BASE)
            prob = -np.log(survival) / np.log(BASE)
            prob_grad = -other_fraction / survival
            gradient += count * prob_grad / prob
            equal_prob = equal_prob - prob
            equal_prob_grad = equal_prob_grad - prob_grad
        is_increasing = (
            gradient
            + (num_registers - num_greater - num_less) * equal_prob_grad / equal_prob
            > 0
        )
        low = np.where(is_increasing, mid, low)
        high = np.where(is_increasing, high, mid)
    return (low + high) / 2
