"""Vectorized XXH64 over spans of a single buffer, avoiding a Python object per span.

Spans of equal length follow the same steps of the algorithm, so they are hashed as one array.
"""

import numpy as np
from xxhash import xxh64_intdigest

from nightshelf.llm.tasks import offsets

# The five primes of the XXH64 specification.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4 = 0x85EBCA77C2B2AE63
_P5 = 0x27D4EB2F165667C5

_STRIPE = 32
# At or above this length, calling xxhash once per span is faster than the vectorized version.
_LONG = 2 * _STRIPE


def span_hashes(
    content: bytes, starts: np.ndarray, lengths: np.ndarray, seed: int
) -> np.ndarray:
    """Return the unsigned XXH64 of each span of `content`. Spans may overlap and be any length."""
    lanes = np.ndarray(len(content), "<u8", content + bytes(8), strides=(1,))
    length_bins = np.minimum(lengths, _LONG).astype(np.uint8)
    counts = np.bincount(length_bins, minlength=_LONG + 1)
    *short_bins, long_idx = np.split(
        np.argsort(length_bins, kind="stable"), offsets(counts)[1:-1]
    )
    hashes = np.empty(len(starts), np.uint64)
    for length, span_idx in enumerate(short_bins):
        if len(span_idx):
            hashes[span_idx] = _hash_fixed_length_spans(
                lanes, starts[span_idx], length, seed
            )
    spans = zip(
        starts[long_idx].tolist(), (starts[long_idx] + lengths[long_idx]).tolist()
    )
    hashes[long_idx] = np.fromiter(
        (xxh64_intdigest(content[a:b], seed) for a, b in spans), np.uint64
    )
    return hashes


def _hash_fixed_length_spans(
    lanes: np.ndarray, starts: np.ndarray, length: int, seed: int
) -> np.ndarray:
    seeds = np.full(len(starts), seed, np.uint64)
    full_lanes = [lanes[starts + offset] for offset in range(0, length - 7, 8)]
    if length >= _STRIPE:
        state = _process_stripe(seeds, full_lanes[:4]) + length
        full_lanes = full_lanes[4:]
    else:
        state = seeds + _P5 + length
    for lane in full_lanes:
        state = _rotate_left(state ^ _xxh64_round(0, lane), 27) * _P1 + _P4
    if tail_length := length % 8:
        tail = lanes[starts + (length - tail_length)]
        if tail_length >= 4:
            state = _rotate_left(state ^ (tail & 0xFFFFFFFF) * _P1, 23) * _P2 + _P3
            tail >>= 32
        for _ in range(tail_length % 4):
            state = _rotate_left(state ^ (tail & 0xFF) * _P5, 11) * _P1
            tail >>= 8
    state = (state ^ state >> 33) * _P2
    state = (state ^ state >> 29) * _P3
    return state ^ state >> 32


def _process_stripe(seeds: np.ndarray, lanes: list[np.ndarray]) -> np.ndarray:
    accumulators = list(
        map(_xxh64_round, (seeds + _P1 + _P2, seeds + _P2, seeds, seeds - _P1), lanes)
    )
    state = sum(map(_rotate_left, accumulators, (1, 7, 12, 18)))
    for acc in accumulators:
        state = (state ^ _xxh64_round(0, acc)) * _P1 + _P4
    return state


def _xxh64_round(state: np.ndarray | int, lane: np.ndarray) -> np.ndarray:
    return _rotate_left(state + lane * _P2, 31) * _P1


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits
