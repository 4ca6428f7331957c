from itertools import product
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from nightshelf.llm.span_hashes import span_hashes


@pytest.mark.parametrize("seed", [0, 42, 2**64 - 1])
def test_span_hashes_match_xxhash(seed):
    content = Random(seed).randbytes(150)
    spans = [
        (start, size)
        for start, size in product(range(151), repeat=2)
        if start + size <= 150
    ]
    expected = [
        xxh64_intdigest(content[start : start + size], seed) for start, size in spans
    ]
    assert span_hashes(content, *np.array(spans).T, seed).tolist() == expected


def test_empty_input_returns_no_hashes():
    empty = np.zeros(0, np.int64)
    assert span_hashes(b"", empty, empty, 42).tolist() == []
