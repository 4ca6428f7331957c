"""Bloom filtering to drop most rows with non-matching keys at scan time."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightshelf.functions.sql import quoted
from nightshelf.storage.scratch import materialize

# The Bloom filter is broadcast as at most this many 64-bit words, regardless of the key count.
SIEVE_WORDS = 1 << 19


def build_bloom_filter(keys: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Build a Bloom filter that keeps rows matching `keys`, plus false positives, without a shuffle.

    It accepts the same keys in every table. The false positive rate rises as the filter fills up.
    """
    key_hash = f"xxhash64({quoted(key)})"
    word_index = f"pmod({key_hash} >> 6, {SIEVE_WORDS})"
    bit_mask = f"shiftleft(1L, int({key_hash} & 63))"
    bitset_df = keys.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({bit_mask}) AS _bits")
    )
    broadcast_df = F.broadcast(materialize(bitset_df, "sieve"))
    is_bit_set = F.expr(f"{word_index} = _word AND (_bits & {bit_mask}) <> 0")
    return lambda df: df.join(broadcast_df, is_bit_set, "left_semi")
