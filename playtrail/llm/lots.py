"""Deterministic hash-based sampling of training rows, independent of how the input is partitioned."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HASH_BITS = 64


def sample_by_hash(df: DataFrame, key: str, size: int) -> DataFrame:
    """Return up to ``size`` rows with the smallest hashes of ``key``, breaking ties by the smaller key.

    A plain limit would send ``size`` rows from every partition to a single task. A histogram of hash bit
    lengths gives a cutoff to filter on first, so only about twice the sample size is sent.
    """
    key_hash = F.xxhash64(key)
    bit_length = F.length(F.bin(key_hash.bitwiseXOR(-(1 << _HASH_BITS - 1))))
    histogram = dict(df.groupBy(bit_length.alias("digits")).count().collect())
    cumulative_counts = accumulate(
        histogram.get(length, 0) for length in range(_HASH_BITS)
    )
    max_bit_length = next(
        (length for length, total in enumerate(cumulative_counts) if total >= size),
        _HASH_BITS,
    )
    return df.filter(bit_length <= max_bit_length).orderBy(key_hash, key).limit(size)
