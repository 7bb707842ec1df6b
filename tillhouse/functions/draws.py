"""Deterministic pseudorandom values derived from a seed and a row key.

Spark's ``rand`` depends on a row's position in its partition, so results can change across clusters
and task retries. This module hashes the row's key columns instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    element_at,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)


class HashSampler:
    """Sample values per row by hashing ``key_cols``. Different labels give independent samples."""

    def __init__(self, seed: int, *key_cols: Column | str):
        self._seed = lit(seed).cast("bigint")
        self._identity = key_cols

    def bits(self, label: str) -> Column:
        """Return a pseudorandom 64-bit integer."""
        return xxhash64(self._seed, lit(label), *self._identity)

    def integer(self, label: str, low: int, high: int) -> Column:
        """Return an integer between ``low`` and ``high``, inclusive."""
        return pmod(self.bits(label), lit(high - low + 1)) + low

    def chance(self, label: str, probability: float) -> Column:
        """Return true with the given probability."""
        return shiftrightunsigned(self.bits(label), 11) < int(probability * 2**53)

    def choice(self, label: str, options: Sequence[Column | str]) -> Column:
        """Sample one of the options uniformly."""
        position = self.integer(label, 1, len(options)).cast("int")
        return element_at(array(*(lit(option) for option in options)), position)
