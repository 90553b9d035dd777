"""Deterministic pseudo-random values derived by hashing a row's key.

Unlike ``rand()``, the values are stable across repartitioning and task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seed for all fold assignment, sampling and forest training.
SEED = 42


def random_long(key_cols: Sequence[str], seed: int = SEED) -> Column:
    """Return a pseudo-random 64-bit integer; sorting by it randomizes the row order."""
    return F.xxhash64(F.lit(seed), *key_cols)


def random_bucket(
    key_cols: Sequence[str], num_buckets: int, seed: int = SEED
) -> Column:
    """Return a uniformly distributed bucket index in ``[0, num_buckets)``."""
    return F.pmod(random_long(key_cols, seed), F.lit(num_buckets))


def random_fraction(key_cols: Sequence[str], seed: int = SEED) -> Column:
    """Return a uniformly distributed value in ``[0, 1)``."""
    return F.shiftrightunsigned(random_long(key_cols, seed), 11) / float(2**53)
