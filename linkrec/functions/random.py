"""Seeded, row-local randomness.

Every draw is a hash of a seed and the row's own key columns, so it does not depend on
partitioning, row order, retries or lost executors: recomputing a partition gives the
same values, which ``rand()`` does not guarantee after a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1


def _cols(cols):
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def uniform(seed: int, *cols) -> Column:
    """A pseudo-random double in [0, 1) determined by ``seed`` and ``cols``."""
    h = F.xxhash64(F.lit(seed), *_cols(cols))
    return h.bitwiseAND(F.lit(_MANTISSA)).cast("double") / float(_MANTISSA + 1)


def hash_index(n, seed: int, *cols) -> Column:
    """A pseudo-random integer in [0, n) determined by ``seed`` and ``cols``."""
    n = F.lit(n) if isinstance(n, int) else n
    return F.pmod(F.xxhash64(F.lit(seed), *_cols(cols)), n)
