"""Seeded, partitioning-independent pseudo-random values.

Every random choice in the library (split membership, samples, folds,
synthetic draws) is a hash of the row's identity and a seed, so that the
same input and seed give the same result under any partitioning and after
any task retry.  ``rand()`` would depend on partition layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2**53)


def seeded_hash(*cols: Column, seed: int, stream: int = 0) -> Column:
    """A 64-bit signed hash of the given columns, the seed and a stream number."""
    return F.xxhash64(*cols, F.lit(int(seed)), F.lit(int(stream)))


def seeded_uniform(*cols: Column, seed: int, stream: int = 0) -> Column:
    """A uniform value in the open interval (0, 1) derived from ``seeded_hash``."""
    h = seeded_hash(*cols, seed=seed, stream=stream)
    top = F.shiftrightunsigned(h, 11).cast("double")  # 53 random bits
    return (top + F.lit(0.5)) / F.lit(_TWO_53)
