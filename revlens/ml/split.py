"""Stable train/test split by key hash."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Share of keys held out for testing.
TEST_FRACTION = 0.2


def in_test_set(key: Column, fraction: float = TEST_FRACTION, salt: int = 7) -> Column:
    """True for keys whose hash falls in the first ``fraction`` of the hash
    range; the same key is always on the same side, on any cluster."""
    bucket = F.pmod(F.xxhash64(F.lit(salt), key), F.lit(10_000))
    return bucket < int(round(fraction * 10_000))
