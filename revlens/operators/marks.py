"""Small sets of ids as the bits of one number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def marks(name: str, ids: list[str]) -> Column:
    """A bit for each of ``ids``, set where the column ``name`` holds it; aggregated over a group."""
    bits = F.lit(0).cast("long")
    for i, value in enumerate(ids):
        bits = F.when(F.col(name) == value, F.lit(1 << i).cast("long")).otherwise(bits)
    return F.bit_or(bits)
