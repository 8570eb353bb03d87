"""Decoding of text fields read back from CSV reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"^[+-]?\d+\z"


def flag_to_bool(text: Column) -> Column:
    """``'1'`` to true and ``'0'`` to false; anything else is null.  A plain
    boolean cast would also accept words such as ``yes``."""
    return F.when(text == "1", F.lit(True)).when(text == "0", F.lit(False))


def to_long(text: Column) -> Column:
    """An integer written as text, else null (no fractions, no blanks)."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def to_int(text: Column) -> Column:
    """A 32-bit integer written as text, else null."""
    return F.when(text.rlike(_INTEGER), text.try_cast("int"))


def to_double(text: Column) -> Column:
    """A decimal number written as text (``4``, ``4.0``, ``-1.5e3``), else null."""
    return F.when(text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"),
                  text.try_cast("double"))
