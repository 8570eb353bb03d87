"""Expressions over comma-joined lists packed into one text column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Placeholder the source writes for an empty friend list.
NO_FRIENDS_MARKER = "None"


def packed_length(text: Column) -> Column:
    """Number of comma-separated items, counted the way a Java string split
    counts them: trailing empty items are dropped, inner ones count, the
    empty string counts 1 and a text of only commas counts 0.  No item is
    parsed, so ``'a, b'`` is 2, ``'a,,b'`` is 3 and ``'a, '`` is 2."""
    return F.when(text.rlike(r"^,+\z"), F.lit(0)).otherwise(
        F.size(F.split(F.regexp_replace(text, r",+\z", ""), ",")))


def computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with the column ``name``, which later steps read instead of working it out again.

    A generator of one row: the optimizer neither copies it into later
    expressions nor moves filters on it below it.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def trimmed_items(text: Column) -> Column:
    """The comma-separated items, each trimmed; empty items are kept."""
    return F.transform(F.split(text, ","), lambda item: F.trim(item))


def friend_ids(friends: Column) -> Column:
    """Friend ids of a packed friend list: trimmed items that are neither
    empty nor the ``None`` placeholder."""
    return F.filter(trimmed_items(friends),
                    lambda item: (item != "") & (item != NO_FRIENDS_MARKER))


def nonblank_items(text: Column) -> Column:
    """The comma-separated items, trimmed, with blank items dropped."""
    return F.filter(trimmed_items(text), lambda item: item != "")
