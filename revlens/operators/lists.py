"""Reductions over an array held in one row.

They run inside the row with higher-order functions, so a packed list of
tens of thousands of entries is reduced without a shuffle, and two input
rows of one key stay two results.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def list_mode(values: Column) -> Column:
    """Most frequent value of an integer array, the smallest winning ties;
    null for an empty array.

    One pass over the sorted array tracks the current run and the longest
    run so far.  Runs are visited in ascending value order and a later run
    replaces the best only when strictly longer, so ties go to the smaller
    value.
    """
    ordered = F.array_sort(F.filter(values, lambda v: v.isNotNull()))
    start = F.struct(
        F.lit(None).cast("int").alias("cur"), F.lit(0).alias("run"),
        F.lit(None).cast("int").alias("best"), F.lit(0).alias("best_run"))

    def step(acc: Column, value: Column) -> Column:
        run = F.when(acc["cur"] == value, acc["run"] + 1).otherwise(F.lit(1))
        better = run > acc["best_run"]
        return F.struct(
            value.alias("cur"), run.alias("run"),
            F.when(better, value).otherwise(acc["best"]).alias("best"),
            F.when(better, run).otherwise(acc["best_run"]).alias("best_run"))

    return F.aggregate(ordered, start, step, lambda acc: acc["best"])


def count_where(values: Column, predicate: Callable[[Column], Column]) -> Column:
    """Number of array elements for which ``predicate`` holds."""
    return F.size(F.filter(values, predicate))


def parse_entries(items: Column, parse: Callable[[Column], Column]) -> Column:
    """Apply ``parse`` to every element and drop elements that parse to null."""
    return F.filter(F.transform(items, parse), lambda v: v.isNotNull())
