"""The best-scoring items of every user, exact, over all pairs of a factorisation.

Users and items are divided into groups, and a task scores one group of users with one group of items.
So tasks stay equally large while their number grows with the tables.  A task multiplies blocks of factors
and looks closer only where a block may hold something better than the user's list so far.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Users and items that one task scores with each other.
USERS_PER_GROUP = 65_536
ITEMS_PER_GROUP = 262_144
#: Partitions for each pair of groups, so that few pairs share a task.
SPREAD = 4
#: Users and items whose factors are multiplied at once.
USER_BLOCK = 1_024
ITEM_BLOCK = 1_024
#: Products of blocks differ from scores by less than this share.
ROUNDING = 1e-4


def _factors(table: pa.Table) -> np.ndarray:
    return table["features"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def best_of_block(users: np.ndarray, items: np.ndarray, places: np.ndarray, k: int) -> np.ndarray:
    """For each row of ``users`` the ``k`` best ``items`` as keys that sort by score, then by smaller place.

    A key holds the bits of the score, which sort like the number since no factor is negative, above the
    inverted place.  Missing items are -1.  Scores add up in the order of the factors, so equal factors score alike.
    """
    best = np.full((len(users), k), -1, dtype=np.int64)
    for start in range(0, len(items), ITEM_BLOCK):
        some = np.ascontiguousarray(items[start:start + ITEM_BLOCK].T)
        lowest = np.maximum(best.min(axis=1) >> 32, 0).astype(np.int32).view(np.float32)
        better = np.flatnonzero((users @ some).max(axis=1) >= lowest * np.float32(1 - ROUNDING))
        scores = np.zeros((len(better), some.shape[1]), dtype=np.float32)
        for user_factor, item_factor in zip(users[better].T, some):
            scores += user_factor[:, None] * item_factor
        keys = (scores.view(np.int32).astype(np.int64) << 32) | (0xFFFFFFFF - places[start:start + ITEM_BLOCK])
        best[better] = np.partition(np.concatenate([best[better], keys], axis=1), -k, axis=1)[:, -k:]
    return best


def best_items(users: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """``user, rank, item, score``: the ``k`` items with the highest product of factors for every user.

    Both tables hold ``name, index, features``: unique names, indexes from 0 without gaps, and factors that
    aren't negative; either both have rows or neither.  Equal scores rank the smaller item name first.
    """
    user_groups = max(1, -(-users.count() // USERS_PER_GROUP))
    item_groups = max(1, -(-items.count() // ITEMS_PER_GROUP))

    def grouped(rows: DataFrame, size: int, own: str, other: str, others: int) -> DataFrame:
        return (rows.select("name", "features", F.floor(F.col("index") / size).alias(own),
                            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other))
                .repartition(SPREAD * user_groups * item_groups, "user_group", "item_group")
                .groupBy("user_group", "item_group"))

    def best(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by("name")
        u, i = _factors(left), _factors(right)
        # Items that most users like come first, so that few of the later blocks hold anything better.
        order = np.argsort(-(i @ u.mean(axis=0)), kind="stable")
        i = i[order]
        keys = np.concatenate([best_of_block(u[start:start + USER_BLOCK], i, order, k)
                               for start in range(0, len(u), USER_BLOCK)])
        row, column = np.nonzero(keys >= 0)
        found = keys[row, column]
        return pa.table({"user": left["name"].take(row), "item": right["name"].take(0xFFFFFFFF - (found & 0xFFFFFFFF)),
                         "score": (found >> 32).astype(np.int32).view(np.float32).astype(np.float64)})

    scored = (grouped(users, USERS_PER_GROUP, "user_group", "item_group", item_groups)
              .cogroup(grouped(items, ITEMS_PER_GROUP, "item_group", "user_group", user_groups))
              .applyInArrow(best, "user string, item string, score double"))
    ranks = Window.partitionBy("user").orderBy(F.desc("score"), F.asc("item"))
    return scored.select("user", F.row_number().over(ranks).alias("rank"), "item", "score").where(F.col("rank") <= k)
