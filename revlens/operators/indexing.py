"""Dense integer indexes for string keys, built as a distributed table.

Keys are ranked by descending frequency (ties by key) with a distributed
sort; each sorted partition then numbers its rows, and a per-partition
offset (one small number per partition, so bounded by the partition count,
not the data) makes the numbers dense and global.  No key list is ever held
on the driver, unlike an in-memory label index.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_POSITION_BITS = 33


def frequency_index(keys: DataFrame, key: str, index: str) -> DataFrame:
    """``key, index, count``: every distinct non-null key of ``keys`` with a
    dense 0-based index, the most frequent key first and ties by key."""
    counts = keys.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("count"))
    # The sorted, numbered table is checkpointed so that the per-partition
    # offsets below and the rows they are applied to come from one
    # materialisation.
    ranked = (counts.orderBy(F.desc("count"), F.asc(key))
              .withColumn("_id", F.monotonically_increasing_id())
              .checkpoint())
    pid = F.shiftright(F.col("_id"), _POSITION_BITS)
    sizes = sorted((r["pid"], r["n"]) for r in
                   ranked.groupBy(pid.alias("pid")).agg(F.count(F.lit(1)).alias("n")).collect())
    starts = [0, *accumulate(n for _, n in sizes)][:-1]
    if sizes:
        offsets = F.create_map(*[F.lit(x) for (p, _), s in zip(sizes, starts) for x in (p, s)])
        offset = F.element_at(offsets, pid)
    else:
        offset = F.lit(0)
    position = F.col("_id") - F.shiftleft(pid, _POSITION_BITS)
    return ranked.select(key, (offset + position).cast("int").alias(index), "count")
