"""Cutting a corpus into shards along a Hilbert curve over its metadata.

Documents with similar language, source and size lie close together on the curve, so a shard
covers a compact box of all three and a reader that filters on any of them can skip whole shards.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.corpus import read_table, running_totals, stored

#: Bits per dimension: each metadata column is quantised to 32 cells.
BITS = 5
#: Part of a shard above which a group of equal texts is placed by itself.
LARGE = 0.01


def hilbert_steps(dims: int) -> list[tuple[int, int]]:
    """Next state and index digit for each (state, cell of the halved cube).

    The curve's orientation is an entry corner and a direction (Hamilton, "Compact Hilbert
    Indices", 2006); a state is ``direction * 2**dims + entry``.
    """
    size = 1 << dims
    mask = size - 1

    def rotate(bits: int, by: int) -> int:
        by %= dims
        return ((bits << by) | (bits >> (dims - by))) & mask

    def gray_rank(code: int) -> int:
        return reduce(lambda rank, shift: rank ^ (code >> shift), range(1, dims), code)

    def trailing_ones(i: int) -> int:
        return (i ^ (i + 1)).bit_length() - 1

    steps = []
    for state in range(dims * size):
        direction, entry = divmod(state, size)
        for cell in range(size):
            digit = gray_rank(rotate(cell ^ entry, -(direction + 1)))
            corner = max(0, (digit - 1) // 2 * 2)
            turn = trailing_ones(digit if digit % 2 else digit - 1) if digit else 0
            next_entry = entry ^ rotate(corner ^ (corner >> 1), direction + 1)
            steps.append(((direction + turn + 1) % dims * size + next_entry, digit))
    return steps


def hilbert_index(cells: list[Column], bits: int) -> Column:
    """Position on the Hilbert curve of a point given by integer cells below ``2**bits``."""
    dims = len(cells)
    steps = hilbert_steps(dims)
    following = F.array(*[F.lit(s) for s, _ in steps])
    digits = F.array(*[F.lit(d).cast("long") for _, d in steps])

    def level(cell_bits: Column) -> Column:
        return reduce(lambda a, b: a.bitwiseOR(b), [
            F.shiftleft(F.call_function("getbit", c.cast("long"), cell_bits).cast("int"), i)
            for i, c in enumerate(cells)])

    def step(acc: Column, cell: Column) -> Column:
        at = acc["state"] * (1 << dims) + cell
        return F.struct(F.get(following, at).alias("state"),
                        (acc["index"] * (1 << dims) + F.get(digits, at)).alias("index"))

    levels = F.array(*[level(F.lit(b)) for b in reversed(range(bits))])
    start = F.struct(F.lit(0).alias("state"), F.lit(0).cast("long").alias("index"))
    return F.aggregate(levels, start, step, lambda acc: acc["index"])


def _cell(column: str) -> Column:
    """Cell of a category; null is a category of its own."""
    return F.pmod(F.xxhash64(F.coalesce(F.col(column).cast("string"), F.lit("\0"))), F.lit(1 << BITS)).cast("int")


def place_large_groups(groups: list[tuple[int, int]], share: float, shards: int) -> tuple[
        list[tuple[int, float, float, int]], list[float]]:
    """Shards for the groups ``(key, size)``, largest first into the emptiest shard, and the room that is left in each.

    A group is placed as ``(key, from, to, shard)``.  Only one that is larger than a shard is
    divided, into the parts of it from 0 to 1 that fill one shard after another.
    """
    room = [share] * shards
    placed = []
    for key, size in sorted(groups, key=lambda group: (-group[1], group[0])):
        start, left = 0.0, float(size)
        while left > 0:
            shard = max(range(shards), key=lambda i: (room[i], -i))
            part = min(left, room[shard]) if size > share and room[shard] > share / 1000 else left
            end = 1.0 if part == left else start + part / size
            placed.append((key, start, end, shard))
            room[shard] -= part
            start, left = end, left - part
    return placed, room


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus 1, so a null text counts 1 like an empty one.  Shards
    have nearly equal total sizes.  Equal texts share a shard unless together they are larger than one.  Texts
    with many copies are placed first, of which there are at most ``shards`` / :data:`LARGE`; the curve
    of all others is cut to the room that these leave.  ``slot`` numbers each shard's rows from 0
    along the curve.  Repeated rows get slots of their own; an empty table gives no rows; other
    columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_key"), "lang", "source"), "shard-sizes")
    sums = rows.groupBy("text_key").agg(
        F.sum("size").alias("group_size"), F.min("lang").alias("lang"), F.min("source").alias("source"),
        F.min("size").alias("least"))
    magnitude = F.least(F.floor(F.log2(F.col("least").cast("double")) * 1.5), F.lit((1 << BITS) - 1)).cast("int")
    groups = stored(sums.select("text_key", "group_size", hilbert_index(
        [_cell("source"), _cell("lang"), magnitude], BITS).alias("curve")), "shard-groups")
    share = (groups.agg(F.sum("group_size")).first()[0] or 0) / shards
    is_large = F.col("group_size") > LARGE * share
    large = groups.where(is_large).collect()
    placed, room = place_large_groups([(g["text_key"], g["group_size"]) for g in large], share, shards)

    # Each of the others goes where its middle lies, so a cut never divides one.
    along = running_totals(groups.where(~is_large), [F.col("curve"), F.col("text_key")], ["group_size"], name="shard-curve")
    free = [max(r, 0.0) for r in room]
    rest = share * shards - sum(g["group_size"] for g in large)
    middle = F.col("before_group_size") + F.col("group_size") / 2
    shard = sum((F.when(middle >= rest * sum(free[:i]) / (sum(free) or 1.0), 1).otherwise(0) for i in range(1, shards)), F.lit(0))
    of_small = along.select("text_key", "curve", shard.alias("shard"))

    # The copies of a frequent text stay where they are: its place is sent to them.
    curves, sizes = ({g["text_key"]: g[c] for g in large} for c in ("curve", "group_size"))
    places = F.array(*[F.struct(F.lit(key).cast("long").alias("text_key"), F.lit(start).alias("start"), F.lit(end).alias("end"),
                                F.lit(sizes[key]).cast("long").alias("group_size"), F.lit(curves[key]).cast("long").alias("curve"), F.lit(shard).alias("shard"))
                       for key, start, end, shard in placed])
    kept = ["doc_id", "size", "text_crc32", "text_key", "curve", "shard"]
    if placed:
        of_large = F.broadcast(docs.sparkSession.range(1).select(F.inline(places)))
        divided = F.col("text_key").isin([key for key, _, end, _ in placed if end < 1])
        in_large = rows.where(~divided).join(of_large, "text_key").select(kept)
        if any(end < 1 for _, _, end, _ in placed):
            # Copies are equally long, so a copy's number tells which part of its group it is in.
            copies = running_totals(rows.where(divided).withColumn("row", F.lit(1).cast("long")),
                                    [F.col("doc_id").asc_nulls_last()], ["row"], ["text_key"], name="shard-copies")
            part = (F.col("before_row") + 0.5) * F.col("size") / F.col("group_size")
            in_large = in_large.unionAll(copies.join(of_large, "text_key").where(
                (part >= F.col("start")) & (part < F.col("end"))).select(kept))
        others = rows.join(of_large.select("text_key").distinct(), "text_key", "left_anti")
        everything = others.join(of_small, "text_key").select(kept).unionAll(in_large)
    else:
        everything = rows.join(of_small, "text_key").select(kept)
    numbered = running_totals(everything.withColumn("row", F.lit(1).cast("long")),
                              [F.col(c).asc_nulls_last() for c in ("curve", "text_key", "doc_id")], ["row"], ["shard"],
                              name="shard-order")
    return numbered.select("doc_id", "size", "text_crc32", F.col("shard").cast("int"), F.col("before_row").alias("slot"))


def shard_documents_job(spark: SparkSession, source: str) -> DataFrame:
    """All documents in eight shards of nearly equal size; the sizes rule, so ``grown_shard`` is null."""
    placed = shard_documents(read_table(spark, source, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
