"""Mixing sources to target weights.

Every source gets a budget of words.  Its documents are put in a random order that depends only on
their ids, and are taken from the start of that order until the budget is used up; a budget above
the source's size repeats whole passes first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.corpus import WORD, read_table, running_totals, stored, with_text

#: Weights given to the sources in turn, in code-point order of their names, null last.
WEIGHTS = (5, 2, 1)
#: No source is repeated more often than this.
MAX_EPOCHS = 3


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _key() -> Column:
    return F.xxhash64(F.lit("mix"), F.col("doc_id"))


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``, one row per source.

    All sizes together are shared out by weight.  A target stops at ``max_epochs`` times its
    source's size, and what it leaves is shared among the others by weight until none is above.
    """
    numbered = running_totals(sizes.withColumn("one", F.lit(1)), [F.col("source").asc_nulls_last()], ["one"],
                              name="mix-sources")
    turn = F.array(*[F.lit(w) for w in weights])
    known = stored(numbered.select(
        "source", "source_size", (F.col("source_size") * max_epochs).alias("cap"),
        F.get(turn, (F.col("before_one") % len(weights)).cast("int")).cast("long").alias("weight")), "mix-weights")
    total = known.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    share, full = 0.0, -1
    while True:  # each pass caps at least one more source, or ends
        above = F.col("cap") <= F.lit(share) * F.col("weight")
        capped, n, rest = known.agg(
            F.coalesce(F.sum(F.when(above, F.col("cap"))), F.lit(0)), F.count(F.when(above, 1)),
            F.coalesce(F.sum(F.when(~above, F.col("weight"))), F.lit(0))).first()
        if n == full or not rest:
            break
        share, full = (total - capped) / rest, n
    return known.select("source", "source_size",
                        F.least(F.col("cap").cast("double"), F.lit(share) * F.col("weight")).alias("target"))


def plan_mix(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """How far each source's random order is taken, given ``doc_id, source, size``.

    ``epochs`` whole passes, then every document whose key is below ``cut_key``, then ``cut_words``
    words of the one at it.
    """
    lots = sizes.groupBy("source", _key().alias("key")).agg(F.sum("size").alias("size"), F.count("*").alias("copies"))
    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_epochs)
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    budgets = stored(targets.withColumn("epochs", passes)
                     .withColumn("rest", budget - F.col("epochs") * F.col("source_size")), "mix-budgets")
    walked = running_totals(lots, [F.col("key").asc()], ["size"], within=["source"], name="mix-order")
    named = budgets.select(F.col("source").alias("of"), "rest")
    cuts = (walked.join(named, F.col("source").eqNullSafe(F.col("of")))
            .where((F.col("before_size") <= F.col("rest")) & (F.col("rest") < F.col("before_size") + F.col("size")))
            .select("of", F.col("key").alias("cut_key"),
                    F.floor((F.col("rest") - F.col("before_size")) / F.col("copies")).alias("cut_words")))
    return stored(budgets.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left")
                  .select("source", "source_size", "target", "epochs", "cut_key", "cut_words"), "mix-plan")


def _with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` (with ``_size``) and their plan: ``_passes`` whole uses and ``_part`` words of one more."""
    named = plan.select(*[F.col(c).alias(f"_{c}") for c in plan.columns])
    below = F.when(_key() < F.col("_cut_key"), 1).otherwise(0)
    part = F.when(_key() == F.col("_cut_key"), F.least(F.col("_cut_words"), F.col("_size"))).otherwise(0)
    return (rows.join(named, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("_passes", F.col("_epochs") + below).withColumn("_part", part))


def mix_sizes(docs: DataFrame, weights: Sequence[int] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for every row of ``docs``.

    Sizes are in words; a null text has none and a null source is a source.  Repeated rows share
    their place in the order.  An empty table gives no rows; other columns are ignored.
    """
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    used = _with_plan(sizes.withColumn("_size", F.col("size")), plan_mix(sizes, weights, max_epochs))
    return used.select("doc_id", "size", F.col("_source_size").alias("source_size"), F.col("_target").alias("target"),
                       (F.col("_passes") * F.col("size") + F.col("_part")).alias("taken"))


def mix_documents(docs: DataFrame, weights: Sequence[int] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """The mixed corpus itself, with the columns of ``docs``.

    A document appears once for every pass that takes it.  The one at a source's cut appears once
    more with its first words only, so that the source meets its budget exactly.  Texts stay in
    their scan: only the plan, a row for each source, is joined to them.
    """
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    used = _with_plan(docs.withColumn("_size", F.lit(2**62)), plan_mix(sizes, weights, max_epochs))
    whole = F.array_repeat(F.lit(-1).cast("long"), F.col("_passes").cast("int"))
    uses = F.concat(whole, F.when(F.col("_part") > 0, F.array(F.col("_part"))).otherwise(F.array().cast("array<long>")))
    each = used.withColumn("_words", F.explode(uses))
    pieces = F.regexp_extract_all("text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    start = F.array_join(F.slice(pieces, F.lit(1), F.greatest(F.col("_words"), F.lit(0)).cast("int")), "")
    return with_text(each, F.when(F.col("_words") < 0, F.col("text")).otherwise(start)).select(*docs.columns)


def mix_documents_job(spark: SparkSession, source: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    return mix_sizes(read_table(spark, source, "documents"))
