"""What the corpus operators share: table access, intermediate tables and running totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.session import new_work_folder
from revlens.sources.tables import table_path

#: A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Table ``name`` below the folder ``source``, read by Spark's Parquet reader."""
    return spark.read.parquet(table_path(source, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared checkpoint folder and read back.

    Later steps neither recompute it nor depend on the executors that made it.
    """
    path = new_work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """``docs`` with its text replaced and ``n_chars``, where there is one, brought in line."""
    changed = docs.withColumn("_text", text)
    if "n_chars" in docs.columns:
        length = F.length("_text").cast(docs.schema["n_chars"].dataType)
        changed = changed.withColumn("n_chars", F.when(F.col("text").eqNullSafe(F.col("_text")), F.col("n_chars"))
                                     .otherwise(length))
    return changed.withColumn("text", F.col("_text")).drop("_text")


def running_totals(df: DataFrame, order: Sequence[Column], values: Sequence[str], within: Sequence[str] = (),
                   name: str = "ranges") -> DataFrame:
    """``df`` with ``before_<value>``: the sum of each value over the rows that come earlier.

    ``order`` must be a total order up to interchangeable rows.  Totals restart for each
    combination of the columns ``within`` (nulls form one of them).  Rows are range-partitioned,
    so a group of any size spreads over many tasks; each range is summed by itself and then
    shifted by the totals of the ranges before it, of which there are as many as partitions.
    """
    keys = [F.col(c).asc_nulls_last() for c in within]
    ranged = stored(df.repartitionByRange(*keys, *order).withColumn("_range", F.spark_partition_id()), name)
    totals = ranged.groupBy("_range", *within).agg(*[F.sum(v).alias(f"_sum_{v}") for v in values])
    earlier = Window.partitionBy(*within).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = totals.select(F.col("_range").alias("_r"), *[F.col(c).alias(f"_w_{c}") for c in within],
                           *[F.coalesce(F.sum(f"_sum_{v}").over(earlier), F.lit(0)).alias(f"_shift_{v}")
                             for v in values])
    rows_before = Window.partitionBy("_range", *within).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = ranged.select("*", *[F.coalesce(F.sum(v).over(rows_before), F.lit(0)).alias(f"_own_{v}")
                                  for v in values])
    match = F.col("_range") == F.col("_r")
    for c in within:
        match = match & F.col(c).eqNullSafe(F.col(f"_w_{c}"))
    return summed.join(shifts, match).select(
        *df.columns, *[(F.col(f"_own_{v}") + F.col(f"_shift_{v}")).alias(f"before_{v}") for v in values])
