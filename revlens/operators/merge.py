"""Field-level upserts: the newest delivered value of each field wins.

Base rows and delivered updates are stacked into one table in which every
field carries its value and the delivery that set it, or no delivery where a
row leaves the field alone.  One aggregate per key then takes, for every
field, the value of its newest delivery.  It is a single shuffle with
map-side partial aggregation, so a key updated by many lines does not pile up
in one task.  The merged table remembers each field's delivery, so applying
the same or older updates again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Column of a merged table: per field, the delivery that set it.
DELIVERED = "_delivered"


def _stack(rows: DataFrame, key: str, schema: T.StructType, orders: dict[str, Column]) -> DataFrame:
    return rows.select(F.col(key), *[
        F.struct(orders[f.name].alias("order"), F.col(f.name).cast(f.dataType).alias("value")).alias(f.name)
        for f in schema.fields if f.name != key])


def stacked_base(base: DataFrame, key: str, schema: T.StructType) -> DataFrame:
    """Base rows with every field set: by the delivery that a merge recorded,
    or else before any delivery."""
    first = F.struct(F.lit(0).alias("tier"), F.lit(None).cast("timestamp").alias("received_at"),
                     F.lit(None).cast("string").alias("file"), F.lit(None).cast("bigint").alias("line_no"))
    merged = DELIVERED in base.columns
    return _stack(base, key, schema, {
        f.name: F.coalesce(F.col(f"{DELIVERED}.{f.name}"), first) if merged else first
        for f in schema.fields if f.name != key})


def stacked_updates(updates: DataFrame, key: str, schema: T.StructType,
                    present: dict[str, Column]) -> DataFrame:
    """Delivered rows ordered by arrival time, file and line; ``present``
    says per field whether the row sets it."""
    order = F.struct(F.lit(1).alias("tier"), F.col("received_at").cast("timestamp").alias("received_at"),
                     F.col("file"), F.col("line_no"))
    return _stack(updates, key, schema, {name: F.when(is_set, order) for name, is_set in present.items()})


def upsert_latest_fields(stacked: DataFrame, key: str, schema: T.StructType) -> DataFrame:
    """One row per key with, per field, its newest value (null when no row
    sets it), and the deliveries that set them in :data:`DELIVERED`."""
    fields = [f.name for f in schema.fields if f.name != key]
    merged = stacked.groupBy(key).agg(
        *[F.max_by(f"{name}.value", f"{name}.order").alias(name) for name in fields],
        F.struct(*[F.max(f"{name}.order").alias(name) for name in fields]).alias(DELIVERED))
    return merged.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields], DELIVERED)
