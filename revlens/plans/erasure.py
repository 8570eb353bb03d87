"""Erasing deleted user accounts from the tables and from the delivered lines.

A deleted account leaves traces in four places: its own row and delivered lines, the reviews it wrote, and
the friend lists of others.  The ids to erase and the friendships that name them are small
tables next to the data, and each table is cleaned by joins on user ids; reviews are never grouped.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.lists import friend_ids
from revlens.session import new_work_folder
from revlens.sources import landing, tables

ERASURE_SCHEMA = "table_name string, rows bigint, removed bigint, changed bigint"


def _line_fields(lines: DataFrame) -> DataFrame:
    """Lines with ``valid`` and, where they are, whose they are (``user_id``) and the ``friends`` they list."""
    field = {name: F.when(F.col("reason").isNull(), F.try_variant_get("v", f"$.{name}", "string")) for name in ("user_id", "friends")}
    return lines.select("*", F.col("reason").isNull().alias("valid"), field["user_id"].alias("user_id"),
                        F.when(F.col("dataset") == "user", field["friends"]).alias("friends"))


def deleted_users(users: DataFrame, reviews: DataFrame, lines: DataFrame) -> DataFrame:
    """``user_id`` of every author or friend that has neither a row in ``users`` nor a valid user line."""
    user_lines = lines.where((F.col("dataset") == "user") & F.col("valid"))
    listed = users.select("user_id", "friends").unionByName(user_lines.select("user_id", "friends"))
    authors = reviews.select("user_id").unionByName(lines.where((F.col("dataset") == "review") & F.col("valid")).select("user_id"))
    named = authors.unionByName(listed.select(F.explode(friend_ids(F.col("friends"))).alias("user_id")))
    return named.where(F.col("user_id").isNotNull()).distinct().join(listed, "user_id", "left_anti")


def _without(friends: Column, gone: Column) -> Column:
    """The packed list ``friends`` without the ids ``gone``; what else it holds stays as it is."""
    return F.ltrim(F.array_join(F.filter(F.split(friends, ","), lambda item: ~F.array_contains(gone, F.trim(item))), ","))


def _with_friends(v: Column, friends: Column) -> Column:
    """The JSON text of the object ``v`` with its field ``friends`` replaced."""
    text = F.to_json(F.struct(friends.alias("friends")))
    value = F.variant_get(F.parse_json(text), "$.friends", "variant")
    return F.to_json(F.transform_values(v.cast("map<string,variant>"),
                                        lambda name, old: F.when(name == "friends", value).otherwise(old)))


def erase_users(spark: SparkSession, source: str, target: str, user_ids: Iterable[str] | None = None) -> DataFrame:
    """Write ``users``, ``reviews`` and ``raw_lines`` of ``source`` without the accounts ``user_ids`` to ``target``.

    By default these are the accounts that :func:`deleted_users` finds.  Invalid user and review lines go too,
    since they may name anyone.  Returns for each table its ``rows`` before, and how many were ``removed`` and
    ``changed``; copies count.  The job never deletes what it hasn't written: once it is done, readers switch to
    ``target`` and the owner of ``source`` deletes that.  A run that was stopped is done again with
    the same result, and erasing from ``target`` again changes nothing.
    """
    users, reviews, raw = (load(spark, source) for load in (tables.users, tables.reviews, tables.raw_lines))
    lines = _line_fields(landing.with_values(raw)).persist(StorageLevel.MEMORY_AND_DISK)
    deleted = (deleted_users(users, reviews, lines) if user_ids is None else
               spark.createDataFrame([(u,) for u in user_ids], "user_id string").distinct()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        listed = users.select("user_id", "friends").unionByName(lines.where("friends IS NOT NULL").select("user_id", "friends"))
        # Whom of a user's friends to erase; few users have any.
        gone = (listed.select("user_id", F.explode(friend_ids(F.col("friends"))).alias("friend"))
                .join(deleted.withColumnRenamed("user_id", "friend"), "friend", "left_semi")
                .groupBy("user_id").agg(F.collect_set("friend").alias("gone")))
        names_gone = F.coalesce(F.arrays_overlap(friend_ids(F.col("friends")), F.col("gone")), F.lit(False))

        kept_users = users.join(deleted, "user_id", "left_anti").join(gone, "user_id", "left").withColumn("changed", names_gone)
        about_users = F.col("dataset").isin("user", "review")
        kept_lines = (lines.where(~about_users | F.col("valid"))
                      .join(deleted.withColumn("erased", F.lit(True)), "user_id", "left")
                      .where(~about_users | F.col("erased").isNull())
                      .join(gone, "user_id", "left").withColumn("changed", names_gone))
        cleaned = {
            "users": (users, kept_users.withColumn("friends", F.when(
                F.col("changed"), _without(F.col("friends"), F.col("gone"))).otherwise(F.col("friends")))),
            "reviews": (reviews, reviews.join(deleted, "user_id", "left_anti")),
            "raw_lines": (raw, kept_lines.withColumn("line", F.when(
                F.col("changed"), _with_friends(F.col("v"), _without(F.col("friends"), F.col("gone")))).otherwise(F.col("line")))),
        }
        changed = {"users": kept_users.where("changed").count(), "reviews": 0, "raw_lines": kept_lines.where("changed").count()}
        report = []
        for name, (before, after) in cleaned.items():
            path = tables.table_path(target, name)
            after.select(*before.columns).write.mode("overwrite").parquet(path)
            rows = before.count()
            report.append((name, rows, rows - spark.read.parquet(path).count(), changed[name]))
    finally:
        deleted.unpersist()
        lines.unpersist()
    return spark.createDataFrame(report, ERASURE_SCHEMA)


def erase_deleted_users_job(spark: SparkSession, source: str, target: str | None = None,
                            user_ids: Iterable[str] | None = None) -> DataFrame:
    return erase_users(spark, source, target or new_work_folder(spark, "erased"), user_ids)
