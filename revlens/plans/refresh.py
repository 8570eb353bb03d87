"""Nightly refresh: delivered lines go into the four tables, and the nine reports are written anew.

A refresh is one version folder with the updated tables, the reports over them and the quarantined
lines.  It counts once its marker is written, which comes last, so readers never see new
tables beside old reports, and a refresh that was stopped is simply done again.

Faulty files can be withdrawn later: the next version then holds what the tables would be without them.
Each version lists the files withdrawn so far, and refreshes leave them out.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens import schemas
from revlens.operators.merge import stacked_base, upsert_latest_fields
from revlens.plans import jobs, trending, users, words
from revlens.plans.params import resolve_as_of
from revlens.plans.snapshots import delivered_updates
from revlens.session import new_work_folder
from revlens.sources import landing, reports, tables, versioned
from revlens.sources.storage import load_with_retry

#: Written into a version folder when everything else is there.
COMPLETE = "_COMPLETE"
CHANGE_SCHEMA = "report string, rows bigint, added bigint, removed bigint"
WITHDRAWAL_SCHEMA = "table_name string, rows bigint, added bigint, removed bigint"


def _with_history(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table and what earlier refreshes noted in it about deliveries."""
    df = load_with_retry(spark, tables.table_path(folder, name))
    noted = [c for c in df.columns if c.startswith("_")]
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schemas.TABLES[name].fields], *noted)


def updated_table(base: DataFrame, parsed: DataFrame, dataset: str) -> DataFrame:
    """``base`` after the valid ``dataset`` lines of ``parsed``; applying a line again changes nothing.

    Check-in lines are added as rows.  In the other datasets every key ends as one row with each field's newest
    value; rows whose key no line names, repeated ones too, only pass through.
    """
    _, key, schema = schemas.DATASETS[dataset]
    if dataset == "checkin":
        lines = landing.typed_rows(parsed, dataset).select(
            *schema.names, F.col("file").alias("_file"), F.col("line_no").alias("_line_no"))
        if "_file" in base.columns:
            lines = lines.join(base.select("_file", "_line_no"), ["_file", "_line_no"], "left_anti")
        return base.unionByName(lines, allowMissingColumns=True)
    updates = delivered_updates(parsed, dataset)
    named = updates.select(key).distinct()
    merged = upsert_latest_fields(
        stacked_base(base.join(named, key, "left_semi"), key, schema).unionByName(updates), key, schema)
    return base.join(named, key, "left_anti").unionByName(merged, allowMissingColumns=True)


def update_tables(spark: SparkSession, source: str, raw: DataFrame, target: str) -> None:
    """Write the four tables of ``source`` after the lines of ``raw``, and the invalid lines, to ``target``."""
    parsed = landing.parse_lines(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for dataset, (name, _, _) in schemas.DATASETS.items():
            updated = updated_table(_with_history(spark, source, name), parsed, dataset)
            updated.write.mode("overwrite").parquet(tables.table_path(target, name))
        landing.quarantine_rows(parsed).write.mode("overwrite").parquet(f"{target}/quarantine")
    finally:
        parsed.unpersist()


def changed_rows(old: DataFrame, new: DataFrame) -> tuple[int, int]:
    """How many rows ``new`` has that ``old`` lacks, and the other way round.

    Rows compare on all columns, nulls are equal, and every copy counts.
    """
    counts = (old.withColumn("_n", F.lit(-1)).unionByName(new.withColumn("_n", F.lit(1)))
              .groupBy(*new.columns).agg(F.sum("_n").alias("_n")))
    row = counts.agg(F.sum(F.greatest("_n", F.lit(0))), F.sum(F.greatest(-F.col("_n"), F.lit(0)))).first()
    return row[0] or 0, row[1] or 0


def _report_schemas(spark: SparkSession, source: str, day) -> dict:
    """Columns of the nine reports; nothing is computed."""
    b, c, r, u = (load(spark, source) for load in (tables.businesses, tables.checkins, tables.reviews, tables.users))
    frames = {**jobs.business_reports(b), **jobs.checkin_reports(b, c),
              **words.split_word_reports(words.sentiment_word_counts(r)), "user_details": users.user_details(u, day),
              "trending_businesses": trending.trending_businesses(r, c, b, day)}
    return {name: df.schema for name, df in frames.items()}


def _withdrawn_files(spark: SparkSession, root: str) -> DataFrame:
    """Files withdrawn up to the newest version below ``root``."""
    found = versioned.versions(spark, root, COMPLETE)
    if not found:
        return spark.createDataFrame([], "file string")
    return spark.read.parquet(f"{versioned.version_path(root, found[-1])}/withdrawn")


def _write_version(spark: SparkSession, before: str, raw: DataFrame, withdrawn: DataFrame, target: str,
                   day) -> list[tuple[str, int]]:
    """Write the tables of ``before`` after the lines of ``raw`` that aren't ``withdrawn``, and their reports."""
    withdrawn.write.mode("overwrite").parquet(f"{target}/withdrawn")
    update_tables(spark, before, raw.join(withdrawn, "file", "left_anti"), target)
    return jobs.run_report_jobs(spark, target, f"{target}/reports", day, mode="overwrite")


def refresh_reports_from_deliveries(spark: SparkSession, source: str, root: str, as_of=None) -> DataFrame:
    """Apply the ``raw_lines`` of ``source`` to the newest tables below ``root`` and rewrite the reports.

    The first refresh starts from the tables of ``source`` and writes their reports for comparison.
    Returns, for each report, its ``rows`` and how many were ``added`` and ``removed``.
    """
    day = resolve_as_of(spark, as_of)
    found = versioned.versions(spark, root, COMPLETE)
    if found:
        before = versioned.version_path(root, found[-1])
        old_reports = f"{before}/reports"
    else:
        before, old_reports = source, f"{root}/first_reports"
        jobs.run_report_jobs(spark, source, old_reports, day, mode="overwrite")
    target = versioned.version_path(root, found[-1] + 1 if found else 0)
    written = _write_version(spark, before, tables.raw_lines(spark, source), _withdrawn_files(spark, root), target, day)
    new_reports = f"{target}/reports"
    columns = _report_schemas(spark, target, day)
    changes = [(name, rows, *changed_rows(*[reports.read_written_report(spark, reports.report_path(folder, name), columns[name])
                                            for folder in (old_reports, new_reports)])) for name, rows in written]
    versioned.mark(spark, target, COMPLETE)
    return spark.createDataFrame(changes, CHANGE_SCHEMA)


def refresh_reports_from_deliveries_job(spark: SparkSession, source: str, root: str | None = None, as_of=None) -> DataFrame:
    return refresh_reports_from_deliveries(spark, source, root or new_work_folder(spark, "refreshed"), as_of)


def last_files(raw: DataFrame) -> DataFrame:
    """``file``: for each dataset the one that holds its last line."""
    return (raw.groupBy("dataset").agg(F.max_by("file", F.struct("received_at", "file", "line_no")).alias("file"))
            .select("file").distinct())


def withdraw_deliveries(spark: SparkSession, source: str, root: str, files: Iterable[str] | None = None,
                        as_of=None) -> DataFrame:
    """Write the next version below ``root`` as if ``files`` had never been delivered, reports included.

    By default these are the :func:`last_files`.  The tables of ``source`` must be older than all deliveries: they
    are built up again from the other files, so each field gets back the value it had before.  Without a
    refresh below ``root``, the tables after all deliveries are the current ones.  Returns for each table its ``rows``
    and how many were ``added`` and ``removed``; withdrawing the same files again changes nothing.
    """
    day, raw = resolve_as_of(spark, as_of), tables.raw_lines(spark, source)
    found = versioned.versions(spark, root, COMPLETE)
    if found:
        current = versioned.version_path(root, found[-1])
    else:
        current = f"{root}/before_withdrawal"
        update_tables(spark, source, raw, current)
    named = last_files(raw) if files is None else spark.createDataFrame([(f,) for f in files], "file string")
    target = versioned.version_path(root, found[-1] + 1 if found else 0)
    _write_version(spark, source, raw, _withdrawn_files(spark, root).union(named).distinct(), target, day)
    changes = []
    for name, _, _ in schemas.DATASETS.values():
        old, new = (tables.load_table(spark, folder, name) for folder in (current, target))
        changes.append((name, new.count(), *changed_rows(old, new)))
    versioned.mark(spark, target, COMPLETE)
    return spark.createDataFrame(changes, WITHDRAWAL_SCHEMA)


def withdraw_deliveries_job(spark: SparkSession, source: str, root: str | None = None, files: Iterable[str] | None = None,
                            as_of=None) -> DataFrame:
    return withdraw_deliveries(spark, source, root or new_work_folder(spark, "withdrawn"), files, as_of)
