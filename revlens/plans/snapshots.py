"""Upserting delivered business and user snapshots into their tables.

Delivered lines are validated as in landing; invalid ones are quarantined.
Lines apply in order of arrival time, file and line number; a line sets
each declared field it contains (an explicit null included) and leaves the
others as they were; a new key starts with every field null.  The merged
table is written as a new version, so the current one stays readable until
the new one is complete and a rerun after a stop gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens import schemas
from revlens.operators.merge import DELIVERED, stacked_base, stacked_updates, upsert_latest_fields
from revlens.sources import landing, tables, versioned


def delivered_rows(parsed: DataFrame, dataset: str) -> DataFrame:
    """Valid lines of ``dataset`` as typed rows, with ``_set_<field>`` where the line holds the field."""
    _, _, schema = schemas.DATASETS[dataset]
    valid = parsed.where((F.col("dataset") == dataset) & F.col("reason").isNull())
    present = {f.name: landing.field_present(F.col("v"), f.name).alias(f"_set_{f.name}")
               for f in schema.fields}
    return valid.select(*[landing.typed_field(F.col("v"), f) for f in schema.fields],
                        *present.values(), "received_at", "file", "line_no")


def delivered_updates(parsed: DataFrame, dataset: str) -> DataFrame:
    """Valid lines of ``dataset``, each field with the delivery that sets it."""
    _, key, schema = schemas.DATASETS[dataset]
    return stacked_updates(delivered_rows(parsed, dataset), key, schema,
                           {f.name: F.col(f"_set_{f.name}") for f in schema.fields})


def merge_snapshots(base: DataFrame, raw: DataFrame, dataset: str) -> tuple[DataFrame, DataFrame]:
    """``(merged table, quarantined lines)`` for ``dataset`` lines of ``raw``
    applied to ``base``."""
    _, key, schema = schemas.DATASETS[dataset]
    parsed = landing.parse_lines(raw.where(F.col("dataset") == dataset))
    stacked = stacked_base(base, key, schema).unionByName(delivered_updates(parsed, dataset))
    return upsert_latest_fields(stacked, key, schema), landing.quarantine_rows(parsed)


def merge_into_table(spark: SparkSession, target: str, seed: DataFrame, raw: DataFrame,
                     dataset: str) -> DataFrame:
    """Merge delivered ``dataset`` lines into the versioned table at
    ``target`` (``seed`` when it has no version yet) and return the new table.

    ``<target>/quarantine`` keeps the invalid lines of all deliveries, each
    under the version that first met it.
    """
    found = versioned.versions(spark, target)
    current = versioned.read_current(spark, target) if found else seed
    merged, quarantined = merge_snapshots(current, raw, dataset)
    version = found[-1] + 1 if found else 0
    if found:
        known = (spark.read.schema("file string, line_no bigint, version int").parquet(f"{target}/quarantine")
                 .where(F.col("version") < version))
        quarantined = quarantined.join(known, ["file", "line_no"], "left_anti")
    quarantined.write.mode("overwrite").parquet(f"{target}/quarantine/version={version}")
    versioned.write_next(merged, target)
    return spark.read.parquet(versioned.version_path(target, version)).drop(DELIVERED)


def merge_business_snapshots_job(spark: SparkSession, source: str,
                                 target: str | None = None) -> DataFrame:
    from revlens.session import new_work_folder

    return merge_into_table(spark, target or new_work_folder(spark, "businesses"),
                            tables.businesses(spark, source), tables.raw_lines(spark, source),
                            "business")


def merge_user_snapshots_job(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    from revlens.session import new_work_folder

    return merge_into_table(spark, target or new_work_folder(spark, "users"),
                            tables.users(spark, source), tables.raw_lines(spark, source), "user")


def merge_snapshots_sql(dataset: str) -> str:
    """Reference SQL (DuckDB) for :func:`merge_snapshots` over the source
    table and ``raw_lines``."""
    from pyspark.sql import types as T

    table, key, schema = schemas.DATASETS[dataset]
    fields = [f for f in schema.fields if f.name != key]

    def extract(f) -> str:
        text = f"json_extract_string(j, '$.{f.name}')"
        if isinstance(f.dataType, T.StringType):
            return text
        return f"CAST({text} AS {'BIGINT' if isinstance(f.dataType, T.LongType) else 'DOUBLE'})"

    base_cols = ", ".join(f"true AS s_{f.name}, {f.name} AS v_{f.name}" for f in fields)
    line_cols = ", ".join(f"json_exists(j, '$.{f.name}') AS s_{f.name}, {extract(f)} AS v_{f.name}"
                          for f in fields)
    picks = ", ".join(
        f"arg_max_null(v_{f.name}, struct_pack(tier := tier, received_at := received_at, file := file, "
        f"line_no := line_no)) FILTER (WHERE s_{f.name}) AS {f.name}" for f in fields)
    return f"""
WITH p AS ({landing.PARSED_LINES_SQL}),
v AS (SELECT * FROM p WHERE dataset = '{dataset}' AND {landing.valid_line_sql([dataset])}),
stack AS (
  SELECT {key} AS k, 0 AS tier, NULL::TIMESTAMPTZ AS received_at, NULL::VARCHAR AS file,
         NULL::BIGINT AS line_no, {base_cols} FROM {table}
  UNION ALL
  SELECT j->>'$.{key}', 1, received_at, file, line_no, {line_cols} FROM v)
SELECT k AS {key}, {picks} FROM stack GROUP BY k
"""
