"""Loading the source tables by name from a source location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens import schemas
from revlens.sources.storage import load_with_retry


def table_path(source: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` under ``source`` (``<source>/<name>.<fmt>``)."""
    return f"{source.rstrip('/')}/{name}.{fmt}"


def load_table(spark: SparkSession, source: str, name: str, fmt: str = "parquet",
               options: dict[str, str] | None = None) -> DataFrame:
    """Read table ``name`` of ``source`` with its declared schema.

    Columns come back in declared order and types; Parquet scans then prune
    to the columns a report uses and take its filters.  JSON sources (the
    format the platform delivers) are read against the same schema.  Failed
    loads are retried.
    """
    schema = schemas.TABLES[name]
    path = table_path(source, name, fmt)
    if fmt == "parquet":
        df = load_with_retry(spark, path, options=options)
        return df.select([F.col(f.name).cast(f.dataType) for f in schema.fields])
    return load_with_retry(spark, path, fmt, schema, options)


def businesses(spark: SparkSession, source: str) -> DataFrame:
    return load_table(spark, source, "businesses")


def users(spark: SparkSession, source: str) -> DataFrame:
    return load_table(spark, source, "users")


def reviews(spark: SparkSession, source: str) -> DataFrame:
    return load_table(spark, source, "reviews")


def checkins(spark: SparkSession, source: str) -> DataFrame:
    return load_table(spark, source, "checkins")


def raw_lines(spark: SparkSession, source: str) -> DataFrame:
    return load_table(spark, source, "raw_lines")
