"""Tables at object-store locations.

Any Hadoop file system URI works (``s3a://bucket/path``, ``file:/...``).
For an S3-compatible store the endpoint and path-style access are set on the
session's Hadoop configuration; credentials come from a credentials
provider (by default the environment variables), never from values written
into a job.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

#: Reads credentials from the standard environment variables.
ENVIRONMENT_CREDENTIALS = "software.amazon.awssdk.auth.credentials.EnvironmentVariableCredentialsProvider"

LOAD_ATTEMPTS = 11
FIRST_BACKOFF_SECONDS = 0.1


def configure_object_store(spark: SparkSession, endpoint: str | None = None, path_style: bool = True,
                           credentials_provider: str = ENVIRONMENT_CREDENTIALS) -> None:
    """Point the S3A connector at ``endpoint`` with path-style addressing."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    if endpoint:
        conf.set("fs.s3a.endpoint", endpoint)
    conf.set("fs.s3a.path.style.access", "true" if path_style else "false")
    conf.set("fs.s3a.aws.credentials.provider", credentials_provider)


def load_with_retry(spark: SparkSession, uri: str, fmt: str = "parquet", schema=None,
                    options: dict[str, str] | None = None, attempts: int = LOAD_ATTEMPTS,
                    first_backoff: float = FIRST_BACKOFF_SECONDS) -> DataFrame:
    """Load a table, making up to ``attempts`` attempts with exponential
    backoff from ``first_backoff`` seconds."""
    delay = first_backoff
    for attempt in range(1, attempts + 1):
        try:
            reader = spark.read.format(fmt).options(**(options or {}))
            if schema is not None:
                reader = reader.schema(schema)
            return reader.load(uri)
        except Exception:
            if attempt == attempts:
                raise
            time.sleep(delay)
            delay *= 2
    raise AssertionError("unreachable")


def copy_table(df: DataFrame, uri: str, fmt: str = "parquet", mode: str = "overwrite") -> str:
    df.write.mode(mode).format(fmt).save(uri)
    return uri


def scan_table(spark: SparkSession, path: str, fmt: str = "json", schema=None,
               options: dict[str, str] | None = None, persist: bool = False, limit: int | None = None) -> DataFrame:
    """Read a table of any Spark format with retries; ``persist`` caches the
    result for several reports, ``limit`` keeps any so many rows.

    Give text formats a schema: it keeps the types and the columns that are
    null throughout.  A location that can't be read raises an error that names it.
    """
    df = load_with_retry(spark, path, fmt, schema, options)
    if limit is not None:
        df = df.limit(limit)
    if persist:
        from pyspark import StorageLevel

        df = df.persist(StorageLevel.MEMORY_AND_DISK)
    return df
