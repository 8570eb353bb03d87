"""CSV reports: one folder per report under a sink root, with a header.

Reports are written in parallel, one part file per partition; a globally
sorted report keeps its order because part files are numbered in range
order.  Writing through a single task would put the whole last stage on one
core, so it is never done.

CSV settings make a round trip lossless: quotes are escaped by doubling,
surrounding blanks are kept, fields with line breaks are quoted and read
back with ``multiLine``, and a null is written as ``\\N`` so that it stays
distinct from an empty string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Text that stands for a null field in a report.
NULL_MARKER = "\\N"

WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": NULL_MARKER,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": NULL_MARKER,
    "multiLine": "true",
    "pathGlobFilter": "*.csv",
}

#: Column that holds the raw text of a row whose field count is off.
CORRUPT_COLUMN = "_corrupt_record"


def report_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def write_report(df: DataFrame, root: str, name: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as report ``name`` under ``root`` and return its folder.

    The default mode refuses existing output; ``mode="overwrite"`` replaces
    it.  Any write failure raises.
    """
    path = report_path(root, name)
    df.write.mode(mode).options(**WRITE_OPTIONS).csv(path)
    return path


def report_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def scan_report_fields(spark: SparkSession, root: str, name: str, fields: int) -> DataFrame:
    """Read report ``name`` as text fields ``f0 .. f{fields-1}`` by position.

    The report is located by its exact folder name and all of its part files
    are read; a missing report raises.  The header row is skipped.  A column
    ``short_row`` marks rows with fewer than ``fields`` fields; extra fields
    are ignored.
    """
    path = report_path(root, name)
    if not report_exists(spark, path):
        raise FileNotFoundError(f"report {name!r} not found under {root}")
    cols = [f"f{i}" for i in range(fields)]
    schema = ", ".join(f"{c} string" for c in cols) + f", {CORRUPT_COLUMN} string"
    df = (spark.read.schema(schema).options(**READ_OPTIONS)
          .option("enforceSchema", "true")
          .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
          .csv(path))
    last = F.col(cols[-1])
    short = F.col(CORRUPT_COLUMN).isNotNull() & last.isNull()
    return df.select(*cols, short.alias("short_row"))


def scan_csv(spark: SparkSession, path: str, options: dict[str, str] | None = None) -> DataFrame:
    """Read a CSV folder with a header as all-text columns named by the header.

    No type is inferred; values are exactly the written text.
    """
    return (spark.read.options(**{**READ_OPTIONS, "inferSchema": "false", **(options or {})})
            .csv(path))


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as a CSV folder with a header, with the report settings."""
    df.write.mode(mode).options(**WRITE_OPTIONS).csv(path)
    return path


def scan_csv_in_order(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV folder as text columns in written order: part files by
    name, rows by position.  Multi-line CSV files are never split, and a
    task reads its files one after another, so the row id grows along each
    file."""
    df = (scan_csv(spark, path)
          .withColumn("_file", F.input_file_name())
          .withColumn("_pos", F.monotonically_increasing_id()))
    return df.orderBy("_file", "_pos").drop("_file", "_pos")


def read_written_report(spark: SparkSession, path: str, schema, ordered: bool = False) -> DataFrame:
    """A report folder read back with the report's own column types; with
    ``ordered`` the rows come in written order (part files by name, rows by
    position within their file)."""
    df = spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
    if not ordered:
        return df
    return (df.withColumn("_file", F.input_file_name())
            .withColumn("_pos", F.monotonically_increasing_id())
            .orderBy("_file", "_pos").drop("_file", "_pos"))


def publish_report(spark: SparkSession, df: DataFrame, name: str, sink: str | None = None,
                   mode: str = "errorifexists", ordered: bool = False) -> DataFrame:
    """Write report ``name`` under ``sink`` (a fresh work folder when not
    given) and return the written rows, read back with the report's types,
    so that using the result does not compute the report a second time."""
    from revlens.session import new_work_folder

    path = write_report(df, sink or new_work_folder(spark, "reports"), name, mode)
    return read_written_report(spark, path, df.schema, ordered)
