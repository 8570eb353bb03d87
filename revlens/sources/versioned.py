"""Tables replaced by writing a new version folder.

A table at ``root`` is the newest ``root/versions/v=<n>`` folder whose write
finished (Spark leaves a ``_SUCCESS`` marker on commit).  Replacing the
table writes version ``n + 1``; a job stopped half-way leaves an unmarked
folder that readers ignore and the next run overwrites, so the current
table is never damaged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def versions(spark: SparkSession, root: str, marker: str = "_SUCCESS") -> list[int]:
    """Finished versions of the table at ``root``, ascending; a version is
    finished when ``marker`` exists inside its folder."""
    base, fs = _fs(spark, f"{root}/versions")
    if not fs.exists(base):
        return []
    out = []
    for status in fs.listStatus(base):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(status.getPath().suffix(f"/{marker}")):
            out.append(int(name[2:]))
    return sorted(out)


def version_path(root: str, version: int) -> str:
    return f"{root}/versions/v={version:06d}"


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    found = versions(spark, root)
    return spark.read.parquet(version_path(root, found[-1])) if found else None


def write_next(df: DataFrame, root: str) -> int:
    """Write ``df`` as the next version of the table at ``root``."""
    found = versions(df.sparkSession, root)
    version = found[-1] + 1 if found else 0
    df.write.mode("overwrite").parquet(version_path(root, version))
    return version


def mark(spark: SparkSession, folder: str, marker: str) -> None:
    """Declare a version folder finished by an empty file named ``marker``."""
    path, fs = _fs(spark, f"{folder}/{marker}")
    fs.create(path, True).close()
