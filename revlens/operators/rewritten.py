"""Tables that an iteration writes anew in every step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.session import new_work_folder


class RewrittenTable:
    """Keeps the newest state of an iteration in the shared work folder.

    Writing cuts the lineage, so a lost executor costs no more than its part of the current step, and
    the state before is deleted once the new one is complete.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name = spark, name
        self.path: str | None = None

    def replace(self, df: DataFrame) -> DataFrame:
        """Write ``df``, delete the state before it, and return what was written."""
        path = new_work_folder(self.spark, self.name)
        df.write.parquet(path)
        self.delete()
        self.path = path
        return self.spark.read.schema(df.schema).parquet(path)

    def delete(self) -> None:
        """Delete the state, if there is one."""
        if self.path:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            self.path = None
