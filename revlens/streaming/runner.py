"""Running a streaming query and keeping a keyed result table current."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revlens.sources import versioned

#: State store that keeps large state on local disk instead of the JVM heap.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
CHANGELOG_CHECKPOINTS = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
#: State is divided into at least this many partitions, if shuffles are: a cluster may grow after the first batch.
MIN_STATE_PARTITIONS = 24


def file_stream(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files arriving in ``folder`` as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def use_disk_state(spark: SparkSession) -> None:
    """Prefer the RocksDB state store unless the session chose one; state
    such as every review id seen must not be bounded by executor memory."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None) or "HDFSBackedStateStoreProvider" in spark.conf.get(key):
        spark.conf.set(key, ROCKSDB_PROVIDER)
    # A batch then saves the state it changed, not all of it.
    if spark.conf.get(CHANGELOG_CHECKPOINTS, "false") == "false":
        spark.conf.set(CHANGELOG_CHECKPOINTS, "true")


def state_partitions(spark: SparkSession) -> int:
    """Partitions for the state of a new stream; the first batch fixes their number.

    Each one is a store of its own, which every batch opens and saves even if few rows changed.  So there are
    enough to keep all cores busy, not as many as a shuffle needs to fit in memory.
    """
    return min(int(spark.conf.get(SHUFFLE_PARTITIONS)),
               max(MIN_STATE_PARTITIONS, 2 * spark.sparkContext.defaultParallelism))


def run(stream: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None],
        output_mode: str = "update", until_caught_up: bool = True,
        processing_time: str | None = None) -> StreamingQuery:
    """Start ``stream`` with a ``foreachBatch`` ``sink``.  With
    ``until_caught_up`` the query processes what is available, then stops
    (and is waited for); otherwise it keeps running on ``processing_time``."""
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    writer = (writer.trigger(availableNow=True) if until_caught_up
              else writer.trigger(processingTime=processing_time or "1 minute"))
    spark = stream.sparkSession
    shuffle_partitions = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, state_partitions(spark))
    try:
        # The query keeps the settings that it was started with.
        query = writer.start()
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, shuffle_partitions)
    if until_caught_up:
        query.awaitTermination()
    return query


def changelog_sink(root: str, keys: list[str],
                   compact_every: int | None = 50) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink for update-mode results keyed by ``keys``.

    Each micro-batch writes only the rows it changed (with their current
    absolute values) to ``<root>/changes/batch=<id>``, so a batch costs what
    it changed, not the size of the table, and a replayed batch overwrites
    its own folder.  Every ``compact_every`` batches the newest row per key is
    folded into a snapshot and later reads start from it.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/changes/batch={batch_id}")
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            compact(batch.sparkSession, root, keys, upto=batch_id)
    return sink


def _changes(spark: SparkSession, root: str, after: int) -> DataFrame | None:
    path = f"{root}/changes"
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        return None
    return spark.read.parquet(path).where(F.col("batch") > after)


def _snapshot(spark: SparkSession, root: str) -> tuple[DataFrame | None, int]:
    found = versioned.versions(spark, f"{root}/snapshot")
    if not found:
        return None, -1
    return spark.read.parquet(versioned.version_path(f"{root}/snapshot", found[-1])), found[-1]


def latest_rows(spark: SparkSession, root: str, keys: list[str]) -> DataFrame | None:
    """The current table: for each key, its row from the newest batch."""
    snapshot, upto = _snapshot(spark, root)
    changes = _changes(spark, root, upto)
    if snapshot is not None:
        snapshot = snapshot.withColumn("batch", F.lit(upto).cast("int"))
        changes = snapshot if changes is None else snapshot.unionByName(changes)
    if changes is None:
        return None
    values = [c for c in changes.columns if c not in keys and c != "batch"]
    newest = F.max_by(F.struct(*values), F.col("batch")).alias("_row")
    return changes.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_row.{v}").alias(v) for v in values])


def compact(spark: SparkSession, root: str, keys: list[str], upto: int) -> None:
    """Fold all changes up to batch ``upto`` into a snapshot version named
    after that batch; changes after it are read on top of the snapshot."""
    snapshot, done = _snapshot(spark, root)
    changes = _changes(spark, root, done)
    if changes is None:
        return
    changes = changes.where(F.col("batch") <= upto)
    if snapshot is not None:
        changes = snapshot.withColumn("batch", F.lit(done).cast("int")).unionByName(changes)
    values = [c for c in changes.columns if c not in keys and c != "batch"]
    newest = F.max_by(F.struct(*values), F.col("batch")).alias("_row")
    merged = changes.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_row.{v}").alias(v) for v in values])
    merged.write.mode("overwrite").parquet(versioned.version_path(f"{root}/snapshot", upto))
