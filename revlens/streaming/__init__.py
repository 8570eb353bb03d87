"""Structured Streaming jobs over folders where new Parquet files arrive.

Each job keeps its progress and state in a checkpoint folder, so it can be
stopped and restarted at any point without losing or repeating input.
Results go to tables through ``foreachBatch`` writes that are idempotent per
micro-batch: a batch replayed after a failure rewrites exactly what it
wrote before.  Keyed results are kept as a changelog (each batch writes only
the keys it changed) with periodic compaction into a snapshot.
"""
