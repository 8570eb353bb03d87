"""Session helpers: building a session and finding shared work folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings the jobs are tuned for.  AQE re-plans joins at run time: it turns
#: a sort-merge join into a broadcast only once the measured size of a side
#: is below its threshold (static planning, which would trust file-size
#: estimates, never broadcasts), and it splits skewed shuffle partitions,
#: which matters because one business draws about a tenth of all reviews.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "revlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs put every intermediate table and default output below it, so that
    work survives the loss of an executor and never lands on a machine-local
    disk.  The setting is read from the session.  Only a single-machine
    (``local``) session without one gets a fresh temporary folder, since
    there every task shares that machine's disk; a cluster session without
    one is an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root and sc.master.startswith("local"):
            root = tempfile.mkdtemp(prefix="revlens-checkpoints-")
        if not root:
            raise RuntimeError(
                "no checkpoint folder: set spark.checkpoint.dir to a shared location")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def new_work_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under :func:`checkpoint_root`."""
    return f"{checkpoint_root(spark)}/revlens/{name}-{uuid.uuid4().hex[:12]}"
