"""Session and scratch-space helpers.

Jobs that write intermediate tables (Bronze, Silver, models, stream checkpoints) put them under
the shared folder the cluster names in ``spark.checkpoint.dir``. On a cluster that setting must
point at shared storage; only a local-mode session without it gets a fresh local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "carelake",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the library expects.

    UTC session time zone, adaptive execution with skew-join handling, and the Spark UI off.
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "1024")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir``. When it is unset, a local-mode session gets a new local
    folder (and the SparkContext is pointed at it); any other master raises, because a
    machine-local folder is not visible to executors on other hosts.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running carelake jobs")
        root = tempfile.mkdtemp(prefix="carelake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/carelake/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Materialise ``df`` in the reliable checkpoint folder and return the re-read frame.

    Used before a job overwrites the folder it reads from, and to keep iterative plans short.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
