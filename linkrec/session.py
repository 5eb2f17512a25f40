"""Session helpers: a scratch area under the checkpoint folder and a local session for tests."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Rows with whole texts that go to Python at a time.
TEXT_BATCH = 1000


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster this folder lives on shared storage and every executor can reach it.
    Where the setting is absent, a cluster run fails; in local mode a fresh local folder is
    created and registered, so that ``DataFrame.checkpoint`` and ALS checkpoints work.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="linkrec-checkpoint-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def limit_batches(spark: SparkSession, rows: int = TEXT_BATCH) -> None:
    """Let the session hand at most ``rows`` rows to Python at a time; a smaller setting stays.

    Spark builds each batch outside the heap, where ten thousand whole texts take many megabytes in every task.
    """
    if not 0 < int(spark.conf.get(BATCH_CONF)) <= rows:
        spark.conf.set(BATCH_CONF, str(rows))


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint folder for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def filesystem(spark: SparkSession, path: str):
    """``(FileSystem, Path)`` of ``path`` through the session's Hadoop configuration, so that
    listings and existence checks work for local, HDFS and object-store paths alike."""
    sc = spark.sparkContext
    p = sc._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(sc._jsc.hadoopConfiguration()), p


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "linkrec") -> SparkSession:
    """A local session with the settings the jobs assume: UTC, AQE on, no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
