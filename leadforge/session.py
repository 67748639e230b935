"""Session helpers: a local session for tests and tools, and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows up to which a table of keys is broadcast (some 50 MB); larger ones are shuffled.
BROADCAST_ROWS = 2_000_000


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "leadforge") -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE on, no web UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The folder for checkpoints and run output, shared by every executor.

    It is the one that ``spark.checkpoint.dir`` names. A local session without that setting gets a
    fresh private folder; a cluster without it is an error, as executors could not see each
    other's files. Checkpoints that this function sets up are deleted when the application ends.
    """
    context = spark.sparkContext
    root = context.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        if not root:
            if not context.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
            root = tempfile.mkdtemp(prefix="leadforge-ckpt-")
        context.setCheckpointDir(root)
        made = context._jvm.org.apache.hadoop.fs.Path(context.getCheckpointDir())
        made.getFileSystem(context._jsc.hadoopConfiguration()).deleteOnExit(made)
    return root or os.path.dirname(context.getCheckpointDir())


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and continue from the written copy.

    Used for intermediate tables that several downstream plans read (for example the contacts
    surviving suppression): they are computed once, lineage is cut, and a lost executor
    re-reads the files instead of recomputing the fuzzy matching.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def joinable(df: DataFrame) -> DataFrame:
    """``df``, written once, with a broadcast hint if its size allows it."""
    df = materialize(df)
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run of ``purpose``."""
    return os.path.join(checkpoint_root(spark), "leadforge", purpose, uuid.uuid4().hex)
