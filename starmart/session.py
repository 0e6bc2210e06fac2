"""Session helpers: where jobs keep durable intermediate data.

Jobs that cut lineage, stage tables or keep streaming checkpoints need a folder
that every executor can reach.  That folder is the cluster's checkpoint
directory (``spark.checkpoint.dir``); it is read from the session and never
invented here.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering it with the context.

    When neither the SparkContext nor the ``spark.checkpoint.dir`` setting
    names one, a local-mode session (one machine, so any folder is shared)
    gets a new temporary folder; any other session raises, because a
    machine-local folder would break on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if current is None:
        if not configured:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "No checkpoint directory: set spark.checkpoint.dir (or call "
                    "SparkContext.setCheckpointDir) to a folder shared by the cluster."
                )
            configured = tempfile.mkdtemp(prefix="starmart-checkpoints-")
        sc.setCheckpointDir(configured)
        current = sc.getCheckpointDir()
    return configured or current


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark).rstrip('/')}/starmart/{purpose}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its Hadoop file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(conf).exists(hpath)


def default_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
