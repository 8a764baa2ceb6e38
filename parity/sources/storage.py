"""Where long-running checks keep their state on a shared file system.

Streaming checks keep progress (offsets and state) and exported results in
the folder the cluster names in ``spark.checkpoint.dir``.  On a local session
without that setting a fresh folder is taken, as tests do; on a cluster the
setting must be present, because a machine-local folder would not survive
the loss of an executor.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up when missing on a local session."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="parity-checkpoints-"))
        root = spark.sparkContext.getCheckpointDir()
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


# Layout of the state kept under job folders; a new layout starts from fresh
# folders instead of resuming state written in an older one.
STATE_LAYOUT = "4"


def job_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A folder for one job over given inputs, stable across restarts of that job."""
    digest = hashlib.sha1("\x00".join([STATE_LAYOUT, *inputs]).encode()).hexdigest()[:16]
    return os.path.join(checkpoint_root(spark), job, digest)


def file_version(spark: SparkSession, path: str) -> str:
    """What tells a rewritten file from the old one: its length and modification time.

    Empty for a folder, which grows while its table is being loaded; there a
    new load goes to a new folder.
    """
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    status = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(location)
    return "" if status.isDirectory() else f"{status.getLen()}-{status.getModificationTime()}"
