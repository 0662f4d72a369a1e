"""Where jobs put the tables they write.

Jobs that store tables (a warehouse build, a quarantine, a landed lake) need
a folder every executor can reach.  It is taken from the session's
checkpoint directory (`spark.checkpoint.dir`), which a cluster points at
shared storage; only a local-mode session without one gets a fresh local
folder.  Each run gets its own fresh sub-folder, so runs never overwrite
each other.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def _configured_root(spark: SparkSession) -> str | None:
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    return root or None


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    When none is configured and the session runs in local mode (one machine,
    where the local disk is shared by every task), a fresh folder under the
    system temporary directory is created and set as the checkpoint
    directory.  On a cluster an unset checkpoint directory is an error.
    """
    root = _configured_root(spark)
    if not root and spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="starmart-")
        spark.sparkContext.setCheckpointDir(root)
        root = _configured_root(spark) or root
    if not root:
        raise RuntimeError(
            f"no shared folder for job output: set {CHECKPOINT_DIR_CONF} "
            "(or SparkContext.setCheckpointDir) to storage all executors can reach")
    return str(root).rstrip("/")


def exists(spark: SparkSession, pattern: str) -> bool:
    """Whether a file or folder matches a path, which may hold wildcards."""
    place = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    return bool(place.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(place))


def file_sizes(spark: SparkSession, folder: str, suffix: str) -> list[int]:
    """Bytes of each file below a folder whose name ends with `suffix`; none if there is no such folder."""
    place, sizes = spark._jvm.org.apache.hadoop.fs.Path(folder), []
    if exists(spark, folder):
        files = place.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(place, True)
        while files.hasNext():
            file = files.next()
            if file.getPath().getName().endswith(suffix):
                sizes.append(file.getLen())
    return sizes


def create_once(spark: SparkSession, path: str) -> bool:
    """Create an empty file; False if it is there already.  Of several that try, one succeeds."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    try:
        place.getFileSystem(spark._jsc.hadoopConfiguration()).create(place, False).close()
    except Py4JJavaError as error:
        if "AlreadyExists" not in error.java_exception.getClass().getName():
            raise
        return False
    return True


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that this run got from `fresh_folder`; no other."""
    place = spark._jvm.org.apache.hadoop.fs.Path(folder)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


def fresh_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of `job` under the checkpoint root."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_root(spark)}/starmart/{job}/{stamp}-{uuid.uuid4().hex[:12]}"
