"""Where jobs put the tables, models and checkpoints they create.

On a cluster the shared folder is the one named by ``spark.checkpoint.dir``;
it must be visible to every executor. Only a local-mode session without that
setting gets a private folder of its own, created here and recorded as the
session's checkpoint directory so that later calls reuse it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up in local mode if unset."""
    try:
        sc = spark.sparkContext
    except Exception:
        # a remote (Spark Connect) session: only its configuration is visible
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            return current.rstrip("/")
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir")
    if current:
        return current.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="yieldcast-")
    sc.setCheckpointDir(local)
    return (sc.getCheckpointDir() or local).rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the shared folder for one output of one run."""
    return f"{shared_dir(spark)}/yieldcast/{name}-{uuid.uuid4().hex}"


def remove_made(spark: SparkSession, path: str) -> None:
    """Deletes a folder that :func:`fresh_path` named in this run."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(target, True)
