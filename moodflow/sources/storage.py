"""Where jobs keep their outputs and checkpoints.

Jobs that write take explicit paths.  The packaged end-to-end runs place their
outputs in a fresh folder below the session's ``spark.checkpoint.dir``, the shared
location a cluster names for lineage cuts and job state, so that executor loss or
a driver restart never depends on a machine-local disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    When none is configured and Spark runs in local mode (tests, a laptop), a fresh
    local folder is created and set; on a cluster an unset folder is an error,
    because a machine-local path is not visible to the other executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get(_CONF, None) or spark.conf.get(_CONF, None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(f"set {_CONF} to a shared folder before running jobs that write")
    root = tempfile.mkdtemp(prefix="moodflow-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/moodflow/{name}-{uuid.uuid4().hex[:12]}"
