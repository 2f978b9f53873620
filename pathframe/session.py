"""Where jobs put the tables they write.

Jobs write intermediate and result tables under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), read from the session.  Only a
local-mode session without that setting (local runs and tests) gets a
private folder, registered as its checkpoint folder; on a cluster the
setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up locally if unset."""
    sc = spark.sparkContext
    # The setting comes first: the context's own folder has a new random part in every session.
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="pathframe-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def job_path(spark: SparkSession, name: str, *, fresh: bool = True) -> str:
    """A folder for a job's output under the checkpoint root.

    ``fresh=True`` adds a unique suffix so that concurrent or repeated runs
    never share a folder; ``fresh=False`` gives a stable folder so that a
    rerun overwrites its earlier output.
    """
    root = checkpoint_root(spark).rstrip("/")
    leaf = f"{name}-{uuid.uuid4().hex[:12]}" if fresh else name
    return f"{root}/pathframe/{leaf}"


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and continue from the copy.

    Used where one intermediate table feeds several branches of a plan: it
    is computed once, and losing an executor afterwards does not recompute
    its lineage.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
