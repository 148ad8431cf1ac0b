"""Where jobs write their intermediate and output tables.

Jobs that stream, export or cut lineage write under the shared folder the
cluster names in ``spark.checkpoint.dir``. Each run takes a fresh
sub-folder, so nothing written earlier is ever overwritten or removed.

Only a local-mode session without a configured folder gets one created for
it (in the system temporary folder); on a cluster a missing setting is an
error, because a machine-local folder would not survive an executor loss.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up only where unset in local mode."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} must name a folder shared by the cluster for this job"
            )
        root = tempfile.mkdtemp(prefix="feedline-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, under the checkpoint root."""
    stamp = _dt.datetime.now(_dt.UTC).strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_root(spark)}/feedline/{label}/{stamp}-{uuid.uuid4().hex[:12]}"
