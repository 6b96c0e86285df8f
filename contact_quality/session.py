"""Where jobs keep their intermediate and output files.

Stages, evidence and reports go under the shared folder that the cluster
names in ``spark.checkpoint.dir``, the same folder that ``checkpoint()``
uses to cut lineage, so every executor sees them and they survive the loss
of any executor.  The setting is read from the session.  Only a local
session without it gets a fresh private folder; a cluster session without it
is an error, because a machine-local folder would not be shared.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up if it is unset locally."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: a shared folder is needed "
                "for stages and checkpoints on a cluster"
            )
        configured = tempfile.mkdtemp(prefix="contact-quality-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the shared folder for one run."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
