"""Session helpers: the shared work folder that jobs write into.

Jobs that write (exports, store rewrites, stream checkpoints) put their files
under the folder the cluster names in ``spark.checkpoint.dir``.  That folder is
shared by all executors, so a lost executor never takes written data with it.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session.

    Where none is configured, a session that runs on one machine gets a new
    temporary folder; on a cluster that is an error, because executors could
    not read each other's files.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; configure a shared folder for "
                "checkpoints and job output"
            )
        root = tempfile.mkdtemp(prefix="tickerpulse-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder path for one run of ``job`` under the shared root.

    Nothing is created here; writers create the folder when they first write.
    """
    return f"{checkpoint_root(spark)}/tickerpulse/{job}-{uuid.uuid4().hex}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Reliable checkpoints survive the loss of the executors that computed them,
    unlike local checkpoints.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
