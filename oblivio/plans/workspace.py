"""Where jobs keep intermediate data: the shared folder named by ``spark.checkpoint.dir``.

On a cluster that folder must be on a file system every executor reaches (HDFS, an object
store); it is read from the session, never invented here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/oblivio/{name}-{uuid.uuid4().hex[:12]}"
