"""Where jobs may write scratch lakes, taken from the Spark session.

On a cluster, ``spark.checkpoint.dir`` names a folder every executor can
reach; runs that need their own lake (checks, previews, replays) get a fresh
sub-folder of it.  Only where the setting is absent, as in a local session,
a local folder is created and set as the checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="zoneflow-checkpoints-"))
        base = sc.getCheckpointDir()
    return base.rstrip("/")


def fresh_lake_root(spark: SparkSession) -> str:
    """A new, unused lake root under the shared directory."""
    return f"{shared_dir(spark)}/zoneflow/{uuid.uuid4().hex}"


def fresh_name(prefix: str) -> str:
    """A dataset name no other run uses, so catalog databases never collide."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
