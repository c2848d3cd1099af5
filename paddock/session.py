"""Where jobs keep intermediate tables and checkpoints.

Jobs that write (loads, merges, streams, iterative algorithms) need a folder
every executor can reach.  That folder is the one the cluster names in
``spark.checkpoint.dir``, or else one inside the warehouse folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for job state, from ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            root = os.path.dirname(current.rstrip("/"))
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/paddock-state"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/paddock/{name}-{uuid.uuid4().hex[:12]}"
