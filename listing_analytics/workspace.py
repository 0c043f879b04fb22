"""Where jobs write their tables, checkpoints and side outputs.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor sees it and a lost executor's
work can be redone.  Only a local session with no such setting gets a
fresh private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up if needed."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="listing-analytics-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of `job` under the shared root."""
    return f"{shared_root(spark)}/listing_analytics/{job}-{uuid.uuid4().hex[:12]}"


def unique_name(base: str) -> str:
    """A catalog table name that no other run uses."""
    return f"{base}_{uuid.uuid4().hex[:12]}"
